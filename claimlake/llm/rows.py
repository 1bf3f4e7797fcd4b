"""Carrying a caller's columns through an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows with whole texts that a Python worker gets at a time; Spark's own default suits short rows.
TEXTS_PER_BATCH = 500


def pass_few_texts(spark: SparkSession) -> None:
    """Lowers the session's number of rows per Arrow batch to ``TEXTS_PER_BATCH`` if it is higher.

    A worker holds a batch several times over: as sent, as strings and as results.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, str(TEXTS_PER_BATCH))


def carried(df: DataFrame, **needed: Column) -> DataFrame:
    """One column ``row`` with all columns of ``df``, and what the operator needs beside it."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[c.alias(name) for name, c in needed.items()])


def restored(df: DataFrame, **added: Column) -> DataFrame:
    """The columns of ``row`` followed by ``added``; an added column takes the place of one with its name."""
    taken = {name.lower() for name in added}
    own = [F.col("row")[c].alias(c) for c in df.schema["row"].dataType.names if c.lower() not in taken]
    ready = df.select("row", *[c.alias(f"added_{k}") for k, c in enumerate(added.values())])  # before any own name can hide one of df's
    return ready.select(*own, *[F.col(f"added_{k}").alias(name) for k, name in enumerate(added)])
