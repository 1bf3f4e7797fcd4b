"""Moving tables to and from an external SQL database with Spark's JDBC source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
    column_types: str | None = None,
) -> None:
    """Replaces ``table`` with the rows of ``df``, inserting in batches.

    Every task writes its own partition over its own connection.
    ``column_types`` (``"name TYPE, ..."``) fixes the created column types,
    so text keeps its width and money its precision.
    """
    writer = df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "false")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


def range_predicates(column: str, bounds: list[str]) -> list[str]:
    """WHERE clauses splitting ``column`` at ``bounds`` into disjoint ranges.

    With bounds b1 < b2 < ... the ranges are (< b1), [b1, b2), ..., (>= bn)
    and (IS NULL), so every row is read exactly once.
    """
    quoted = [b.replace("'", "''") for b in bounds]
    preds = [f"{column} IS NULL"]
    if not quoted:
        return preds + [f"{column} IS NOT NULL"]
    preds.append(f"{column} < '{quoted[0]}'")
    preds += [f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in zip(quoted, quoted[1:])]
    preds.append(f"{column} >= '{quoted[-1]}'")
    return preds


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    bounds: list[str],
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reads ``table`` as parallel range reads, one task per range of ``split_column``."""
    return spark.read.jdbc(url, table, predicates=range_predicates(split_column, bounds), properties=dict(properties or {}))
