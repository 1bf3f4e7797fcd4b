"""Reading raw extracts and shaping them into bronze rows.

A raw extract is a headed CSV file or a Parquet table.  Bronze keeps every
value as text: integers become decimal text, null tokens become null, and all
other text is kept byte for byte.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions import NULL_TOKENS, as_of_literal, null_tokens_to_null


def read_csv_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Headed CSV with every column as text, quotes doubled inside fields.

    ``multi_line`` keeps quoted line breaks inside one field; it makes each
    file a single split, so turn it off for very large single files that are
    known to hold no such fields.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV whose column types are guessed by the reader (inspection only)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def read_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Reads a raw extract, CSV or Parquet by file name."""
    if path.lower().endswith(".csv") or path.lower().endswith(".csv.gz"):
        return read_csv_raw(spark, path, multi_line)
    return spark.read.parquet(path)


def normalize_name(name: str) -> str:
    """Trims a header, turns each space into '_', lower-cases; no word splitting."""
    return name.strip().replace(" ", "_").lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Applies ``normalize_name`` to every header; two headers alike is an error."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns per ``mapping``; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def as_text(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Every column as text; integers as decimal text; null tokens as null."""
    cols: list[Column] = [null_tokens_to_null(field.name, tokens).alias(field.name) for field in df.schema.fields]
    return df.select(*cols)


def add_lineage(
    df: DataFrame, as_of: str | _dt.datetime, source_file: str, loaded_by: str
) -> DataFrame:
    """Adds the four bronze lineage columns from the run clock."""
    clock = as_of_literal(as_of)
    return df.withColumns(
        {
            "snapshot_date": F.to_date(clock),
            "execution_timestamp": clock,
            "source_file": F.lit(source_file),
            "loaded_by": F.lit(loaded_by),
        }
    )


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps the listed columns that are present, in the listed order."""
    return df.select(*[F.col(f"`{c}`") for c in columns if c in df.columns])
