"""Declared table contracts and their checks.

A contract lists typed columns with nullability, a unique key and value
rules.  Checks produce failure rows ``(table, column, check, failure_case)``
as a distributed DataFrame; only their per-check counts and a short sample
ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.sources.lake import Lake

FAILURE_SCHEMA = "table string, column string, check string, failure_case string"


@dataclass(frozen=True)
class Field:
    """One declared column: name, Spark type (``simpleString`` form), nullability, rules."""

    name: str
    dtype: str
    nullable: bool = False
    unique: bool = False
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple[str, ...] | None = None
    pattern: str | None = None


@dataclass(frozen=True)
class Contract:
    """A table's declared columns; columns not declared are not checked."""

    table: str
    fields: tuple[Field, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def check_types(spark: SparkSession, df: DataFrame, contract: Contract) -> tuple[DataFrame, set[str]]:
    """Missing or mistyped columns; returns the failures and the usable columns."""
    actual = {f.name: _type_name(f.dataType) for f in df.schema.fields}
    rows, usable = [], set()
    for f in contract.fields:
        if f.name not in actual:
            rows.append((contract.table, f.name, "type", "missing"))
        elif actual[f.name] != f.dtype:
            rows.append((contract.table, f.name, "type", actual[f.name]))
        else:
            usable.add(f.name)
    return spark.createDataFrame(rows, FAILURE_SCHEMA), usable


def _is_missing(df: DataFrame, f: Field) -> Column:
    c = F.col(f.name)
    dt = df.schema[f.name].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _row_checks(df: DataFrame, contract: Contract, usable: set[str]) -> list[Column]:
    """One nullable struct per (column, rule); null when the row passes."""
    checks: list[Column] = []

    def failure(cond: Column, name: str, check: str, value: Column) -> Column:
        return F.when(
            cond,
            F.struct(F.lit(name).alias("column"), F.lit(check).alias("check"), value.alias("failure_case")),
        )

    for f in contract.fields:
        if f.name not in usable:
            continue
        c = F.col(f.name)
        text = c.cast("string")
        if not f.nullable:
            checks.append(failure(_is_missing(df, f), f.name, "not_null", F.lit(None).cast("string")))
        if f.min_value is not None:
            checks.append(failure(c < F.lit(f.min_value), f.name, "range", text))
        if f.max_value is not None:
            checks.append(failure(c > F.lit(f.max_value), f.name, "range", text))
        if f.allowed is not None:
            checks.append(failure(~c.isin(*f.allowed), f.name, "allowed", text))
        if f.pattern is not None:
            checks.append(failure(~c.rlike(f.pattern), f.name, "pattern", text))
    return checks


def failed_columns(df: DataFrame, contract: Contract) -> Column:
    """Names of the columns that break a rule in their own row, in order; uniqueness is not such a rule."""
    found = F.filter(F.array(*_row_checks(df, contract, set(contract.columns))), lambda x: x.isNotNull())
    return F.array_sort(F.array_distinct(F.transform(found, lambda x: x["column"])))


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Rows of failures for nulls (and NaN in doubles) in ``cols``."""
    contract = Contract(table, tuple(Field(c, df.schema[c].dataType.simpleString()) for c in cols))
    return _explode_failures(df, contract, set(cols))


def check_unique(df: DataFrame, table: str, col: str) -> DataFrame:
    """Failure rows for values of ``col`` that occur more than once.

    The count per value is a hash aggregate with map-side combining, so a
    value repeated on many rows costs one partial row per task.
    """
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(
            F.lit(table).alias("table"),
            F.lit(col).alias("column"),
            F.lit("unique").alias("check"),
            F.col(col).cast("string").alias("failure_case"),
        )
    )


def check_range(df: DataFrame, table: str, col: str, lo: float | None, hi: float | None) -> DataFrame:
    f = Field(col, df.schema[col].dataType.simpleString(), nullable=True, min_value=lo, max_value=hi)
    return _explode_failures(df, Contract(table, (f,)), {col})


def check_allowed(df: DataFrame, table: str, col: str, values: Sequence[str]) -> DataFrame:
    f = Field(col, "string", nullable=True, allowed=tuple(values))
    return _explode_failures(df, Contract(table, (f,)), {col})


def check_pattern(df: DataFrame, table: str, col: str, regex: str) -> DataFrame:
    f = Field(col, "string", nullable=True, pattern=regex)
    return _explode_failures(df, Contract(table, (f,)), {col})


def _explode_failures(df: DataFrame, contract: Contract, usable: set[str]) -> DataFrame:
    checks = _row_checks(df, contract, usable)
    if not checks:
        return df.sparkSession.createDataFrame([], FAILURE_SCHEMA)
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select(F.explode(found).alias("f"))
        .select(
            F.lit(contract.table).alias("table"),
            F.col("f.column").alias("column"),
            F.col("f.check").alias("check"),
            F.col("f.failure_case").alias("failure_case"),
        )
    )


def contract_failures(df: DataFrame, contract: Contract) -> DataFrame:
    """Every failure of every check, one row per distinct failure.

    Row rules run in one pass over the table; uniqueness adds one aggregate
    per key column.  Nothing stops at the first failure.
    """
    spark = df.sparkSession
    types, usable = check_types(spark, df, contract)
    parts = [types, _explode_failures(df, contract, usable)]
    for f in contract.fields:
        if f.unique and f.name in usable:
            parts.append(check_unique(df, contract.table, f.name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


@dataclass
class Verdict:
    """Outcome of validating one table."""

    table: str
    passed: bool
    rows: int
    reason: str | None
    sample: list[tuple] = field(default_factory=list)


def validate_contract(df: DataFrame, contract: Contract, sample_size: int = 5) -> Verdict:
    """Runs all checks; returns pass/fail, row count, reason and a sample.

    Only per-check counts and ``sample_size`` failure rows are collected.
    An empty table fails.
    """
    rows = df.count()
    failures = contract_failures(df, contract)
    summary = (
        failures.groupBy("column", "check").agg(F.count(F.lit(1)).alias("n")).orderBy("column", "check").collect()
    )
    if rows == 0:
        return Verdict(contract.table, False, 0, "empty input")
    if not summary:
        return Verdict(contract.table, True, rows, None)
    sample = [
        tuple(r)
        for r in failures.orderBy("column", "check", "failure_case").limit(sample_size).collect()
    ]
    reason = "; ".join(f"{r['check']}({r['column']}): {r['n']}" for r in summary)
    return Verdict(contract.table, False, rows, reason, sample)


def publish_if_valid(
    df: DataFrame | None, contract: Contract, lake: Lake, layer: str, name: str | None = None
) -> tuple[Verdict, DataFrame | None]:
    """Stores, validates and publishes a table all or nothing.

    The plan runs once, into a new version of the table; the version counts
    only when every check passed, so a failed table leaves the previous one in
    place.  Returns the verdict and the stored rows (None when there was no
    input).
    """
    verdict, staged, _ = stage_validate_publish(df, contract, lake, layer, name)
    return verdict, staged


def stage_validate_publish(
    df: DataFrame | None, contract: Contract, lake: Lake, layer: str, name: str | None = None
) -> tuple[Verdict, DataFrame | None, str | None]:
    """``publish_if_valid`` that also returns the folder of a version that failed its checks."""
    name = name or contract.table
    if df is None:
        return Verdict(contract.table, False, 0, "missing input"), None, None
    staged, version = lake.stage(df, layer, name)
    try:
        verdict = validate_contract(staged, contract)
        if verdict.passed:
            lake.commit(version)
    except Exception:
        lake.drop_staged(version)
        raise
    return verdict, staged, None if verdict.passed else version
