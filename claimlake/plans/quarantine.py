"""A refresh that sets bad rows aside instead of refusing their tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import DEFAULT_AS_OF, DEFAULT_LOADER
from claimlake.operators.contracts import failed_columns
from claimlake.plans import jobs
from claimlake.plans.silver import REQUIRED, SILVER_CONTRACTS, claim_rows, encounter_rows, has_required, transaction_rows
from claimlake.session import stored_step
from claimlake.sources.bronze import SOURCE_ORDER, SOURCES
from claimlake.sources.lake import Lake

QUARANTINE, REJECTED = "quarantine", "rejected_rows"

#: The bronze table behind each silver table, and the row rules that come before the required columns are looked at.
ROW_RULES = {
    "silver_patients_dim": ("bronze_patients", lambda rows: rows),
    "silver_claims_fact": ("bronze_claims", claim_rows),
    "silver_claims_transactions_fact": ("bronze_claims_transactions", transaction_rows),
    "silver_encounters_fact": ("bronze_encounters", encounter_rows),
    "silver_payers_dim": ("bronze_payers", lambda rows: rows),
}


def _rejected(rows: DataFrame, table: str, reason: str, columns: Column, copies: Column) -> DataFrame:
    """``rows`` as quarantine rows; ``record`` holds their values as JSON."""
    return rows.select(
        F.lit(table).alias("table"),
        F.col(REQUIRED[table][0]).alias("row_key"),
        F.lit(reason).alias("reason"),
        columns.alias("columns"),
        copies.cast("long").alias("rows"),
        F.to_json(F.struct(*[c for c in rows.columns if not c.startswith("_")])).alias("record"),
    )


def split_rows(bronze: DataFrame, built: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a silver table to publish, and the quarantined ones.

    ``built`` is the silver table as built from ``bronze``.  Rows that never
    entered it are ``missing`` a required column, rows that fail a check of
    their own are ``invalid``, and further copies of a valid row are a
    ``repeat``.  Different rows with the same id are not copies and stay, so
    publishing refuses such a table.
    """
    ready = ROW_RULES[table][1](bronze)
    lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(REQUIRED[table])]))
    missing = _rejected(ready.where(~has_required(table)), table, "missing", F.array_join(lacking, ","), F.lit(1))

    counted = built.groupBy(*built.columns).agg(F.count(F.lit(1)).alias("_copies"))
    counted = stored_step(counted.withColumn("_failed", failed_columns(built, SILVER_CONTRACTS[table])))
    valid = F.size("_failed") == 0
    invalid = _rejected(counted.where(~valid), table, "invalid", F.array_join("_failed", ","), F.col("_copies"))
    repeats = _rejected(counted.where(valid & (F.col("_copies") > 1)), table, "repeat", F.lit(None).cast("string"), F.col("_copies") - 1)
    return counted.where(valid).drop("_copies", "_failed"), missing.unionByName(invalid).unionByName(repeats)


def quarantined_rows(rejected: DataFrame) -> DataFrame:
    """How many rows were set aside per table, row, reason and columns."""
    return rejected.groupBy("table", "row_key", "reason", "columns").agg(F.sum("rows").alias("rows"))


def quarantine_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    loaded_by: str = DEFAULT_LOADER,
) -> tuple[DataFrame, Mapping[str, DataFrame]]:
    """Raw extracts through bronze, silver and gold, with bad rows set aside.

    Returns the stored quarantine rows and the report of each layer.  Silver
    tables hold valid rows only, and the marts are built from those.  Totals
    and payers are looked up in all bronze rows, as in an ordinary refresh.
    """
    loaded = jobs.run_bronze(spark, raw_dir, lake, as_of, loaded_by)
    failed = loaded.where(F.col("status") == "failed").collect()
    if failed:
        raise RuntimeError("; ".join(f"{r['table']}: {r['reason']}" for r in failed))
    bronze = {SOURCES[n].table: lake.read_or_none(jobs.BRONZE, SOURCES[n].table) for n in SOURCE_ORDER}
    valid, rejected = {}, None
    for table, build in jobs.silver_builders(bronze, as_of).items():
        built = build()
        if built is None:  # an extract without rows, never loaded before
            valid[table] = None
            continue
        valid[table], found = split_rows(bronze[ROW_RULES[table][0]], built, table)
        rejected = found if rejected is None else rejected.unionByName(found)
    if rejected is None:
        raise RuntimeError("no extract has any rows")
    lake.replace_table(rejected, QUARANTINE, REJECTED)
    silver, published = jobs.publish_all(
        spark, lake, jobs.SILVER, {name: (lambda df=df: df) for name, df in valid.items()}, SILVER_CONTRACTS
    )
    gold = jobs.run_gold(spark, lake, as_of, published)
    return lake.read(QUARANTINE, REJECTED), {jobs.BRONZE: loaded, jobs.SILVER: silver, jobs.GOLD: gold}
