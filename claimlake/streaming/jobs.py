"""Structured Streaming jobs over raw extract files landing in a folder.

Every job reads its landing folder with a schema fixed up front (all
text), keeps its progress in a checkpoint folder, and can be stopped and
started again with the same folders: files already read are not read
again and results are not counted twice.  ``run_available`` processes what
has landed so far and returns, which is how a scheduled job uses them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimlake import DEFAULT_AS_OF, DEFAULT_LOADER
from claimlake.functions import parse_amount_exact, parse_timestamp, safe_ratio, year_month
from claimlake.plans import silver
from claimlake.sources.bronze import SOURCES, shape_bronze
from claimlake.sources.lake import COMPACT, Lake
from claimlake.streaming.aggregates import RunningAggregate

# Raw headers of the landing files, fixed up front; every column is text.
LEDGER_COLUMNS = (
    "chargeid", "claimid", "patientid", "type", "amount", "method", "fromdate", "todate",
    "placeofservice", "procedurecode", "modifier1", "units", "unitamount", "departmentid", "notes",
    "payments", "adjustments", "transfers", "outstanding", "appointmentid", "transferoutid", "providerid",
)
ENCOUNTER_COLUMNS = (
    "id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass", "code",
    "description", "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode",
    "reasondescription",
)


def text_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def read_landing(
    spark: SparkSession, landing_dir: str, columns: tuple[str, ...], fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """A stream of raw rows from files landing in ``landing_dir``."""
    reader = spark.readStream.schema(text_schema(columns)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir)


def run_available(writer: DataStreamWriter) -> None:
    """Processes everything landed so far, then stops."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _lake_checkpoint(lake: Lake, name: str) -> str:
    return f"{lake.root}/streams/{name}/checkpoint"


# -- continuous bronze ingest -----------------------------------------------------
def ingest_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    lake: Lake,
    source: str = "claims_transactions",
    fmt: str = "parquet",
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    loaded_by: str = DEFAULT_LOADER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Appends landed raw files to their bronze table, each file exactly once.

    Lineage stamps come from ``as_of``, not the batch clock, so the stored
    rows do not depend on how the files were split or when they arrived.
    The file sink's own log makes readers see committed files only.
    """
    columns = LEDGER_COLUMNS if source == "claims_transactions" else ENCOUNTER_COLUMNS
    stream = read_landing(spark, landing_dir, columns, fmt, files_per_batch)
    bronze = shape_bronze(stream, SOURCES[source], as_of, loaded_by)
    table = SOURCES[source].table
    run_available(
        bronze.writeStream.format("parquet")
        .options(**COMPACT)
        .option("path", lake.path("bronze", table))
        .option("checkpointLocation", _lake_checkpoint(lake, table))
        .outputMode("append")
    )
    return lake.read("bronze", table)


# -- streaming de-duplication ------------------------------------------------------
DEDUP_COLUMNS = (
    "encounter_id", "encounter_date", "discharge_date", "patient_id", "provider_id", "payer_id",
    "encounter_type", "description", "total_claim_cost", "payer_coverage",
)


def dedup_encounters_stream(
    spark: SparkSession, landing_dir: str, lake: Lake, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Emits each encounter id once, however often its row is re-delivered.

    Seen ids live in the stream's state store and its checkpoint, so they
    survive restarts.  The state grows with the number of distinct ids; on a
    cluster use the RocksDB state store provider.
    """
    stream = read_landing(spark, landing_dir, ENCOUNTER_COLUMNS, fmt, files_per_batch)
    rows = shape_bronze(stream, SOURCES["encounters"]).where(F.col("encounter_id").isNotNull())
    unique = rows.dropDuplicates(["encounter_id"]).select(*DEDUP_COLUMNS)
    run_available(
        unique.writeStream.format("parquet")
        .options(**COMPACT)
        .option("path", lake.path("streams", "encounters_once"))
        .option("checkpointLocation", _lake_checkpoint(lake, "encounters_once"))
        .outputMode("append")
    )
    return lake.read("streams", "encounters_once")


# -- watermarked daily totals ---------------------------------------------------------
def daily_charges_watermarked(
    spark: SparkSession,
    landing_dir: str,
    lake: Lake,
    lateness: str = "3 days",
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily charge count and amount, each day closed once the watermark passes it.

    Rows arriving later than ``lateness`` behind the latest transaction date
    seen are dropped; a day is emitted once and never revised.  Days still
    open when the landed files run out stay in state until later files push
    the watermark past them.
    """
    stream = read_landing(spark, landing_dir, LEDGER_COLUMNS, fmt, files_per_batch)
    rows = silver.transaction_rows(shape_bronze(stream, SOURCES["claims_transactions"])).where(
        (F.col("transaction_type") == "CHARGE") & F.col("transaction_date").isNotNull()
    )
    # Watermarks need an instant; the UTC wall time becomes one without
    # depending on the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = rows.withColumn(
        "_event", F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("transaction_date")))
    )
    daily = (
        rows.withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.sum(F.col("transaction_amount").cast("decimal(38,10)")).alias("_total"),
        )
        .select(
            F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000)).cast("int")).alias(
                "day"
            ),
            "charges",
            F.col("_total").cast("double").alias("total_amount"),
        )
    )
    run_available(
        daily.writeStream.format("parquet")
        .options(**COMPACT)
        .option("path", lake.path("streams", "daily_charges"))
        .option("checkpointLocation", _lake_checkpoint(lake, "daily_charges"))
        .outputMode("append")
    )
    return lake.read("streams", "daily_charges")


# -- running totals with exact distinct counts --------------------------------------
def _run_aggregate(stream: DataFrame, agg: RunningAggregate) -> DataFrame:
    run_available(
        stream.writeStream.foreachBatch(agg.apply).option(
            "checkpointLocation", _lake_checkpoint(agg.lake, agg.name)
        )
    )
    return agg.result()


def procedure_totals_stream(
    spark: SparkSession, landing_dir: str, lake: Lake, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Running charge count, total and average per procedure code; late rows included."""
    stream = read_landing(spark, landing_dir, LEDGER_COLUMNS, fmt, files_per_batch)
    rows = silver.silver_claims_transactions_fact(shape_bronze(stream, SOURCES["claims_transactions"])).where(
        (F.col("transaction_type") == "CHARGE") & F.col("procedure_code").isNotNull()
    )
    agg = RunningAggregate(
        lake,
        "procedure_totals",
        ["procedure_code"],
        sums={"total_amount": "transaction_amount"},
        distincts={"transaction_count": "transaction_id"},
    )
    totals = _run_aggregate(rows, agg)
    return totals.select(
        "procedure_code",
        "transaction_count",
        "total_amount",
        safe_ratio("total_amount", "transaction_count").alias("avg_amount"),
    )


def provider_activity_stream(
    spark: SparkSession, landing_dir: str, lake: Lake, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Running distinct patients and encounters and total cost per provider."""
    stream = read_landing(spark, landing_dir, ENCOUNTER_COLUMNS, fmt, files_per_batch)
    rows = silver.silver_encounters_fact(shape_bronze(stream, SOURCES["encounters"])).where(
        F.col("provider_id").isNotNull()
    )
    agg = RunningAggregate(
        lake,
        "provider_activity",
        ["provider_id"],
        sums={"total_billed_from_encounters": "total_claim_cost"},
        distincts={"total_patients_seen": "patient_id", "total_encounters": "encounter_id"},
    )
    totals = _run_aggregate(rows, agg)
    return totals.select(
        "provider_id",
        "total_patients_seen",
        "total_encounters",
        "total_billed_from_encounters",
        safe_ratio("total_billed_from_encounters", "total_encounters").alias("avg_billed_per_encounter"),
    )


def patient_monthly_charges_stream(
    spark: SparkSession, landing_dir: str, lake: Lake, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Running monthly charges, payments and row counts per patient, by transaction month."""
    stream = read_landing(spark, landing_dir, LEDGER_COLUMNS, fmt, files_per_batch)
    b = shape_bronze(stream, SOURCES["claims_transactions"])
    kind = F.upper(F.col("type"))
    rows = (
        b.select(
            "patient_id",
            parse_timestamp("transaction_date").alias("_ts"),
            F.when(kind == "CHARGE", parse_amount_exact("transaction_amount")).alias("_charge"),
            F.when(kind == "PAYMENT", parse_amount_exact("payments")).alias("_payment"),
        )
        .where(F.col("patient_id").isNotNull() & F.col("_ts").isNotNull())
        .withColumn("year_month", year_month("_ts"))
    )
    agg = RunningAggregate(
        lake,
        "patient_monthly_charges",
        ["patient_id", "year_month"],
        sums={"charges": "_charge", "payments": "_payment"},
        row_counts=["rows"],
    )
    return _run_aggregate(rows, agg).select("patient_id", "year_month", "charges", "payments", "rows")
