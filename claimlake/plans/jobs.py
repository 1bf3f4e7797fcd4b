"""Layer jobs: raw extracts to bronze, bronze to silver, silver to gold.

Each job isolates its tables: one table's failure is reported and never
stops another.  Reports are small DataFrames ``(table, status, rows,
reason)``; only those few rows and row counts pass through the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import DEFAULT_AS_OF, DEFAULT_LOADER
from claimlake.operators.contracts import stage_validate_publish
from claimlake.plans import gold, silver
from claimlake.sources.bronze import SOURCE_ORDER, SOURCES, bronze_table
from claimlake.sources.lake import Lake

REPORT_SCHEMA = "table string, status string, rows bigint, reason string"

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


@dataclass
class ReportRow:
    table: str
    status: str
    rows: int
    reason: str | None


def _report(spark: SparkSession, rows: Iterable[ReportRow]) -> DataFrame:
    return spark.createDataFrame([(r.table, r.status, r.rows, r.reason) for r in rows], REPORT_SCHEMA)


def raw_input_path(lake_or_spark: Lake | SparkSession, raw_dir: str, name: str) -> str | None:
    """The raw extract for ``name`` in ``raw_dir``: Parquet first, then CSV."""
    lake = lake_or_spark if isinstance(lake_or_spark, Lake) else Lake(lake_or_spark, raw_dir)
    for candidate in (f"{raw_dir}/{name}.parquet", f"{raw_dir}/{name}.csv"):
        if lake.path_exists(candidate):
            return candidate
    return None


def load_bronze_table(
    spark: SparkSession,
    path: str,
    source: str,
    lake: Lake,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    loaded_by: str = DEFAULT_LOADER,
    multi_line: bool = True,
) -> ReportRow:
    """Shapes one raw extract and replaces its bronze table.

    An extract without rows is skipped and the previous table stays.
    ``multi_line`` is that of ``read_csv_raw``.
    """
    src = SOURCES[source]
    try:
        df = bronze_table(spark, path, src, as_of, loaded_by, multi_line)
        if df.isEmpty():
            return ReportRow(src.table, "skipped", 0, None)
        lake.replace_table(df, BRONZE, src.table)
        rows = lake.read(BRONZE, src.table).count()
        return ReportRow(src.table, "loaded", rows, None)
    except Exception as exc:  # one table's failure must not stop the others
        return ReportRow(src.table, "failed", 0, f"{type(exc).__name__}: {exc}")


def run_bronze(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    loaded_by: str = DEFAULT_LOADER,
    multi_line: bool = True,
) -> DataFrame:
    """Loads the five raw extracts into bronze, only if all five exist.

    With ``multi_line`` off, large CSV files without quoted line breaks are
    read by many tasks each.
    """
    paths = {name: raw_input_path(lake, raw_dir, name) for name in SOURCE_ORDER}
    missing = [n for n, p in paths.items() if p is None]
    if missing:
        reason = "missing inputs: " + ", ".join(missing)
        return _report(spark, [ReportRow(SOURCES[n].table, "failed", 0, reason) for n in SOURCE_ORDER])
    rows = [load_bronze_table(spark, paths[n], n, lake, as_of, loaded_by, multi_line) for n in SOURCE_ORDER]
    return _report(spark, rows)


def _read_layer(lake: Lake, layer: str, names: Iterable[str], only: set[str] | None = None) -> dict:
    out = {}
    for n in names:
        out[n] = None if (only is not None and n not in only) else lake.read_or_none(layer, n)
    return out


class LazyTables(Mapping):
    """A read-only mapping that builds each table on first access, then keeps it."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame | None]]):
        self._builders = builders
        self._built: dict[str, DataFrame | None] = {}

    def __getitem__(self, name: str) -> DataFrame | None:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def silver_builders(
    bronze: Mapping[str, DataFrame | None], as_of: str | _dt.datetime
) -> dict[str, Callable[[], DataFrame | None]]:
    """Lazy builders of the five silver tables from bronze inputs.

    ``bronze`` maps bronze table names to DataFrames (None when absent); it
    is only read when a builder runs, so a lazy mapping keeps unused inputs
    unread.
    """

    def b(name: str) -> DataFrame | None:
        return bronze.get(SOURCES[name].table)

    def spark_of(*names: str) -> SparkSession:
        return next(b(n) for n in names if b(n) is not None).sparkSession

    def patients() -> DataFrame | None:
        if b("patients") is None:
            return None
        spark = spark_of("patients")
        enc = b("encounters")
        if enc is None:
            enc = spark.createDataFrame([], "patient_id string, encounter_id string, encounter_date string, payer_id string")
        pay = b("payers")
        if pay is None:
            pay = spark.createDataFrame([], "payer_id string, payer_name string")
        return silver.silver_patients_dim(b("patients"), enc, pay, as_of)

    def claims() -> DataFrame | None:
        if b("claims") is None:
            return None
        tx = b("claims_transactions")
        if tx is None:
            tx = spark_of("claims").createDataFrame(
                [], "claim_id string, transaction_amount string, payments string, outstanding string"
            )
        return silver.silver_claims_fact(b("claims"), tx, as_of)

    return {
        "silver_patients_dim": patients,
        "silver_claims_fact": claims,
        "silver_claims_transactions_fact": lambda: None
        if b("claims_transactions") is None
        else silver.silver_claims_transactions_fact(b("claims_transactions"), as_of),
        "silver_encounters_fact": lambda: None
        if b("encounters") is None
        else silver.silver_encounters_fact(b("encounters"), as_of),
        "silver_payers_dim": lambda: None if b("payers") is None else silver.silver_payers_dim(b("payers"), as_of),
    }


def publish_all(
    spark: SparkSession, lake: Lake, layer: str, builders: dict, contracts: dict
) -> tuple[DataFrame, set[str]]:
    """Builds, validates and publishes each table on its own; returns the report and the tables published."""
    rows, published = [], set()
    for name, build in builders.items():
        try:
            df = build()
            verdict, _, refused = stage_validate_publish(df, contracts[name], lake, layer, name)
            if refused is not None:
                lake.drop_staged(refused)
            rows.append(
                ReportRow(name, "published" if verdict.passed else "failed", verdict.rows, verdict.reason)
            )
            if verdict.passed:
                published.add(name)
        except Exception as exc:  # isolate each table
            rows.append(ReportRow(name, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return _report(spark, rows), published


def run_silver(
    spark: SparkSession, lake: Lake, as_of: str | _dt.datetime = DEFAULT_AS_OF, only: set[str] | None = None
) -> DataFrame:
    """Builds, validates and publishes the five silver tables from bronze.

    ``only`` restricts which bronze tables count as present (a full refresh
    passes the ones it has just loaded).
    """
    report, _ = run_silver_tables(spark, lake, as_of, only)
    return report


def run_silver_tables(
    spark: SparkSession, lake: Lake, as_of: str | _dt.datetime = DEFAULT_AS_OF, only: set[str] | None = None
) -> tuple[DataFrame, set[str]]:
    bronze = _read_layer(lake, BRONZE, [SOURCES[n].table for n in SOURCE_ORDER], only)
    return publish_all(spark, lake, SILVER, silver_builders(bronze, as_of), silver.SILVER_CONTRACTS)


def gold_builders(
    s: dict[str, DataFrame | None], as_of: str | _dt.datetime
) -> dict[str, Callable[[], DataFrame | None]]:
    """Lazy builders of the five marts; None when an input is missing or empty."""

    def ready(*names: str) -> bool:
        return all(s.get(n) is not None and not s[n].isEmpty() for n in names)

    claims, patients = "silver_claims_fact", "silver_patients_dim"
    enc, tx = "silver_encounters_fact", "silver_claims_transactions_fact"
    return {
        "gold_patient_monthly_summary": lambda: gold.gold_patient_monthly_summary(s[claims], s[patients], as_of)
        if ready(claims, patients)
        else None,
        "gold_payer_performance": lambda: gold.gold_payer_performance(s[claims], s[patients], as_of)
        if ready(claims, patients)
        else None,
        "gold_encounter_summary": lambda: gold.gold_encounter_summary(s[enc], s[claims], as_of)
        if ready(enc, claims)
        else None,
        "gold_procedure_analysis": lambda: gold.gold_procedure_analysis(s[tx], as_of) if ready(tx) else None,
        "gold_provider_activity_summary": lambda: gold.gold_provider_activity_summary(s[enc], as_of)
        if ready(enc)
        else None,
    }


def run_gold(
    spark: SparkSession, lake: Lake, as_of: str | _dt.datetime = DEFAULT_AS_OF, only: set[str] | None = None
) -> DataFrame:
    """Builds, validates and publishes the five marts from published silver tables.

    ``only`` restricts which silver tables count as present; a table outside
    it is treated as missing.
    """
    names = ["silver_claims_fact", "silver_patients_dim", "silver_encounters_fact", "silver_claims_transactions_fact"]
    s = _read_layer(lake, SILVER, names, only)
    report, _ = publish_all(spark, lake, GOLD, gold_builders(s, as_of), gold.GOLD_CONTRACTS)
    return report


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    loaded_by: str = DEFAULT_LOADER,
    multi_line: bool = True,
) -> DataFrame:
    """Raw extracts through bronze, silver and gold with one run clock.

    Every step replaces its tables deterministically, so a run stopped part
    way and started again with the same arguments ends in the same state.
    Silver reads only the bronze tables this run loaded (or kept), and gold
    only the silver tables this run published, as on a fresh catalogue.
    """
    b = run_bronze(spark, raw_dir, lake, as_of, loaded_by, multi_line)
    b_rows = b.collect()
    present = {r["table"] for r in b_rows if r["status"] in ("loaded", "skipped") and lake.exists(BRONZE, r["table"])}
    s, published = run_silver_tables(spark, lake, as_of, present)
    g = run_gold(spark, lake, as_of, published)
    parts = [
        b.select(F.lit(BRONZE).alias("layer"), "*"),
        s.select(F.lit(SILVER).alias("layer"), "*"),
        g.select(F.lit(GOLD).alias("layer"), "*"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
