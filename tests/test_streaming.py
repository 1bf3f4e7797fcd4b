"""Streaming and incremental jobs equal their batch counterparts, across restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlake import runbook
from claimlake.plans import gold, silver
from claimlake.sources.bronze import SOURCES, shape_bronze
from claimlake.sources.lake import Lake
from claimlake.sources.raw import as_text
from claimlake.streaming import incremental
from claimlake.streaming import jobs as sj
from claimlake.streaming.aggregates import RunningAggregate


def bag(df, cols=None):
    rows = df.select(*(cols or df.columns)).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def land(spark, df, landing, pieces=3):
    """Writes ``df`` as all-text Parquet files, one landing at a time."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    split = text.withColumn("_piece", F.abs(F.xxhash64(*text.columns)) % pieces).persist()
    return [split.where(F.col("_piece") == i).drop("_piece") for i in range(pieces)]


def run_in_two_halves(spark, raw, job):
    lake = Lake(spark, tempfile.mkdtemp(prefix="stream-"))
    landing = f"{lake.root}/landing"
    parts = land(spark, raw, landing)
    parts[0].coalesce(1).write.mode("append").parquet(landing)
    job(landing, lake)
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(landing)
    return job(landing, lake)


def test_bronze_ingest_is_exactly_once(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/claims_transactions.parquet")
    got = run_in_two_halves(spark, raw, lambda land_dir, lake: sj.ingest_bronze_stream(spark, land_dir, lake, files_per_batch=1))
    assert bag(got) == bag(runbook.bronze(spark, odd_dir, "claims_transactions"))


def test_running_procedure_totals_equal_the_mart(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/claims_transactions.parquet")
    got = run_in_two_halves(spark, raw, lambda land_dir, lake: sj.procedure_totals_stream(spark, land_dir, lake, files_per_batch=1))
    want = runbook.gold_tables(spark, odd_dir)["gold_procedure_analysis"]
    cols = ["procedure_code", "transaction_count", "total_amount", "avg_amount"]
    assert bag(got, cols) == bag(want, cols)


def test_running_provider_activity_equals_the_mart(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/encounters.parquet")
    got = run_in_two_halves(spark, raw, lambda land_dir, lake: sj.provider_activity_stream(spark, land_dir, lake, files_per_batch=1))
    want = runbook.gold_tables(spark, odd_dir)["gold_provider_activity_summary"]
    cols = ["provider_id", "total_patients_seen", "total_encounters", "total_billed_from_encounters", "avg_billed_per_encounter"]
    assert bag(got, cols) == bag(want, cols)


def test_running_patient_months_equal_a_batch_grouping(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/claims_transactions.parquet")
    got = run_in_two_halves(spark, raw, lambda land_dir, lake: sj.patient_monthly_charges_stream(spark, land_dir, lake, files_per_batch=1))
    b = runbook.bronze(spark, odd_dir, "claims_transactions")
    from claimlake.functions import parse_amount_exact, parse_timestamp

    kind = F.upper("type")
    want = (
        b.withColumn("_ts", parse_timestamp("transaction_date"))
        .where(F.col("patient_id").isNotNull() & F.col("_ts").isNotNull())
        .groupBy("patient_id", F.date_format("_ts", "yyyy-MM").alias("year_month"))
        .agg(
            F.coalesce(F.sum(F.when(kind == "CHARGE", parse_amount_exact("transaction_amount"))), F.lit(0)).cast("double").alias("charges"),
            F.coalesce(F.sum(F.when(kind == "PAYMENT", parse_amount_exact("payments"))), F.lit(0)).cast("double").alias("payments"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    assert bag(got) == bag(want, got.columns)


def test_dedup_emits_each_id_once(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/encounters.parquet")
    got = run_in_two_halves(spark, raw, lambda land_dir, lake: sj.dedup_encounters_stream(spark, land_dir, lake, files_per_batch=1))
    b = runbook.bronze(spark, odd_dir, "encounters").where("encounter_id is not null")
    assert got.count() == b.select("encounter_id").distinct().count() == got.select("encounter_id").distinct().count()
    assert bag(got) == bag(b.select(*got.columns).distinct())


def test_watermark_closes_days_and_drops_late_rows(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="wm-"))
    landing = f"{lake.root}/landing"
    cols = sj.LEDGER_COLUMNS

    def rows(items):
        # made-up ledger rows: (id, date, amount)
        data = [{c: None for c in cols} | {"chargeid": i, "claimid": "c", "type": "CHARGE", "fromdate": d, "amount": a}
                for i, d, a in items]
        return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))

    rows([("a", "2023-01-01T08:00:00Z", "1.00"), ("b", "2023-01-01T09:00:00Z", "2.00"),
          ("c", "2023-01-02T10:00:00Z", "3.00"), ("d", "2023-01-05T10:00:00Z", "4.00")]).coalesce(1).write.parquet(landing)
    sj.daily_charges_watermarked(spark, landing, lake, lateness="1 day")
    rows([("late", "2023-01-01T10:00:00Z", "100.00"), ("e", "2023-01-10T10:00:00Z", "5.00")]).coalesce(1).write.mode("append").parquet(landing)
    got = sorted(tuple(r) for r in sj.daily_charges_watermarked(spark, landing, lake, lateness="1 day").collect())
    assert got == [(dt.date(2023, 1, 1), 2, 3.0), (dt.date(2023, 1, 2), 1, 3.0), (dt.date(2023, 1, 5), 1, 4.0)]


@pytest.mark.parametrize("pieces", [1, 4])
def test_encounter_upserts_equal_a_full_build(spark, odd_dir, pieces):
    lake = Lake(spark, tempfile.mkdtemp(prefix="upsert-"))
    raw = as_text(spark.read.parquet(f"{odd_dir}/encounters.parquet"))
    batches = [shape_bronze(p, SOURCES["encounters"]) for p in land(spark, raw, None, pieces)]
    for i, b in enumerate(batches):
        incremental.upsert_encounters(lake, b, i)
    final = incremental.upsert_encounters(lake, batches[0], 0)
    want = silver.silver_encounters_fact(runbook.bronze(spark, odd_dir, "encounters")).distinct()
    assert bag(final) == bag(want, final.columns)


def test_merges_write_only_their_own_rows(spark):
    table = incremental.KeyedTable(Lake(spark, tempfile.mkdtemp(prefix="merge-")), "t", "id")
    rows = lambda *items: spark.createDataFrame(items, "value long, id string")
    table.merge(rows((9, "a"), (9, "b")), 0, base=rows((99, "a"), (99, "z")))
    table.merge(rows((None, "b"), (1, "c")), 1)
    table.runs.write(rows((5, "a")).withColumn("batch", F.lit(2)), 2)  # a merge that broke off before it was recorded
    assert table.current().columns == ["value", "id"]
    assert bag(table.current(), ["id", "value"]) == [("a", 9), ("b", None), ("c", 1), ("z", 99)]
    assert [r["rows"] for r in table.runs.runs() if r["batch"] == 1] == [2]


def test_claim_refresh_equals_a_full_build(spark, odd_dir):
    lake = Lake(spark, tempfile.mkdtemp(prefix="claims-"))
    claims = runbook.bronze(spark, odd_dir, "claims")
    raw = as_text(spark.read.parquet(f"{odd_dir}/claims_transactions.parquet"))
    batches = [shape_bronze(p, SOURCES["claims_transactions"]) for p in land(spark, raw, None, 3)]
    for i, b in enumerate(batches):
        incremental.refresh_claims(lake, claims, b, i)
    final = incremental.refresh_claims(lake, claims, batches[1], 1)
    want = runbook.silver_tables(spark, odd_dir)["silver_claims_fact"]
    assert bag(final) == bag(want, final.columns)


def test_streamed_bronze_feeds_the_silver_job(spark, sample_dir):
    from claimlake.plans import jobs

    lake = Lake(spark, tempfile.mkdtemp(prefix="stream-silver-"))
    landing = f"{lake.root}/landing"
    raw = spark.read.parquet(f"{sample_dir}/claims_transactions.parquet")
    raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns]).write.parquet(landing)
    sj.ingest_bronze_stream(spark, landing, lake)
    assert lake.exists("bronze", "bronze_claims_transactions")
    report = {r["table"]: r for r in jobs.run_silver(spark, lake).collect()}
    assert report["silver_claims_transactions_fact"]["status"] == "published"
    want = silver.silver_claims_transactions_fact(runbook.bronze(spark, sample_dir, "claims_transactions"))
    assert bag(lake.read("silver", "silver_claims_transactions_fact")) == bag(want)


def test_bronze_ingest_from_landed_csv(spark, odd_dir):
    lake = Lake(spark, tempfile.mkdtemp(prefix="stream-csv-"))
    landing = f"{lake.root}/landing"
    raw = spark.read.parquet(f"{odd_dir}/claims_transactions.parquet")
    text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    (
        text.repartition(3)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(landing)
    )
    got = sj.ingest_bronze_stream(spark, landing, lake, fmt="csv")
    assert bag(got) == bag(runbook.bronze(spark, odd_dir, "claims_transactions"))


def test_a_batch_stores_only_what_it_brings(spark, tmp_path):
    agg = RunningAggregate(Lake(spark, str(tmp_path)), "t", ["k"], sums={"total": "x"}, row_counts=["rows"], distincts={"ids": "id"})
    schema = "k string, id string, x double"
    first = spark.createDataFrame([("a", "1", 0.1), ("a", "2", 0.2), ("b", None, None), (None, "3", 1.0)], schema)
    second = spark.createDataFrame([("a", "2", 0.3), ("a", "4", None)], schema)
    for batch, number in ((first, 0), (first, 0), (second, 1)):  # the first one is delivered twice
        agg.apply(batch, number)
    assert [r["k"] for r in agg.log.read_batch("totals", 1).collect()] == ["a"]
    assert sorted(tuple(r) for r in agg.result().collect()) == [("a", 0.6, 4, 3), ("b", 0.0, 1, 0)]
