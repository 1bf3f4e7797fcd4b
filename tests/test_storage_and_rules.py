"""Table replacement, text rules and plans that must hold on awkward input (all rows made up for the tests)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from claimlake.functions import parse_amount, parse_timestamp
from claimlake.plans import analytics, gold
from claimlake.sources.lake import Lake


def test_a_failed_write_keeps_the_old_table(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.replace_table(spark.range(5), "silver", "t")
    broken = spark.range(100).repartition(4).withColumn("x", F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.lit("a")))
    with pytest.raises(Exception, match="stop"):
        lake.replace_table(broken, "silver", "t")
    assert lake.read("silver", "t").count() == 5
    lake.replace_table(spark.range(7), "silver", "t")
    assert lake.read("silver", "t").count() == 7
    with pytest.raises(FileExistsError):
        lake.create_table_as(spark.range(1), "silver", "t")


def test_a_trailing_line_break_is_not_a_date_or_amount(spark):
    df = spark.createDataFrame([("2020-01-01", "12"), ("2020-01-01\n", "12\n")], "d string, a string")
    assert [tuple(r) for r in df.select(parse_timestamp("d"), parse_amount("a")).collect()] == [(dt.datetime(2020, 1, 1), 12.0), (None, 0.0)]
    months = spark.createDataFrame([("2023-03",), ("2023-03\n",)], "m string")
    assert months.where(F.col("m").rlike(gold.YEAR_MONTH_PATTERN)).count() == 1


def test_encounter_totals_and_readmissions_match_all_pairs(spark):
    rng = random.Random(12)
    base = dt.datetime(2020, 1, 1)
    stays, claims = [], []
    for k in range(400):
        start = base + dt.timedelta(hours=rng.randint(0, 4000))
        stop = rng.choice([None, start + dt.timedelta(hours=rng.randint(-20, 2000))])
        stays.append((f"e{k}", f"p{rng.randint(0, 4)}", start, stop, "INPATIENT"))
    stays.append(stays[0])
    for k in range(300):
        at = rng.choice([base + dt.timedelta(hours=rng.randint(0, 4200)), stays[k][2], stays[k][3] or base])
        claims.append((f"c{k}", f"p{rng.randint(0, 5)}", at, rng.choice([None, rng.randint(0, 999) / 4])))
    columns = "encounter_id string, patient_id string, encounter_date timestamp_ntz, discharge_date timestamp_ntz, encounter_type string"
    enc = spark.createDataFrame(stays, columns)
    rest = ("provider_id", "length_of_stay_days", "payer_id", "total_claim_cost", "payer_coverage", "silver_processing_timestamp")
    bills = spark.createDataFrame(claims, "claim_id string, patient_id string, claim_start_date timestamp_ntz, total_billed_amount double")
    clock = dt.datetime(2025, 1, 1)
    got = gold.gold_encounter_summary(enc.withColumns({c: F.lit(None) for c in rest}), bills, clock).collect()
    want = {s[0]: sum(c[3] or 0 for c in claims if c[1] == s[1] and s[2] <= c[2] <= (s[3] or clock)) for s in stays}
    assert len(got) == len(stays) and all(r["total_billed_amount_encounter"] == want[r["encounter_id"]] for r in got)

    back = {r["encounter_id"]: (r["readmission_date"], r["readmission_id"]) for r in analytics.readmissions_within_30_days(enc).collect()}
    want = {}
    for s in stays:
        if s[3] and s[3] >= s[2]:
            later = [(t[2], t[0]) for t in stays if t[1] == s[1] and s[3] < t[2] <= s[3] + dt.timedelta(days=30)]
            want |= {s[0]: min(later)} if later else {}
    assert back == want


def test_a_frequent_procedure_code_is_spread_over_tasks(spark):
    tx = spark.range(20000).selectExpr("cast(id as string) transaction_id", "'CHARGE' transaction_type", "if(id % 3 = 0, 'hot', cast(id as string)) procedure_code", "cast(id % 977 as double) transaction_amount")
    plan = analytics.charge_outliers_by_procedure(tx)._jdf.queryExecution().toString()
    assert "REPARTITION_BY_COL" in plan
    assert analytics.charge_outliers_by_procedure(tx).count() == 0
