"""Payer history, receivables, reserves, the research extract and quarantine on hand-worked rows (all made up for the tests)."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlake.operators.contracts import contract_failures
from claimlake.plans import finance, quarantine, research
from claimlake.plans.silver import SILVER_CONTRACTS
from claimlake.sources.lake import Lake
from tests.golden import AS_OF, ENCOUNTERS, PATIENTS, write_extracts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(text):
    return dt.datetime.fromisoformat(text)


def test_payer_runs_and_the_payer_in_force(spark):
    visits = [
        ("p", "e1", day("2020-01-01"), "A"), ("p", "e1", day("2020-01-01"), "A"), ("p", "e2", day("2020-06-01"), "A"),
        ("p", "e3", day("2021-01-01"), "B"), ("p", "e4", day("2021-01-01"), None), ("p", "e5", day("2022-01-01"), "A"),
        ("q", "e6", day("2020-01-01"), None),
    ]
    enc = spark.createDataFrame(visits, "patient_id string, encounter_id string, encounter_date timestamp_ntz, payer_id string")
    history = finance.payer_history(enc)
    assert rows(history) == sorted([
        ("p", "A", day("2020-01-01"), day("2021-01-01")), ("p", "B", day("2021-01-01"), day("2021-01-01")),
        ("p", None, day("2021-01-01"), day("2022-01-01")), ("p", "A", day("2022-01-01"), None), ("q", None, day("2020-01-01"), None),
    ], key=str)
    asked = [("c1", "p", "2019-12-31"), ("c2", "p", "2020-01-01"), ("c3", "p", "2020-12-31"), ("c4", "p", "2021-01-01"),
             ("c5", "p", "2030-01-01"), ("c6", "q", "2024-01-01"), ("c7", "unknown", "2024-01-01")]
    claims = spark.createDataFrame([(c, p, day(d), 1.0, 0.5) for c, p, d in asked],
                                   "claim_id string, patient_id string, claim_start_date timestamp_ntz, total_billed_amount double, total_paid_amount double")
    people = spark.createDataFrame([("p", "A"), ("q", None)], "patient_id string, payer_id string")
    names = spark.createDataFrame([("A", "Acme")], "payer_id string, payer_name string")
    got = finance.claims_payer_at_service(claims, history, people, names).select("claim_id", "payer_id", "payer_name", "payer_changed")
    nobody = "Self-Pay / Unspecified"
    assert rows(got) == [("c1", None, nobody, True), ("c2", "A", "Acme", False), ("c3", "A", "Acme", False), ("c4", None, nobody, True),
                         ("c5", "A", "Acme", False), ("c6", None, nobody, False), ("c7", None, nobody, False)]


LEDGER = "claim_id string, transaction_date string, type string, transaction_amount string, payments string, adjustments string"


def test_a_claim_ages_until_it_is_settled(spark):
    claims = spark.createDataFrame([("c", day("2023-01-31T12:00:00")), ("later", day("2024-01-01"))], "claim_id string, claim_start_date timestamp_ntz")
    ledger = spark.createDataFrame([
        ("c", "2023-01-01", "charge", "100", None, None),  # before the claim starts
        ("c", "2023-02-10", "PAYMENT", "999", "30", "10"),
        ("c", "2023-09-30T23:59:59Z", "PAYMENT", None, "60", None),
        ("c", "bad-date", "CHARGE", "500", None, None),
        ("later", "2023-12-01", "CHARGE", "7", None, None),
        (None, "2023-02-10", "CHARGE", "7", None, None),
    ], LEDGER)
    got = rows(finance.receivables_aging(claims, ledger, AS_OF))
    buckets = ["0-30", "0-30", "31-60", "61-90", "91-120", "121+", "121+", "121+"]
    assert got == [(f"2023-{m:02d}", b, 1, 100.0 if m == 1 else 60.0) for m, b in enumerate(buckets, 1)]
    assert rows(finance.receivables_aging(claims, ledger.limit(0), AS_OF)) == []


def test_later_months_grow_as_earlier_ones_did(spark):
    claims = spark.createDataFrame([("a", day("2023-10-05")), ("b", day("2023-11-05")), ("c", day("2023-12-05")), ("d", day("2024-01-05"))],
                                   "claim_id string, claim_start_date timestamp_ntz")
    paid = [("a", "2023-09-30", "50"), ("a", "2023-10-30", "50"), ("a", "2023-11-02", "100"), ("a", "2023-12-02", "100"),
            ("b", "2023-11-20", "100"), ("b", "2023-12-20", "50"), ("c", "2023-12-20", "40"), ("c", "2024-01-01", "1000")]
    ledger = spark.createDataFrame([(c, at, "Payment", None, p, None) for c, at, p in paid], LEDGER)
    # From lag 0 to 1: 350 / 200; from 1 to 2: 300 / 200.
    assert rows(finance.unpaid_claims_reserve(claims, ledger, AS_OF)) == [
        ("2023-10", 2, 300, 300, 0), ("2023-11", 1, 150, 225, 75), ("2023-12", 0, 40, pytest.approx(105), pytest.approx(65))]
    assert [r[2:] for r in rows(finance.unpaid_claims_reserve(claims, ledger.limit(0), AS_OF))] == [(0, 0, 0)] * 3


def test_nobody_stands_out_in_the_research_extract(spark, tmp_path):
    groups = [(12, 34, "Male", "X"), (4, 31, "Male", "Y"), (7, 39, "Male", None), (3, 95, "Female", "X"), (9, -1, "Female", "X"), (1, 3, "Female", "Y")]
    people = [(f"p{g}-{k}", age, gender, state) for g, (n, age, gender, state) in enumerate(groups) for k in range(n)]
    patients = spark.createDataFrame([*people, ("undated", None, "Male", "X")], "patient_id string, age long, gender string, state string")
    visit = ("e1", "p0-0", day("2020-05-06"), None, "INPATIENT", 1, 10.25, 5.0)
    visits = spark.createDataFrame([visit, visit, ("e2", *visit[1:]), ("e3", "p3-0", *visit[2:])],
                                   "encounter_id string, patient_id string, encounter_date timestamp_ntz, discharge_date timestamp_ntz, "
                                   "encounter_type string, length_of_stay_days long, total_claim_cost double, payer_coverage double")
    claims = spark.createDataFrame([("c", "p1-0", day("2021-01-01"), None, 1.0, 1.0, 0.0)],
                                   "claim_id string, patient_id string, claim_start_date timestamp_ntz, claim_end_date timestamp_ntz, "
                                   "total_billed_amount double, total_paid_amount double, patient_responsibility_amount double")
    lake = Lake(spark, str(tmp_path))
    got = research.store_research_extract(patients, visits, claims, lake)
    assert rows(got.groupBy("age_band", "gender", "state").agg(F.count("*"), F.sum("encounters"), F.sum("total_claim_cost"))) == [
        ("0-9", "Female", None, 10, 0, 0), ("30-39", "Male", "X", 12, 2, 20.5), ("30-39", "Male", None, 11, 0, 0)]
    assert [r[1:3] for r in rows(lake.read("research", "encounters"))] == [(2020, None)] * 2
    assert [r[1:3] for r in rows(lake.read("research", "claims"))] == [(2021, None)]


def test_bad_rows_are_set_aside_and_the_rest_is_published(spark, tmp_path):
    raw = write_extracts(tempfile.mkdtemp(prefix="quarantine-"), {
        "encounters": ENCOUNTERS + ENCOUNTERS.splitlines()[1] + "\n",
        "patients": PATIENTS + "P5,not-a-date,eva,reis,F\n,,x,y,M\n",
    })
    lake = Lake(spark, str(tmp_path))
    rejected, reports = quarantine.quarantine_refresh(spark, raw, lake, AS_OF)
    assert rows(quarantine.quarantined_rows(rejected)) == sorted([
        ("silver_claims_fact", "C5", "missing", "claim_start_date", 1),
        ("silver_claims_transactions_fact", "T4", "missing", "transaction_date", 1),
        ("silver_encounters_fact", "E1", "repeat", None, 1),
        ("silver_encounters_fact", "E4", "missing", "encounter_date", 1),
        ("silver_patients_dim", "P4", "missing", "first_name", 1),
        ("silver_patients_dim", "P5", "invalid", "age,date_of_birth", 1),
        ("silver_patients_dim", None, "missing", "date_of_birth,patient_id", 1),
        ("silver_payers_dim", "PY3", "missing", "payer_name", 1),
    ], key=str)
    for layer in ("silver", "gold"):
        assert {r["status"] for r in reports[layer].collect()} == {"published"}, layer
    set_aside = {r["table"]: r["n"] for r in rejected.groupBy("table").agg(F.sum("rows").alias("n")).collect()}
    for table, contract in SILVER_CONTRACTS.items():
        published = lake.read("silver", table)
        assert contract_failures(published, contract).isEmpty()
        assert published.count() + set_aside[table] == lake.read("bronze", quarantine.ROW_RULES[table][0]).count()
