"""The hand-worked extracts through bronze, silver and gold."""

import tempfile

import pytest

from claimlake.plans import jobs
from claimlake.sources.lake import Lake
from tests.golden import AS_OF, write_extracts


@pytest.fixture(scope="module")
def refreshed(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    raw = write_extracts(f"{root}/raw")
    lake = Lake(spark, f"{root}/lake")
    report = {(r["layer"], r["table"]): r for r in jobs.full_refresh(spark, raw, lake, AS_OF).collect()}
    return lake, report


def rows(lake, layer, name, cols):
    return sorted(tuple(r[c] for c in cols) for r in lake.read(layer, name).collect())


def test_reports(refreshed):
    _, report = refreshed
    assert {t for (layer, t) in report if layer == "bronze"} == {
        "bronze_patients", "bronze_claims", "bronze_claims_transactions", "bronze_encounters", "bronze_payers"}
    assert all(r["status"] == "loaded" for (layer, _), r in report.items() if layer == "bronze")
    assert report[("bronze", "bronze_patients")]["rows"] == 4
    assert all(r["status"] == "published" for (layer, _), r in report.items() if layer != "bronze"), report


def test_bronze_normalises_headers(refreshed):
    lake, _ = refreshed
    cols = lake.read("bronze", "bronze_encounters").columns
    assert cols[:4] == ["encounter_id", "encounter_date", "discharge_date", "patient_id"]
    assert cols[-4:] == ["snapshot_date", "execution_timestamp", "source_file", "loaded_by"]


def test_silver_patients(refreshed):
    lake, _ = refreshed
    got = rows(lake, "silver", "silver_patients_dim",
               ["patient_id", "first_name", "last_name", "gender", "age", "payer_id", "payer_name"])
    assert got == [
        ("P1", "Mary-Jane", "O'Neil", "Female", 43, "PY2", "Beta Care"),
        ("P2", "João", "Da Silva", "Male", 0, "PY3", "Self-Pay / Unspecified"),
        ("P3", "Ana", "Lima", "Unknown", 33, None, "Self-Pay / Unspecified"),
    ]


def test_silver_claims(refreshed):
    lake, _ = refreshed
    got = rows(lake, "silver", "silver_claims_fact",
               ["claim_id", "total_billed_amount", "total_paid_amount", "patient_responsibility_amount"])
    assert got == [("C1", 100, 80, 120), ("C2", 340, 0, 340), ("C3", 50, 50, 0), ("C4", 0, 0, 0)]


def test_silver_transactions_and_encounters(refreshed):
    lake, _ = refreshed
    assert rows(lake, "silver", "silver_claims_transactions_fact",
                ["transaction_id", "transaction_type", "transaction_amount"]) == [
        ("T1", "CHARGE", 100), ("T2", "PAYMENT", 0), ("T3", "CHARGE", 300), ("T5", "CHARGE", 50)]
    assert rows(lake, "silver", "silver_encounters_fact",
                ["encounter_id", "encounter_type", "length_of_stay_days", "payer_coverage"]) == [
        ("E1", "EMERGENCY", 0, 80), ("E2", "INPATIENT", 3, 0), ("E3", "UNKNOWN", 0, 0), ("E5", "WELLNESS", 0, 0)]
    assert rows(lake, "silver", "silver_payers_dim", ["payer_id", "payer_name"]) == [
        ("PY1", "Acme Health"), ("PY2", "Beta Care")]


def test_gold_marts(refreshed):
    lake, _ = refreshed
    assert rows(lake, "gold", "gold_patient_monthly_summary",
                ["patient_id", "year_month", "total_claims_count", "total_billed_amount_month",
                 "total_paid_amount_month", "avg_claim_value_month"]) == [
        ("P1", "2023-03", 2, 440, 80, 220), ("P2", "2023-12", 1, 50, 50, 50), ("P3", "2023-05", 1, 0, 0, 0)]
    assert rows(lake, "gold", "gold_payer_performance",
                ["payer_id", "total_claims_count", "total_billed_amount", "total_paid_amount",
                 "avg_paid_per_claim", "avg_patient_responsibility"]) == [
        ("PY2", 2, 440, 80, 40, 230), ("PY3", 1, 50, 50, 50, 0), ("UNASSIGNED", 1, 0, 0, 0, 0)]
    assert rows(lake, "gold", "gold_encounter_summary", ["encounter_id", "total_billed_amount_encounter"]) == [
        ("E1", 100), ("E2", 440), ("E3", 50), ("E5", 0)]
    assert rows(lake, "gold", "gold_procedure_analysis",
                ["procedure_code", "transaction_count", "total_amount", "avg_amount"]) == [("007", 2, 400, 200)]
    assert rows(lake, "gold", "gold_provider_activity_summary",
                ["provider_id", "total_patients_seen", "total_encounters", "total_billed_from_encounters",
                 "avg_billed_per_encounter"]) == [("D1", 1, 2, 400, 200), ("D2", 1, 1, 50, 50)]


def test_rerun_changes_nothing(spark, refreshed):
    lake, _ = refreshed
    before = {n: sorted(map(tuple, lake.read("gold", n).collect())) for n in ("gold_payer_performance",)}
    raw = lake.root.rsplit("/", 1)[0] + "/raw"
    jobs.full_refresh(spark, raw, lake, AS_OF).collect()
    after = {n: sorted(map(tuple, lake.read("gold", n).collect())) for n in before}
    assert before == after


def test_layer_jobs_leave_no_refused_versions(refreshed):
    import os

    lake, _ = refreshed
    for layer in ("bronze", "silver", "gold"):
        for table in os.listdir(f"{lake.root}/{layer}"):
            entries = os.listdir(f"{lake.root}/{layer}/{table}")
            committed = [e for e in os.listdir(f"{lake.root}/{layer}/{table}/_log") if not e.startswith(".")] if "_log" in entries else []
            assert sorted(e for e in entries if not e.startswith("_")) == sorted(e.split("-")[1] for e in committed)
