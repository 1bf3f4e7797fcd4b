"""Reports over the hand-worked extracts, with their rows worked out by hand."""

import datetime as dt
import tempfile

import pytest

from claimlake import runbook
from claimlake.plans.analytics import dangling_references
from tests.golden import write_extracts


@pytest.fixture(scope="module")
def report(spark):
    raw = write_extracts(tempfile.mkdtemp(prefix="golden-reports-"))
    return lambda job, *columns: sorted(tuple(r) for r in job(spark, raw).select(*columns or "*").collect())


def test_billed_totals_against_charges(report):
    # C2 is billed for a transfer without a date, which the validated ledger leaves out.
    assert report(runbook.claim_total_reconciliation) == [
        ("C1", 100, 100, 0, True), ("C2", 340, 300, 40, False), ("C3", 50, 50, 0, True), ("C4", 0, 0, 0, True)]


def test_claims_without_transactions(report):
    assert report(runbook.claims_without_transactions) == [("C4", "P3", dt.datetime(2023, 5, 1), 0)]


def test_provider_months(report):
    assert report(runbook.provider_monthly_activity) == [("D1", "2023-03", 1, 2, 400), ("D2", "2023-04", 1, 1, 50)]


def test_class_mix(report):
    third = pytest.approx(1 / 3)
    assert report(runbook.encounter_class_mix_by_payer) == [
        ("PY1", "EMERGENCY", 1, third), ("PY1", "UNKNOWN", 1, third), ("PY1", "WELLNESS", 1, third), ("PY2", "INPATIENT", 1, 1)]


def test_dangling_references_count_rows_and_values(spark):
    refs = spark.createDataFrame([("a",), ("a",), ("x",), ("x",), ("y",), (None,)], "ref string")
    known = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    assert [tuple(r) for r in dangling_references(refs, "ref", known, "id", "refs").collect()] == [("refs", 5, 3, 2)]
