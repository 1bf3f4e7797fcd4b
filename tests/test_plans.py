"""Physical plans stay inside the JVM and avoid pair-building joins; ordered marts are ordered."""

import pytest

from claimlake import runbook
from claimlake.sources.jdbc import range_predicates

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize(
    "name",
    ["gold_encounter_summary", "gold_patient_monthly_summary", "silver_patients_dim", "encounter_claim_matches",
     "readmissions_within_30_days", "episodes_of_care", "charge_outliers_by_procedure", "join_count",
     "union_distinct", "orphan_references", "latest_encounter_payer"],
)
def test_no_python_or_nested_loops(spark, sample_dir, name):
    if name.startswith(("gold_", "silver_")):
        df = (runbook.gold_tables if name.startswith("gold_") else runbook.silver_tables)(spark, sample_dir)[name]
    else:
        df = getattr(runbook, name)(spark, sample_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_range_join_is_an_equi_join(spark, sample_dir):
    df = runbook.encounter_claim_matches(spark, sample_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "_s_bucket" in plan and ("SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan)


def test_procedure_mart_is_ordered(spark, sample_dir):
    rows = runbook.gold_procedure_analysis(spark, sample_dir).collect()
    keys = [(-r["total_amount"], r["procedure_code"]) for r in rows]
    assert keys == sorted(keys)
    rows = runbook.gold_provider_activity_summary(spark, sample_dir).collect()
    keys = [(-r["total_billed_from_encounters"], r["provider_id"]) for r in rows]
    assert keys == sorted(keys)


def test_range_predicates_cover_every_row_once():
    preds = range_predicates("procedure_code", ["100000", "500000"])
    assert preds == [
        "procedure_code IS NULL",
        "procedure_code < '100000'",
        "procedure_code >= '100000' AND procedure_code < '500000'",
        "procedure_code >= '500000'",
    ]
    assert range_predicates("c", []) == ["c IS NULL", "c IS NOT NULL"]
