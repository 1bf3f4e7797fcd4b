"""Laws that hold between tables, and independence from partitioning."""

from decimal import Decimal

from claimlake import runbook
from claimlake.plans import analytics


def exact_total(rows, col):
    return sum(Decimal(repr(r[col])) for r in rows)


def test_marts_conserve_billed_totals(spark, odd_dir):
    s = runbook.silver_tables(spark, odd_dir)
    g = runbook.gold_tables(spark, odd_dir)
    claims = s["silver_claims_fact"].collect()
    billed = exact_total(claims, "total_billed_amount")
    monthly = g["gold_patient_monthly_summary"].collect()
    payers = g["gold_payer_performance"].collect()
    assert abs(exact_total(monthly, "total_billed_amount_month") - billed) < Decimal("1e-6")
    assert abs(exact_total(payers, "total_billed_amount") - billed) < Decimal("1e-6")
    assert sum(r["total_claims_count"] for r in payers) == len(claims)
    per_month = analytics.payer_monthly_performance(s["silver_claims_fact"], s["silver_patients_dim"]).collect()
    assert sum(r["claims"] for r in per_month) == len(claims)


def test_procedure_trend_adds_up_to_the_mart(spark, odd_dir):
    s = runbook.silver_tables(spark, odd_dir)
    trend = analytics.procedure_monthly_trend(s["silver_claims_transactions_fact"]).collect()
    mart = {r["procedure_code"]: r["transaction_count"] for r in runbook.gold_tables(spark, odd_dir)["gold_procedure_analysis"].collect()}
    summed = {}
    for r in trend:
        summed[r["procedure_code"]] = summed.get(r["procedure_code"], 0) + r["charges"]
    assert summed == mart


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    def run():
        g = runbook.gold_tables(spark, odd_dir)
        return {
            n: sorted(map(tuple, g[n].collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
            for n in ("gold_payer_performance", "gold_patient_monthly_summary", "gold_encounter_summary")
        }

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = run()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
