"""Gold layer: reporting marts aggregated from the silver tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake import DEFAULT_AS_OF
from claimlake.functions import as_of_literal, exact_sum, exact_sum_or_zero, safe_ratio, year_month
from claimlake.operators.contracts import Contract, Field
from claimlake.operators.relational import range_join
from claimlake.plans.silver import DEFAULT_PAYER_NAME

UNASSIGNED_PAYER = "UNASSIGNED"
YEAR_MONTH_PATTERN = r"^\d{4}-\d{2}\z"
_TS = "gold_processing_timestamp"
EXACT = "decimal(38,10)"
CHUNK_DAYS = 31

GOLD_CONTRACTS: dict[str, Contract] = {
    "gold_patient_monthly_summary": Contract(
        "gold_patient_monthly_summary",
        (
            Field("patient_id", "string"),
            Field("year_month", "string", pattern=YEAR_MONTH_PATTERN),
            Field("total_claims_count", "bigint", min_value=0),
            Field("total_billed_amount_month", "double", min_value=0),
            Field("total_paid_amount_month", "double", min_value=0),
            Field("avg_claim_value_month", "double", min_value=0),
            Field("first_name", "string"),
            Field("last_name", "string"),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
    "gold_payer_performance": Contract(
        "gold_payer_performance",
        (
            Field("payer_id", "string"),
            Field("payer_name", "string"),
            Field("total_claims_count", "bigint", min_value=0),
            Field("total_billed_amount", "double", min_value=0),
            Field("total_paid_amount", "double", min_value=0),
            Field("avg_paid_per_claim", "double", min_value=0),
            Field("avg_patient_responsibility", "double", min_value=0),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
    "gold_encounter_summary": Contract(
        "gold_encounter_summary",
        (
            Field("encounter_id", "string", unique=True),
            Field("patient_id", "string"),
            Field("encounter_date", "timestamp_ntz"),
            Field("discharge_date", "timestamp_ntz", nullable=True),
            Field("provider_id", "string", nullable=True),
            Field("encounter_type", "string", nullable=True),
            Field("length_of_stay_days", "bigint", min_value=0),
            Field("total_billed_amount_encounter", "double", min_value=0),
        ),
    ),
    "gold_procedure_analysis": Contract(
        "gold_procedure_analysis",
        (
            Field("procedure_code", "string"),
            Field("transaction_count", "bigint", min_value=0),
            Field("total_amount", "double"),
            Field("avg_amount", "double"),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
    "gold_provider_activity_summary": Contract(
        "gold_provider_activity_summary",
        (
            Field("provider_id", "string"),
            Field("total_patients_seen", "bigint", min_value=0),
            Field("total_encounters", "bigint", min_value=0),
            Field("total_billed_from_encounters", "double", min_value=0),
            Field("avg_billed_per_encounter", "double", min_value=0),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
}


def gold_patient_monthly_summary(
    claims: DataFrame, patients: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per patient and month of claim start: claims, billed, paid, average.

    Aggregates before joining the names, so the join sees one row per
    patient-month instead of one per claim.
    """
    monthly = (
        claims.withColumn("year_month", year_month("claim_start_date"))
        .groupBy("patient_id", "year_month")
        .agg(
            F.count_distinct("claim_id").alias("total_claims_count"),
            exact_sum("total_billed_amount").alias("total_billed_amount_month"),
            exact_sum("total_paid_amount").alias("total_paid_amount_month"),
        )
    )
    named = monthly.join(patients.select("patient_id", "first_name", "last_name"), "patient_id", "left")
    return named.select(
        "patient_id",
        "year_month",
        "total_claims_count",
        "total_billed_amount_month",
        "total_paid_amount_month",
        safe_ratio("total_billed_amount_month", "total_claims_count").alias("avg_claim_value_month"),
        "first_name",
        "last_name",
        as_of_literal(as_of).alias(_TS),
    )


def claims_with_payer(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Each claim with its patient's current payer id and name, defaults filled."""
    joined = claims.join(patients.select("patient_id", "payer_id", "payer_name"), "patient_id", "left")
    return joined.withColumns(
        {
            "payer_id": F.coalesce(F.col("payer_id"), F.lit(UNASSIGNED_PAYER)),
            "payer_name": F.coalesce(F.col("payer_name"), F.lit(DEFAULT_PAYER_NAME)),
        }
    )


def gold_payer_performance(
    claims: DataFrame, patients: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Claims, billed and paid totals and per-claim averages per payer.

    Few payers hold all claims, so the grouping relies on map-side partial
    aggregation rather than on spreading keys.
    """
    per_payer = (
        claims_with_payer(claims, patients)
        .groupBy("payer_id", "payer_name")
        .agg(
            F.count_distinct("claim_id").alias("total_claims_count"),
            exact_sum("total_billed_amount").alias("total_billed_amount"),
            exact_sum("total_paid_amount").alias("total_paid_amount"),
            exact_sum("patient_responsibility_amount").alias("_resp"),
        )
    )
    return per_payer.select(
        "payer_id",
        "payer_name",
        "total_claims_count",
        "total_billed_amount",
        "total_paid_amount",
        safe_ratio("total_paid_amount", "total_claims_count").alias("avg_paid_per_claim"),
        safe_ratio("_resp", "total_claims_count").alias("avg_patient_responsibility"),
        as_of_literal(as_of).alias(_TS),
    )


def encounter_claim_pairs(
    encounters: DataFrame, claims: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Encounter rows paired with claims of the same patient starting during them.

    Both ends are inclusive and an open encounter runs to the run clock.  The
    pairs come from a time-bucketed equi-join, never from all claims of a
    patient against all of its encounters.
    """
    spans = encounters.withColumn("_end", F.coalesce(F.col("discharge_date"), as_of_literal(as_of)))
    points = claims.select(
        "patient_id", "claim_id", "claim_start_date", F.col("total_billed_amount").alias("_c_billed")
    )
    return range_join(spans, points, "patient_id", "encounter_date", "_end", "claim_start_date")


def gold_encounter_summary(
    encounters: DataFrame, claims: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every encounter row with the billed total of the claims it covers.

    A stay's total is the patient's running billed total at its end less that
    before its start, so no encounter meets a claim.  Totals run within
    ``CHUNK_DAYS`` of a patient at a time and carry on from the sums of the
    earlier chunks.  Exactly repeated rows get the same total.
    """
    keys = ["encounter_id", "patient_id", "encounter_date", "_end"]
    spans = encounters.withColumn("_end", F.coalesce(F.col("discharge_date"), as_of_literal(as_of)))
    stays = spans.select(*keys).distinct().where(F.col("_end") >= F.col("encounter_date"))
    amount = F.coalesce(F.col("total_billed_amount").cast(EXACT), F.lit(0).cast(EXACT))
    billed = claims.select("patient_id", F.col("claim_start_date").alias("_at"), F.lit(1).alias("_order"), amount.alias("_amount"))
    # At one instant, stays that start come before the claims and stays that end after them.
    ends = F.explode(F.array(F.struct(F.col("encounter_date").alias("_at"), F.lit(0).alias("_order")), F.struct(F.col("_end").alias("_at"), F.lit(2).alias("_order"))))
    marks = stays.withColumn("_mark", ends).select(*keys, "_mark.*")
    events = billed.unionByName(marks, allowMissingColumns=True).withColumn(
        "_chunk", F.floor(F.datediff("_at", F.lit("1970-01-01").cast("date")) / CHUNK_DAYS)
    )
    in_order = Window.partitionBy("patient_id", "_chunk").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("patient_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = events.groupBy("patient_id", "_chunk").agg(F.sum("_amount").alias("_sum"))
    carried = chunks.select("patient_id", "_chunk", F.sum("_sum").over(earlier).alias("_before"))
    running = events.withColumn("_running", F.sum("_amount").over(in_order)).where(F.col("_order") != 1)
    zero = F.lit(0).cast(EXACT)
    so_far = F.coalesce("_running", zero) + F.coalesce("_before", zero)
    totals = (
        running.join(carried, ["patient_id", "_chunk"])
        .groupBy(*keys)
        .agg(F.sum(F.when(F.col("_order") == 2, so_far).otherwise(-so_far)).cast("double").alias("total_billed_amount_encounter"))
    )
    out = spans.join(totals, keys, "left")
    return out.select(
        "encounter_id",
        "patient_id",
        "encounter_date",
        "discharge_date",
        "provider_id",
        "encounter_type",
        "length_of_stay_days",
        F.coalesce(F.col("total_billed_amount_encounter"), F.lit(0.0)).alias("total_billed_amount_encounter"),
        "payer_id",
        "total_claim_cost",
        "payer_coverage",
        "silver_processing_timestamp",
        as_of_literal(as_of).alias(_TS),
    )


def charges(transactions: DataFrame) -> DataFrame:
    """Silver ledger rows of type CHARGE that carry a procedure code."""
    return transactions.where((F.col("transaction_type") == "CHARGE") & F.col("procedure_code").isNotNull())


def gold_procedure_analysis(transactions: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Charge count, total and average amount per procedure code, largest total first."""
    per_code = (
        charges(transactions)
        .groupBy("procedure_code")
        .agg(
            F.count_distinct("transaction_id").alias("transaction_count"),
            exact_sum_or_zero("transaction_amount").alias("total_amount"),
        )
    )
    return per_code.select(
        "procedure_code",
        "transaction_count",
        "total_amount",
        safe_ratio("total_amount", "transaction_count").alias("avg_amount"),
        as_of_literal(as_of).alias(_TS),
    ).orderBy(F.col("total_amount").desc(), F.col("procedure_code").asc())


def gold_provider_activity_summary(
    encounters: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Distinct patients and encounters, total and average cost per provider."""
    per_provider = (
        encounters.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count_distinct("patient_id").alias("total_patients_seen"),
            F.count_distinct("encounter_id").alias("total_encounters"),
            exact_sum_or_zero("total_claim_cost").alias("total_billed_from_encounters"),
        )
    )
    return per_provider.select(
        "provider_id",
        "total_patients_seen",
        "total_encounters",
        "total_billed_from_encounters",
        safe_ratio("total_billed_from_encounters", "total_encounters").alias("avg_billed_per_encounter"),
        as_of_literal(as_of).alias(_TS),
    ).orderBy(F.col("total_billed_from_encounters").desc(), F.col("provider_id").asc())
