"""Reports over the raw, silver and gold tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake import DEFAULT_AS_OF
from claimlake.functions import as_of_literal, exact_sum, exact_sum_or_zero, safe_ratio, year_month
from claimlake.operators.graph import connected_components, linked_through
from claimlake.operators.overlaps import top_overlaps
from claimlake.operators.relational import head_tail, table_shapes, union_all
from claimlake.plans.gold import UNASSIGNED_PAYER, charges, claims_with_payer, encounter_claim_pairs
from claimlake.session import cut_lineage

__all__ = ["table_shapes"]


def stack(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by column name of same-shaped reports."""
    return union_all(list(parts))


# -- reconciliation and inspection ---------------------------------------------
def encounter_claim_matches(
    encounters: DataFrame, claims: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Pairs (encounter row, claim) of one patient with the claim starting in the stay."""
    return encounter_claim_pairs(encounters, claims, as_of).select(
        "encounter_id",
        "claim_id",
        "patient_id",
        "encounter_date",
        "claim_start_date",
        F.col("_c_billed").alias("total_billed_amount"),
    )


def claim_total_reconciliation(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Billed total of each claim against the sum of its validated charges."""
    charge_totals = (
        transactions.where(F.col("transaction_type") == "CHARGE")
        .groupBy("claim_id")
        .agg(exact_sum("transaction_amount").alias("charge_total"))
    )
    joined = claims.select("claim_id", "total_billed_amount").join(charge_totals, "claim_id", "left")
    charge_total = F.coalesce(F.col("charge_total"), F.lit(0.0))
    difference = (F.col("total_billed_amount").cast("decimal(38,10)") - charge_total.cast("decimal(38,10)")).cast(
        "double"
    )
    return joined.select(
        "claim_id",
        "total_billed_amount",
        charge_total.alias("charge_total"),
        difference.alias("difference"),
        (difference == 0).alias("matched"),
    )


def claims_without_transactions(claims: DataFrame, bronze_transactions: DataFrame) -> DataFrame:
    """Claims whose id appears on no ledger row (anti-join, no pairs built)."""
    ledger_ids = bronze_transactions.select("claim_id").where(F.col("claim_id").isNotNull())
    return claims.join(ledger_ids, "claim_id", "left_anti").select(
        "claim_id", "patient_id", "claim_start_date", "total_billed_amount"
    )


def first_last_encounters(encounters: DataFrame, n: int = 2) -> DataFrame:
    """First and last ``n`` bronze encounters in binary id order."""
    cols = ["encounter_id", "encounter_date", "patient_id", "encounter_type", "description"]
    return head_tail(encounters.select(*cols), "encounter_id", n).select("position", *cols)


def infer_types(df: DataFrame, table: str) -> DataFrame:
    """The narrowest type that fits every non-null text value of each column.

    One aggregate pass per table: for every column and candidate type a
    boolean "all values fit" is reduced map-side; only one row per column
    reaches the result.  Candidates, narrowest first: boolean, bigint,
    double, timestamp, string.
    """
    checks: list[Column] = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        present = v.isNotNull()
        checks += [
            F.bool_and(~present | F.lower(v).isin("true", "false")).alias(f"{c}\u0000boolean"),
            F.bool_and(~present | v.rlike(r"^[+-]?\d+$") & v.try_cast("bigint").isNotNull()).alias(f"{c}\u0000bigint"),
            F.bool_and(~present | v.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")).alias(f"{c}\u0000double"),
            F.bool_and(~present | v.try_cast("timestamp").isNotNull()).alias(f"{c}\u0000timestamp"),
            F.count(v).alias(f"{c}\u0000values"),
        ]
    flat = df.agg(*checks)
    rows = []
    for i, c in enumerate(df.columns):
        guess = F.when(F.col(f"`{c}\u0000values`") == 0, F.lit("string"))
        for t in ("boolean", "bigint", "double", "timestamp"):
            guess = guess.when(F.col(f"`{c}\u0000{t}`"), F.lit(t))
        rows.append(
            F.struct(
                F.lit(i + 1).cast("long").alias("position"),
                F.lit(c).alias("column"),
                guess.otherwise(F.lit("string")).alias("inferred_type"),
                F.col(f"`{c}\u0000values`").cast("long").alias("non_null_values"),
            )
        )
    return flat.select(F.explode(F.array(*rows)).alias("r")).select(F.lit(table).alias("table"), "r.*")


# Raw relationships checked by the referential report:
# (referencing table, column, target table, target column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("encounters", "patient", "patients", "id"),
    ("encounters", "payer", "payers", "id"),
    ("claims", "patientid", "patients", "id"),
    ("claims", "appointmentid", "encounters", "id"),
    ("claims_transactions", "claimid", "claims", "id"),
    ("claims_transactions", "transferoutid", "claims_transactions", "chargeid"),
)


def dangling_references(src: DataFrame, col: str, target: DataFrame, target_col: str, name: str) -> DataFrame:
    """Referencing rows, dangling rows and dangling values of one relationship.

    The target side is reduced to its distinct keys before a left join, and
    the three counts are reduced map-side; no rows reach the driver.
    """
    refs = src.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    keys = target.select(F.col(target_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    flagged = refs.join(keys.withColumn("_hit", F.lit(True)), "_v", "left")
    dangling = F.col("_hit").isNull()
    return flagged.agg(
        F.count(F.lit(1)).cast("long").alias("referencing_rows"),
        F.count(F.when(dangling, F.lit(1))).cast("long").alias("dangling_rows"),
        F.count_distinct(F.when(dangling, F.col("_v"))).cast("long").alias("dangling_values"),
    ).select(F.lit(name).alias("reference"), "*")


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per raw relationship with its dangling reference counts."""
    return stack(
        [
            dangling_references(tables[s], c, tables[t], tc, f"{s}.{c}")
            for s, c, t, tc in REFERENCES
        ]
    )


# -- monthly and ranked reports -------------------------------------------------
def payer_monthly_performance(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims, billed, paid and average paid per payer and month of claim start."""
    per = (
        claims_with_payer(claims, patients)
        .withColumn("year_month", year_month("claim_start_date"))
        .groupBy("payer_id", "payer_name", "year_month")
        .agg(
            F.count_distinct("claim_id").alias("claims"),
            exact_sum("total_billed_amount").alias("billed"),
            exact_sum("total_paid_amount").alias("paid"),
        )
    )
    return per.withColumn("avg_paid_per_claim", safe_ratio("paid", "claims"))


def top_patients_by_billed(claims: DataFrame, patients: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients with the largest billed totals, ranked.

    Totals are a partial-aggregated group-by; the top ``k`` are a top-k
    selection (no global sort) and only those ``k`` rows get names.
    """
    totals = claims.groupBy("patient_id").agg(
        exact_sum("total_billed_amount").alias("total_billed"),
        F.count_distinct("claim_id").alias("claims"),
    )
    top = totals.orderBy(F.col("total_billed").desc(), F.col("patient_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_billed").desc(), F.col("patient_id").asc())).cast("long")
    )
    named = ranked.join(patients.select("patient_id", "first_name", "last_name"), "patient_id", "left")
    return named.select("rank", "patient_id", "first_name", "last_name", "claims", "total_billed")


def procedure_monthly_trend(transactions: DataFrame) -> DataFrame:
    """Charges and amount per procedure and month, with the code's share of the month."""
    per = (
        charges(transactions)
        .withColumn("year_month", year_month("transaction_date"))
        .groupBy("procedure_code", "year_month")
        .agg(
            F.count_distinct("transaction_id").alias("charges"),
            exact_sum_or_zero("transaction_amount").alias("total_amount"),
        )
    )
    month_total = per.groupBy("year_month").agg(exact_sum_or_zero("total_amount").alias("_month"))
    return per.join(month_total, "year_month").select(
        "procedure_code",
        "year_month",
        "charges",
        "total_amount",
        safe_ratio("total_amount", "_month").alias("share_of_month"),
    )


def provider_monthly_activity(encounters: DataFrame) -> DataFrame:
    """Distinct patients, encounters and total cost per provider and month."""
    return (
        encounters.where(F.col("provider_id").isNotNull())
        .withColumn("year_month", year_month("encounter_date"))
        .groupBy("provider_id", "year_month")
        .agg(
            F.count_distinct("patient_id").alias("patients"),
            F.count_distinct("encounter_id").alias("encounters"),
            exact_sum_or_zero("total_claim_cost").alias("total_cost"),
        )
    )


def encounter_class_mix_by_payer(encounters: DataFrame) -> DataFrame:
    """Encounters per payer and class, with the class's share of the payer."""
    e = encounters.withColumn("payer_id", F.coalesce(F.col("payer_id"), F.lit(UNASSIGNED_PAYER)))
    per = e.groupBy("payer_id", "encounter_type").agg(F.count_distinct("encounter_id").alias("encounters"))
    per_payer = e.groupBy("payer_id").agg(F.count_distinct("encounter_id").alias("_payer_total"))
    return per.join(per_payer, "payer_id").select(
        "payer_id", "encounter_type", "encounters", safe_ratio("encounters", "_payer_total").alias("share")
    )


# -- encounter sequences ---------------------------------------------------------
def readmissions_within_30_days(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Inpatient stays followed by another inpatient admission within ``days`` days.

    Discharges and admissions of a patient are read in order, in chunks as
    long as the window: the next admission lies in the chunk of the discharge
    or is the first one of the chunk after it.  Of admissions at one instant
    the smallest id counts.
    """
    rows = encounters.select("encounter_id", "patient_id", "encounter_type", "encounter_date", "discharge_date").distinct()
    inpatient = rows.where(F.col("encounter_type") == "INPATIENT")
    admission = F.struct(F.col("encounter_date").alias("_r_date"), F.col("encounter_id").alias("_r_id"))
    admissions = inpatient.select("patient_id", F.col("encounter_date").alias("_at"), F.lit(0).alias("_order"), admission.alias("_admission"))
    discharges = inpatient.where(F.col("discharge_date") >= F.col("encounter_date")).select(
        "encounter_id", "patient_id", "discharge_date", F.col("discharge_date").alias("_at"), F.lit(1).alias("_order")
    )
    events = admissions.unionByName(discharges, allowMissingColumns=True).withColumn(
        "_chunk", F.floor(F.datediff("_at", F.lit("1970-01-01").cast("date")) / days)
    )
    rest = Window.partitionBy("patient_id", "_chunk").orderBy("_at", "_order", "_admission").rowsBetween(1, Window.unboundedFollowing)
    heads = events.groupBy("patient_id", (F.col("_chunk") - 1).alias("_chunk")).agg(F.min("_admission").alias("_head"))
    first = (
        events.withColumn("_next", F.first("_admission", ignorenulls=True).over(rest))
        .where(F.col("_order") == 1)
        .join(heads, ["patient_id", "_chunk"], "left")
        .withColumn("_first", F.coalesce("_next", "_head"))
        .where(F.col("_first._r_date") <= F.col("discharge_date") + F.make_dt_interval(F.lit(days)))
        .select("encounter_id", "patient_id", "discharge_date", "_first")
        .distinct()
    )
    return first.select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        F.col("_first._r_id").alias("readmission_id"),
        F.col("_first._r_date").alias("readmission_date"),
        F.timestamp_diff("DAY", F.col("discharge_date"), F.col("_first._r_date")).cast("long").alias("days_between"),
    )


def episodes_of_care(
    encounters: DataFrame,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    gap_hours: int = 24,
    chunk_days: int = 31,
) -> DataFrame:
    """Groups each patient's encounters into episodes split by gaps over ``gap_hours``.

    Gaps-and-islands as a chunked prefix scan.  An encounter opens an episode
    when it starts more than ``gap_hours`` after the latest end among all
    earlier encounters of its patient, and episodes are numbered by a running
    count of openings.  Both running values are computed within
    (patient, ``chunk_days`` time chunk) and completed by a carry-in from the
    patient's earlier chunks, taken from a small per-chunk table; so even a
    patient holding a large share of all encounters is sorted in many small
    pieces, never in one task.  No pairs of encounters are formed.
    """
    rows = encounters.select("encounter_id", "patient_id", "encounter_date", "discharge_date").distinct()
    end = (
        F.when(F.col("discharge_date").isNull(), as_of_literal(as_of))
        .when(F.col("discharge_date") < F.col("encounter_date"), F.col("encounter_date"))
        .otherwise(F.col("discharge_date"))
    )
    chunk = F.floor(F.unix_date(F.to_date("encounter_date")) / F.lit(chunk_days)).cast("long")
    rows = rows.withColumn("_end", end).withColumn("_chunk", chunk)
    keys = ["patient_id", "_chunk"]
    local = Window.partitionBy(*keys).orderBy("encounter_date", "encounter_id")
    earlier_chunks = Window.partitionBy("patient_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)

    carry_end = (
        rows.groupBy(*keys)
        .agg(F.max("_end").alias("_chunk_end"))
        .withColumn("_carry_end", F.max("_chunk_end").over(earlier_chunks))
        .drop("_chunk_end")
    )
    prev_end = F.greatest(
        F.max("_end").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carry_end")
    )
    flagged = rows.join(carry_end, keys).withColumn("_prev_end", prev_end)
    opens = F.col("_prev_end").isNull() | (
        F.col("encounter_date") > F.col("_prev_end") + F.make_dt_interval(F.lit(0), F.lit(gap_hours))
    )
    flagged = flagged.withColumn("_open", opens.cast("long"))

    carry_count = (
        flagged.groupBy(*keys)
        .agg(F.sum("_open").alias("_chunk_opens"))
        .withColumn("_carry_opens", F.coalesce(F.sum("_chunk_opens").over(earlier_chunks), F.lit(0)))
        .drop("_chunk_opens")
    )
    numbered = flagged.join(carry_count, keys).withColumn(
        "_episode",
        F.col("_carry_opens") + F.sum("_open").over(local.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return numbered.groupBy("patient_id", "_episode").agg(
        F.min(F.struct("encounter_date", "encounter_id")).alias("_first"),
        F.max("_end").alias("episode_end"),
        F.count(F.lit(1)).cast("long").alias("encounters"),
    ).select(
        "patient_id",
        F.col("_first.encounter_id").alias("first_encounter_id"),
        F.col("_first.encounter_date").alias("episode_start"),
        "episode_end",
        "encounters",
    )


# -- robust statistics -------------------------------------------------------------
def exact_group_median(
    values: DataFrame, key: str | Sequence[str], value: str, out: str, chunks: int = 64
) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values).

    Rows are first reduced to (key, value, multiplicity), so repeated values
    cost one row.  Each key's distinct values are then cut into ``chunks``
    ordered chunks at approximate quantile boundaries; running counts are
    taken inside each chunk and completed by a carry-in of the counts of the
    key's earlier chunks.  The boundaries only balance the chunks, the
    positions stay exact, and a key holding a large share of the rows is
    ranked in many small pieces instead of one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_m"))
    if chunks > 1:
        fractions = [i / chunks for i in range(1, chunks)]
        bounds = counted.groupBy(*keys).agg(F.percentile_approx(value, fractions, 1000).alias("_bounds"))
        chunked = counted.join(bounds, keys).withColumn(
            "_chunk", F.size(F.filter("_bounds", lambda b: b <= F.col(value)))
        ).drop("_bounds")
    else:
        chunked = counted.withColumn("_chunk", F.lit(0))
    per_chunk = chunked.groupBy(*keys, "_chunk").agg(F.sum("_m").alias("_chunk_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.withColumn("_before", F.coalesce(F.sum("_chunk_rows").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_chunk_rows").over(Window.partitionBy(*keys))
    )
    local = Window.partitionBy(*keys, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = chunked.join(carry.drop("_chunk_rows"), [*keys, "_chunk"]).withColumn(
        "_cum", F.col("_before") + F.sum("_m").over(local)
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col("_m")
    picked = cum.select(
        *keys,
        F.when((prev < lo) & (lo <= F.col("_cum")), F.col(value)).alias("_lo"),
        F.when((prev < hi) & (hi <= F.col("_cum")), F.col(value)).alias("_hi"),
    )
    return picked.groupBy(*keys).agg(((F.max("_lo") + F.max("_hi")) / 2).alias(out))


def charge_outliers_by_procedure(transactions: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Charges more than ``threshold`` median absolute deviations from their code's median."""
    c = charges(transactions).select("transaction_id", "procedure_code", "transaction_amount")
    med = exact_group_median(c, "procedure_code", "transaction_amount", "median_amount")
    # The join leaves all charges of a code in one partition; spreading them by amount splits a code with very many.
    dev = c.join(med, "procedure_code").repartition("procedure_code", "transaction_amount").withColumn(
        "_dev", F.abs(F.col("transaction_amount") - F.col("median_amount"))
    )
    mad = exact_group_median(dev.select("procedure_code", "_dev"), "procedure_code", "_dev", "mad")
    scored = dev.join(mad, "procedure_code").where(
        (F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad"))
    )
    return scored.select(
        "transaction_id",
        "procedure_code",
        "transaction_amount",
        "median_amount",
        "mad",
        ((F.col("transaction_amount") - F.col("median_amount")) / F.col("mad")).alias("score"),
    )


# -- approximate answers for dashboards ------------------------------------------------
def approx_patients_per_provider(encounters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per provider (fixed-size sketches)."""
    return (
        encounters.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("estimated_patients"))
    )


def approx_distinct_patients_by_month(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients with a claim starting in each month."""
    return (
        claims.withColumn("year_month", year_month("claim_start_date"))
        .groupBy("year_month")
        .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("estimated_patients"))
    )


def approx_charge_quantiles_by_procedure(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of charges per code from mergeable quantile sketches.

    ``accuracy`` bounds the rank error to n / accuracy and the sketch size,
    so a hot code never holds its values in one buffer.
    """
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        charges(transactions)
        .groupBy("procedure_code")
        .agg(F.count(F.lit(1)).cast("long").alias("charges"), q.alias("_q"))
        .select("procedure_code", "charges", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_procedures(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most charged procedure codes with their counts, ranked.

    Counting per code is a partial aggregate whose state is one counter per
    code per task, so the counts here are exact, well inside the error the
    report allows, and cost no more than a sketch.
    """
    counts = charges(transactions).groupBy("procedure_code").agg(F.count(F.lit(1)).cast("long").alias("estimated_count"))
    top = counts.orderBy(F.col("estimated_count").desc(), F.col("procedure_code").asc()).limit(k)
    return top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("estimated_count").desc(), F.col("procedure_code").asc())).cast("long"),
    ).select("rank", "procedure_code", "estimated_count")


# -- ledger chains and care networks ------------------------------------------------
def transfer_chain_roots(bronze_transactions: DataFrame) -> DataFrame:
    """Each ledger row's originating row along its balance-transfer links, and depth."""
    from claimlake.operators.graph import chain_roots

    rows = bronze_transactions.select("transaction_id", "type", "transferoutid")
    roots = chain_roots(rows, "transaction_id", "transferoutid")
    types = rows.select(F.col("transaction_id").alias("root"), F.col("type").alias("root_type")).dropDuplicates(
        ["root"]
    )
    return (
        rows.select("transaction_id", "type")
        .join(roots, "transaction_id", "left")
        .join(types, "root", "left")
        .select("transaction_id", "type", F.col("root").alias("root_id"), "root_type", "depth")
    )


def care_network_components(encounters: DataFrame) -> DataFrame:
    """Patients linked through shared providers, labelled by their smallest patient id."""
    shared = linked_through(encounters, "patient_id", "provider_id")
    labels = cut_lineage(connected_components(shared, "node", "least").withColumnRenamed("node", "patient_id"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_patients"))
    return labels.join(sizes, "component").select("patient_id", "component", "component_patients")


def payer_days_to_payment(claims: DataFrame, patients: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per payer: claims that received a payment, and the exact median and
    average whole days from claim start to the claim's first payment.

    Payments are silver ledger rows of type PAYMENT; each claim takes its
    patient's current payer as in the payer performance mart.  The first
    payment per claim is a grouped minimum, reduced map-side.
    """
    first_paid = (
        transactions.where(F.col("transaction_type") == "PAYMENT")
        .groupBy("claim_id")
        .agg(F.min("transaction_date").alias("_first_payment"))
    )
    lags = claims_with_payer(claims, patients).join(first_paid, "claim_id").select(
        "payer_id",
        "payer_name",
        "claim_id",
        F.timestamp_diff("DAY", F.col("claim_start_date"), F.col("_first_payment")).cast("long").alias("_days"),
    )
    stats = lags.groupBy("payer_id", "payer_name").agg(
        F.count_distinct("claim_id").alias("paid_claims"),
        F.avg("_days").alias("avg_days_to_payment"),
    )
    median = exact_group_median(lags, ["payer_id", "payer_name"], "_days", "median_days_to_payment")
    return stats.join(median, ["payer_id", "payer_name"]).select(
        "payer_id", "payer_name", "paid_claims", "median_days_to_payment", "avg_days_to_payment"
    )


def provider_pairs_shared_patients(encounters: DataFrame, k: int) -> DataFrame:
    """The ``k`` pairs of providers with the most patients in common, ranked; ties go to the smaller ids."""
    top = top_overlaps(encounters, "provider_id", "patient_id", k)
    order = Window.orderBy(F.desc("shared"), "a", "b")  # k rows at most
    return top.select(
        F.row_number().over(order).cast("long").alias("rank"), F.col("a").alias("provider_a"), F.col("b").alias("provider_b"), F.col("shared").alias("shared_patients")
    )
