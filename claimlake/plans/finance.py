"""Reports on who pays, what is still owed and what will still be paid."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake import DEFAULT_AS_OF
from claimlake.functions import as_of_literal, parse_amount_exact, parse_timestamp, upper_code
from claimlake.operators.temporal import as_of_join, with_neighbour
from claimlake.plans.silver import DEFAULT_PAYER_NAME

EXACT = "decimal(38,10)"
#: Upper bounds of the age buckets in days; older claims fall in the last one.
AGE_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"))
OLDEST = "121+"
#: Month ends after the month of its start at which every claim is in the last bucket.
MONTHS_TO_OLDEST = 5


def month_number(at: Column) -> Column:
    """Calendar months since January 1970; ``at`` stands in it once, as parsing a date is costly."""
    return F.floor(F.months_between(F.to_date(at), F.lit("1970-01-01").cast("date"), False)).cast("int")


def month_start(number: Column) -> Column:
    """Midnight at the start of a numbered month."""
    return F.make_date(F.floor(number / 12).cast("int") + 1970, F.pmod(number, F.lit(12)) + 1, F.lit(1)).cast("timestamp_ntz")


def month_name(number: Column) -> Column:
    return F.date_format(month_start(number), "yyyy-MM")


# -- payers over time ----------------------------------------------------------
def payer_history(encounters: DataFrame) -> DataFrame:
    """Per patient, one row per unbroken run of encounters with the same payer.

    ``start_date`` is the first encounter of the run and ``end_date`` the
    first one of the next run, null for the run that still lasts.  Encounters
    are ordered by date, then id; repeated rows count once.  A null payer is a
    payer of its own.
    """
    visits = encounters.select("patient_id", "encounter_id", "encounter_date", "payer_id").distinct()
    order = ("patient_id", "encounter_date", "encounter_id")
    seen = with_neighbour(visits, *order, "payer_id", "_previous")
    changed = F.col("_previous").isNull() | ~F.col("_previous.value").eqNullSafe(F.col("payer_id"))
    runs = with_neighbour(seen.where(changed).drop("_previous"), *order, "encounter_date", "_next", after=True)
    return runs.select("patient_id", "payer_id", F.col("encounter_date").alias("start_date"), F.col("_next.value").alias("end_date"))


def claims_payer_at_service(claims: DataFrame, history: DataFrame, patients: DataFrame, payers: DataFrame) -> DataFrame:
    """Each claim with the payer in force when it started, from the patients' payer ``history``.

    ``payer_changed`` tells whether the patient's current payer is another one.
    """
    in_force = history.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    columns = ["claim_id", "patient_id", "claim_start_date", "total_billed_amount", "total_paid_amount"]
    paid_by = as_of_join(claims.select(*columns), in_force, "patient_id", "claim_start_date", "start_date", "payer_id")
    current = patients.select("patient_id", F.col("payer_id").alias("current_payer_id"))
    named = paid_by.join(payers.select("payer_id", "payer_name"), "payer_id", "left").join(current, "patient_id", "left")
    return named.select(
        "claim_id",
        "patient_id",
        "claim_start_date",
        "payer_id",
        F.coalesce("payer_name", F.lit(DEFAULT_PAYER_NAME)).alias("payer_name"),
        "current_payer_id",
        (~F.col("payer_id").eqNullSafe(F.col("current_payer_id"))).alias("payer_changed"),
        "total_billed_amount",
        "total_paid_amount",
    )


# -- receivables -----------------------------------------------------------------
def _ledger(transactions: DataFrame, as_of: str | _dt.datetime) -> tuple[DataFrame, Column]:
    """Bronze ledger rows of claims with their month, and the last month that ended by ``as_of``."""
    at = parse_timestamp("transaction_date")
    rows = transactions.where(F.col("claim_id").isNotNull()).withColumn("month", month_number(at))
    last = month_number(as_of_literal(as_of)) - 1
    return rows.where(F.col("month") <= last), last


def receivables_aging(claims: DataFrame, transactions: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open claims and what they owe at the end of every month, by age of the claim.

    ``claims`` has claim_id and claim_start_date, ``transactions`` are bronze
    ledger rows.  A balance is charges less payments and adjustments; a claim
    is open while it is above 0.

    A balance stays the same from one month with ledger rows to the next, so
    claims become spans of months instead of a row per month.  The spans'
    starts and ends are added up per month and bucket, and running sums of
    those few rows give the report.
    """
    ledger, last = _ledger(transactions, as_of)
    charge = F.when(upper_code("type") == "CHARGE", parse_amount_exact("transaction_amount")).otherwise(F.lit(0).cast(EXACT))
    change = (charge - parse_amount_exact("payments") - parse_amount_exact("adjustments")).cast(EXACT)
    changes = ledger.groupBy("claim_id", "month").agg(F.sum(change).cast(EXACT).alias("change"))

    started = month_number(F.col("claim_start_date"))
    known = claims.select("claim_id", "claim_start_date", started.alias("started")).where(F.col("started") <= last)
    monthly = (
        changes.join(known, "claim_id")
        .groupBy("claim_id", "claim_start_date", "started", F.greatest("month", "started").alias("month"))
        .agg(F.sum("change").cast(EXACT).alias("change"))
    )
    by_month = Window.partitionBy("claim_id").orderBy("month")
    spans = monthly.select(
        "claim_start_date",
        "started",
        F.col("month").alias("first"),
        (F.lead("month").over(by_month) - 1).alias("until"),
        F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast(EXACT).alias("balance"),
    )
    spans = spans.where(F.col("balance") > 0).withColumn("until", F.coalesce("until", last))

    # The months in which a claim can still change its bucket stand alone; the rest is one span.
    settled = F.greatest("first", F.col("started") + MONTHS_TO_OLDEST)
    young = F.filter(F.sequence(F.lit(0), F.lit(MONTHS_TO_OLDEST - 1)), lambda k: (F.col("started") + k).between(F.col("first"), F.col("until")))
    pieces = F.concat(
        F.transform(young, lambda k: F.struct((F.col("started") + k).alias("first"), (F.col("started") + k).alias("until"))),
        F.filter(F.array(F.struct(settled.alias("first"), F.col("until").alias("until"))), lambda s: s["first"] <= s["until"]),
    )
    split = spans.select("claim_start_date", "balance", F.inline(pieces))
    age = F.timestamp_diff("DAY", F.col("claim_start_date"), month_start(F.col("first") + 1))
    bucket = F.lit(OLDEST)
    for days, name in reversed(AGE_BUCKETS):
        bucket = F.when(age <= days, F.lit(name)).otherwise(bucket)
    ends = F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("claims"), F.col("balance").alias("owed")),
        F.struct((F.col("until") + 1).alias("month"), F.lit(-1).alias("claims"), (-F.col("balance")).cast(EXACT).alias("owed")),
    )
    moves = (
        split.select(bucket.alias("age_bucket"), F.inline(ends))
        .groupBy("age_bucket", "month")
        .agg(F.sum("claims").alias("claims"), F.sum("owed").cast(EXACT).alias("owed"))
    )
    order = Window.partitionBy("age_bucket").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    levels = moves.select(
        "age_bucket",
        "month",
        F.lead("month").over(order).alias("next"),
        F.sum("claims").over(so_far).cast("long").alias("open_claims"),
        F.sum("owed").over(so_far).cast("double").alias("balance"),
    ).where(F.col("open_claims") > 0)
    every = levels.withColumn("month", F.explode(F.sequence(F.col("month"), F.col("next") - 1)))
    return every.select(month_name(F.col("month")).alias("year_month"), "age_bucket", "open_claims", "balance")


def unpaid_claims_reserve(claims: DataFrame, transactions: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What will still be paid on the claims of every service month, by the chain-ladder method.

    ``claims`` has claim_id and claim_start_date, ``transactions`` are bronze
    ledger rows.  Payments are added up per service month and lag in months.
    How much the paid totals of earlier months grew from one lag to the next
    tells how much those of later months will still grow.  After the first
    two sums there is one row per pair of months.
    """
    ledger, last = _ledger(transactions, as_of)
    paid = ledger.where(upper_code("type") == "PAYMENT").groupBy("claim_id", "month").agg(F.sum(parse_amount_exact("payments")).cast(EXACT).alias("paid"))
    begun = claims.select("claim_id", month_number(F.col("claim_start_date")).alias("service")).where(F.col("service") <= last)
    by_lag = (
        paid.join(begun, "claim_id")
        .groupBy("service", F.greatest(F.col("month") - F.col("service"), F.lit(0)).alias("lag"))
        .agg(F.sum("paid").cast(EXACT).alias("paid"))
    )
    months = begun.select("service").distinct().withColumn("observed", last - F.col("service"))
    lags = months.withColumn("lag", F.explode(F.sequence(F.lit(0), F.col("observed"))))
    order = Window.partitionBy("service").orderBy("lag")
    totals = lags.join(by_lag, ["service", "lag"], "left").withColumn(
        "total", F.coalesce(F.sum("paid").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast(EXACT)
    )
    grown = totals.withColumn("later", F.lead("total").over(order)).where(F.col("later").isNotNull())
    growth = grown.groupBy("lag").agg(F.sum("later").cast("double").alias("later"), F.sum("total").cast("double").alias("total"))
    growth = growth.select("lag", F.when(F.col("total") == 0, 1.0).otherwise(F.col("later") / F.nullif("total", F.lit(0.0))).alias("growth"))
    # One row per lag: the growth from it to the longest one.
    onward = Window.orderBy(F.desc("lag")).rowsBetween(Window.unboundedPreceding, 0)
    growth = growth.select(F.col("lag").alias("observed"), F.product("growth").over(onward).alias("growth"))
    now = totals.where(F.col("lag") == F.col("observed")).join(growth, "observed", "left")
    expected = F.col("total").cast("double") * F.coalesce("growth", F.lit(1.0))
    return now.select(
        month_name(F.col("service")).alias("service_month"),
        F.col("observed").cast("long").alias("months_observed"),
        F.col("total").cast("double").alias("paid"),
        expected.alias("expected_total"),
        (expected - F.col("total").cast("double")).alias("expected_remaining"),
    )
