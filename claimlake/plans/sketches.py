"""Reports from stored monthly sketches.

A sketch sums up a month's values in a few KB and merges with those of other
months, so a report over any period reads the sketches and not the facts, and
a new month adds its own sketches only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions import year_month
from claimlake.sources.lake import Lake

#: Size of the distinct-count sketches (as a power of two): a standard error of 0.8%.
HLL_SIZE = 14
#: Size of the quantile sketches: ranks are off by about 0.1%.
KLL_SIZE = 3000
#: Shares at which two distributions are compared.
STEPS = 1000
#: Factor of the two-sample Kolmogorov-Smirnov test at the 1% level.
CRITICAL = 1.63
KEY = ["table", "column", "year_month"]


def _month(ym: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM``."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def store_patient_sketches(encounters: DataFrame, lake: Lake) -> None:
    """Stores one sketch of the different patients per provider and month."""
    seen = encounters.where(F.col("provider_id").isNotNull()).withColumn("year_month", year_month("encounter_date"))
    lake.replace_table(
        seen.groupBy("provider_id", "year_month").agg(F.hll_sketch_agg("patient_id", HLL_SIZE).alias("patients")), "sketches", "provider_patients"
    )


def provider_active_panel(lake: Lake) -> DataFrame:
    """Per provider and month with an encounter, about how many different patients the provider saw in the twelve months up to it."""
    stored = lake.read("sketches", "provider_patients").withColumn("month", _month(F.col("year_month")))
    counted_in = stored.select("provider_id", "patients", F.explode(F.sequence(F.col("month"), F.col("month") + 11)).alias("month"))
    merged = counted_in.groupBy("provider_id", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("estimated_patients"))
    return stored.select("provider_id", "year_month", "month").join(merged, ["provider_id", "month"]).select("provider_id", "year_month", "estimated_patients")


def store_value_sketches(encounters: DataFrame, transactions: DataFrame, lake: Lake) -> None:
    """Stores one quantile sketch per column and month of stays, encounter amounts and charges."""
    stays = encounters.distinct().select(
        F.lit("silver_encounters_fact").alias("table"),
        year_month("encounter_date").alias("year_month"),
        F.explode(F.create_map(*[x for c in ("length_of_stay_days", "total_claim_cost", "payer_coverage") for x in (F.lit(c), F.col(c).cast("double"))])).alias("column", "value"),
    )
    charges = transactions.where(F.col("transaction_type") == "CHARGE").select(
        F.lit("silver_claims_transactions_fact").alias("table"), year_month("transaction_date").alias("year_month"),
        F.lit("transaction_amount").alias("column"), F.col("transaction_amount").cast("double").alias("value"),
    )
    values = stays.unionByName(charges).where(F.col("value").isNotNull())
    lake.replace_table(values.groupBy("table", "column", "year_month").agg(F.kll_sketch_agg_double("value", KLL_SIZE).alias("values")), "sketches", "monthly_values")


def monthly_drift_report(lake: Lake) -> DataFrame:
    """Per column and month, the greatest difference between the shares of values up to any number in it and in the twelve months before."""
    stored = lake.read("sketches", "monthly_values").withColumn("month", _month(F.col("year_month")))
    later = stored.select("table", "column", F.col("values").alias("old"), F.explode(F.sequence(F.col("month") + 1, F.col("month") + 12)).alias("month"))
    earlier = later.groupBy("table", "column", "month").agg(F.kll_merge_agg_double("old").alias("earlier"))
    both = stored.join(earlier, ["table", "column", "month"])
    shares = F.array(*[F.lit(k / STEPS) for k in range(1, STEPS + 1)])

    def steps(side: str, new: int) -> DataFrame:
        """Numbers at which one side's share of values up to them rises by another 1 / ``STEPS``."""
        return both.select(*KEY, F.explode(F.kll_sketch_get_quantile_double(side, shares)).alias("x"), F.lit(new).alias("rise"))

    rises = steps("values", 1).unionByName(steps("earlier", -1)).groupBy(*KEY, "x").agg(F.sum("rise").alias("rise"))
    so_far = F.sum("rise").over(Window.partitionBy(*KEY).orderBy("x"))
    drift = rises.withColumn("gap", F.abs(so_far)).groupBy(*KEY).agg((F.max("gap") / STEPS).alias("drift"))
    n, m = F.col("month_values"), F.col("earlier_values")
    sizes = both.select(*KEY, F.kll_sketch_get_n_double("values").alias("month_values"), F.kll_sketch_get_n_double("earlier").alias("earlier_values"))
    return sizes.join(drift, KEY).withColumn("drifted", F.col("drift") > CRITICAL * F.sqrt((n + m) / (n.cast("double") * m)))
