"""A research extract of patients and their care without identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions import exact_sum_or_zero
from claimlake.sources.lake import Lake

RESEARCH = "research"
GROUP = ("age_band", "gender", "state")


def person_id(secret: str) -> Column:
    """SHA-256 of ``secret`` followed by the patient id; whoever knows both can compute it, so keep the secret."""
    return F.sha2(F.concat(F.lit(secret), F.col("patient_id")), 256)


def age_band(age: Column) -> Column:
    """Ten-year bands; negative ages count as 0, and 90 and above are one band."""
    decade = F.floor(F.greatest(age, F.lit(0)) / 10) * 10
    return F.when(decade >= 90, "90+").otherwise(F.concat_ws("-", decade.cast("string"), (decade + 9).cast("string")))


def research_patients(patients: DataFrame, secret: str, smallest: int = 10) -> DataFrame:
    """``person, age_band, gender, state`` of the ``patients`` (patient_id, age, gender, state) who don't stand out.

    A state shared by fewer than ``smallest`` patients of the same age band
    and gender becomes null, and patients whose combination is still that
    rare are left out.  A null state is a value like any other.
    """
    people = patients.where(F.col("age").isNotNull()).select(
        person_id(secret).alias("person"), age_band(F.col("age")).alias("age_band"), "gender", "state"
    )
    sizes = people.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("shown", F.when(F.col("n") >= smallest, F.col("state")))
    left = sizes.groupBy("age_band", "gender", "shown").agg(F.sum("n").alias("total")).where(F.col("total") >= smallest)
    common = sizes.alias("s").join(
        left.alias("l"),
        (F.col("s.age_band") == F.col("l.age_band"))
        & F.col("s.gender").eqNullSafe(F.col("l.gender"))
        & F.col("s.shown").eqNullSafe(F.col("l.shown")),
    )
    common = common.select(*[F.col(f"s.{c}").alias(f"_{c}") for c in GROUP], "s.shown")
    same = (
        (F.col("age_band") == F.col("_age_band"))
        & F.col("gender").eqNullSafe(F.col("_gender"))
        & F.col("state").eqNullSafe(F.col("_state"))
    )
    return people.join(common, same).select("person", "age_band", "gender", F.col("shown").alias("state"))


def store_research_extract(
    patients: DataFrame, encounters: DataFrame, claims: DataFrame, lake: Lake, secret: str = "research"
) -> DataFrame:
    """Stores the extract's tables ``patients``, ``encounters`` and ``claims``; returns the patients.

    ``patients`` has patient_id, age, gender and state; the others are silver
    facts.  Care carries the same person ids and years in place of dates.
    Nothing is checkpointed on the way, so no original id reaches the disk.
    """
    visits = encounters.dropDuplicates(["encounter_id"]).withColumn("person", person_id(secret))
    care = visits.groupBy("person").agg(
        F.count(F.lit(1)).alias("encounters"), exact_sum_or_zero("total_claim_cost").alias("total_claim_cost")
    )
    people = research_patients(patients, secret).join(care, "person", "left").fillna({"encounters": 0, "total_claim_cost": 0.0})
    lake.replace_table(people, RESEARCH, "patients")
    stored = lake.read(RESEARCH, "patients")

    kept = stored.select("person")
    lake.replace_table(
        visits.join(kept, "person", "left_semi").select(
            "person",
            F.year("encounter_date").alias("encounter_year"),
            F.year("discharge_date").alias("discharge_year"),
            "encounter_type",
            "length_of_stay_days",
            "total_claim_cost",
            "payer_coverage",
        ),
        RESEARCH,
        "encounters",
    )
    lake.replace_table(
        claims.withColumn("person", person_id(secret)).join(kept, "person", "left_semi").select(
            "person",
            F.year("claim_start_date").alias("claim_start_year"),
            F.year("claim_end_date").alias("claim_end_year"),
            "total_billed_amount",
            "total_paid_amount",
            "patient_responsibility_amount",
        ),
        RESEARCH,
        "claims",
    )
    return stored
