"""Silver layer: validated dimension and fact tables built from bronze.

Every transform reads bronze tables only and is a lazy plan; the layer job
validates and publishes them (see ``claimlake.plans.jobs``).
"""

from __future__ import annotations

import datetime as _dt

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import DEFAULT_AS_OF
from claimlake.functions import (
    age_years,
    as_of_literal,
    parse_amount,
    parse_amount_exact,
    parse_timestamp,
    recode,
    stay_days,
    title_case,
    upper_code,
)
from claimlake.operators.contracts import Contract, Field
from claimlake.operators.relational import latest_per_key, rollup_join

DEFAULT_PAYER_NAME = "Self-Pay / Unspecified"
# Raw gender codes and the labels the patient dimension uses for them.
GENDER_LABELS = {"M": "Male", "F": "Female", "O": "Other"}
GENDER_UNKNOWN = "Unknown"
ENCOUNTER_TYPE_UNKNOWN = "UNKNOWN"

_TS = "silver_processing_timestamp"

SILVER_CONTRACTS: dict[str, Contract] = {
    "silver_patients_dim": Contract(
        "silver_patients_dim",
        (
            Field("patient_id", "string", unique=True),
            Field("first_name", "string"),
            Field("last_name", "string"),
            Field("date_of_birth", "timestamp_ntz"),
            Field("gender", "string", allowed=("Male", "Female", "Other", "Unknown")),
            Field("age", "bigint", min_value=0, max_value=120),
            Field("payer_id", "string", nullable=True),
            Field("payer_name", "string"),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
    "silver_claims_fact": Contract(
        "silver_claims_fact",
        (
            Field("claim_id", "string", unique=True),
            Field("patient_id", "string"),
            Field("provider_id", "string", nullable=True),
            Field("claim_start_date", "timestamp_ntz"),
            Field("claim_end_date", "timestamp_ntz", nullable=True),
            Field("total_billed_amount", "double", min_value=0),
            Field("total_paid_amount", "double", min_value=0),
            Field("patient_responsibility_amount", "double", min_value=0),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
    "silver_claims_transactions_fact": Contract(
        "silver_claims_transactions_fact",
        (
            Field("transaction_id", "string", unique=True),
            Field("claim_id", "string"),
            Field("transaction_date", "timestamp_ntz"),
            Field("transaction_amount", "double"),
            Field("procedure_code", "string", nullable=True),
            Field("transaction_type", "string", nullable=True),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
    "silver_encounters_fact": Contract(
        "silver_encounters_fact",
        (
            Field("encounter_id", "string", unique=True),
            Field("patient_id", "string"),
            Field("provider_id", "string", nullable=True),
            Field("payer_id", "string", nullable=True),
            Field("encounter_date", "timestamp_ntz"),
            Field("discharge_date", "timestamp_ntz", nullable=True),
            Field("encounter_type", "string"),
            Field("length_of_stay_days", "bigint", min_value=0),
            Field("total_claim_cost", "double", min_value=0),
            Field("payer_coverage", "double", min_value=0),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
    "silver_payers_dim": Contract(
        "silver_payers_dim",
        (
            Field("payer_id", "string", unique=True),
            Field("payer_name", "string"),
            Field(_TS, "timestamp_ntz"),
        ),
    ),
}

#: Columns that a row must have to enter a silver table; dates count once they are parsed.
REQUIRED: dict[str, tuple[str, ...]] = {
    "silver_patients_dim": ("patient_id", "date_of_birth", "first_name", "last_name"),
    "silver_claims_fact": ("claim_id", "patient_id", "claim_start_date"),
    "silver_claims_transactions_fact": ("transaction_id", "claim_id", "transaction_date"),
    "silver_encounters_fact": ("encounter_id", "patient_id", "encounter_date"),
    "silver_payers_dim": ("payer_id", "payer_name"),
}


def has_required(table: str) -> Column:
    """Whether a row has all columns that ``table`` requires."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in REQUIRED[table]])


def silver_payers_dim(payers: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Payers that have both an id and a name, text kept exactly."""
    return payers.where(has_required("silver_payers_dim")).select(
        "payer_id", "payer_name", as_of_literal(as_of).alias(_TS)
    )


def encounter_dates(encounters: DataFrame) -> DataFrame:
    """Bronze encounters with the encounter date parsed by the date rule."""
    return encounters.select(
        "patient_id", "encounter_id", parse_timestamp("encounter_date").alias("encounter_date"), "payer_id"
    )


def latest_encounter_payer(encounters: DataFrame) -> DataFrame:
    """Per patient, the latest encounter and its payer.

    Undated (or unparseable) encounters count as latest; equal dates go to
    the greatest encounter id.
    """
    return latest_per_key(
        encounter_dates(encounters), "patient_id", "encounter_date", "encounter_id", ["payer_id"]
    ).select("patient_id", "encounter_id", "encounter_date", "payer_id")


def patient_rows(patients: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, *carried: str) -> DataFrame:
    """Patients with clean names, gender and age, before their payers are looked up; ``carried`` columns come along as text."""
    people = patients.where(has_required("silver_patients_dim")).select(
        "patient_id",
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        parse_timestamp("date_of_birth").alias("date_of_birth"),
        recode("gender", GENDER_LABELS, GENDER_UNKNOWN).alias("gender"),
        *carried,
    )
    return people.withColumn("age", age_years("date_of_birth", as_of_literal(as_of)))


def silver_patients_dim(
    patients: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Patient dimension: clean names, gender, age, current payer and its name."""
    people = patient_rows(patients, as_of)
    latest = latest_encounter_payer(encounters).select("patient_id", "payer_id")
    named = silver_payers_dim(payers, as_of)
    joined = people.join(latest, "patient_id", "left").join(
        named.select("payer_id", "payer_name"), "payer_id", "left"
    )
    return joined.select(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "gender",
        "age",
        F.when(named.exists(), F.col("payer_id")).alias("payer_id"),
        F.coalesce(F.col("payer_name"), F.lit(DEFAULT_PAYER_NAME)).alias("payer_name"),
        as_of_literal(as_of).alias(_TS),
    )


def claim_rows(claims: DataFrame) -> DataFrame:
    """Row rules of the claim fact, before the required-column filter and without totals."""
    return claims.select(
        "claim_id",
        "patient_id",
        "provider_id",
        parse_timestamp("claim_start_date").alias("claim_start_date"),
        parse_timestamp("claim_end_date").alias("claim_end_date"),
    )


def silver_claims_fact(
    claims: DataFrame, transactions: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Claim fact with billed, paid and responsibility totals of all raw ledger rows."""
    facts = claim_rows(claims).where(has_required("silver_claims_fact"))
    ledger = transactions.where(F.col("claim_id").isNotNull()).select(
        "claim_id",
        parse_amount_exact("transaction_amount").alias("b"),
        parse_amount_exact("payments").alias("p"),
        parse_amount_exact("outstanding").alias("r"),
    )
    out = rollup_join(
        facts,
        ledger,
        "claim_id",
        {
            "total_billed_amount": F.col("b"),
            "total_paid_amount": F.col("p"),
            "patient_responsibility_amount": F.col("r"),
        },
    )
    return out.select(
        "claim_id",
        "patient_id",
        "provider_id",
        "claim_start_date",
        "claim_end_date",
        "total_billed_amount",
        "total_paid_amount",
        "patient_responsibility_amount",
        as_of_literal(as_of).alias(_TS),
    )


def transaction_rows(transactions: DataFrame) -> DataFrame:
    """Row rules of the transaction fact, before the required-column filter."""
    return transactions.select(
        "transaction_id",
        "claim_id",
        parse_timestamp("transaction_date").alias("transaction_date"),
        parse_amount("transaction_amount").alias("transaction_amount"),
        "procedure_code",
        upper_code("type").alias("transaction_type"),
    )


def silver_claims_transactions_fact(
    transactions: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Transaction fact: parsed date and amount, upper-cased type; no shuffle."""
    return (
        transaction_rows(transactions)
        .where(has_required("silver_claims_transactions_fact"))
        .withColumn(_TS, as_of_literal(as_of))
    )


def encounter_rows(encounters: DataFrame, *carried: str) -> DataFrame:
    """Row rules of the encounter fact, before the required-column filter; ``carried`` columns come along as text."""
    start = parse_timestamp("encounter_date")
    end = parse_timestamp("discharge_date")
    return encounters.select(
        "encounter_id",
        "patient_id",
        "provider_id",
        "payer_id",
        start.alias("encounter_date"),
        end.alias("discharge_date"),
        upper_code("encounter_type", ENCOUNTER_TYPE_UNKNOWN).alias("encounter_type"),
        stay_days(start, end).alias("length_of_stay_days"),
        parse_amount("total_claim_cost").alias("total_claim_cost"),
        parse_amount("payer_coverage").alias("payer_coverage"),
        *carried,
    )


def silver_encounters_fact(
    encounters: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, *carried: str
) -> DataFrame:
    """Encounter fact: parsed dates, stay length, class, cost; repeats kept; no shuffle.

    ``carried`` names bronze columns to keep besides the fact's own.
    """
    return (
        encounter_rows(encounters, *carried)
        .where(has_required("silver_encounters_fact"))
        .withColumn(_TS, as_of_literal(as_of))
    )
