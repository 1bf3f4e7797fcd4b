"""Load-test copies of the silver tables and the wide tables joined from them.

Copy ``i`` of a row prefixes its keys with ``i_``.  Copies are generated
with ``explode(sequence(...))`` rather than joined; small dimensions copied
many times spread their copy numbers over several tasks first.

Because ``i`` is a decimal number and the first ``_`` ends it, two prefixed
keys are equal exactly when both the copy number and the original key are
equal.  So a join of two copied tables on a copied key equals the join of
the originals, copied ``min(n_left, n_right)`` times.  The wide tables are
built that way: one join over the original rows, then the copies, without
shuffling the multiplied inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions import prefix_key
from claimlake.operators.relational import replicate

# Default copy factors of the load-test data.
PAYER_COPIES = 10
PATIENT_COPIES = 10000
ENCOUNTER_COPIES = 100
CLAIM_COPIES = 100
TRANSACTION_COPIES = 100

# Stored names of the copied and wide tables (silver namespace).
AUGMENTED_NAMES = {
    "payers": "_payers_augmentation",
    "patients": "_patients_augmentation",
    "encounters": "_encounters_augmentation",
    "claims": "_claims_augmentation",
    "claims_transactions": "_claims_transactions_augmentation",
}
WIDE_NAMES = {
    "patient_encounters": "_patient_encounters_join_augmented",
    "patient_claims": "_patient_claims_join_augmented",
    "claim_transactions": "_claim_transactions_join_augmented",
    "encounter_payer": "_encounter_payer_join_augmented",
    "patient_payer": "_patient_payer_join_augmented",
}


@dataclass(frozen=True)
class Factors:
    """Copy factors, each at least 1."""

    payers: int = PAYER_COPIES
    patients: int = PATIENT_COPIES
    encounters: int = ENCOUNTER_COPIES
    claims: int = CLAIM_COPIES
    transactions: int = TRANSACTION_COPIES

    def __post_init__(self) -> None:
        for name in ("payers", "patients", "encounters", "claims", "transactions"):
            if getattr(self, name) < 1:
                raise ValueError(f"copy factor for {name} must be at least 1")


def _parallelism(df: DataFrame) -> int:
    """Target number of tasks for generating copies: the shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _copies(df: DataFrame, n: int, spread: bool) -> DataFrame:
    return replicate(df, n, _parallelism(df) if spread else 1)


def _copies_beside(df: DataFrame, n: int, key: str) -> DataFrame:
    """Copies made in place, with rows of equal ``key`` side by side as far as they share a partition.

    The copied keys then repeat at short distance, so files of the copies take less room.
    Only the original rows are sorted.
    """
    return _copies(df.sortWithinPartitions(key), n, spread=False)


def augment_payers(payers: DataFrame, n: int = PAYER_COPIES) -> DataFrame:
    """Payer dimension copied ``n`` times with copy-prefixed payer ids."""
    out = _copies(payers, n, spread=True)
    return out.select(prefix_key(F.col("copy"), "payer_id").alias("payer_id"), "payer_name", "silver_processing_timestamp")


def augment_patients(
    patients: DataFrame, payers: DataFrame, n: int = PATIENT_COPIES, payer_copies: int = PAYER_COPIES
) -> DataFrame:
    """Patient dimension copied ``n`` times, each copy linked to the same payer copy.

    ``payer_name`` is the name of the prefixed payer id in the payer copies
    built from ``payers`` with ``payer_copies``: the original payer's name
    for copies up to ``payer_copies``, null above them or when the payer is
    unknown.  The name is looked up once per original patient, before
    copying, so the multiplied rows never take part in a join.
    """
    named = patients.drop("payer_name").join(
        payers.select("payer_id", F.col("payer_name").alias("_payer_name")), "payer_id", "left"
    )
    out = _copies(named, n, spread=True)
    return out.select(
        prefix_key(F.col("copy"), "patient_id").alias("patient_id"),
        "first_name",
        "last_name",
        "date_of_birth",
        "gender",
        "age",
        prefix_key(F.col("copy"), "payer_id").alias("payer_id"),
        F.when(F.col("copy") <= payer_copies, F.col("_payer_name")).alias("payer_name"),
        "silver_processing_timestamp",
    )


def augment_encounters(described: DataFrame, n: int = ENCOUNTER_COPIES) -> DataFrame:
    """Encounter fact copied ``n`` times; ``described`` carries the raw ``description`` too."""
    out = _copies(described, n, spread=False)
    return out.select(
        prefix_key(F.col("copy"), "encounter_id").alias("encounter_id"),
        prefix_key(F.col("copy"), "patient_id").alias("patient_id"),
        "provider_id",
        prefix_key(F.col("copy"), "payer_id").alias("payer_id"),
        "encounter_date",
        "discharge_date",
        "encounter_type",
        "length_of_stay_days",
        "total_claim_cost",
        "payer_coverage",
        "silver_processing_timestamp",
        "description",
    )


def augment_claims(claims: DataFrame, n: int = CLAIM_COPIES) -> DataFrame:
    """Claim fact copied ``n`` times with prefixed claim and patient ids."""
    out = _copies(claims, n, spread=False)
    return out.select(
        prefix_key(F.col("copy"), "claim_id").alias("claim_id"),
        prefix_key(F.col("copy"), "patient_id").alias("patient_id"),
        "provider_id",
        "claim_start_date",
        "claim_end_date",
        "total_billed_amount",
        "total_paid_amount",
        "patient_responsibility_amount",
        "silver_processing_timestamp",
    )


def augment_transactions(transactions: DataFrame, n: int = TRANSACTION_COPIES) -> DataFrame:
    """Transaction fact copied ``n`` times with prefixed transaction and claim ids."""
    out = _copies_beside(transactions, n, "claim_id")
    return out.select(
        prefix_key(F.col("copy"), "transaction_id").alias("transaction_id"),
        prefix_key(F.col("copy"), "claim_id").alias("claim_id"),
        "transaction_date",
        "transaction_amount",
        "procedure_code",
        "transaction_type",
        "silver_processing_timestamp",
    )


# -- wide tables ---------------------------------------------------------------
def patient_encounters(patients: DataFrame, encounters: DataFrame, f: Factors = Factors()) -> DataFrame:
    """Copied patients joined with their copied encounters on patient id."""
    joined = patients.select("patient_id", "first_name", "last_name").join(
        encounters.select("patient_id", "encounter_id", "encounter_date", "encounter_type", "total_claim_cost"),
        "patient_id",
    )
    out = _copies(joined, min(f.patients, f.encounters), spread=False)
    return out.select(
        prefix_key(F.col("copy"), "patient_id").alias("patient_id"),
        "first_name",
        "last_name",
        prefix_key(F.col("copy"), "encounter_id").alias("encounter_id"),
        "encounter_date",
        "encounter_type",
        "total_claim_cost",
    )


def patient_claims(patients: DataFrame, claims: DataFrame, f: Factors = Factors()) -> DataFrame:
    """Copied patients joined with their copied claims on patient id."""
    joined = patients.select("patient_id", "first_name", "last_name").join(
        claims.select("patient_id", "claim_id", "total_billed_amount", "total_paid_amount"), "patient_id"
    )
    out = _copies(joined, min(f.patients, f.claims), spread=False)
    return out.select(
        prefix_key(F.col("copy"), "patient_id").alias("patient_id"),
        "first_name",
        "last_name",
        prefix_key(F.col("copy"), "claim_id").alias("claim_id"),
        "total_billed_amount",
        "total_paid_amount",
    )


def claim_transactions(claims: DataFrame, transactions: DataFrame, f: Factors = Factors()) -> DataFrame:
    """Copied claims joined with their copied transactions on claim id."""
    joined = claims.select("claim_id", "total_billed_amount").join(
        transactions.select("claim_id", "transaction_id", "transaction_date", "transaction_amount", "procedure_code"),
        "claim_id",
    )
    out = _copies_beside(joined, min(f.claims, f.transactions), "claim_id")
    return out.select(
        prefix_key(F.col("copy"), "claim_id").alias("claim_id"),
        "total_billed_amount",
        prefix_key(F.col("copy"), "transaction_id").alias("transaction_id"),
        "transaction_date",
        "transaction_amount",
        "procedure_code",
    )


def encounter_payer(encounters: DataFrame, payers: DataFrame, f: Factors = Factors()) -> DataFrame:
    """Copied encounters joined with the payer copy of the same copy number."""
    joined = encounters.select(
        "payer_id", "encounter_id", "encounter_date", "encounter_type", "total_claim_cost", "payer_coverage"
    ).join(payers.select("payer_id", "payer_name"), "payer_id")
    out = _copies(joined, min(f.encounters, f.payers), spread=False)
    return out.select(
        prefix_key(F.col("copy"), "encounter_id").alias("encounter_id"),
        "encounter_date",
        "encounter_type",
        "total_claim_cost",
        "payer_coverage",
        "payer_name",
    )


def patient_payer(patients: DataFrame, payers: DataFrame, f: Factors = Factors()) -> DataFrame:
    """Every copied patient with the name of its copied payer, if any."""
    return augment_patients(patients, payers, f.patients, f.payers).select(
        "patient_id", "first_name", "last_name", "age", F.col("payer_name").alias("primary_payer_name")
    )


def store_copies(
    lake,
    silver_tables: dict[str, DataFrame],
    described: DataFrame,
    f: Factors = Factors(),
    layer: str = "silver",
) -> DataFrame:
    """Builds and stores the five copied tables and the five wide tables.

    ``described`` is the encounter fact with the raw ``description``.

    Copied tables are created empty with their schema, then filled; wide
    tables refuse to overwrite an existing table.  Returns ``(table, rows)``
    counted from the stored files.
    """
    patients = silver_tables["silver_patients_dim"]
    payers = silver_tables["silver_payers_dim"]
    claims = silver_tables["silver_claims_fact"]
    transactions = silver_tables["silver_claims_transactions_fact"]
    copied = {
        "payers": (payers, augment_payers(payers, f.payers)),
        "patients": (patients, augment_patients(patients, payers, f.patients, f.payers)),
        "encounters": (None, augment_encounters(described, f.encounters)),
        "claims": (claims, augment_claims(claims, f.claims)),
        "claims_transactions": (transactions, augment_transactions(transactions, f.transactions)),
    }
    for key, (like, rows) in copied.items():
        lake.clone_and_insert(like if like is not None else rows, rows, layer, AUGMENTED_NAMES[key])
    wide = {
        "patient_encounters": patient_encounters(patients, described, f),
        "patient_claims": patient_claims(patients, claims, f),
        "claim_transactions": claim_transactions(claims, transactions, f),
        "encounter_payer": encounter_payer(described, payers, f),
        "patient_payer": patient_payer(patients, payers, f),
    }
    for key, rows in wide.items():
        lake.create_table_as(rows, layer, WIDE_NAMES[key])
    names = list(AUGMENTED_NAMES.values()) + list(WIDE_NAMES.values())
    spark = payers.sparkSession
    counts = [(n, lake.read(layer, n).count()) for n in names]
    return spark.createDataFrame(counts, "table string, rows bigint")
