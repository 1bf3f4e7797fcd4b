"""The five raw sources and their bronze shape."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from claimlake import DEFAULT_AS_OF, DEFAULT_LOADER
from claimlake.functions import NULL_TOKENS
from claimlake.sources.raw import add_lineage, as_text, normalize_columns, read_raw, rename_columns


@dataclass(frozen=True)
class RawSource:
    """A raw extract: its entity name, bronze table, file name and renames."""

    name: str
    table: str
    file_name: str
    renames: dict[str, str] = field(default_factory=dict)


# Header renames applied after normalisation, per source.  Columns not listed
# keep their normalised header.
SOURCES: dict[str, RawSource] = {
    "patients": RawSource(
        "patients", "bronze_patients", "patients.csv",
        {"id": "patient_id", "birthdate": "date_of_birth", "first": "first_name", "last": "last_name"},
    ),
    "claims": RawSource(
        "claims", "bronze_claims", "claims.csv",
        {
            "id": "claim_id", "patientid": "patient_id", "providerid": "provider_id",
            "servicedate": "claim_start_date", "lastbilleddatep": "claim_end_date",
            "outstanding1": "outstanding_primary", "outstanding2": "outstanding_secondary",
            "outstandingp": "outstanding_patient",
        },
    ),
    "claims_transactions": RawSource(
        "claims_transactions", "bronze_claims_transactions", "claims_transactions.csv",
        {
            "chargeid": "transaction_id", "claimid": "claim_id", "patientid": "patient_id",
            "providerid": "provider_id", "fromdate": "transaction_date",
            "amount": "transaction_amount", "procedurecode": "procedure_code",
        },
    ),
    "encounters": RawSource(
        "encounters", "bronze_encounters", "encounters.csv",
        {
            "id": "encounter_id", "start": "encounter_date", "stop": "discharge_date",
            "patient": "patient_id", "provider": "provider_id", "payer": "payer_id",
            "encounterclass": "encounter_type",
        },
    ),
    "payers": RawSource("payers", "bronze_payers", "payers.csv", {"id": "payer_id", "name": "payer_name"}),
}

SOURCE_ORDER = ("patients", "claims", "claims_transactions", "encounters", "payers")


def shape_bronze(
    raw: DataFrame,
    source: RawSource,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    loaded_by: str = DEFAULT_LOADER,
    tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Raw rows to bronze rows: headers normalised, text only, renamed, stamped.

    A single projection over the scan: no shuffle, one output row per input
    row, repeats kept.
    """
    df = normalize_columns(raw)
    df = as_text(df, tokens)
    df = rename_columns(df, source.renames)
    return add_lineage(df, as_of, source.file_name, loaded_by)


def bronze_table(
    spark: SparkSession,
    path: str,
    source: str | RawSource,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    loaded_by: str = DEFAULT_LOADER,
    multi_line: bool = True,
) -> DataFrame:
    """Reads one raw extract from ``path`` and shapes it as its bronze table."""
    src = SOURCES[source] if isinstance(source, str) else source
    return shape_bronze(read_raw(spark, path, multi_line), src, as_of, loaded_by)
