"""Incremental refreshes of silver tables from numbered batches of raw rows.

Instead of reloading everything, each batch is merged into the stored table
by key.  Batch numbers are recorded after the merge is written, so a batch
applied again after a restart is recognised and skipped.  A merge writes the
batch's own rows; readers take the newest row of each key.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import DEFAULT_AS_OF
from claimlake.plans import silver
from claimlake.sources.lake import Lake
from claimlake.streaming.runs import MergedRuns, newest


class KeyedTable:
    """A table merged batch by batch on one key, with recorded batch numbers."""

    def __init__(self, lake: Lake, name: str, key: str):
        self.runs = MergedRuns(lake, name, key, partial(newest, key=key))

    def applied(self, batch_no: int) -> bool:
        last = self.runs.last_batch()
        return last is not None and batch_no <= last

    def current(self) -> DataFrame | None:
        rows = self.runs.rows()
        return None if rows is None else rows.drop("batch")

    def merge(self, rows: DataFrame, batch_no: int, base: DataFrame | None = None) -> None:
        """Replaces rows whose key is in ``rows`` and inserts the new keys.

        ``base`` is the starting table when nothing has been merged yet; it
        counts as older than every batch.
        """
        if base is not None:
            self.runs.add(base, -1)
        self.runs.add(rows, batch_no)


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Collapses rows sharing ``key`` to one: the largest, compared column by column."""
    others = [c for c in rows.columns if c != key]
    best = F.max(F.struct(*[F.col(c) for c in others])).alias("_r")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def upsert_encounters(
    lake: Lake, bronze_batch: DataFrame, batch_no: int, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merges one batch of bronze encounter rows into the silver encounter table by id."""
    table = KeyedTable(lake, "silver_encounters_incremental", "encounter_id")
    if not table.applied(batch_no):
        rows = one_row_per_key(silver.silver_encounters_fact(bronze_batch, as_of), "encounter_id")
        columns = silver.SILVER_CONTRACTS["silver_encounters_fact"].columns
        table.merge(rows.select(*columns), batch_no)
    return table.current()


def refresh_claims(
    lake: Lake,
    bronze_claims: DataFrame,
    bronze_transaction_batch: DataFrame,
    batch_no: int,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Recomputes the claims a batch of ledger rows touches and merges them by claim id.

    Received ledger rows are kept by claim; a touched claim is recomputed
    from every row received so far, so the final table equals a full build,
    and a batch reads no more of the ledger than the parts its claims lie in.
    The first batch starts from all claims with zero totals.
    """
    table = KeyedTable(lake, "silver_claims_incremental", "claim_id")
    if table.applied(batch_no):
        return table.current()
    ledger = MergedRuns(lake, "claims_ledger_received", "claim_id", lambda rows: rows)
    batch = bronze_transaction_batch.select("claim_id", "transaction_amount", "payments", "outstanding")
    ledger.add(batch.where(F.col("claim_id").isNotNull()), batch_no)
    touched = batch.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    recomputed = silver.silver_claims_fact(bronze_claims.join(touched, "claim_id", "left_semi"), ledger.rows(touched), as_of)
    base = None
    if table.current() is None:
        base = silver.silver_claims_fact(bronze_claims, batch.limit(0), as_of)
    table.merge(recomputed, batch_no, base)
    return table.current()
