"""Running aggregates maintained micro-batch by micro-batch.

Spark's streaming aggregation cannot count distinct values, so totals that
need exact distinct counts are kept by a ``foreachBatch`` sink.  A batch
stores what it brings and nothing else:

* per key, exact decimal sums and the number of its rows;
* per key and counted column, the different values in it.

So a batch costs the same however long the stream has run.  Readers add the
batches up, which costs one grouping by key for the sums and one per counted
column.

Every write is keyed by the micro-batch number and recorded last, so a batch
replayed after a failure overwrites its own partial output and a batch
already recorded is skipped: restarts never double count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.columns import _EXACT
from claimlake.sources.lake import Lake
from claimlake.streaming.state import BatchLog


@dataclass
class RunningAggregate:
    """Exact running totals per key over a stream, restart-safe.

    ``sums`` maps an output name to a numeric column (added exactly);
    ``row_counts`` names outputs counting rows; ``distincts`` maps an output
    name to the column whose distinct values per key it counts.  Rows with a
    null key are left out.
    """

    lake: Lake
    name: str
    keys: list[str]
    sums: dict[str, str] = field(default_factory=dict)
    row_counts: list[str] = field(default_factory=list)
    distincts: dict[str, str] = field(default_factory=dict)

    @property
    def log(self) -> BatchLog:
        return BatchLog(self.lake, self.name)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Stores what one micro-batch adds to the totals (the ``foreachBatch`` callback)."""
        log = self.log
        last = log.last_committed()
        if last is not None and batch_id <= last:
            return
        rows = batch.dropna(subset=self.keys).persist()
        try:
            sums = [F.sum(F.col(c).cast(_EXACT)).cast(_EXACT).alias(n) for n, c in self.sums.items()]
            log.write("totals", rows.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("_rows"), *sums), batch_id)
            for out, col in self.distincts.items():
                log.write(f"seen_{out}", rows.select(*self.keys, col).dropna(subset=[col]).distinct(), batch_id)
            log.commit(batch_id)
        finally:
            rows.unpersist()

    def result(self) -> DataFrame:
        """The totals after the last recorded batch, sums as doubles."""
        last = self.log.last_committed()
        if last is None:
            raise RuntimeError(f"no batch of {self.name} has been recorded yet")
        totals = self.log.read_through("totals", last).groupBy(*self.keys).agg(
            F.sum("_rows").alias("_rows"), *[F.coalesce(F.sum(n).cast("double"), F.lit(0.0)).alias(n) for n in self.sums]
        )
        for out, col in self.distincts.items():
            seen = self.log.read_through(f"seen_{out}", last).groupBy(*self.keys).agg(F.count_distinct(col).alias(out))
            totals = totals.join(seen, self.keys, "left").fillna(0, [out])
        return totals.select(*self.keys, *self.sums, *[F.col("_rows").alias(n) for n in self.row_counts], *self.distincts)
