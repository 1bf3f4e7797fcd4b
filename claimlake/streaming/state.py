"""Batch-numbered, idempotent table versions for ``foreachBatch`` sinks.

Structured Streaming may hand the same micro-batch to ``foreachBatch`` again
after a failure.  Each batch therefore writes its output under its own batch
number, overwriting what an earlier attempt of the same batch left, and
records the number last; readers only see recorded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.sources.lake import COMPACT, Lake


class BatchLog:
    """Output versions of one stateful table, keyed by batch number."""

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.name = name

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def _dir(self, part: str) -> str:
        return f"{self.lake.root}/streams/{self.name}/{part}"

    def last_committed(self) -> int | None:
        """The highest recorded batch number, or None before the first batch."""
        path = self._dir("commits")
        if not self.lake.path_exists(path):
            return None
        row = self.spark.read.parquet(path).agg(F.max("batch").alias("b")).collect()[0]
        return None if row["b"] is None else int(row["b"])

    def commit(self, batch: int) -> None:
        marker = self.spark.createDataFrame([(batch,)], "batch long")
        marker.write.mode("overwrite").parquet(f"{self._dir('commits')}/b={batch}")

    def write(self, part: str, df: DataFrame, batch: int) -> None:
        """Writes ``df`` as batch ``batch`` of ``part``, replacing an earlier attempt."""
        df.write.mode("overwrite").options(**COMPACT).parquet(f"{self._dir(part)}/batch={batch}")

    def read_batch(self, part: str, batch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self._dir(part)}/batch={batch}")

    def read_through(self, part: str, batch: int) -> DataFrame:
        """Rows of ``part`` up to and with ``batch``, each with the number of its ``batch``."""
        path = self._dir(part)
        return self.spark.read.option("basePath", path).parquet(path).where(F.col("batch") <= batch)

    def read_before(self, part: str, batch: int, schema: str) -> DataFrame:
        """All rows of ``part`` written by recorded batches before ``batch``.

        Batches are folders, so older batches are pruned by the partition
        filter rather than scanned.
        """
        path = self._dir(part)
        if not self.lake.path_exists(path):
            return self.spark.createDataFrame([], schema)
        committed = self.last_committed()
        df = self.spark.read.option("basePath", path).parquet(path)
        limit = batch if committed is None else min(batch, committed + 1)
        return df.where(F.col("batch") < F.lit(limit)).drop("batch")
