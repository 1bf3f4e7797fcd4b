"""Spreading records over shards of near-equal size.

Records are ordered by a hash of their group and cut into ranges at quantiles
of a size-weighted sample of keys.  Ranges that still hold too much are cut
further.  Their measured sizes place every range, and running sums inside a
range place every record, so shard borders fall where the sizes say.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.rows import carried, restored
from claimlake.session import cut_lineage

#: Records in a range, on average, and sampled keys per range.
RANGE_ROWS, DRAWS = 200_000, 32
#: Low bits of a key that tell the members of a group apart.
MEMBER_BITS = 20


def _range_of(bounds: np.ndarray):
    """Number of the range that a key falls in; ``bounds`` are the first keys of ranges 1, 2, ..."""

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype("int32"))

    return number(F.col("key"))


def _draw(rows: DataFrame, rate: float, seed: int) -> np.ndarray:
    """Sorted keys of a sample in which a record's chance grows with its size."""
    chance = F.shiftrightunsigned(F.xxhash64("member", "group", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return np.array(sorted(r[0] for r in rows.where(chance < F.col("size") * F.lit(rate)).select("key").collect()), "int64")


def _at_groups(bounds: np.ndarray) -> np.ndarray:
    """``bounds`` moved to the start of the group they cut; a group that holds several is large and stays cut."""
    starts, own, cuts = np.unique(bounds & np.int64(-1 << MEMBER_BITS), return_inverse=True, return_counts=True)
    return np.unique(np.where(cuts[own] == 1, starts[own], bounds))


def assign_shards(records: DataFrame, n_shards: int, size: str, group: str, member: str, whole: float = 0.02) -> DataFrame:
    """``records`` with ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... in each shard).

    Shards get near-equal sums of ``size``, a positive number.  Records of one
    ``group`` lie next to each other: a group of up to ``whole`` of a shard's
    share stays in one shard, larger ones are split at the border.  ``group``
    and ``member`` (what tells records of a group apart) may be null.  Equal
    rows keep separate slots.  An empty table gives an empty result.

    The driver sees a sample and the sums of ranges: one range per
    ``RANGE_ROWS`` records, ``DRAWS`` sampled keys per range.
    """
    key = F.xxhash64(group).bitwiseAND(F.lit(-1 << MEMBER_BITS)).bitwiseOR(
        F.xxhash64(member, F.lit(7)).bitwiseAND(F.lit((1 << MEMBER_BITS) - 1))
    )
    rows = cut_lineage(
        carried(records, key=key, group=F.xxhash64(group), member=F.xxhash64(member), size=F.col(size).cast("long"))
    )
    n, total, largest = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    n_ranges = max(16 * n_shards, math.ceil(n / RANGE_ROWS))
    drawn = _draw(rows, n_ranges * DRAWS / max(total, 1), 1)
    bounds = np.unique(drawn[DRAWS::DRAWS])
    limit, seed = 2 * max(total / n_ranges, largest), 1

    def ranges(bounds: np.ndarray) -> pd.DataFrame:
        sums = rows.groupBy(_range_of(bounds).alias("range")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        return sums.toPandas().sort_values("range")

    while True:
        sums = ranges(bounds)
        heavy = sums[(sums["size"] > limit) & (sums["low"] < sums["high"])]
        if heavy.empty:
            break
        seed += 1
        more = _draw(rows.where(_range_of(bounds).isin(heavy["range"].tolist())), n_ranges * DRAWS / total, seed)
        cut = np.unique(np.concatenate([bounds, more[DRAWS // 2 :: DRAWS // 2]]))
        if len(cut) == len(bounds):
            break
        bounds = cut
    bounds = _at_groups(bounds)
    sums = ranges(bounds)
    sums["before"], sums["rows_before"] = sums["size"].cumsum() - sums["size"], sums["n"].cumsum() - sums["n"]
    spark = records.sparkSession
    starts = spark.createDataFrame(
        [(int(r.range), int(r.before), int(r.rows_before)) for r in sums.itertuples()], "range int, before long, rows_before long"
    )
    ordered = Window.partitionBy("range").orderBy("key", "group", "member", "size")
    together = Window.partitionBy("range", "group")
    share = total / n_shards
    placed = (
        rows.withColumn("range", _range_of(bounds))
        .join(F.broadcast(starts), "range")
        .withColumn("end", F.col("before") + F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("place", F.col("rows_before") + F.row_number().over(ordered) - 1)
        .withColumn("group_size", F.sum("size").over(together))
        .withColumn("group_end", F.max("end").over(together))
    )
    middle = F.when(F.col("group_size") <= whole * share, F.col("group_end") - F.col("group_size") / 2).otherwise(
        F.col("end") - F.col("size") / 2
    )
    shard = F.least(F.lit(n_shards - 1), F.floor(middle / F.lit(max(share, 1.0)))).cast("int")
    placed = cut_lineage(placed.select("row", "place", shard.alias("shard")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return restored(placed.join(F.broadcast(first), "shard"), shard=F.col("shard"), slot=F.col("place") - F.col("first"))
