"""Ordered lookups over time within a key.

Each works inside chunks of time first and takes what lies beyond a chunk from
a small table of one row per (key, chunk).  A key that holds a large share of
all rows is therefore sorted in many small pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_DAYS = 31


def _chunk(at: str) -> Column:
    return F.floor(F.unix_date(F.to_date(F.col(at))) / F.lit(CHUNK_DAYS)).cast("long")


def with_neighbour(rows: DataFrame, key: str, at: str, tie: str, value: str, out: str, after: bool = False) -> DataFrame:
    """Adds ``out``: a struct with ``value`` of the row before within ``key``, or of the row after.

    Rows are ordered by ``at``, then ``tie``.  ``out`` is null where there is
    no such row, and a struct around null where its value is null.  Rows with
    a null ``key`` are dropped.
    """
    place = F.struct(at, tie)
    edge, step = (F.min_by, F.lead) if after else (F.max_by, F.lag)
    order = [F.desc("_chunk") if after else F.asc("_chunk")]
    rows = rows.withColumns({"_value": F.struct(F.col(value).alias("value")), "_chunk": _chunk(at)})
    # The edge of a chunk that its neighbour sees: the first row when looking ahead, else the last.
    edges = rows.groupBy(key, "_chunk").agg(edge("_value", place).alias("_edge"))
    edges = edges.select(key, "_chunk", F.lag("_edge").over(Window.partitionBy(key).orderBy(*order)).alias("_beyond"))
    inside = step("_value").over(Window.partitionBy(key, "_chunk").orderBy(at, tie))
    found = rows.withColumn("_inside", inside).join(edges, [key, "_chunk"])
    return found.withColumn(out, F.coalesce("_inside", "_beyond")).drop("_value", "_chunk", "_inside", "_beyond")


def as_of_join(points: DataFrame, states: DataFrame, key: str, at: str, since: str, value: str) -> DataFrame:
    """``points`` with ``value`` of the latest state of their key that began at or before ``at``.

    ``states`` has at most one row per ``key`` and ``since``.  Points without
    such a state, or with a null key, get null.
    """
    began = states.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.struct(F.col(value).alias("value")).alias("_state")
    )
    asked = points.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*points.columns).alias("_point"))
    both = began.unionByName(asked, allowMissingColumns=True).withColumn("_chunk", _chunk("_at"))
    latest = F.last("_state", ignorenulls=True)
    # A state comes before the points of the same moment.
    inside = Window.partitionBy("_key", "_chunk").orderBy("_at", F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy("_key", "_chunk").agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("_at"))).alias("_state"))
    ends = ends.select(F.col("_key").alias("_of"), F.col("_chunk").alias("_of_chunk"), latest.over(earlier).alias("_before"))
    found = both.withColumn("_own", latest.over(inside)).where(F.col("_point").isNotNull())
    joined = found.join(ends, (F.col("_key") == F.col("_of")) & (F.col("_chunk") == F.col("_of_chunk")), "left")
    return joined.select("_point.*", F.coalesce("_own", "_before")["value"].alias(value))
