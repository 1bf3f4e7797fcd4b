"""Which groups have the most members in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.session import cut_lineage


def _shared(rows: DataFrame) -> DataFrame:
    """``a, b, n`` for all pairs of groups with n common members, from the pairs of each member's groups."""
    left, right = rows.select(F.col("group").alias("a"), "member"), rows.select(F.col("group").alias("b"), "member")
    return left.join(right, "member").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _least_of_top(counts: DataFrame, k: int) -> int:
    """The k-th largest ``n``, or 1 when there are fewer."""
    top = [r["n"] for r in counts.orderBy(F.desc("n")).select("n").limit(k).collect()]
    return top[-1] if len(top) == k else 1


def top_overlaps(rows: DataFrame, group: str, member: str, k: int, wide: int = 200, first: int = 200) -> DataFrame:
    """The ``k`` pairs of groups that share the most members: ``a, b, shared`` with a < b.

    Ties go to the smaller a, then b.  Pairs without a common member never
    appear, and rows without group or member are left out.

    A pair shares no more members than its smaller group has.  So the pairs
    among the ``first`` largest groups give a number that the top pairs reach,
    and smaller groups go.  Members of more than ``wide`` groups would make too
    many pairs.  The others are counted first; what wide members can add to a
    pair is at most the fewer that one side has, and only pairs that can still
    reach the top are looked up.
    """
    pairs = cut_lineage(rows.select(F.col(group).alias("group"), F.col(member).alias("member")).dropna().distinct())
    sizes = pairs.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.orderBy(F.desc("size"), "group").limit(first).select("group")
    least = _least_of_top(_shared(pairs.join(F.broadcast(largest), "group")), k)  # at most ``first`` groups per member
    kept = pairs.join(sizes.where(F.col("size") >= least), "group").select("group", "member")
    widths = kept.groupBy("member").agg(F.count(F.lit(1)).alias("width"))
    kept = cut_lineage(kept.join(widths, "member"))
    counts = cut_lineage(_shared(kept.where(F.col("width") <= wide)))
    apart = kept.where(F.col("width") > wide)
    if apart.head(1):
        least = max(least, _least_of_top(counts, k))
        counts = _with_wide_members(counts, cut_lineage(apart), least)
    return counts.orderBy(F.desc("n"), "a", "b").limit(k).select("a", "b", F.col("n").alias("shared"))


def _with_wide_members(counts: DataFrame, apart: DataFrame, least: int) -> DataFrame:
    """``counts`` of the pairs that can reach ``least``, with the members in ``apart`` added."""
    most = apart.groupBy("group").agg(F.count(F.lit(1)).alias("more"))
    of = lambda side: most.select(F.col("group").alias(side), F.col("more").alias(f"more_{side}"))
    bounded = counts.join(of("a"), "a", "left").join(of("b"), "b", "left").fillna(0, ["more_a", "more_b"])
    reached = bounded.where(F.col("n") + F.least("more_a", "more_b") >= least).select("a", "b", "n")
    # Pairs that wide members alone lift to ``least`` share one of the narrowest of them, when each group leaves out its least - 1 widest.
    place = F.row_number().over(Window.partitionBy("group").orderBy("width", "member"))
    narrow = apart.withColumn("place", place).join(most, "group").where(F.col("place") <= F.col("more") - least + 1)
    alone = _shared(narrow).select("a", "b", F.lit(0).cast("long").alias("n"))
    wanted = cut_lineage(reached.unionByName(alone).groupBy("a", "b").agg(F.max("n").alias("n")))
    left, right = apart.select(F.col("group").alias("a"), "member"), apart.select(F.col("group").alias("b"), "member")
    added = wanted.select("a", "b").join(left, "a").join(right, ["b", "member"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("added"))
    known = counts.select("a", "b", F.col("n").alias("before"))
    out = wanted.select("a", "b").join(known, ["a", "b"], "left").join(added, ["a", "b"], "left").fillna(0, ["before", "added"])
    return out.select("a", "b", (F.col("before") + F.col("added")).alias("n"))
