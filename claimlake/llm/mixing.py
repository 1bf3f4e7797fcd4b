"""Mixing sources to target weights with exact budgets.

Every document gets a hash-random key.  Within a source, documents are taken
in the order of their keys until the source's budget is used up, and a budget
above the size of the source starts over with its first document.  Key ranges
are equal parts of the hash space, so running sums need no sampling: the sums
of the ranges before give a range its start.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.rows import carried, restored
from claimlake.session import cut_lineage

#: Documents of a key range, on average, and the smallest number of ranges as a power of two.
RANGE_ROWS, RANGE_BITS = 200_000, 8


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), epochs: float = 3) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in the order of their code points, null last, weigh ``weights``,
    repeated as often as needed, and share the sum of all sizes.  No target
    exceeds ``epochs`` times the size of its source; what is cut off goes to
    the others by weight until none is above.
    """
    everything = Window.orderBy(F.asc_nulls_last("source"))
    place = F.row_number().over(everything) - 1
    by_ratio = Window.orderBy("_ratio", "_place")
    rest = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    done = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("_place", place)
        .withColumn("weight", weight)
        .withColumn("_most", epochs * F.col("source_size"))
        .withColumn("_ratio", F.col("_most") / F.col("weight"))
    )
    # Were all sources before this one full, each unit of weight would get this much; the level is the largest such share.
    total = F.sum("source_size").over(Window.partitionBy())
    share = (total - F.coalesce(F.sum("_most").over(done), F.lit(0.0))) / F.sum("weight").over(rest)
    level = F.max("_share").over(Window.partitionBy())
    return (
        ranked.withColumn("_share", share)
        .withColumn("target", F.least("_most", F.col("weight") * level).cast("double"))
        .select("source", "source_size", "weight", "target")
    )


def mix_sources(
    docs: DataFrame, size: str, weights: Sequence[float] = (5, 2, 1), epochs: float = 3, seed: int = 17
) -> DataFrame:
    """``docs`` (doc_id, source, ``size``, ...) with ``source_size``, ``target``, ``taken`` and ``copies``.

    ``taken`` is how much of the document the mix takes, repeats counted.  The
    document at the border gives only what its source still needs, so a
    source's sum is its target rounded to a whole number.  ``copies`` is for
    who takes whole documents only: 0, or once per epoch, which misses the
    target by half a document at most.  The draw depends on doc_id, ``size`` and ``seed``
    alone, so reruns agree.  Null sources are one source; documents of size 0
    come along with the first epoch that reaches them.
    """
    rows = carried(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=F.col(size), key=F.xxhash64("doc_id", size, F.lit(seed))
    )
    rows = cut_lineage(rows)
    sizes = cut_lineage(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")))
    n = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = max(RANGE_BITS, math.ceil(math.log2(max(1, n / RANGE_ROWS))))
    rows = rows.withColumn("range", F.shiftright("key", 64 - bits))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("sum"))
    ranges = ranges.select("source", F.col("range").alias("of_range"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(sizes.drop("n"), weights, epochs).withColumnRenamed("source", "of")
    starts = ranges.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    full = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    middle = F.col("before") + F.col("inside") - F.col("size") / 2
    needed = F.round("target").cast("long") - full * F.col("source_size") - (F.col("before") + F.col("inside") - F.col("size"))
    placed = rows.withColumn("inside", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range"))
    )
    return restored(
        placed,
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=(full * F.col("size") + F.greatest(F.lit(0), F.least("size", needed))).cast("long"),
        copies=(full + F.when(middle < F.col("target") - full * F.col("source_size"), 1).otherwise(0)).cast("int"),
    )
