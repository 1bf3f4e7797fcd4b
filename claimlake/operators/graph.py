"""Iterative graph operators written as repeated DataFrame joins.

Each round is one distributed join plus aggregate; the driver only sees a
count per round to decide whether to go on.  State is checkpointed to the
shared work folder every round so the lineage stays short and a lost
executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.session import cut_lineage


def chain_roots(rows: DataFrame, node: str, link: str) -> DataFrame:
    """Follows ``link`` -> ``node`` references to the end of each chain.

    ``rows`` has one row per ``node`` with the ``link`` it points to (null
    when none).  A row whose link is null or matches no node is its own
    root at depth 0.  Pointer jumping doubles the distance covered each
    round, so chains of length L need about log2(L) rounds.  Rows on a cycle,
    or leading into one, never reach a root and get null root and depth.

    Returns ``node, root, depth``.
    """
    nodes = rows.select(F.col(node).alias("_n")).where(F.col("_n").isNotNull()).distinct()
    linked = rows.select(F.col(node).alias("id"), F.col(link).alias("_l")).join(
        nodes, F.col("_l") == F.col("_n"), "left"
    )
    state = linked.select(
        "id",
        F.col("_n").alias("ptr"),
        F.when(F.col("_n").isNull(), F.col("id")).alias("root"),
        F.when(F.col("_n").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
    )
    state = cut_lineage(state)
    pending = state.where(F.col("root").isNull()).count()
    while pending > 0:
        target = state.select(
            F.col("id").alias("_t_id"),
            F.col("ptr").alias("_t_ptr"),
            F.col("root").alias("_t_root"),
            F.col("dist").alias("_t_dist"),
        )
        open_rows = state.where(F.col("root").isNull()).join(target, F.col("ptr") == F.col("_t_id"), "left")
        stepped = open_rows.select(
            "id",
            F.when(F.col("_t_root").isNull(), F.col("_t_ptr")).alias("ptr"),
            F.col("_t_root").alias("root"),
            (F.col("dist") + F.col("_t_dist")).alias("dist"),
        )
        state = cut_lineage(state.where(F.col("root").isNotNull()).unionByName(stepped))
        still = state.where(F.col("root").isNull()).count()
        if still == pending:
            break
        pending = still
    return state.select(
        F.col("id").alias(node),
        "root",
        F.when(F.col("root").isNotNull(), F.col("dist")).alias("depth"),
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node that each node of an undirected graph can reach.

    ``edges`` has one row per link; both columns name nodes of the same kind,
    and a link from a node to itself only makes the node known.  Links with a
    null end are ignored.  Every round attaches the neighbours of a node to
    the smallest of them, first the larger neighbours and then the smaller
    ones, so trees flatten into stars: long chains need a number of rounds
    that grows with the logarithm of their length.  Rounds go on until the
    links stay the same.  Minima are grouped aggregates with map-side partial
    results, joined back by node, so a node with very many links is split
    like any skewed join key.  Returns ``node, component``.
    """
    links = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    links = cut_lineage(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    loops = links.where(F.col("u") == F.col("v")).select("u")
    stars = links.where(F.col("u") != F.col("v"))
    before = _digest(stars)
    while before[0] > 0:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = cut_lineage(larger.distinct())
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        smaller = stars.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = cut_lineage(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct())
        after = _digest(stars)
        if after == before:
            break
        before = after
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = stars.select("v").unionByName(loops.withColumnRenamed("u", "v")).select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _digest(links: DataFrame) -> tuple[int, int]:
    """Row count and order-free hash of a set of links."""
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"] or 0


def linked_through(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """Links every ``node`` to the smallest node that shares a ``hub`` with it.

    Two nodes are in one component of the result exactly when shared hubs
    connect them, and there are no more rows than ``edges`` has.  Returns
    ``node, least``.
    """
    known = edges.select(F.col(node).alias("node"), F.col(hub).alias("hub")).where(F.col("node").isNotNull() & F.col("hub").isNotNull())
    least = known.groupBy("hub").agg(F.min("node").alias("least"))
    return known.join(least, "hub").select("node", "least").distinct()
