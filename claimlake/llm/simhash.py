"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most r bits agree in at least
``BLOCKS - r`` of ``BLOCKS`` blocks of bits.  So every fingerprint goes to one
shard per choice of that many blocks, keyed by their bits, and each link
shows up inside a shard.  A shard's fingerprints form a BK-tree: a child hangs
on the edge of its distance to the parent, and a search follows only edges
that can lead to something within the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.rows import pass_few_texts
from claimlake.llm.words import word_blocks
from claimlake.operators.graph import connected_components
from claimlake.session import cut_lineage

BLOCKS = 6
SEED = 42


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """SimHash of a text: bit by bit the majority among the hashes of its word shingles.

    A-Z are lower-cased, words end at ASCII blanks, and repeated shingles
    count repeatedly.  A text with fewer words is one shingle; without any
    word the fingerprint is 0.  A bit needs more than half the hashes.
    """
    total, ones = 0, np.zeros(64, np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    short: list[bytes] = []
    for words in word_blocks(text.encode().lower(), shingle - 1):
        if len(words) < shingle:
            short = words
            continue
        joined = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
        count = len(words) - shingle + 1
        hashes = np.fromiter(map(digest, joined), "<u8", count)
        for start in range(0, count, 1 << 16):
            part = hashes[start : start + (1 << 16)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += count
    if not total:
        return digest(b" ".join(short)) if short else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer; null counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t or "", shingle) for t in texts], dtype="uint64").astype("int64")

    return simhash(text)


class LinkedTree:
    """A BK-tree over different fingerprints that also keeps track of who is linked.

    Fingerprints within ``radius`` of each other end in one component.  A
    search skips subtrees that lie in the component of the fingerprint it
    searches for, so a dense group costs little more than its size.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parent: list[int] = []
        self.uniform: list[bool] = []

    def component(self, node: int) -> int:
        while self.parent[node] != node:
            self.parent[node] = node = self.parent[self.parent[node]]
        return node

    def add(self, value: int) -> None:
        new = len(self.values)
        self.values.append(value)
        self.children.append({})
        self.parent.append(new)
        self.uniform.append(True)
        if not new:
            return
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if self.uniform[node] and self.component(node) == self.component(new):
                continue
            distance = (self.values[node] ^ value).bit_count()
            if distance <= self.radius:
                a, b = sorted((self.component(node), self.component(new)))
                self.parent[b] = a
            below = self.children[node]
            waiting.extend(c for d, c in below.items() if abs(d - distance) <= self.radius)
        node, path = 0, []
        while True:
            path.append(node)
            distance = (self.values[node] ^ value).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = new
                break
            node = self.children[node][distance]
        for node in reversed(path):
            own = self.component(node)
            self.uniform[node] = all(self.uniform[c] and self.component(c) == own for c in self.children[node].values())

    def links(self) -> Iterator[tuple[int, int]]:
        """Each linked fingerprint with the first one of its component."""
        for node in range(len(self.values)):
            first = self.component(node)
            if first != node:
                yield self.values[node], self.values[first]


def links_within(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all different fingerprints up to ``radius`` bits apart.

    Fingerprints that only others connect may have no link of their own, and
    no shard gives more links than it has members.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the radius must be between 0 and {BLOCKS - 1} bits")
    bounds = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    masks = []
    for chosen in combinations(range(BLOCKS), BLOCKS - radius):
        mask = sum((1 << bounds[k + 1]) - (1 << bounds[k]) for k in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fp").bitwiseAND(F.lit(mask))) for n, mask in enumerate(masks)])
    shards = (
        fingerprints.select("fp", F.explode(keys).alias("shard"))
        .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("shard")))
        .where("members > 1")
        .select("shard", "fp")
        .repartition("shard")
        .sortWithinPartitions("shard", "fp")
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, LinkedTree(radius)
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, value in zip(batch["shard"].to_pylist(), batch["fp"].to_numpy().view("uint64").tolist(), strict=True):
                if key != shard:
                    found.extend(tree.links())
                    shard, tree = key, LinkedTree(radius)
                tree.add(value)
            yield _pairs(found)
        yield _pairs(list(tree.links()))

    return shards.mapInArrow(search, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(found, "uint64").reshape(-1, 2).view("int64")
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of all ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``radius`` bits are
    linked; ``component_id`` is the smallest doc_id that links reach, the
    document itself included.  Documents without words have fingerprint 0 and
    are linked like any others.  Copies meet as one fingerprint before any
    comparison.  A null doc_id never names a component that has another.
    """
    pass_few_texts(docs.sparkSession)
    prints = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("least")))
    components = connected_components(links_within(distinct.select("fp"), radius), "a", "b")
    members = cut_lineage(
        distinct.join(components, distinct["fp"] == components["node"], "left").select(
            "fp", "least", F.coalesce("component", "fp").alias("component")
        )
    )
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    names = members.join(named, "component").select(F.col("fp").alias("_fp"), "component_id")
    return prints.join(names, prints["fp"] == names["_fp"]).select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
