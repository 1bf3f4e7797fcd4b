"""Documents that share nearly all of their word shingles.

Two sets with a Jaccard similarity of t or more share one of the first few
shingles of each, whatever the order, as long as all sets are sorted alike.
With the rarest shingles first, few other sets share one.  Those that do meet
in a signature tree: its nodes hold the combined bitmaps and the range of
sizes of the sets below, and the tree is traversed against itself, leaving out
pairs of nodes that can't share enough.

This happens twice.  The sets behind each shared shingle are compared by their
bitmaps alone, which gives families of possibly similar sets.  Then each
family, not each shingle, gets the shingles themselves, and every link is
checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.rows import pass_few_texts
from claimlake.llm.words import shingle_hashes
from claimlake.operators.graph import connected_components
from claimlake.session import cut_lineage

#: Shingles are counted in so many counters (as a power of two), sent in so many rows.
COUNTER_BITS, ROWS = 20, 256
#: Children of a tree's node.
FANOUT = 8
#: Sets behind one shingle, and shingles of one family, that a task compares at once; larger groups are cut into blocks.
GROUP_SETS, FAMILY_SHINGLES = 50_000, 10_000_000


def shingles_of(text: str | None, shingle: int) -> np.ndarray:
    """The different hashes of a text's word shingles in ascending order; A-Z count as a-z."""
    parts = list(shingle_hashes((text or "").encode().lower(), shingle))
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, "uint64")


def shingle_levels(texts: DataFrame, shingle: int) -> np.ndarray:
    """How often shingles occur in ``texts``, as the bit length of the count that each of 2^COUNTER_BITS counters has.

    Shingles share counters, so this only serves to sort them.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, "int64")
        for batch in batches:
            hashes = np.concatenate([np.zeros(0, "uint64"), *[shingles_of(t, shingle) for t in batch["text"].to_pylist()]])
            total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype("int64"), minlength=len(total))
        parts = [part.astype("<u4").tobytes() for part in np.minimum(total, 0xFFFFFFFF).reshape(ROWS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(ROWS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, "<u4").astype("int64")
        levels = [np.ceil(np.log2(total + 1)).astype("uint8").tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    counted = texts.select("text").mapInArrow(count, "part int, counts binary").repartition("part")
    rows = sorted(counted.mapInArrow(add, "part int, levels binary").collect())  # 2^COUNTER_BITS bytes in all
    return np.frombuffer(b"".join(bytes(r["levels"]) for r in rows), "uint8") if rows else np.zeros(1 << COUNTER_BITS, "uint8")


def compared(n: int, percent: int) -> tuple[int, int, int]:
    """How many of a set's ``n`` shingles have to be compared, and how many of them a similar set shares.

    Similar sets share one of their first ``narrow`` shingles, and ``some`` of
    their first ``narrow + some - 1``.  Of a smaller set, ``some`` may be less.
    """
    least = (percent * n + 99) // 100  # shared with any similar set
    narrow = n - least + 1
    return narrow, min(narrow, least), least


def signatures(docs: DataFrame, shingle: int, percent: int) -> Column:
    """A struct per text: number of shingles, a key of the set, its rarest shingles, its smallest one and its bitmap.

    ``narrow`` and ``needed`` say how many of the rarest are compared, and how
    many of all of them other sets must have too.
    """
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, shingle))

    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            tokens = shingles_of(text, shingle)
            n = len(tokens)
            if not n:
                out.append((0, None, [], 0, 0, None, None))
                continue
            rarest = np.lexsort((tokens, levels.value[tokens >> np.uint64(64 - COUNTER_BITS)]))
            narrow, some, least = compared(n, percent)
            needed = compared(least, percent)[1]  # by the smallest set that can be similar
            first = tokens[rarest[: narrow + some - 1]].view("int64")
            bits = np.zeros(max(64, 1 << (2 * n - 1).bit_length()), bool)
            bits[(tokens & np.uint64(len(bits) - 1)).astype("int64")] = True
            key, bitmap = xxhash.xxh3_128_digest(tokens.tobytes()), np.packbits(bits, bitorder="little").tobytes()
            out.append((n, key, first, narrow, needed, tokens[:1].view("int64")[0], bitmap))
        return pd.DataFrame(out, columns=["n", "key", "first", "narrow", "needed", "lead", "bits"]).astype({"lead": "Int64"})

    return F.pandas_udf(sign, "n long, key binary, first array<long>, narrow long, needed long, lead long, bits binary")(F.col("text"))


@dataclass
class Node:
    """Sets below a node: their combined bitmap, range of sizes, and fewest bits that one of them sets."""

    bits: int
    width: int
    low: int
    high: int
    fewest: int
    first: int
    children: list[Node] = field(default_factory=list)
    linked: bool = True


def folded(bits: int, width: int, to: int) -> int:
    """A bitmap of ``width`` bits as one of the half, quarter, ... width."""
    while width > to:
        width //= 2
        bits = (bits >> width) | (bits & ((1 << width) - 1))
    return bits


def above(nodes: list[Node]) -> Node:
    width = min(n.width for n in nodes)
    even = all(n.width == width for n in nodes)
    bits = reduce(or_, (folded(n.bits, n.width, width) for n in nodes))
    fewest = min(n.fewest for n in nodes) if even else 0
    return Node(bits, width, min(n.low for n in nodes), max(n.high for n in nodes), fewest, nodes[0].first, nodes, False)


def may_link(a: Node, b: Node, percent: int) -> bool:
    """Whether a set below ``a`` and one below ``b`` can be similar, by the most that they can share."""
    width = min(a.width, b.width)
    x, y = folded(a.bits, a.width, width), folded(b.bits, b.width, width)
    common = (x & y).bit_count()
    shared = min(a.high, b.high)
    for node, bits in ((a, x), (b, y)):
        fewest = node.fewest if node.width == width else 0 if node.children else bits.bit_count()
        shared = min(shared, node.high - max(0, fewest - common))  # every bit that the other side lacks is a shingle it lacks
    union = max(a.low, b.low, a.low + b.low - shared)
    return 100 * shared >= percent * union


class SignatureTree:
    """Links similar sets: each ends in one component with all that similar pairs connect it to.

    ``tokens`` has the shingles of every set; without them the bitmaps decide.
    Pairs of nodes that lie in one component already are left out.
    """

    def __init__(self, sets: list[tuple[int, bytes]], percent: int, tokens: list[np.ndarray] | None = None):
        self.percent, self.tokens = percent, tokens
        self.parent = list(range(len(sets)))
        nodes = []
        for k, (n, bits) in enumerate(sets):
            value = int.from_bytes(bits, "little")
            nodes.append(Node(value, 8 * len(bits), n, n, value.bit_count(), k))
        while len(nodes) > 1:
            nodes = [above(nodes[k : k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
        self.join_within(nodes[0])

    def component(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def in_one(self, node: Node) -> bool:
        """Whether all sets below ``node`` are known to lie in one component."""
        if not node.linked:
            node.linked = all(c.linked for c in node.children) and len({self.component(c.first) for c in node.children}) == 1
        return node.linked

    def join_within(self, node: Node) -> None:
        for child in node.children:
            self.join_within(child)
        for k, a in enumerate(node.children):
            for b in node.children[:k]:
                self.join(a, b)
        self.in_one(node)

    def join(self, a: Node, b: Node) -> None:
        if self.in_one(a) and self.in_one(b) and self.component(a.first) == self.component(b.first):
            return
        if not may_link(a, b, self.percent):
            return
        if a.children or b.children:
            if not a.children or len(b.children) > len(a.children):
                a, b = b, a
            for child in a.children:
                self.join(child, b)
        elif self.tokens is None or self.similar(self.tokens[a.first], self.tokens[b.first]):
            self.parent[self.component(a.first)] = self.component(b.first)

    def similar(self, x: np.ndarray, y: np.ndarray) -> bool:
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= self.percent * (len(x) + len(y) - shared)


def links_in_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the keys of similar sets of one ``shard``, at most one fewer than it has sets.

    ``rows`` has shard, key, n, lead, bits and maybe tokens.
    """
    exact = "tokens" in rows.columns

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []

        def links() -> list[tuple[bytes, bytes]]:
            if len(group) < 2:
                return []
            tokens = [np.frombuffer(r["tokens"], "<u8") for r in group] if exact else None
            tree = SignatureTree([(r["n"], r["bits"]) for r in group], percent, tokens)
            return [(r["key"], group[tree.component(k)]["key"]) for k, r in enumerate(group) if tree.component(k) != k]

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if group and row["shard"] != group[0]["shard"]:
                    found += links()
                    group = []
                group.append(row)
            yield _pairs(found)
        yield _pairs(links())

    near = rows.repartition("shard").sortWithinPartitions("shard", F.octet_length("bits"), "lead")  # similar sets side by side
    return near.mapInArrow(search, "a binary, b binary")


def _pairs(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)], ["a", "b"])


def _in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """``rows`` with a ``shard`` for each pair of the ``blocks`` that a group is cut into, so that any two rows meet."""
    own = F.pmod(F.xxhash64("key"), F.col("_blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda k: (k != own) | (F.col("_blocks") == 1))
    spread = rows.withColumn("_blocks", blocks.cast("long")).withColumn("_other", F.explode(others))
    return spread.withColumn("shard", F.xxhash64(group, F.least(own, "_other"), F.greatest(own, "_other"))).drop("_blocks", "_other", group)


def similar_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 80, group_sets: int = GROUP_SETS, family_shingles: int = FAMILY_SHINGLES
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of all ``docs`` (doc_id, text).

    Two documents are linked when their sets of word shingles have a Jaccard
    similarity of ``percent`` or more.  ``component_id`` is the smallest doc_id
    that links reach, the document itself included.  A-Z count as a-z, words
    end at ASCII blanks, and a text with fewer words than a shingle has is one
    shingle.  Documents without words are linked with nothing.  A null doc_id
    never names a component that has another; other columns are ignored.
    """
    pass_few_texts(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    text_hash = F.xxhash64("text")
    signed = cut_lineage(docs.select("doc_id", text_hash.alias("h"), signatures(docs, shingle, percent).alias("s")).select("doc_id", "h", "s.*"))
    some = signed.where(F.col("key").isNotNull())
    named = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "h")).alias("of")
    same = [F.first(c).alias(c) for c in ("n", "first", "narrow", "needed", "lead", "bits")]
    sets = cut_lineage(some.groupBy("key").agg(*same, named).select("key", "n", "first", "narrow", "needed", "lead", "bits", "of.doc_id", "of.h"))

    behind = Window.partitionBy("token")
    tokens = sets.select(F.xxhash64("key").alias("id"), "narrow", "needed", F.posexplode("first").alias("place", "token"))
    shared = tokens.withColumn("members", F.count(F.lit(1)).over(behind)).where("members > 1")
    enough = shared.withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("id"))).where("shared >= needed and place < narrow")
    counted = enough.select("id", F.count(F.lit(1)).over(behind).alias("members"), F.bit_xor("id").over(behind).alias("ids")).where("members > 1")
    # The same sets often lie behind many shingles; they are compared once.
    different = counted.withColumn("group", F.xxhash64("members", "ids")).repartition("id").dropDuplicates(["id", "group"])
    bitmaps = sets.select(F.xxhash64("key").alias("id"), "key", "n", "lead", "bits")
    groups = _in_blocks(different.join(bitmaps, "id"), "group", F.ceil(F.col("members") / group_sets)).drop("members", "ids", "id")
    family = connected_components(links_in_groups(groups, percent), "a", "b").withColumnRenamed("node", "key")

    members = sets.drop("first", "narrow", "needed").join(family, "key").withColumn("total", F.sum("n").over(Window.partitionBy("component")))
    texts = docs.withColumn("h", text_hash).withColumnRenamed("doc_id", "id")
    found = texts.join(members, F.col("id").eqNullSafe(F.col("doc_id")) & (texts["h"] == members["h"])).select("component", "total", "key", "n", "lead", "bits", "text")

    @F.pandas_udf("binary")
    def tokens_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles_of(t, shingle).tobytes() for t in texts], dtype=object)

    families = _in_blocks(found.withColumn("tokens", tokens_of("text")).drop("text"), "component", F.ceil(F.col("total") / family_shingles)).drop("total")
    linked = connected_components(links_in_groups(families, percent), "a", "b").withColumnRenamed("node", "key")

    owners = cut_lineage(sets.select("key", "doc_id").join(linked, "key", "left").withColumn("component", F.coalesce("component", "key")))
    names = owners.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = owners.join(names, "component").select("key", "component_id")
    named_docs = some.select("doc_id", "n", "key").join(ids, "key").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return named_docs.unionByName(signed.where(F.col("key").isNull()).select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
