"""Which conversations begin alike: their trie of shared openings.

Conversations are sorted as sequences of turns, so all that share an opening
lie side by side.  In a block of them, neighbours are joined by union-find in
descending order of how many turns they share: every join makes a branching
node, and what lies between two of them is a chain of nodes with one child.
Nodes that reach the edge of a block may go on in the next one.  Their parts
carry a key made from their turns and are added up afterwards.

A conversation needs about 40 bytes a turn in a task, whatever its texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.session import cut_lineage

#: Bytes that stand for a turn in a path.
STEP = 16
#: Turns that a block holds before it is closed, and ids of equal conversations in one row.
BLOCK_TURNS, IDS = 100_000, 20_000

RUN = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("conv_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])
PART = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("place", pa.int64()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64()))]
)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


@dataclass
class Path:
    """A sequence of turns, the bytes of its first k turns for every k, and who has it."""

    steps: bytes
    bytes_to: list[int]
    conv_id: int
    n: int
    ends: str

    @property
    def turns(self) -> int:
        return len(self.steps) // STEP

    def keys(self) -> list[bytes]:
        """A key for each of its openings, the empty one first."""
        h = hashlib.md5()
        out = [h.digest()]
        for at in range(0, len(self.steps), STEP):
            h.update(self.steps[at : at + STEP])
            out.append(h.digest())
        return out


def shared_turns(a: Path, b: Path) -> int:
    """Number of turns with which both begin."""
    low, high = 0, min(a.turns, b.turns)
    while low < high:
        middle = (low + high + 1) // 2
        if a.steps[: STEP * middle] == b.steps[: STEP * middle]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Component:
    """Neighbouring paths joined so far.  Its top node is the deepest opening they all share."""

    depth: int
    first: int
    last: int
    conv_id: int
    n_convs: int
    n_leaves: int
    ends: str | None
    saved_below: int = 0
    children: list[dict] = field(default_factory=list)


def grow(paths: list[Path]) -> list[dict]:
    """All nodes of the trie of different ``paths`` in ascending order, as rows of ``PART``."""
    rows: list[dict] = []
    edges = {0: paths[0].keys(), len(paths) - 1: paths[-1].keys()}

    def finish(part: Component, above: int) -> Component:
        """Writes the nodes of ``part`` from its top up to below depth ``above``, and returns the node there."""
        sizes = paths[part.first].bytes_to
        keys = edges.get(part.first if part.first == 0 else part.last)  # those of a node that may go on in another block
        waiting, saved = part.children, part.saved_below
        for depth in range(part.depth, above, -1):
            for child in waiting:
                child.update({"parent_key": keys[depth]} if keys else {"parent_conv_id": part.conv_id})
            saved += (part.n_convs - 1) * (sizes[depth] - sizes[depth - 1]) if depth else 0
            top = depth == part.depth
            row = {"key": keys[depth] if keys else None, "conv_id": part.conv_id, "depth": depth, "n_convs": part.n_convs}
            row |= {"n_children": len(waiting), "n_leaves": part.n_leaves, "saved_tokens": saved, "ends_sha256": part.ends if top else None}
            rows.append(row)
            waiting = [row]
        return Component(above, part.first, part.last, part.conv_id, part.n_convs, part.n_leaves, None, saved, waiting)

    parts = [Component(p.turns, k, k, p.conv_id, p.n, 1, p.ends) for k, p in enumerate(paths)]
    owner = list(range(len(paths)))

    def find(k: int) -> int:
        while owner[k] != k:
            owner[k] = k = owner[owner[k]]
        return k

    shared = [shared_turns(a, b) for a, b in zip(paths, paths[1:], strict=False)]
    for k in sorted(range(len(shared)), key=lambda k: -shared[k]):
        left, right = find(k), find(k + 1)
        node = parts[left] if parts[left].depth == shared[k] else finish(parts[left], shared[k])
        other = finish(parts[right], shared[k])
        node.n_leaves = other.n_leaves + (node.n_leaves if node.children else 0)
        node.children += other.children
        node.saved_below += other.saved_below
        node.n_convs += other.n_convs
        node.conv_id = min(node.conv_id, other.conv_id)
        node.last = other.last
        parts[left], owner[right] = node, left
    finish(parts[find(0)], -1)
    return rows


def correct(before: Path, after: Path) -> list[dict]:
    """What the parts of the nodes that two neighbouring blocks share count twice, as rows that take it off."""
    shared, keys = shared_turns(before, after), after.keys()
    rows = []
    for depth in range(shared + 1):
        above = before.bytes_to[max(depth - 1, 0)]
        row = {"key": keys[depth], "parent_key": keys[depth - 1] if depth else None, "depth": depth, "n_convs": 0}
        row |= {"n_children": -int(depth < shared), "n_leaves": -int(shared == before.turns), "saved_tokens": before.bytes_to[shared] - above}
        rows.append(row)
    return rows


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversations as runs of equal ones, with their ids as text."""
    run: dict | None = None
    ids: list[int] = []

    def closed() -> dict:
        return run | {"n": len(ids), "ids": ",".join(map(str, ids))}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if run and (row["path"] != run["path"] or len(ids) == IDS):
                out.append(closed())
                run = None
            if not run:
                run, ids = row, []
            ids.append(row["conv_id"])
        yield pa.RecordBatch.from_pylist(out, RUN)
    if run:
        yield pa.RecordBatch.from_pylist([closed()], RUN)


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[Path]:
    """Sorted runs as different paths; the ids of equal conversations are hashed as they come."""
    path, digest = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if path and row["path"] == path.steps:
                digest.update(b"," + row["ids"].encode())
                path.n += row["n"]
                continue
            if path:
                path.ends = digest.hexdigest()
                yield path
            digest = hashlib.sha256(row["ids"].encode())
            path = Path(row["path"], list(accumulate(row["sizes"], initial=0)), row["conv_id"], row["n"], "")
    if path:
        path.ends = digest.hexdigest()
        yield path


def _edge(path: Path, place: int) -> dict:
    return {"place": place, "path": path.steps, "sizes": path.bytes_to}


def _parts(batches: Iterable[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a task's paths block by block, and its first and last path."""
    task = TaskContext.get().partitionId()
    block: list[Path] = []
    last, turns = None, 0

    def closed() -> list[dict]:
        return grow(block) + (correct(last, block[0]) if last else [_edge(block[0], 2 * task)])

    for path in _paths(batches):
        if turns > block_turns:
            yield pa.RecordBatch.from_pylist(closed(), PART)
            last, block, turns = block[-1], [], 0
        block.append(path)
        turns += path.turns + 1
    if block:
        yield pa.RecordBatch.from_pylist([*closed(), _edge(block[-1], 2 * task + 1)], PART)


def _between_tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections between each task's last path and the next task's first, from both in order."""
    before = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            path = Path(row["path"], row["sizes"], 0, 0, "")
            if row["place"] % 2 == 0 and before:
                out += correct(before, path)
            before = path
        yield pa.RecordBatch.from_pylist(out, PART)


def prefix_tree(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """All nodes of the trie of conversations in ``turns`` (conv_id long, turn, role, text).

    A node is an opening: the first ``depth`` turns of one or more
    conversations, compared by role and text.  The root is the empty opening.
    Columns, all long but the last:

    * ``conv_id``: smallest conversation with this opening; ``parent_conv_id``
      that of the opening one turn shorter, null at the root;
    * ``n_convs``: conversations with this opening; ``n_children``: different
      next turns; ``n_leaves``: openings at or below it that nothing continues;
    * ``saved_tokens``: bytes of text that need not be read again if openings
      at or below it are processed once;
    * ``ends_sha256``: hash of the ids, ascending and joined by commas, of the
      conversations that end here.

    Turns are ordered by ``turn``, null first, and equal numbers by their
    contents.  A null role or text counts as empty; a row without either adds
    no turn and only makes its conversation known.  Rows without a conv_id
    are left out, and no conversation gives no node.  Other columns are
    ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn").isNotNull(), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    some = F.col("role").isNotNull() | F.col("text").isNotNull()
    known = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(some, turn))).alias("turns"))
    paths = known.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("path"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"),
    )
    runs = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_runs, _ddl(RUN))
    in_order = runs.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
    parts = cut_lineage(in_order.mapInArrow(lambda batches: _parts(batches, block_turns), _ddl(PART)))
    edges = parts.where(F.col("place").isNotNull()).repartition(1).sortWithinPartitions("place")  # two rows a task
    nodes = parts.where(F.col("place").isNull()).unionByName(edges.mapInArrow(_between_tasks, _ddl(PART)))
    open_nodes = nodes.where(F.col("key").isNotNull()).groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent_key", "depth", "ends_sha256")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS]
    )
    closed = nodes.where(F.col("key").isNull())
    waiting = closed.where(F.col("parent_key").isNotNull()).drop("parent_conv_id").unionByName(open_nodes, allowMissingColumns=True)
    parents = open_nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    placed = waiting.join(parents, "parent_key", "left").select(*NODE)
    all_nodes = placed.unionByName(closed.where(F.col("parent_key").isNull()).select(*NODE))
    return all_nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
