"""Packing token ids into fixed-width rows for training.

Documents are cut into segments of at most one row.  Full segments are rows
already; the others are packed by best fit in order of decreasing length,
each into the fullest open row that still has room.  A segment tree over the
possible amounts of free room finds that row in a number of steps that
depends on the row width alone.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from claimlake.llm.rows import pass_few_texts

#: How the vocabulary's tokenizer cuts text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks that are too long for this pattern.
LONG_BLANKS = regex.compile(r"\p{White_Space}{50000,}")

#: Tokens that a task gathers before it packs them: the bound on its memory.
GATHERED = 1 << 22
#: Packed rows handed back to Spark at a time.
ROWS_OUT = 512

SCHEMA = (
    "task int, row long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)
_ARROW = pa.schema(
    [
        ("task", pa.int32()),
        ("row", pa.int64()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int64())),
    ]
)


class FreeRoom:
    """Open rows by free room, in a segment tree whose nodes count the rows below them."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (room, row) with the least room that is at least ``need``."""
        node, count = need + self.leaves, self.count
        while not count[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: Iterable[int], width: int) -> list[list[int]]:
    """Positions of ``lengths`` grouped into rows of at most ``width``; ties in given order."""
    lengths = list(lengths)
    rows: list[list[int]] = []
    free = FreeRoom(width)
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = free.take_tightest(lengths[item])
        if found is None:
            found = width, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(item)
        if room > lengths[item]:
            free.add(room - lengths[item], row)
    return rows


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Reads a file of byte-pair ranks on the driver and sends its text, about 1 MB, to the executors.

    Without a path it is the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    pass_few_texts(spark)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(1)
def _encoding(ranks: str) -> tiktoken.Encoding:
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=tokens, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text.  Very long blank runs are encoded on their own, as the pattern for pieces can't match them."""
    ids, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last blank belongs to the next piece
        ids += encoding.encode_ordinary(text[start : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def pack_documents(
    docs: DataFrame, ranks: Broadcast, width: int = 2048, end_id: int = 50256, id_type: str = "uint16"
) -> DataFrame:
    """Token ids of all ``docs`` (doc_id, text) packed into rows of ``width`` ids.

    Every document ends with ``end_id``, so empty and null texts take part
    too; unused room at the end of a row holds ``end_id`` as well.  Names of
    special tokens in a text are ordinary text.  Documents
    longer than a row go on in other rows: nothing is cut off, and sorting
    the segments of a document by offset gives back its ids.  Rows with the
    same doc_id stay separate segments, and a null doc_id stays null.  Tasks
    pack what they read, without a shuffle, ``GATHERED`` tokens at a time.

    Returns one row per packed sequence: ``task`` and ``row`` number it;
    ``input_ids`` holds ``width`` little-endian integers of ``id_type``, so
    the column read in order is the id matrix; ``position_ids``, of the same
    shape, starts at 0 in every segment; ``cu_seqlens`` holds the segment
    bounds, from 0 to the number of used ids; ``doc_ids`` and ``doc_offsets``
    say which document each segment is from and where in it the segment
    starts.
    """
    kind = np.dtype(id_type).newbyteorder("<")
    if max(end_id, width) > np.iinfo(kind).max:
        raise ValueError(f"{id_type} can't hold the id {end_id} or the position {width}")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding = _encoding(ranks.value)
        task, made, held = TaskContext.get().partitionId(), 0, 0
        segments: list[tuple[int | None, int, np.ndarray]] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encode(encoding, text.as_py() or ""), end_id], "uint32")
                if ids.max() > np.iinfo(kind).max:
                    raise ValueError(f"{id_type} can't hold the ids of this vocabulary")
                ids = ids.astype(kind)
                for start in range(0, len(ids), width):
                    segments.append((doc_id, start, ids[start : start + width]))
                    held += len(segments[-1][2])
                    if held >= GATHERED:
                        yield from _rows(segments, width, end_id, kind, task, made)
                        made, held, segments = made + len(segments), 0, []
        yield from _rows(segments, width, end_id, kind, task, made)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _rows(segments, width: int, end_id: int, kind: np.dtype, task: int, first: int) -> Iterator[pa.RecordBatch]:
    """Record batches of packed rows, numbered from ``first``."""
    rows = best_fit_decreasing([len(s[2]) for s in segments], width)
    for start in range(0, len(rows), ROWS_OUT):
        out = []
        for number, members in enumerate(rows[start : start + ROWS_OUT], first + start):
            ids, positions = np.full(width, end_id, kind), np.zeros(width, kind)
            bounds = [0]
            for ids_of in (segments[m][2] for m in members):
                end = bounds[-1] + len(ids_of)
                ids[bounds[-1] : end] = ids_of
                positions[bounds[-1] : end] = np.arange(len(ids_of))
                bounds.append(end)
            out.append(
                {
                    "task": task,
                    "row": number,
                    "input_ids": ids.tobytes(),
                    "position_ids": positions.tobytes(),
                    "cu_seqlens": bounds,
                    "doc_ids": [segments[m][0] for m in members],
                    "doc_offsets": [segments[m][1] for m in members],
                }
            )
        yield pa.RecordBatch.from_pylist(out, _ARROW)
