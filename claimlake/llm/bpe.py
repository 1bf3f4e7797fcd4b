"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The encoder does not replay merges.  It walks a piece of text from left to
right, takes the longest vocabulary token there and keeps it only if merging
could have left that token and the one before it side by side.  Otherwise it
tries the next shorter token, and when none is left it steps back one token.
A position that failed once is never entered again, so the work is linear in
the length of the piece, and the result equals that of merging by priority.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.rows import pass_few_texts

#: How byte-level tokenizers cut text before merging.  White space is spelled out because
#: ``\s`` would also take four control characters.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same rule for texts of ASCII characters only, which a simpler pattern splits faster.
ASCII_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
#: Distinct pieces whose ids a task remembers, and the longest such piece.
REMEMBERED, REMEMBERED_CHARS = 250_000, 64
LONG_TEXT = 1 << 20


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def printable_bytes() -> dict[str, str]:
    """Characters that stand for bytes in a vocabulary file, each with that byte as a Latin-1 character.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from code point 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    return {chr(b): chr(b) for b in shown} | {chr(256 + n): chr(b) for n, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes text to token ids and back, from the JSON text of a tokenizer file."""

    def __init__(self, spec: str):
        described = json.loads(spec)
        model, self.special = described["model"], {t["content"]: t["id"] for t in described["added_tokens"]}
        if described["pre_tokenizer"].get("type") != "ByteLevel" or described["normalizer"]:
            raise ValueError("only byte-level vocabularies without a normalizer are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in described["added_tokens"]):
            raise ValueError("special tokens that take up neighbouring text are not supported")
        raw = printable_bytes()
        self.text_of = {i: "".join(map(raw.__getitem__, t)) for t, i in model["vocab"].items() if t not in self.special}
        self._number_tokens(model)
        self._index_offsets()
        self.pieces, self.ascii_pieces = regex.compile(PIECES), re.compile(ASCII_PIECES, re.ASCII)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.known = _Known(self)

    def _number_tokens(self, model: dict) -> None:
        """Numbers tokens by the order in which merging makes them: single bytes first."""
        raw = printable_bytes()
        order = {t: n for n, t in enumerate(sorted(t for t in self.text_of.values() if len(t) == 1))}
        self.halves: list[tuple[int, int]] = [(n, n) for n in range(len(order))]
        self.joined: dict[tuple[int, int], int] = {}
        for pair in model["merges"]:
            left, right = ("".join(map(raw.__getitem__, t)) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            if left + right not in order:
                order[left + right] = len(order)
                self.halves.append((order[left], order[right]))
            self.joined.setdefault((order[left], order[right]), order[left + right])
        ids = {t: i for i, t in self.text_of.items()}
        self.ids = [ids[t] for t in order]
        self.sizes = [len(t) for t in order]
        self.shorter = [next((order[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in order), -1) for t in order]
        self.matcher = ahocorasick.Automaton()
        for t, n in order.items():
            self.matcher.add_word(t, n)
        self.matcher.make_automaton()
        self.compatible = functools.lru_cache(1 << 16)(self._compatible)

    def _index_offsets(self) -> None:
        """One buffer with the bytes of all tokens, and where each id starts in it."""
        size = 1 + max([*self.text_of, *self.special.values()])
        parts = [self.text_of.get(i, "").encode("latin-1") for i in range(size)]
        for content, i in self.special.items():
            parts[i] = content.encode()
        self.buffer = np.frombuffer(b"".join(parts), np.uint8)
        self.lengths = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging can end with ``left`` next to ``right``.

        Undoes the merges inside both tokens, latest first.  If the two inner
        ends could have merged before one of those merges took place, the pair
        would have been cut elsewhere.
        """
        before = len(self.halves)
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            if self.sizes[max(left, right)] == 1:
                return True
            if left > right:
                before, left = left, self.halves[left][1]
            else:
                before, right = right + 1, self.halves[right][0]

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece as little-endian 32-bit integers."""
        data = piece.encode().decode("latin-1")
        longest = [-1] * (len(data) + 1)
        sizes, shorter, compatible = self.sizes, self.shorter, self.compatible
        for end, n in self.matcher.iter(data):
            longest[end + 1 - sizes[n]] = n  # matches come by their ends, so the last one is the longest
        open_at, taken, at = bytearray(b"\1" * (len(data) + 1)), [], 0
        token = longest[0]
        while at < len(data):
            end = at + sizes[token]
            if open_at[end] and (not taken or compatible(taken[-1], token)):
                taken.append(token)
                at, token = end, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                open_at[at] = 0
                token = taken.pop()
                at -= sizes[token]
        return array("I", [self.ids[n] for n in taken]).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text; special tokens written out in it become their ids."""
        if self.cut and any(s in text for s in self.special):
            parts = self.cut(text)
            return b"".join(
                array("I", [self.special[p]]).tobytes() if n % 2 else self._plain(p) for n, p in enumerate(parts)
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        rule = self.ascii_pieces if text.isascii() else self.pieces
        pieces = rule.findall(text) if len(text) < LONG_TEXT else (m.group() for m in rule.finditer(text))
        return b"".join(map(self.known.__getitem__, pieces))

    def decode(self, packed: bytes, block: int = 1 << 18) -> str:
        """Text of packed ids, copied from the token buffer block by block."""
        ids = np.frombuffer(packed, "<u4")
        out = []
        for part in (ids[k : k + block] for k in range(0, len(ids), block)):
            lengths = self.lengths[part]
            shift = self.starts[part] - (np.cumsum(lengths) - lengths)
            out.append(self.buffer[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(out).decode("utf-8", "replace")


class _Known(dict):
    """Ids of the pieces met so far; starts anew when full."""

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        packed = self.codec.encode_piece(piece)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


@functools.lru_cache(2)
def _codec(spec: str) -> BytePairCodec:
    return BytePairCodec(spec)


def load(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Reads a tokenizer file on the driver and sends its text, a few MB, to the executors."""
    pass_few_texts(spark)
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, tokenizer: Broadcast) -> Column:
    """Ids of the whole text as binary: little-endian unsigned 32-bit integers.

    Null counts as the empty text, which has no ids.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        codec = _codec(tokenizer.value)
        return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return ids(text)


def decode(packed: Column, tokenizer: Broadcast) -> Column:
    """Text of ids packed as ``encode`` does, special tokens included; null stays null."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        codec = _codec(tokenizer.value)
        return pd.Series([None if r is None else codec.decode(r) for r in rows], dtype=object)

    return text(packed)
