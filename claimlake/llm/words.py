"""Splitting text into words and hashing runs of them inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

WHITE = b" \t\n\x0b\x0c\r"
REMEMBERED = 250_000


def word_blocks(data: bytes, overlap: int, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data`` in lists that cover about ``block`` bytes each.

    Every list after the first starts with the last ``overlap`` words of what
    came before, so windows of ``overlap + 1`` words are each seen once and a
    text of any length needs the memory of one block.  No words: no lists.
    """
    carried: list[bytes] = []
    start = 0
    while start < len(data):
        end = min(len(data), start + block)
        while end < len(data) and data[end] not in WHITE:
            end += 1
        words = data[start:end].split()
        if words:
            words = carried + words
            yield words
            carried = words[-overlap:] if overlap else []
        start = end


class _Hashes(dict):
    """Hashes of the words met so far; starts anew when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value


_HASHES = _Hashes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(data: bytes, shingle: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``shingle`` words in ``data``, a block of text at a time.

    Fewer words make one run; no words give nothing.
    """
    short, found = np.zeros(0, "uint64"), False
    for words in word_blocks(data, shingle - 1):
        h = np.fromiter(map(_HASHES.__getitem__, words), "uint64", len(words))
        n = len(h) - shingle + 1
        if n < 1:
            short = h
            continue
        mixed = h[:n].copy()
        for k in range(1, shingle):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
        found = True
        yield mix(mixed)
    if len(short) and not found:
        yield np.array([xxhash.xxh64_intdigest(short.tobytes())], "uint64")
