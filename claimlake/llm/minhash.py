"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once.  The top bits of the hash choose a bin, and
a bin keeps the smallest hash it gets.  Empty bins borrow from a full bin that
a fixed random walk of their own finds, which keeps estimates unbiased.  Only
the lowest bits of every bin are stored; the estimate corrects for bins that
agree by chance.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.llm.words import mix, shingle_hashes

#: Bins per document as a power of two, and bits stored of each: 128 bytes in all.
BIN_BITS, KEPT_BITS = 9, 2
BINS = 1 << BIN_BITS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Steps of the random walks that are worked out ahead.
STEPS = 680


def _walk(bins: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Where the walks of empty ``bins`` look at the given steps."""
    start = bins.astype("uint64") << np.uint64(40)
    return (mix(start + steps.astype("uint64") + np.uint64(1)) >> np.uint64(64 - BIN_BITS)).astype("int64")


@functools.lru_cache(1)
def _walks() -> np.ndarray:
    return _walk(np.arange(BINS)[:, None], np.arange(STEPS))


def smallest_hashes(text: str, shingle: int = 5) -> np.ndarray:
    """The smallest shingle hash of each bin, ``EMPTY`` where there is none.

    A text with fewer words than a shingle has is one shingle, and a text
    without words counts as one empty shingle.
    """
    bins = np.full(BINS, EMPTY)
    found = False
    for hashes in shingle_hashes(text.encode(), shingle):
        np.minimum.at(bins, hashes >> np.uint64(64 - BIN_BITS), hashes)
        found = True
    if not found:
        one = np.uint64(xxhash.xxh64_intdigest(b""))
        bins[int(one >> np.uint64(64 - BIN_BITS))] = one
    return bins


def fill_empty(bins: np.ndarray) -> np.ndarray:
    """``bins`` with every empty one taking over the full bin its walk meets first."""
    full = bins != EMPTY
    if full.all():
        return bins
    if full.sum() == 1:
        return np.full(BINS, bins[full][0])
    out, empty, step, ahead = bins.copy(), np.flatnonzero(~full), 0, 8
    while empty.size:
        to = _walks()[empty, step : step + ahead] if step + ahead <= STEPS else _walk(empty[:, None], np.arange(step, step + ahead))
        met = full[to]
        first = met.argmax(axis=1)
        rows = np.arange(len(empty))
        ends = met[rows, first]
        out[empty[ends]] = bins[to[rows, first]][ends]
        empty, step, ahead = empty[~ends], step + ahead, 4 * ahead
    return out


def fingerprint_of(text: str, shingle: int = 5) -> bytes:
    """Packed low bits of all bins.

    The hashes are mixed with the number of their bin first: otherwise one
    hash that fills many bins would agree by chance in all of them or none.
    """
    own = np.arange(BINS, dtype="uint64") << np.uint64(32)
    low = mix(fill_empty(smallest_hashes(text, shingle)) ^ own).astype("uint8")
    return np.packbits((low[:, None] >> np.arange(KEPT_BITS, dtype="uint8")) & 1).tobytes()


def likeness_of(a: bytes, b: bytes) -> float:
    """Estimated share of shingles that two texts have in common, 0 to 1."""
    differ = np.unpackbits(np.frombuffer(a, "uint8") ^ np.frombuffer(b, "uint8")).reshape(BINS, KEPT_BITS).any(axis=1)
    chance = 0.5**KEPT_BITS
    return float(max(0.0, (1 - differ.mean() - chance) / (1 - chance)))


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """Fingerprint of a text column as binary; null counts as empty, equal texts get equal ones."""

    @F.pandas_udf("binary")
    def minhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t or "", shingle) for t in texts], dtype=object)

    return minhash(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated shingle overlap of two fingerprint columns; null if either is."""

    @F.pandas_udf("double")
    def compare(xs: pd.Series, ys: pd.Series) -> pd.Series:
        pairs = zip(xs, ys, strict=True)
        return pd.Series([None if x is None or y is None else likeness_of(x, y) for x, y in pairs], dtype="float64")

    return compare(a, b)
