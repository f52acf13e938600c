"""Whole Arrow batches of text as NumPy arrays: bytes, words and word windows.

The functions work on many documents at once, so tasks spend their time in
NumPy rather than in a loop over words. A batch is cut into blocks of a
bounded number of bytes first, which bounds the memory of every step; only a
single document longer than the block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

# Words are runs of ASCII letters, digits and all characters beyond ASCII;
# A-Z count as a-z. UTF-8 writes the latter as bytes of 128 and more.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[65:91] = IS_WORD[128:] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(32))
    h *= _BASE
    h ^= h >> np.uint64(29)
    h *= _ODD
    h ^= h >> np.uint64(32)
    return h


_BYTE_CODE = mix(LOWER.astype(np.uint64) + np.uint64(1))


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches holding at most ``limit`` bytes of text, or one document."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + limit, "right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins (and the last ends)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, np.uint64(base))
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes, capital letters counting as small ones."""
    # A byte counts by its place in the block; the inverse power of the run's
    # own place then makes equal runs equal.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers(int(_ODD), len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(int(_ODD), -1, 1 << 64), len(data) + 1)[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a block: hash, first byte, end byte, and each document's range of words.

    The last array has one entry more than there are documents; document
    ``d`` holds the words from entry ``d`` to entry ``d + 1``.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = IS_WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    ends = np.flatnonzero(closes) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, np.zeros(len(offsets), np.int64)
    return hash_runs(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words, whatever documents they belong to."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = hashes[:n].copy()
    for i in range(1, length):
        h *= _ODD
        h += hashes[i : n + i]
    return mix(h)


def spread(offsets: np.ndarray) -> np.ndarray:
    """The document number of every item, given each document's range of items."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
