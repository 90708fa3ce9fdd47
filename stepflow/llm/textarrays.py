"""Whole texts as NumPy arrays: bounded slices of Arrow batches, word hashes and word windows.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return). Hashes are 64 bits wide and equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5
HASHED_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit constants."""
    count = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(count * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


_SYMBOL = seeded(256, 1)
_SYMBOL[_SPACE] = 0
_ORDER = seeded(SHINGLE_WORDS, 2)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        base = np.full(max(n, 4096), 0x5851F42D4C957F2D, np.uint64)
        base[0] = 1
        _powers = np.multiply.accumulate(base)
    return _powers[:n]


def inverse_powers(n: int) -> np.ndarray:
    """Multiplying by these undoes a multiplication by powers(n), modulo 2**64."""
    global _inverse
    if len(_inverse) < n:
        base = np.full(max(n, 4096), pow(int(powers(2)[1]), -1, 1 << 64), np.uint64)
        base[0] = 1
        _inverse = np.multiply.accumulate(base)
    return _inverse[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets. A NULL is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each slice holds about `limit` text bytes, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def word_hashes(data: np.ndarray, ends: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, its first byte, index of each text's first word, with the total last)."""
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    begin = ~space
    begin[1:] &= space[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    begin[heads] = ~space[heads]
    starts = np.flatnonzero(begin)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(ends), np.int64)
    hashes = np.empty(len(starts), np.uint64)
    # Some words at a time: each byte counts by its place among them, which the place of its word's first byte then undoes.
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), HASHED_BYTES)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        some = data[starts[a] : starts[b] if b < len(starts) else len(data)]
        heads = starts[a:b] - starts[a]
        hashes[a:b] = np.add.reduceat(_SYMBOL[some] * powers(len(some)), heads) * inverse_powers(HASHED_BYTES)[heads]
    return mix(hashes), starts, np.searchsorted(starts, ends)


def windows(hashes: np.ndarray) -> np.ndarray:
    """Hash of the five words that start at each word; windows may cross texts, so callers cut them."""
    n = len(hashes) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * _ORDER[0]
    for k in range(1, SHINGLE_WORDS):
        total += hashes[k : k + n] * _ORDER[k]
    return mix(total)


def shingle_set(hashes: np.ndarray, five: np.ndarray, a: int, b: int) -> np.ndarray:
    """Sorted distinct shingles of the words [a, b): a short text is one shingle, no words give none."""
    if b - a >= SHINGLE_WORDS:
        return np.unique(five[a : b - SHINGLE_WORDS + 1])
    if b == a:
        return np.zeros(0, np.uint64)
    return mix(np.array([(hashes[a:b] * _ORDER[: b - a]).sum() + np.uint64(b - a)], np.uint64))
