"""Canonical length-limited Huffman codes, with vectorized coding of blocks of symbols."""

from __future__ import annotations

import numpy as np

LONGEST = 18
BLOCK = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most `longest` bits (package-merge); unused symbols get 0."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit codes of {longest} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    rows, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        ranks = np.argsort(merged, kind="stable")
        rows.append(ranks < len(weights))
        merged = merged[ranks]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take, total = 2 * (len(order) - 1), np.zeros(len(order), np.int64)
    for single in reversed(rows):
        own = int(single[:take].sum())
        total[:own] += 1
        take = 2 * (take - own)
    lengths[order] = total
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    size = lengths[order].astype(np.uint64)
    steps = np.uint64(1) << (np.uint64(LONGEST) - size)
    codes[order] = (np.cumsum(steps) - steps) >> (np.uint64(LONGEST) - size)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(bits, bit offset of each block of BLOCK symbols)."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    word, over = starts >> 6, (starts & 63) + size - 64
    code = codes[ids]
    inside = np.where(over > 0, code >> np.maximum(over, 0).astype(np.uint64), code << np.maximum(-over, 0).astype(np.uint64))
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    bits = np.zeros(int(ends[-1] >> 6) + 1, np.uint64)
    bits[word[heads]] = np.add.reduceat(inside, heads)
    split = np.flatnonzero(over > 0)
    bits[word[split] + 1] += code[split] << (64 - over[split]).astype(np.uint64)
    return bits.astype(">u8").tobytes(), starts[::BLOCK]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For each possible next LONGEST bits: symbol * 32 + code length."""
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    size = lengths[order].astype(np.int64)
    table = np.repeat(order.astype(np.uint32) * np.uint32(32) + size.astype(np.uint32), 1 << (LONGEST - size))
    return np.pad(table, (0, (1 << LONGEST) - len(table)), constant_values=1)


def decode(bits: bytes, offsets: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """All symbols. Blocks are independent, so each step decodes one symbol of every block."""
    data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
    ahead = (data[:-3] << np.uint32(24)) | (data[1:-2] << np.uint32(16)) | (data[2:-1] << np.uint32(8)) | data[3:]
    out, at = np.zeros((BLOCK, len(offsets)), np.uint32), offsets.astype(np.int64)
    last = count - BLOCK * (len(offsets) - 1)
    for k in range(BLOCK if len(offsets) > 1 else count):
        if k == last:
            at = at[:-1]
        found = table[(ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST)]
        out[k, : len(at)] = found >> np.uint32(5)
        at = at + (found & np.uint32(31))
    return out.T.ravel()[:count]
