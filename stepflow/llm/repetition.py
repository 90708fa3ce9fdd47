"""Repetition rules: how much of a text is made of passages that the same text holds elsewhere.

A suffix array over the words of each text, with the longest common prefix of neighbouring suffixes,
gives for every position the longest passage that also starts somewhere else in the text. The union
of these maximal repeats and the longest of them decide. Suffixes whose first five words occur once
can repeat nothing of that length, so only the others are sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stepflow.llm.textarrays import SHINGLE_WORDS, mix, powers, seeded, slices, text_bytes, windows, word_hashes

LONG_REPEAT = 10
MOST_COVERED_PERCENT = 10
TOO_LONG_REPEAT = 50

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CODES = seeded(256, 21)
_COLUMNS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_percent double, longest_repeat long"


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rank of each key among the distinct keys, whether the key occurs twice or more)."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank, single = np.empty(len(keys), np.int64), np.ones(len(keys), bool)
    rank[order] = np.cumsum(new) - 1
    single[:-1] = new[1:]
    again = np.empty(len(keys), bool)
    again[order] = ~(new & single)
    return rank, again


def longest_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, length in words of the longest passage that starts there and elsewhere in its text).

    keys[i] identifies the text and the five words from position i on; positions where no five words
    of one text start have keys of their own. Lengths are rounded down to a multiple of five words.
    """
    rank, again = _groups(keys)
    at = np.flatnonzero(again)
    if not len(at):
        return at, at
    ranks, step, open_ = [rank], SHINGLE_WORDS, at
    while len(open_):  # prefix doubling: rank[i] comes to stand for twice as many words
        ahead = np.minimum(open_ + step, len(keys))
        pairs = np.stack([rank[open_], np.append(rank, -1)[ahead]], 1)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        new = np.ones(len(order), bool)
        new[1:] = (pairs[order[1:]] != pairs[order[:-1]]).any(1)
        first = np.maximum.accumulate(np.where(pairs[order][:, 0] != np.roll(pairs[order][:, 0], 1), np.arange(len(order)), 0))
        # The place inside the old group refines a rank; spreading the ranks keeps groups in order.
        rank = rank * (len(keys) + 1)
        rank[open_[order]] += np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) - first
        rank, again = _groups(rank)
        ranks.append(rank)
        open_, step = open_[again[open_]], 2 * step
    suffixes = at[np.argsort(rank[at])]
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        known = np.append(ranks[level], [-1, -2])
        same = known[np.minimum(left, len(keys))] == known[np.where(right < len(keys), right, len(keys) + 1)]
        reach = SHINGLE_WORDS << level
        common[same] += reach
        left[same] += reach
        right[same] += reach
    longest = np.maximum(np.append(common, 0), np.append(0, common))
    return suffixes, longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in one of the spans."""
    edges = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + lengths, minlength=n + 1)[: n + 1]
    return np.cumsum(edges)[:n] > 0


def _repeated_lines(data: np.ndarray, ends: np.ndarray, has_word: np.ndarray) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    out = np.zeros(len(ends) - 1, np.int64)
    if not len(data):
        return out
    starts = np.unique(np.concatenate([ends[:-1][ends[:-1] < len(data)], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    codes = np.where(data == 10, np.uint64(0), _CODES[data])
    hashes = np.add.reduceat(codes * powers(int(lengths.max()))[place], starts)
    text = np.searchsorted(ends, starts, "right") - 1
    full = np.add.reduceat(has_word.astype(np.int64), starts) > 0
    keys = np.stack([text[full], hashes[full].view(np.int64)], 1)
    total = np.bincount(text[full], minlength=len(out))
    distinct = np.bincount(np.unique(keys, axis=0)[:, 0], minlength=len(out)) if len(keys) else 0
    return total - distinct


def _measured(batches):
    for batch in slices(batches):
        data, ends = text_bytes(batch.column("text"))
        hashes, _, first = word_hashes(data, ends, lower=False)
        per_text = lambda flags, cuts: np.diff(np.append(0, np.cumsum(flags))[cuts])
        words = np.diff(first)
        text = np.repeat(np.arange(len(words)), words)
        solid = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
        five = mix(np.arange(len(hashes), dtype=np.uint64) + np.uint64(1 << 40))
        whole = np.arange(len(hashes)) + SHINGLE_WORDS <= first[1:][text]
        found = windows(hashes)
        five[: len(found)] = np.where(whole[: len(found)], mix(found + text[: len(found)].astype(np.uint64)), five[: len(found)])
        at, length = longest_repeats(five)
        repeated = _covered(at, np.full(len(at), SHINGLE_WORDS), len(hashes))
        long = length >= LONG_REPEAT
        passages = _covered(at[long], length[long], len(hashes))
        longest = np.zeros(len(words), np.int64)
        np.maximum.at(longest, text[at], length)
        columns = [
            batch.column("id"), pa.array(words), pa.array(per_text(solid & ((data & 0xC0) != 0x80), ends)), pa.array(per_text(_SYMBOLS[data], ends)),
            pa.array(_repeated_lines(data, ends, solid)), pa.array(per_text(repeated, first)),
            pa.array(100.0 * per_text(passages, first) / np.maximum(words, 1)), pa.array(longest),
        ]
        yield pa.record_batch(columns, [c.split()[0] for c in _COLUMNS.split(", ")])


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs, in any id order, repeated and NULL ids included.

    doc_id, n_words, word_chars (code points in words), n_symbols (of #*$%&|<>), n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in five-word windows found twice
    or more), base_failed (under 10 words, or over 20% repeated words), kept, repeat_percent (words
    covered by repeated passages of 10 words or more) and longest_repeat (words, rounded down
    to a multiple of five).

    A text that passes the base rules is kept if repeated passages cover at most 10% of it and none
    has 50 words or more. A NULL or empty text has no words and fails.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fine = (F.col("repeat_percent") <= MOST_COVERED_PERCENT) & (F.col("longest_repeat") < TOO_LONG_REPEAT)
    measured = rows.mapInArrow(_measured, _COLUMNS).withColumns({"base_failed": failed, "kept": ~failed & fine})
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "repeat_percent", "longest_repeat")
