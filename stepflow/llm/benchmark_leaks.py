"""Documents that hold a passage of a benchmark.

Every benchmark item is compared with the document windows that have as many words as the item, and
with whole texts that are shorter. Items and windows get a 64-bit SimHash of their words. An index of
the items' fingerprints finds all that differ from a window's in at most RADIUS bits. These candidates
are confirmed by the weighted Jaccard similarity of their five-word shingles, each weighted by its count.

The benchmark is sent to the tasks that read the documents, in blocks of bounded size, so documents are
never shuffled and nothing but confirmed matches leaves a task. Each further block reads the documents
once more.

A window can only reach the threshold if enough of its shingles occur in the benchmark. A bitmap of
fixed size tells which shingles may, so that fingerprints are computed for few windows, and no window
that would pass is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F

from stepflow.llm.keyfilter import bitmap_of, may_hold
from stepflow.llm.scratch import stored
from stepflow.llm.textarrays import SHINGLE_WORDS, mix, seeded, slices, text_bytes, word_hashes

RADIUS = 19
PERCENT = 75

# A block of items ends when it has this many items or shingles.
BLOCK_ITEMS = 8192
BLOCK_SHINGLES = 2_000_000

_ORDER = seeded(SHINGLE_WORDS, 31)
_FOUND = "doc_id long, item_id long, start long, n_words int, similarity double"

# All ways to change up to two of 16 bits.
_CHANGES = np.array([m for m in range(1 << 16) if m.bit_count() <= 2], np.uint32)


def _sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that start at each word, for n up to five."""
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total += hashes[k : k + count] * _ORDER[k]
    return mix(total)


def simhash(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """64-bit SimHash of the n words from each start on."""
    out, step = np.zeros(len(starts), np.uint64), max(1, (1 << 18) // n)
    for a in range(0, len(starts), step):
        words = hashes[starts[a : a + step, None] + np.arange(n)]
        bits = np.unpackbits(words.view(np.uint8).reshape(len(words), n, 8), axis=2)
        out[a : a + step] = np.packbits(2 * bits.sum(1, dtype=np.int32) > n, axis=1).view(np.uint64).ravel()
    return out


class HammingIndex:
    """Finds every fingerprint that differs from a given one in at most RADIUS bits.

    Of the four 16-bit blocks of two such fingerprints, one differs in at most four bits. Changing up to
    two of them on either side makes the block values equal.
    """

    def __init__(self, fingerprints: np.ndarray):
        keys = self._near(fingerprints)
        order = np.argsort(keys, axis=None, kind="stable")
        self.fingerprints, self.keys, self.owners = fingerprints, keys.ravel()[order], (order // keys.shape[1]).astype(np.int32)

    @staticmethod
    def _near(fingerprints: np.ndarray) -> np.ndarray:
        """Block number and value of each block, with each way to change it: one row per fingerprint."""
        blocks = np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, 4, 1) ^ _CHANGES
        return (blocks | (np.arange(4, dtype=np.uint32)[:, None] << np.uint32(16))).reshape(len(fingerprints), -1)

    def search(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places in wanted, places in the index) of near pairs, in parts; a pair may come in two parts."""
        held = np.zeros(4 << 16, bool)
        held[self.keys] = True
        for a in range(0, len(wanted), 1024):
            keys = self._near(wanted[a : a + 1024])
            row, column = np.nonzero(held[keys])
            left = np.searchsorted(self.keys, keys[row, column], "left")
            count = np.searchsorted(self.keys, keys[row, column], "right") - left
            ends = np.cumsum(count)
            for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(ends >> 20)) + 1):
                inside = np.arange(count[part].sum()) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
                one, two = np.repeat(row[part] + a, count[part]), self.owners[np.repeat(left[part], count[part]) + inside]
                near = np.bitwise_count(wanted[one] ^ self.fingerprints[two]) <= RADIUS
                pairs = np.unique(one[near] * len(self.fingerprints) + two[near])
                yield pairs // len(self.fingerprints), pairs % len(self.fingerprints)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


def _described(batches):
    """Length, fingerprint and shingles of each item that has a word."""
    for batch in slices(batches):
        hashes, _, first = word_hashes(*text_bytes(batch.column("text")))
        texts = np.flatnonzero(np.diff(first))
        sizes = np.diff(first)[texts]
        prints = [simhash(hashes, first[t : t + 1], n)[0] for t, n in zip(texts, sizes)]
        shingles = [_sequences(hashes[first[t] : first[t + 1]], min(n, SHINGLE_WORDS)).tobytes() for t, n in zip(texts, sizes)]
        columns = [batch.column("id").take(pa.array(texts)), pa.array(sizes.astype(np.int32)), pa.array(np.array(prints, np.uint64).view(np.int64)), pa.array(shingles, pa.binary())]
        yield pa.record_batch(columns, ["id", "n_words", "fingerprint", "shingles"])


def _item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in blocks of bounded size; one block at a time is held."""
    block, shingles = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        shingles += len(item.shingles) // 8
        if len(block) >= BLOCK_ITEMS or shingles >= BLOCK_SHINGLES:
            yield block
            block, shingles = [], 0
    if block:
        yield block


def _candidates(hashes: np.ndarray, first: np.ndarray, text: np.ndarray, known: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, int]]:
    """(starts, size) of windows, or of whole shorter texts, with enough known shingles for an item of n words."""
    size = min(n, SHINGLE_WORDS)
    starts = np.arange(max(0, len(hashes) - n + 1))
    starts = starts[(known[starts + n - size + 1] - known[starts]) * (100 + PERCENT) >= 2 * PERCENT * (n - size + 1)]
    starts = starts[starts + n <= first[1:][text[starts]]]
    if len(starts):
        yield starts, n
    sizes = np.diff(first)
    short = np.flatnonzero((sizes >= SHINGLE_WORDS) & (sizes < n))
    own = sizes[short] - SHINGLE_WORDS + 1
    held = known[first[short] + own] - known[first[short]]
    for t in short[held * (100 + PERCENT) >= PERCENT * (own + n - SHINGLE_WORDS + 1)]:
        yield first[t : t + 1], int(sizes[t])


def _holding(block: list[Row]):
    """Confirmed matches of the texts of Arrow batches with one block of items."""
    lengths: dict[int, list[tuple[int, int, bytes]]] = {}
    for item in block:
        lengths.setdefault(item.n_words, []).append((item.id, item.fingerprint, bytes(item.shingles)))
    bitmap = bitmap_of(np.frombuffer(b"".join(bytes(item.shingles) for item in block), np.uint64))

    def rows(batches):
        indexes: dict[int, HammingIndex] = {}
        for batch in slices(batches):
            hashes, _, first = word_hashes(*text_bytes(batch.column("text")))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            sequences = {n: _sequences(hashes, n) for n in {min(n, SHINGLE_WORDS) for n in lengths}}
            known = {n: np.append(0, np.cumsum(may_hold(bitmap, s))) for n, s in sequences.items()}
            found = []
            for n, items in lengths.items():
                width = min(n, SHINGLE_WORDS)
                for starts, size in _candidates(hashes, first, text, known[width], n):
                    if n not in indexes:
                        indexes[n] = HammingIndex(np.array([i[1] for i in items], np.int64).view(np.uint64))
                    for windows, near in indexes[n].search(simhash(hashes, starts, size)):
                        last = None
                        for start, k in zip(starts[windows].tolist(), near.tolist()):
                            if start != last:
                                last, own = start, Counter(sequences[width][start : start + size - width + 1].tolist())
                            similarity = weighted_similarity(own, Counter(np.frombuffer(items[k][2], np.uint64).tolist()))
                            if 100 * similarity >= PERCENT - 1e-9:
                                found.append((text[start], items[k][0], start - first[text[start]], size, similarity))
            if found:
                texts, ids, places, sizes, similarities = zip(*found)
                columns = [batch.column("id").take(pa.array(texts)), pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(sizes, pa.int32()), pa.array(similarities, pa.float64())]
                yield pa.record_batch(columns, ["doc_id", "item_id", "start", "n_words", "similarity"])

    return rows


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs (doc_id, item_id, start, n_words, similarity) of documents and items that they hold.

    start is the first word of the most similar window. Words are lower-cased (A-Z) and split at ASCII
    white space. An item of fewer than five words is one shingle. NULL, empty and blank texts hold
    nothing and match nothing; rows with a NULL id are not reported. Repeated rows count as one. Texts of
    any length are searched to their end. Without documents or items there are no pairs.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text")).where("id is not null")
    items = stored(items.mapInArrow(_described, "id long, n_words int, fingerprint long, shingles binary").distinct(), "items")
    parts = [stored(rows.mapInArrow(_holding(block), _FOUND), "passages") for block in _item_blocks(items)]
    found = reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], _FOUND)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.n_words", "best.similarity")


def benchmark_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, item_ids (sorted, empty if none), similarity of the best match, kept."""
    found = benchmark_passages(docs, benchmark, id_col, text_col).groupBy("doc_id")
    found = found.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity"))
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    return ids.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("item_ids", F.expr("cast(array() as array<bigint>)")).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"), F.col("item_ids").isNull().alias("kept"),
    )
