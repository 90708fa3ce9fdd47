"""Cut out long byte strings that occur more than once in the corpus.

A string of LENGTH bytes is judged by the window that starts at each byte. Sorting every suffix would
move the text many times over, so windows are compared through anchors: the anchor of a window is the
place inside it where the hash of the next GRAM bytes is smallest. Equal windows have equal anchors at
equal offsets. Neighbouring windows share an anchor, which leaves about one anchor for 50 bytes.

1. Anchors whose GRAM bytes occur only once settle their windows: those occur once too.
2. Anchors whose whole stretch of windows occurs twice or more settle theirs: all are repeated.
3. What is left are stretches that agree in part, as next to an edit. One example of each distinct
   stretch has its windows compared one by one.

Windows of one anchor start within LENGTH - GRAM bytes, so the repeated ones cover a single run of bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stepflow.llm.keyfilter import key_bitmap, may_hold
from stepflow.llm.scratch import stored
from stepflow.llm.textarrays import inverse_powers, mix, powers, seeded, slices, text_bytes

LENGTH = 400
GRAM = 300
BITMAP_WORDS = 1 << 20

_CODES = seeded(256, 61)
_PLACE = np.uint64((1 << 24) - 1)


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each n neighbouring values."""
    size = -(-len(values) // n) * n
    padded = np.append(values, np.full(size - len(values), ~np.uint64(0))).reshape(-1, n)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - n + 1], ahead[n - 1 : len(values)])


class Anchors:
    """The anchors of one text: place, and first and last window start, with hashes of any stretch."""

    def __init__(self, data: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(_CODES[data] * powers(len(data))))
        self.back = inverse_powers(len(data))
        grams = self.hash(np.arange(len(data) - GRAM + 1), GRAM)
        place = np.arange(len(grams), dtype=np.uint64) & _PLACE
        least = _smallest((grams & ~_PLACE) | place, LENGTH - GRAM + 1) & _PLACE
        starts = np.arange(len(least))
        at = starts + ((least.astype(np.int64) - starts) & int(_PLACE))
        new = np.flatnonzero(np.diff(at, prepend=-1))
        self.at, self.first, self.last = at[new], new, np.append(new[1:], len(at)) - 1
        self.keys = grams[self.at]

    def hash(self, starts: np.ndarray, length) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.back[starts] + np.asarray(length, np.uint64))

    def stretches(self, some: np.ndarray) -> np.ndarray:
        """Hash of all windows of an anchor together, with the anchor's place among them."""
        a = self.first[some]
        return mix(self.hash(a, self.last[some] - a + LENGTH) + (self.at[some] - a).astype(np.uint64))


def _texts(batches):
    """(row key, anchors) of each text that is long enough."""
    for batch in slices(batches):
        data, ends = text_bytes(batch.column("text"))
        for key, a, b in zip(batch.column("row").to_pylist(), ends[:-1], ends[1:]):
            if b - a >= LENGTH:
                yield key, Anchors(data[a:b])


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64)) for c in columns], names.split())


def _keys(batches):
    for _, anchors in _texts(batches):
        yield _batch("key", anchors.keys)


def _spans(texts: DataFrame) -> DataFrame:
    """(row, spans): the (start, end) that repeated windows cover, one for each anchor that has some."""
    seen = texts.mapInArrow(_keys, "key long").groupBy("key").count().where("count > 1")
    repeated = key_bitmap(seen, F.col("key"), BITMAP_WORDS)

    def candidates(batches):
        for row, anchors in _texts(batches):
            some = np.flatnonzero(may_hold(repeated, anchors.keys))
            uses = mix(np.uint64(row & (1 << 64) - 1) ^ mix(anchors.first[some].astype(np.uint64)))
            yield _batch("row use key stretch at first last", np.full(len(some), row), uses, anchors.keys[some], anchors.stretches(some), anchors.at[some], anchors.first[some], anchors.last[some])

    found = stored(texts.mapInArrow(candidates, "row long, use long, key long, stretch long, at long, first long, last long"), "anchors")
    distinct = stored(found.groupBy("key", "stretch").agg(F.count("*").alias("n"), F.min("use").alias("use")), "stretches")
    partly = distinct.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key")
    examples = key_bitmap(distinct.join(partly, "key"), F.col("use"), BITMAP_WORDS)

    def windows(batches):
        for row, anchors in _texts(batches):
            uses = mix(np.uint64(row & (1 << 64) - 1) ^ mix(anchors.first.astype(np.uint64)))
            some = np.flatnonzero(may_hold(examples, uses))
            sizes = anchors.last[some] - anchors.first[some] + 1
            starts = np.repeat(anchors.first[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            yield _batch("stretch offset window", np.repeat(anchors.stretches(some), sizes), np.repeat(anchors.at[some], sizes) - starts, anchors.hash(starts, LENGTH))

    same = Window.partitionBy("window")
    compared = texts.mapInArrow(windows, "stretch long, offset long, window long")
    compared = compared.withColumns({"low": F.min("stretch").over(same), "high": F.max("stretch").over(same)}).where("low < high")
    shared = compared.groupBy("stretch").agg(F.max("offset").alias("before"), F.min("offset").alias("after"))
    known = distinct.select("stretch", "n").join(shared, "stretch", "left").where("n > 1 or before is not null")
    settled = found.join(known, "stretch").select(
        "row", F.when(F.col("n") > 1, F.col("first")).otherwise(F.col("at") - F.col("before")).alias("start"),
        (F.when(F.col("n") > 1, F.col("last")).otherwise(F.col("at") - F.col("after")) + LENGTH).alias("end"),
    )
    return stored(settled.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "spans")


def _cut(batches):
    """Merge a text's spans and take them out, some texts at a time: each is held in several forms."""
    for batch in slices(batches):
        rows = []
        for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            data, merged = (text or "").encode(), []
            for span in spans or ():
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            edges = [0, *(x for span in merged for x in (span["start"], span["end"])), len(data)]
            rows.append((doc, len(data), merged, b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = zip(*rows) if rows else ([], [], [], [])
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), kind, pa.binary()))], ["doc_id", "n_bytes", "spans", "kept_bytes"])


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, n_bytes, spans (start, end) that go, and kept_bytes.

    A byte goes if a string of 400 bytes around it also starts anywhere else in the given texts, the
    same text included. Texts are UTF-8, and strings never cross them. A NULL or empty text has no
    bytes. Rows that repeat an id, or have none, are texts of their own. Cuts may fall inside a
    character. Strings are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = _spans(texts.select("row", "text"))
    touched = key_bitmap(spans, F.col("row"))

    def picked(held: bool):
        def rows(batches):
            for batch in slices(batches):
                keys = batch.column("row").to_numpy().view(np.uint64)
                yield batch.filter(pa.array(may_hold(touched, keys) == held))

        return rows

    shape = "doc_id long, text string, row long"
    whole = texts.mapInArrow(picked(False), shape).select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"), F.coalesce("text", F.lit("")).cast("binary").alias("kept_bytes"))
    part = texts.mapInArrow(picked(True), shape).join(spans, "row", "left").select("doc_id", "text", "spans")
    return whole.union(part.mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"))
