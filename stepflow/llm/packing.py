"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces are planned by length only. The histogram of lengths (at most one row per length) defines a
configuration linear program: choose how often to use each way of filling a sequence. It is solved
by multiplicative weights, with an unbounded-knapsack dynamic program that prices the next way of
filling. The solution is rounded down, and the few pieces that this leaves (a number that depends on the
sequence length, not on the corpus) are placed by best fit. The plan's size depends on the sequence length, not on the corpus, and each
piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stepflow.llm.scratch import stored
from stepflow.llm.tokens import END_ID, encoder

TILT = 1.0
FEW_PIECES = 4_000
RANKED_TOGETHER = 200_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _fullest(value: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length occurs in the most valuable filling; value[k] is that of length k + 1."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = best[:room][::-1] + value[:room]
        k = int(total.argmax())
        if total[k] > 0:
            best[room], last[room] = total[k], k + 1
    used, room = np.zeros(capacity, np.int64), capacity
    while last[room]:
        used[last[room] - 1] += 1
        room -= last[room]
    return used


def _fractional(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Fillings and how often to use each: a solution of the linear program that covers all pieces.

    A length is worth its tokens, which is the dual optimum where sequences can be filled, tilted by
    a weight. Weights start higher for longer pieces, as these fit in fewer places, and shrink
    exponentially with the share of a length's pieces that is covered.
    """
    lengths, left = np.arange(1, capacity + 1), counts.astype(np.float64)
    total, fillings = np.maximum(left, 1), []
    while (left > 0).any():
        weight = lengths / capacity * np.exp(left / total - 1)
        used = _fullest(np.where(left > 0, lengths * (1 + TILT * weight), -np.inf), capacity)
        held = used > 0
        step = float((left[held] / used[held]).min())
        left[held] -= step * used[held]
        left[left < 1e-6 * total] = 0
        fillings.append((used, step))
    return fillings


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """[(pieces of each length in a sequence, number of such sequences)] that hold exactly all pieces."""
    left, plan = np.zeros(capacity, np.int64), []
    left[np.asarray(lengths, np.int64) - 1] = counts

    def use(used: np.ndarray, times: int) -> None:
        plan.append(({int(k) + 1: int(used[k]) for k in np.flatnonzero(used)}, times))

    for used, times in _fractional(left, capacity) if left.sum() > FEW_PIECES else ():
        held = used > 0
        times = min(int(times + 1e-6), int((left[held] // used[held]).min()))
        if times:
            use(used, times)
            left -= times * used
    for used in _best_fit(left, capacity):
        use(used, 1)
    return plan


def _best_fit(counts: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Longest first, each piece into the fullest open sequence that still has room for it."""
    by_room: list[list[np.ndarray]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        for _ in range(int(counts[length - 1])):
            room = next((r for r in range(length, capacity) if by_room[r]), capacity)
            used = by_room[room].pop() if room < capacity else np.zeros(capacity, np.int64)
            used[length - 1] += 1
            by_room[room - length].append(used)
    return [used for group in by_room for used in group]


def _slots(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length: rows (first rank, first sequence, offset), by rank."""
    slots, ranks, first = {}, {}, 0
    for used, times in plan:
        offset = 0
        for length, copies in used.items():
            for _ in range(copies):
                slots.setdefault(length, []).append((ranks.get(length, 0), first, offset))
                ranks[length] = ranks.get(length, 0) + times
                offset += length
        first += times
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize each text, append the end id, and cut only what is longer than a sequence.

    Pieces are full sequences but for the first, which takes the remainder.
    """

    def cut(batches):
        encode = encoder(tokenizer).encode
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py()) + end)
                start, total, piece = 0, len(ids) // 4, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, piece = start + length, piece + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))] if rows else []
            if rows:
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    tokenizer is the content of a tokenizer's JSON file. A NULL or empty text is a document of only
    its end id. Rows that repeat an id or have none are packed like any other. An empty table gives
    no rows. ids_crc32 is taken over the piece's ids as little-endian unsigned 32-bit integers.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, id_col, text_col), "pieces")
    sizes = pieces.groupBy("length").count().toPandas()
    slots = _slots(plan_sequences(sizes["length"].to_numpy(), sizes["count"].to_numpy(), capacity))

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else ():
                table = slots[int(length[rows[0]])]
                slot = np.searchsorted(table[:, 0], rank[rows], "right") - 1
                sequence[rows], offset[rows] = table[slot, 1] + rank[rows] - table[slot, 0], table[slot, 2]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.record_batch([*columns, pa.array(sequence), pa.array(offset)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    groups = F.greatest(F.lit(1), F.ceil(F.col("count") / RANKED_TOGETHER))
    share = pieces.groupBy("length").count().select("length", groups.alias("groups"))
    dealt = pieces.join(F.broadcast(share), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), "groups"))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    parts = dealt.groupBy("length", "part").count().select("length", "part", before.alias("before"))
    place_in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("at", place_in_part).join(parts, ["length", "part"]).withColumn("rank", F.col("at") + F.col("before"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(place, _PIECES + ", sequence_id long, offset long")
