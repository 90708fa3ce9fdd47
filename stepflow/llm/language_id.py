"""Language of a text by a convolutional network over its bytes.

Filters of several widths slide over one-hot bytes; a filter is therefore a table of one weight per
byte and place, and applying it is a sum of look-ups. The strongest response in a window of fixed
length (max pooling) feeds a softmax over the languages. A text's prediction is the mean over all of
its windows, so every byte counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stepflow.llm.textarrays import mix, seeded, slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TRAINING_TEXTS = 4_000
WINDOWS_PER_TEXT = 3
STEPS = 700
BATCH = 128
UNKNOWN = "und"

_CONTENT = seeded(WINDOW // 8, 41)


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: list[np.ndarray]  # for each width: (place, byte, filter)
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each width, the filters' responses at every place: (window, place, filter)."""
        out = []
        for table in self.tables:
            places = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :places]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k : k + places]]
            out.append(total)
        return out

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def _windows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, its bytes) of windows that cover every text; the last of a text is moved back or padded with zeros."""
    sizes = np.diff(ends)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(number * WINDOW, np.maximum(sizes[text] - WINDOW, 0))
    place = start[:, None] + np.arange(WINDOW)
    inside = place < sizes[text, None]
    return text, np.where(inside, data[np.minimum(ends[text, None] + place, max(len(data) - 1, 0))], 0).astype(np.uint8) if len(text) else np.zeros((0, WINDOW), np.uint8)


def fit_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteNetwork:
    """Train by Adam on random batches; only the place of the strongest response gets a filter's gradient."""
    random = np.random.default_rng(seed)
    net = ByteNetwork(languages, [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS], random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*net.tables, net.weights, net.bias]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        some = random.integers(0, len(windows), BATCH)
        x, row = windows[some], np.arange(BATCH)[:, None]
        responses = net.responses(x)
        places = [r.argmax(1) for r in responses]
        pooled = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(responses, places)], 1)
        error = net.probabilities(pooled)
        error[np.arange(BATCH), labels[some]] -= 1
        error /= BATCH
        back = (error @ net.weights.T) * (pooled > 0)
        slopes = []
        for k, place in enumerate(places):
            slope = np.zeros_like(net.tables[k])
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(WIDTHS[k]):
                np.add.at(slope[j], (x[row, place + j], np.arange(FILTERS)[None]), part)
            slopes.append(slope)
        for v, s, m, q in zip(values, [*slopes, np.maximum(pooled, 0).T @ error, error.sum(0)], mean, square):
            m += 0.1 * (s - m)
            q += 0.01 * (s * s - q)
            v -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.99**step)) + 1e-8)
    return net


def train_languages(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Fit on a bounded sample of the usable labelled texts, about equally many of each language.

    About TRAINING_TEXTS texts are chosen by a hash of their ids, and three windows of each are taken
    from anywhere in the text, by a hash of content and place: however the rows are stored or
    partitioned, the same table gives the same network. Texts are chosen while they are read and never
    shuffled. Returns None if there is no labelled text.
    """
    rows = docs.where(usable & F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, TRAINING_TEXTS / (len(counts) * n))])

    def cut(batches):
        for batch in slices(batches):
            text, windows = _windows(*text_bytes(batch.column("text")))
            place = np.arange(len(text)) - np.searchsorted(text, text)
            key = mix((windows.view(np.uint64) * _CONTENT).sum(1) + place.astype(np.uint64))
            order = np.lexsort((key, text))
            rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
            order = np.sort(order[rank < WINDOWS_PER_TEXT])
            yield pa.record_batch([batch.column("lang").take(pa.array(text[order])), pa.array([w.tobytes() for w in windows[order]], pa.binary())], ["lang", "window"])

    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * shares[F.col("lang")])
    sample = chosen.select("text", "lang").mapInArrow(cut, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    if not len(sample):
        return None
    languages = sorted(sample["lang"].unique())
    labels = sample["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    return fit_network(np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW), labels, languages)


def predict_languages(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, lang_pred, score (its probability).

    lang_pred is `und`, with score 0, where the text is NULL or has no letter, or nothing was learned.
    Repeated and NULL ids are predicted like any other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def predicted(batches):
        for batch in slices(batches):
            text, windows = _windows(*text_bytes(batch.column("text")))
            total = np.zeros((batch.num_rows, len(network.languages)))
            for a in range(0, len(windows), 64):
                pooled = np.concatenate([r.max(1) for r in network.responses(windows[a : a + 64])], 1)
                np.add.at(total, text[a : a + 64], network.probabilities(pooled))
            total /= np.maximum(np.bincount(text, minlength=len(total)), 1)[:, None]
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            names = np.where(letters, np.array(network.languages, object)[total.argmax(1)], UNKNOWN)
            yield pa.record_batch([batch.column("id"), pa.array(names, pa.string()), pa.array(np.where(letters, np.clip(total.max(1), 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    if network is None:
        return rows.select(F.col("id").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double")
