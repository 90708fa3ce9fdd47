"""Severity of toxic language by cumulative-link ordinal regression over sparse text features.

A text has one feature for each distinct word and word beginning. One weight per feature is shared by
all ordered thresholds: P(grade > k) = sigmoid(w . x - threshold[k]). The expected severity is the
sum of these probabilities.

Labels only say whether a text is toxic. Toxic training texts are graded 1 to 3 by how many distinct
features they have that hardly occur in other texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stepflow.llm.fuzzy_lines import _PLAIN
from stepflow.llm.scratch import discard, rows_per_batch, stored
from stepflow.llm.textarrays import mix, seeded, slices, text_bytes, word_hashes

GRADES = 3
TRAINING_TEXTS = 20_000
MOST_FEATURES = 600
LEAST_TEXTS = 4
ROWS_PER_BATCH = 512

_BYTES = seeded(8, 51)


@dataclass
class SeverityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of each word, its first four bytes and its first five."""
    data = _PLAIN[data]
    hashes, starts, first = word_hashes(data, ends, lower=False)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(first))
    padded = np.append(data, np.full(8, 32, np.uint8))
    head, solid, heads = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), []
    for k in range(5):
        byte = padded[starts + k]
        solid &= byte != 32
        head += np.where(solid, byte, 0).astype(np.uint64) * _BYTES[k]
        if k >= 3:
            heads.append(mix(head + np.uint64(k)))
    return np.tile(text, 3), np.concatenate([hashes, *heads])


def _training_rows(batches):
    for batch in slices(batches):
        text, found = _features(*text_bytes(batch.column("text")))
        found = (found >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(text, kind="stable")
        cuts = np.cumsum(np.bincount(text, minlength=batch.num_rows))[:-1]
        sets = [np.unique(s).tobytes() for s in np.split(found[order], cuts)]
        yield pa.record_batch([batch.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "features"])


def _telling_features(sets: DataFrame) -> np.ndarray:
    """The features, ascending, that tell toxic training texts best from others; at most MOST_FEATURES reach the driver."""
    texts = sets.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()

    def counts(batches):
        for batch in batches:
            found = batch.column("features").to_pylist()
            toxic = np.repeat(batch.column("toxic").to_numpy(), [len(s) // 4 for s in found])
            names, at = np.unique(np.frombuffer(b"".join(found), np.uint32), return_inverse=True)
            bad = np.bincount(at, toxic, len(names)).astype(np.int64)
            yield pa.record_batch([pa.array(names.astype(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(names)) - bad)], ["feature", "bad", "clean"])

    share = (F.col("bad") / max(1, texts["toxic"])) / ((F.col("clean") + 0.5) / max(1, texts["all"] - texts["toxic"]))
    found = sets.mapInArrow(counts, "feature long, bad long, clean long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean"))
    best = found.withColumn("share", share).where((F.col("bad") >= LEAST_TEXTS) & (F.col("share") > 5))
    best = best.orderBy((F.col("bad") * F.log("share")).desc(), "feature").limit(MOST_FEATURES).select("feature")
    return np.sort(best.toArrow()["feature"].to_numpy()).astype(np.uint32)


def _held(features: np.ndarray):
    """Rows (toxic, held): a bit for each of these features, set if the text has it."""

    def rows(batches):
        for batch in batches:
            held = [np.packbits(np.isin(features, np.frombuffer(s, np.uint32))).tobytes() for s in batch.column("features").to_pylist()]
            yield pa.record_batch([batch.column("toxic"), pa.array(held, pa.binary())], ["toxic", "held"])

    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 250, rate: float = 0.1, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """(weights, ascending thresholds) that minimize the cumulative-link loss, by Adam."""
    value = np.concatenate([np.zeros(x.shape[1]), np.linspace(1, 3, GRADES)])
    above = (grade[:, None] > np.arange(GRADES)).astype(np.float64)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        weights, thresholds = value[:-GRADES], value[-GRADES:]
        error = (_sigmoid((x @ weights.astype(np.float32))[:, None] - thresholds) - above) / len(x)
        slope = np.concatenate([x.T @ error.sum(1).astype(np.float32) + penalty * weights, -error.sum(0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        value[-GRADES:] = np.maximum.accumulate(value[-GRADES:])
    return value[:-GRADES], value[-GRADES:]


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SeverityModel:
    """Fit on at most TRAINING_TEXTS labelled texts, chosen by a hash of their ids.

    The driver gets no texts and no sets of words: only a bit for each text and telling feature.
    Labels with a NULL id or value are ignored. Without toxic examples every text gets severity 0.
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("id"), (F.col(label_col) > 0).cast("int").alias("toxic")).dropna()
    chosen = chosen.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(texts.join(F.broadcast(chosen), "id").select("toxic", "text").mapInArrow(_training_rows, "toxic int, features binary"), "features")
    with rows_per_batch(docs.sparkSession, ROWS_PER_BATCH):
        features = _telling_features(sets)
        rows = sets.mapInArrow(_held(features), "toxic int, held binary").toArrow()
    discard(sets)
    toxic = rows["toxic"].to_numpy().astype(bool)
    if not toxic.any():
        return SeverityModel(np.zeros(0, np.uint32), np.zeros(0), np.full(GRADES, 30.0))
    held = np.frombuffer(b"".join(rows["held"].to_pylist()), np.uint8).reshape(len(toxic), -1)
    x = np.unpackbits(held, axis=1, count=len(features)).astype(np.float32)
    hits = x.sum(1)
    cuts = np.quantile(hits[toxic], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic, 1 + (hits[:, None] > cuts).sum(1), 0)
    return SeverityModel(features, *fit_ordinal(x, grade))


def toxicity_scores(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, severity (expected grade, 0 to 3), grade (most likely), toxic_probability, kept.

    kept is false where a grade above 0 is more likely than not. NULL and empty texts have no features
    and are kept. Repeated and NULL ids are scored like any other.
    """
    high = np.zeros(1 << 16, bool)
    high[model.features >> np.uint32(16)] = True

    def scored(batches):
        for batch in slices(batches):
            text, found = _features(*text_bytes(batch.column("text")))
            some = np.flatnonzero(high[found >> np.uint64(48)])
            text, found = text[some], (found[some] >> np.uint64(32)).astype(np.uint32)
            total = np.zeros(batch.num_rows)
            if len(model.features):
                at = np.minimum(np.searchsorted(model.features, found), len(model.features) - 1)
                same = model.features[at] == found
                pairs = np.unique(np.stack([text[same], at[same]], 1), axis=0)
                np.add.at(total, pairs[:, 0], model.weights[pairs[:, 1]])
            above = _sigmoid(total[:, None] - model.thresholds)
            exact = -np.diff(np.concatenate([np.ones((len(total), 1)), above, np.zeros((len(total), 1))], 1), axis=1)
            columns = [batch.column("id"), pa.array(above.sum(1)), pa.array(exact.argmax(1).astype(np.int32)), pa.array(above[:, 0]), pa.array(above[:, 0] <= 0.5)]
            yield pa.record_batch(columns, ["doc_id", "severity", "grade", "toxic_probability", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, severity double, grade int, toxic_probability double, kept boolean")
