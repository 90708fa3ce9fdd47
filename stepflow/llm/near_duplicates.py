"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its distinct five-word shingles. Independent trees split the documents
by minwise tokens: a node holds those that agree on every token chosen on the way to it. Similar
documents keep sharing nodes while unrelated ones part. Nodes that stay large are branched further
(two chosen tokens each, so that a pair survives a level with probability 1 - (1 - J)**2), and small
ones are compared exhaustively. With 12 trees a pair at the threshold shares no first-level node
with probability 0.25**12.

Groups of copies are never expanded into pairs:

* documents with equal sets are one class from the start;
* a node only yields a spanning forest of its promising pairs. A sketch (two bits of each of 64
  minwise tokens) tells these: a pair at 0.75 fails it with a probability of about 1 in 10,000;
* the connected components of all forests are clusters, outside which no link can be. Full sets are
  compared inside them, in blocks of bounded size. A large cluster is first compared within two random
  divisions into blocks, which joins most of it; then every document outside its main component is
  compared with all of the cluster.

Every link is confirmed on the full sets, and no two documents of a cluster stay uncompared unless
links already connect them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stepflow.llm.clusters import key_runs, links_inside
from stepflow.llm.components import connected_components
from stepflow.llm.keyfilter import key_bitmap, may_hold
from stepflow.llm.scratch import stored
from stepflow.llm.textarrays import mix, seeded, shingle_set, slices, text_bytes, windows, word_hashes

TREES = 12
TOKENS = 64
SMALL_NODE = 2_048
DEEPEST = 6
SKETCH_DIFFERENCE = 25
PERCENT = 75

_SEEDS = seeded(TOKENS, 11)
_FEATURES = "id long, n_shingles long, set_a long, set_b long, sketch binary, tokens binary"


def _long(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _document_sets(batches):
    """Yield (ids, list of shingle sets) for bounded slices of (id, text) batches."""
    for batch in slices(batches):
        hashes, _, first = word_hashes(*text_bytes(batch.column("text")))
        five = windows(hashes)
        yield batch.column("id"), [shingle_set(hashes, five, a, b) for a, b in zip(first[:-1], first[1:])]


def _features(batches):
    for ids, sets in _document_sets(batches):
        tokens = np.zeros((len(sets), TOKENS), np.uint32)
        one, two = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
        for k, s in enumerate(sets):
            if len(s):
                tokens[k] = reduce(np.minimum, ((s[a : a + 4096, None] * _SEEDS).min(0) for a in range(0, len(s), 4096))) >> np.uint64(32)
                one[k], two[k] = s.sum(), np.bitwise_xor.reduce(mix(s))
        bits = mix(tokens.astype(np.uint64))
        bits = np.packbits(np.concatenate([bits & np.uint64(1), bits >> np.uint64(63)], 1).astype(bool), axis=1)
        rows = [ids, pa.array([len(s) for s in sets], pa.int64()), _long(one), _long(two), pa.array([b.tobytes() for b in bits], pa.binary()), pa.array([t.tobytes() for t in tokens], pa.binary())]
        yield pa.record_batch(rows, ["id", "n_shingles", "set_a", "set_b", "sketch", "tokens"])


def _roots(batches):
    """One first-level node a tree: the tree's number and its minwise token."""
    trees = np.arange(TREES, dtype=np.uint64)
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)[:, :TREES]
        nodes = mix(values + (trees << np.uint64(32)))
        each = np.repeat(np.arange(batch.num_rows), TREES)
        yield pa.record_batch([_long(nodes.ravel()), batch.column("id").take(pa.array(each)), batch.column("sketch").take(pa.array(each))], ["node", "id", "sketch"])


def _branches(batches):
    """Two children for each member of a node; the node chooses which minwise tokens split it."""
    for batch in batches:
        node = batch.column("node").to_numpy().view(np.uint64)
        values = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS).astype(np.uint64)
        for turn in (1, 2):
            chosen = mix(node + np.uint64(turn)) % np.uint64(TOKENS)
            child = mix(node ^ mix(values[np.arange(len(node)), chosen] + (chosen << np.uint64(32))))
            yield pa.record_batch([_long(child), batch.column("id"), batch.column("sketch")], ["node", "id", "sketch"])


def _sketches(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _promising(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Which sketches differ from one in few enough of the 64 tokens."""
    differ = sketches ^ one
    return np.bitwise_count(differ[:, 0] | differ[:, 1]) <= SKETCH_DIFFERENCE


def _forest(batches):
    """A spanning forest of the promising pairs of each node."""
    for group in key_runs(batches, "node"):
        ids, sketches = group.column("id").to_numpy(), _sketches(group.column("sketch"))
        left, one, two = np.arange(len(ids)), [], []
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                at = reached.pop()
                near = _promising(sketches[left], sketches[at])
                found, left = left[near], left[~near]
                one.append(np.full(len(found), ids[at]))
                two.append(ids[found])
                reached.extend(found)
        if one:
            yield pa.record_batch([pa.array(np.concatenate(one)), pa.array(np.concatenate(two))], ["a", "b"])


def _linked(batches):
    """Confirmed links between the two sides of a task, without those that earlier ones make needless."""
    for group in key_runs(batches, "task"):
        ids, side, parent = group.column("id").to_numpy(), group.column("side").to_numpy(), group.column("component").to_numpy().copy()
        sketches = _sketches(group.column("sketch"))
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        names, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        held, one, two = np.zeros(len(names), bool), [], []
        for k in np.flatnonzero(side < 2):
            other = (side != 1) & (parent != parent[k]) & _promising(sketches, sketches[k])
            if not other.any():
                continue
            own = shingles[starts[k] : starts[k] + sizes[k]]
            held[own] = True
            shared = np.add.reduceat(held[shingles], starts, dtype=np.int64)
            held[own] = False
            for at in np.flatnonzero(other & (100 * shared >= PERCENT * (sizes + sizes[k] - shared))):
                if parent[at] != parent[k]:
                    one.append(ids[k])
                    two.append(ids[at])
                    parent[parent == parent[at]] = parent[k]
        if one:
            yield pa.record_batch([pa.array(one, pa.int64()), pa.array(two, pa.int64())], ["a", "b"])


def _confirmed(tasks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) found by comparing full sets inside each task."""
    wanted = key_bitmap(tasks, F.col("id"))

    def sets_of(batches):
        for batch in batches:
            ids = batch.column("id").fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for ids, sets in _document_sets([batch.filter(pa.array(may_hold(wanted, ids)))]):
                yield pa.record_batch([ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])

    sets = texts.mapInArrow(sets_of, "id long, shingles binary").where(F.octet_length("shingles") > 0)
    return tasks.join(sets, "id").repartition("task").sortWithinPartitions("task").mapInArrow(_linked, "a long, b long")


def _clusters(classes: DataFrame) -> DataFrame:
    """(id, component) of the classes that promising pairs connect."""
    members, found = classes.select("id", "tokens", "sketch").mapInArrow(_roots, "node long, id long, sketch binary"), []
    for depth in range(1, DEEPEST + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        members = stored(members.join(sizes, "node"), "nodes")
        small = members if depth == DEEPEST else members.where(F.col("size") <= SMALL_NODE)
        found.append(small.select("node", "id", "sketch").repartition("node").sortWithinPartitions("node").mapInArrow(_forest, "a long, b long"))
        large = members.where(F.col("size") > SMALL_NODE)
        if depth == DEEPEST or large.isEmpty():
            break
        members = large.select("node", "id", "sketch").join(classes.select("id", "tokens"), "id").mapInArrow(_branches, "node long, id long, sketch binary").distinct()
    return connected_components(reduce(DataFrame.union, found))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, n_shingles, component_id, kept.

    Words are lower-cased (A-Z) and split at ASCII white space. Documents are linked where 100 times
    the shared shingles reach 75 times all shingles of both; component_id is the smallest id
    reachable over links, the row's own included, and kept marks the row that bears it. A text of one to four
    words is a single shingle. A NULL, empty or blank text has none and is linked with nothing. Rows
    with a NULL id are not compared: their component is NULL and they are kept. Rows that repeat an
    id are each judged by their own text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(texts.mapInArrow(_features, _FEATURES), "shingles")
    usable = rows.where("n_shingles > 0 and id is not null")
    classes = stored(usable.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("tokens").alias("tokens")), "classes")

    groups = connected_components(links_inside(_clusters(classes), classes.select("id", "sketch"), lambda tasks: _confirmed(tasks, texts)))
    named = classes.join(groups, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return rows.drop("sketch", "tokens").join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), own).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
