"""Phrases whose words keep company: exact counts of frequent word sequences, and their association scores.

Texts become runs of 64-bit word ids, in which a 0 ends a piece that phrases cannot cross. Ids differ
between languages, so one pass counts every language. Then:

1. For each length, occurrences whose two shorter parts may be frequent are counted by hash bucket. A
   bucket's count is never below that of a phrase in it, so phrases of lighter buckets are ruled out. Each
   step's heavy buckets are passed on as a bitmap of fixed size that misses none of them.
2. The phrases that are left are dealt to double-array tries of bounded size. All positions of a text
   walk a trie together, and the states they reach give the exact counts, which are summed over all texts.
3. Scores, the removal of phrases that only occur inside longer ones, and ranks are plain joins and windows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stepflow.llm.double_array import DoubleArrayTrie
from stepflow.llm.keyfilter import key_bitmap, may_hold
from stepflow.llm.scratch import discard, rows_per_batch, stored
from stepflow.llm.textarrays import mix, seeded, slices, text_bytes, word_hashes

LONGEST = 5
TRIE_PHRASES = 1_000_000
FILTER_WORDS = 1 << 20
ROW_BYTES = 1_000_000
RUNS_PER_BATCH = 4
MERGED_KEYS = 1_000_000

_STEP = seeded(1, 13)[0]
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_CLEAN[_BREAKS] = 10


class _Words:
    """The words of a slice of texts: a 64-bit id for each, which differs between languages."""

    def __init__(self, batch: pa.RecordBatch):
        data, ends = text_bytes(batch.column("text"))
        breaks, self.data = np.cumsum(_BREAKS[data], dtype=np.int32), _CLEAN[data]
        words, self.starts, firsts = word_hashes(self.data, ends, lower=False)
        self.langs, self.text = batch.column("lang").to_pylist(), np.repeat(np.arange(batch.num_rows), np.diff(firsts))
        salt = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(self.langs)}
        self.ids = mix(words + np.array([salt[lang] for lang in self.langs], np.uint64)[self.text])
        self.cuts = 1 + np.flatnonzero((np.diff(breaks[self.starts]) != 0) | (np.diff(self.text) != 0))

    def spell(self, k: int) -> tuple[str, str]:
        """(language, word) of the k-th word."""
        at, limit = int(self.starts[k]), int(self.starts[k + 1]) if k + 1 < len(self.starts) else len(self.data)
        return self.langs[self.text[k]], self.data[at:limit].tobytes().split(None, 1)[0].decode()


def _texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))


def word_runs(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Runs of word ids, with a 0 between pieces that phrases cannot cross.

    ids has each id of the run once (unsigned 64-bit integers), and places has the run as places in ids (16
    bits wide, or 32 if there are more ids than that). totals has the number of words of each language in the run.
    """

    def runs(batches):
        for batch in slices(batches, limit=ROW_BYTES):
            words = _Words(batch)
            totals = Counter()
            for lang, n in zip(words.langs, np.bincount(words.text, minlength=batch.num_rows).tolist()):
                totals[lang] += n
            ids, places = np.unique(np.insert(words.ids, words.cuts, 0), return_inverse=True)
            sides = [pa.array([side.tobytes()], pa.binary()) for side in (ids, places.astype("<u2" if len(ids) <= 1 << 16 else "<u4"))]
            yield pa.record_batch([*sides, pa.array([[*totals.items()]], pa.map_(pa.string(), pa.int64()))], ["ids", "places", "totals"])

    return _texts(docs, text_col, lang_col).mapInArrow(runs, "ids binary, places binary, totals map<string, long>")


def spellings(docs: DataFrame, ids: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(id, lang, word) of the given word ids."""
    ids = stored(ids, "word-ids")
    wanted = _filter(ids, "id")

    def spelled(batches):
        done = np.zeros(0, np.uint64)
        for batch in slices(batches, limit=ROW_BYTES):
            words = _Words(batch)
            found, first = np.unique(words.ids, return_index=True)
            kept = may_hold(wanted, found) & ~np.isin(found, done)
            done = np.append(done, found[kept])
            names = [words.spell(k) for k in first[kept].tolist()]
            columns = [pa.array(found[kept].view(np.int64)), *(pa.array([name[k] for name in names], pa.string()) for k in range(2))]
            yield pa.record_batch(columns, ["id", "lang", "word"])

    return _texts(docs, text_col, lang_col).mapInArrow(spelled, "id long, lang string, word string").distinct().join(ids, "id", "left_semi")


def _totals(counts: Iterable[tuple[np.ndarray, np.ndarray]], most: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up counts by key. The sums come at the end, with ascending keys, and before that whenever there are more than `most`."""
    held, size, limit = [], 0, MERGED_KEYS

    def merged():
        keys, n = (np.concatenate(side) for side in zip(*held))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        return keys[first], np.add.reduceat(n[order], first) if len(keys) else n

    for pair in counts:
        held.append(pair)
        size += len(pair[0])
        if size > limit:
            held = [merged()]
            size = len(held[0][0])
            if most and size > most:
                yield held.pop()
                size = 0
            limit = max(MERGED_KEYS, 2 * size)
    if held:
        yield merged()


def _ranges(spark: SparkSession) -> int:
    """Hashes are summed in 2**n equal ranges, at least one for each shuffle partition; this is n."""
    return (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def _bucket(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The first 32 bits of hashes inside their range."""
    return hashes & ~np.uint64((1 << (32 - ranges)) - 1)


def frequent_keys(runs: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray], least: int, buckets: bool = False) -> DataFrame:
    """(key, n) of the 64-bit hashes, or their buckets, that occur at least `least` times in all runs.

    Each task sends its counts of one range of hashes as one row.
    """
    ranges = _ranges(runs.sparkSession)
    edges = np.arange(1, 1 << ranges, dtype=np.uint64) << np.uint64(64 - ranges)
    kind, low = ("<u4", 32 - ranges) if buckets else ("<u8", 0)

    def send(batches):
        for keys, n in _totals((np.unique(keys_of(ids), return_counts=True) for ids in _each_run(batches)), MERGED_KEYS):
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            sides = [[side[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for side in ((keys >> np.uint64(low)).astype(kind), n)]
            yield pa.record_batch([pa.array(np.arange(1 << ranges)), *(pa.array(side, pa.binary()) for side in sides)], ["part", "keys", "n"])

    def add(batches):
        def pairs():
            for batch in batches:
                for part, keys, n in zip(*(batch.column(c) for c in ("part", "keys", "n"))):
                    keys = np.frombuffer(keys.as_buffer(), kind).astype(np.uint64) << np.uint64(low)
                    first = np.uint64(part.as_py() << (64 - ranges)) if buckets and ranges else np.uint64(0)
                    yield keys | first, np.frombuffer(n.as_buffer(), "<i8")

        for keys, n in _totals(pairs()):
            kept = n >= least
            yield pa.record_batch([pa.array(keys[kept].view(np.int64)), pa.array(n[kept])], ["key", "n"])

    sent = runs.select("ids", "places").mapInArrow(send, "part long, keys binary, n binary")
    return sent.repartition(1 << ranges, "part").mapInArrow(add, "key long, n long")


def _promising(ids: np.ndarray, filters: list[np.ndarray], ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """(first position, hash) of the sequences, one word longer than the last filter's, of which both parts pass it."""
    at = np.flatnonzero(ids)
    hashes = ids[at]
    for length, bitmap in enumerate(filters, 1):
        passed = may_hold(bitmap, hashes if length == 1 else _bucket(hashes, ranges))
        at, hashes = at[passed], hashes[passed]
        both = np.flatnonzero(np.diff(at) == 1)
        at = at[both]
        hashes = mix(hashes[both] * _STEP + ids[at + length])
    return at, hashes


def _each_run(batches):
    for batch in batches:
        for ids, places in zip(batch.column("ids"), batch.column("places")):
            ids = np.frombuffer(ids.as_buffer(), "<u8")
            yield ids[np.frombuffer(places.as_buffer(), "<u2" if len(ids) <= 1 << 16 else "<u4")]


def _phrase_lists(words: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(words.view(np.int64)))


def _filter(keys: DataFrame, name: str) -> np.ndarray:
    """A bitmap with 64 to 128 bits for each key, but never more than FILTER_WORDS * 64 in all."""
    return key_bitmap(keys, F.col(name), min(FILTER_WORDS, 1 << max(10, keys.count().bit_length())))


def candidates(runs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of 2 to 5 word ids: all that occur `least` times, and few others."""
    filters, heavy, ranges = [_filter(words, "id")], [], _ranges(runs.sparkSession)

    for length in range(2, LONGEST + 1):

        def buckets(ids, passed=tuple(filters)):
            return _bucket(_promising(ids, passed, ranges)[1], ranges)

        heavy.append(stored(frequent_keys(runs, buckets, least, True).select(F.col("key").alias("bucket"), F.lit(length).alias("length")), "buckets"))
        filters.append(_filter(heavy[-1], "bucket"))

    def phrases(batches):
        for ids in _each_run(batches):
            for length in range(2, LONGEST + 1):
                at, hashes = _promising(ids, filters[: length - 1], ranges)
                passed = may_hold(filters[length - 1], _bucket(hashes, ranges))
                hashes, first = np.unique(hashes[passed], return_index=True)
                members = ids[at[passed][first][:, None] + np.arange(length)].ravel()
                columns = [pa.array(_bucket(hashes, ranges).view(np.int64)), _phrase_lists(members, np.full(len(first), length))]
                yield pa.record_batch(columns, ["bucket", "phrase"])

    found = runs.select("ids", "places").mapInArrow(phrases, "bucket long, phrase array<long>").distinct()
    every = heavy[0].union(heavy[1]).union(heavy[2]).union(heavy[3])
    kept = stored(found.withColumn("length", F.size("phrase")).join(every, ["bucket", "length"], "left_semi").select("phrase"), "phrases")
    for table in heavy:
        discard(table)
    return kept


def count_phrases(runs: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, n): how often each phrase (an array of word ids) occurs in the runs, overlaps included.

    The phrases are dealt to tries of about TRIE_PHRASES. One trie at a time is built and sent to all tasks.
    """
    tries, parts, results = max(1, -(-phrases.count() // TRIE_PHRASES)), 1 << _ranges(runs.sparkSession), []
    for k in range(tries):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(tries)) == k).toArrow()["phrase"].combine_chunks()
        lengths = part.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        symbols, numbers = np.unique(part.flatten().to_numpy().view(np.uint64), return_inverse=True)
        rows = np.full((len(lengths), LONGEST), -1, np.int32)
        rows[np.arange(LONGEST) < lengths[:, None]] = numbers
        trie = DoubleArrayTrie(rows)

        def count(batches, symbols=symbols, trie=trie):
            total = np.zeros(trie.n_rows, np.int64)
            for ids in _each_run(batches) if trie.n_rows else ():
                place = np.minimum(np.searchsorted(symbols, ids), len(symbols) - 1)
                total += trie.occurrences(np.where(symbols[place] == ids, place, -1).astype(np.int32))
            shares = [share.tobytes() for share in np.array_split(total, parts)]
            yield pa.record_batch([pa.array(np.arange(parts)), pa.array(shares, pa.binary())], ["part", "n"])

        def add(batches, symbols=symbols, rows=rows):
            sums = {}
            for batch in batches:
                for part, n in zip(batch.column("part").to_pylist(), batch.column("n")):
                    sums[part] = sums.get(part, 0) + np.frombuffer(n.as_buffer(), "<i8")
            for part, n in sums.items():
                words = np.array_split(rows, parts)[part]
                yield pa.record_batch([_phrase_lists(symbols[words[words >= 0]], (words >= 0).sum(1)), pa.array(n)], ["phrase", "n"])

        shares = runs.select("ids", "places").mapInArrow(count, "part long, n binary").repartition(parts, "part")
        results.append(stored(shares.mapInArrow(add, "phrase array<long>, n long"), "phrase-counts"))
    counts = results[0]
    for more in results[1:]:
        counts = counts.union(more)
    return counts


def _scores(counts: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: lang, phrase, a, l, r, n, score.

    The score of a cut is floor(1000 * a * n / (l * r)), in exact decimal arithmetic.
    """
    parts = counts.select("phrase", "n").union(words.select(F.array("id").alias("phrase"), "n"))
    cuts = counts.select("phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("slice(phrase, 1, cut)"), "rest": F.expr("slice(phrase, cut + 1, size(phrase))")})
    cuts = cuts.join(parts.toDF("first", "l"), "first").join(parts.toDF("rest", "r"), "rest")
    cuts = cuts.join(words.select(F.col("id").alias("word"), "lang"), F.col("phrase")[0] == F.col("word")).join(F.broadcast(totals), "lang")
    score = F.expr("(cast(1000 * cast(a as decimal(20, 0)) as decimal(38, 0)) * cast(n as decimal(20, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    return lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` phrases of each language by association: lang, rank, phrase, a, l, r, n, score.

    Words are in lower case (A to Z only) and separated by spaces and tabs. Phrases have 2 to 5 words, occur
    at least `least` times in their language (a NULL one is `und`) and do not cross punctuation or line ends.
    a is a phrase's count, l and r are those of the parts of its weakest cut, n is the language's number of
    words. A phrase that always occurs inside the same longer phrase is left out. Equal scores are ordered
    by count, then by text. NULL, empty and blank texts have no words; repeated rows count each time; very
    long texts count whole; further columns are ignored; an empty table gives no rows.
    """
    runs = stored(word_runs(docs, text_col, lang_col), "word-runs")
    totals = stored(runs.select(F.explode("totals").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    with rows_per_batch(docs.sparkSession, RUNS_PER_BATCH):
        frequent = stored(frequent_keys(runs, lambda ids: ids[ids > 0], least).withColumnRenamed("key", "id"), "words")
        counts = stored(count_phrases(runs, candidates(runs, frequent, least)).where(F.col("n") >= least), "phrases")
    discard(runs)
    names = spellings(docs, counts.select(F.explode("phrase").alias("id")).distinct(), text_col, lang_col)
    words = stored(names.join(frequent, "id"), "words")

    longer = counts.where(F.size("phrase") > 2)
    inner = F.explode(F.expr("array(slice(phrase, 1, size(phrase) - 1), slice(phrase, 2, size(phrase) - 1))"))
    absorbed = longer.select(inner.alias("phrase"), "n").distinct()
    scored = _scores(counts, words, totals).join(absorbed.withColumnRenamed("n", "a"), ["phrase", "a"], "left_anti")

    order = [F.desc("score"), F.desc("a")]
    first = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelled = first.select("*", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("lang", "phrase", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "n", "score")
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
