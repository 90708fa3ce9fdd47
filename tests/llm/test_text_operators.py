"""Operators against brute force, exact round trips and held-out labels, on small made-up texts."""

import pickle
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepflow.llm import benchmark_leaks, fuzzy_lines, huffman, repeated_spans
from stepflow.llm.benchmark_leaks import benchmark_passages, benchmark_report
from stepflow.llm.components import connected_components
from stepflow.llm.fuzzy_lines import few_edits, without_repeated_lines
from stepflow.llm.language_id import predict_languages, train_languages
from stepflow.llm.licenses import known_licenses, license_scan
from stepflow.llm.near_duplicates import near_duplicates
from stepflow.llm.packing import pack_documents, plan_sequences
from stepflow.llm.repeated_spans import without_repeated_spans
from stepflow.llm.repetition import repetition_rules
from stepflow.llm.token_files import read_token_files, write_token_files
from stepflow.llm.textarrays import SLICE_BYTES, word_hashes
from stepflow.llm.tokens import encoder, tokenizer_file
from stepflow.llm.toxicity import toxicity_scores, train_severity

ODD = [None, "", " \n\t", "one", "two words", "é" * 50, "<|endoftext|>  a ", "word " * 3000]


def words(n, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(2, 8))) for _ in range(n)]


def near_copies():
    """Made-up texts in groups of copies with none to many changed words."""
    draw, texts = random.Random(3), []
    for group in range(12):
        base = words(120, group)
        for copy in range(6):
            text = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4, 8])):
                text[draw.randrange(len(text))] = "changed" + str(draw.randrange(99))
            texts.append(" ".join(text))
    return texts


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents):
    texts = [*ODD, *near_copies()]

    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(documents(*texts)).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_components_of_a_long_chain_and_an_empty_table(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0


def test_repeated_spans_equal_a_count_of_all_windows(documents):
    texts = [*ODD[:-1], "x" * 399, "x" * 401, *[" ".join([t, t[:90]]) for t in near_copies()[:25]]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    rows = {r.doc_id: r for r in without_repeated_spans(documents(*texts)).collect()}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - 399):
            if seen[d[at : at + 400]] > 1:
                gone[at : at + 400] = True
        assert bytes(rows[k].kept_bytes) == bytes(b for b, g in zip(d, gone) if not g)


def test_repetition_rules(documents):
    passage = " ".join(words(60, 5))
    texts = [*ODD, " ".join(words(100, 6)), passage + " and then " + passage, "a b\na b\n\n\na b c"]
    rows = {r.doc_id: r for r in repetition_rules(documents(*texts)).collect()}
    assert rows[8].kept and not rows[8].base_failed and rows[8].n_words == 100
    assert rows[9].base_failed and rows[9].longest_repeat == 60 and rows[9].n_repeat_words == 120
    assert rows[10].n_dup_lines == 1 and not rows[0].kept and rows[0].n_words == 0


def test_short_repeated_passages_that_cover_much_of_a_text(documents):
    """Made-up text: two passages of 15 words, each found twice, in 400 words (15% covered)."""
    one, two, rest = words(15, 7), words(15, 8), words(340, 9)
    text = [*one, *rest[:100], *two, *rest[100:200], *one, *rest[200:300], *two, *rest[300:]]
    row = repetition_rules(documents(" ".join(text))).first()
    assert not row.base_failed and row.longest_repeat < 50 and 10 < row.repeat_percent < 20 and not row.kept


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer

    definition = Path(tokenizer_file(name)).read_text()
    whole = Tokenizer.from_str(definition)
    for text in [*ODD[1:], "don't  stop", "a\n b", "a \nb", "a\n  b", " x² ½ ", "ΑΣ. x", "In.\nThe  end", "a <|endoftext|> b", "<|startoftext|>A <|ENDOFTEXT|>"]:
        assert np.frombuffer(encoder(definition).encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_sequences_are_gapless_and_hold_every_token_once(documents):
    definition = Path(tokenizer_file("byte_bpe_50k.json")).read_text()
    texts = [*ODD, *near_copies()]
    rows = pack_documents(documents(*texts), definition).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows["offset"] == rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 1024
    sizes = [len(encoder(definition).encode(t)) // 4 + 1 for t in texts]
    assert rows.groupby("doc_id")["length"].sum().tolist() == sizes
    assert pack_documents(documents("a").limit(0), definition).count() == 0


def test_plan_is_close_to_the_fewest_sequences():
    lengths = np.arange(1, 1025)
    counts = np.random.default_rng(1).integers(0, 60, 1024)
    plan = plan_sequences(lengths, counts, 1024)
    held = np.zeros(1025, np.int64)
    for used, times in plan:
        for length, copies in used.items():
            held[length] += copies * times
    assert (held[1:] == counts).all()
    fewest = max((lengths * counts).sum() / 1024, counts[512:].sum())  # no two pieces over half fit together
    assert sum(times for _, times in plan) <= 1.01 * fewest + 2


def test_huffman_round_trip():
    draw = np.random.default_rng(2)
    counts = np.bincount((draw.pareto(0.5, 50_000) * 3).clip(0, 40_000).astype(int))
    lengths = huffman.code_lengths(counts)
    assert (0.5 ** lengths[lengths > 0]).sum() == 1 and lengths.max() <= huffman.LONGEST
    for n in (0, 1, 256, 257, 5_000):
        ids = draw.choice(np.flatnonzero(counts), n)
        bits, offsets = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
        assert n == 0 or (huffman.decode(bits, offsets, n, huffman.decoding_table(lengths)) == ids).all()


def test_token_files_round_trip(spark, documents, tmp_path):
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    write_token_files(documents(*ODD), str(tmp_path / "files"), definition)
    start = 0
    for row, text in zip(read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect(), ODD, strict=True):
        ids = encoder(definition).encode(text) + (2).to_bytes(4, "little")
        assert (row.start, row.n_tokens, bytes(row.ids), row.ids_crc32) == (start, len(ids) // 4, ids, zlib.crc32(ids))
        start += row.n_tokens


def test_benchmark_passages(documents):
    item = " ".join(words(40, 9))
    other = item.split()
    other[20] = "changed"
    texts = [*ODD, "before " + item.upper() + " after", "x " + " ".join(other), " ".join(words(80, 10)), " ".join(item.split()[:15]), " ".join(item.split()[:-1]), " ".join(item.split()[:32])]
    benchmark = documents(item, None, "", "tiny item").withColumnRenamed("doc_id", "item_id")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(documents(*texts), benchmark).collect()} == {(8, 0), (9, 0), (12, 0), (13, 0)}
    assert {r.doc_id for r in benchmark_report(documents(*texts), benchmark).collect() if not r.kept} == {8, 9, 12, 13}


def plain_similarity(one, two):
    size = min(len(one), len(two), 5)
    one, two = (Counter(tuple(t[k : k + size]) for k in range(len(t) - size + 1)) for t in (one, two))
    return (one & two).total() / (one | two).total()


def test_edited_benchmark_passages_of_all_lengths_are_found(documents):
    """Made-up items of 18 to 300 words, inside texts, with a run of words replaced or the end missing."""
    draw, items, texts, similar = random.Random(5), [], [], []
    for k in range(240):
        item = words(draw.choice([18, 40, 80, 150, 300]), 1000 + k)
        size, at = len(item), draw.randrange(len(item) // 2)
        run = draw.randint(1, size // 5)
        copy = item[:at] + words(run, 5000 + k) + item[at + run :] if k % 4 else item[:-run]
        items.append(" ".join(item))
        texts.append(" ".join(copy if k % 4 == 0 else words(30, 7000 + k) + copy + words(30, 8000 + k)))
        similar.append(plain_similarity(item, copy) >= 0.75)
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(documents(*texts), documents(*items).withColumnRenamed("doc_id", "item_id")).collect()}
    due = {(k, k) for k in range(240) if similar[k]}
    assert all(a == b for a, b in found) and len(due) > 100
    assert len(found & due) >= 0.97 * len(due)


def test_fingerprints_within_the_radius_are_all_found():
    draw = np.random.default_rng(6)
    prints = draw.integers(0, 2**64, 300, np.uint64)
    flips = [sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 24), replace=False)) for _ in range(2000)]
    wanted = prints[draw.integers(0, 300, 2000)] ^ np.array(flips, np.uint64)
    found = {pair for one, two in benchmark_leaks.HammingIndex(prints).search(wanted) for pair in zip(one.tolist(), two.tolist())}
    near = np.bitwise_count(wanted[:, None] ^ prints) <= benchmark_leaks.RADIUS
    assert found == set(zip(*(a.tolist() for a in np.nonzero(near))))


def test_more_than_one_block_of_items(documents, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_ITEMS", 2)
    items = [" ".join(words(20 + k % 2, 60 + k)) for k in range(5)]
    found = benchmark_passages(documents(*items), documents(*items).withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in found) == [(k, k, 0, 1.0) for k in range(5)]
    assert benchmark_passages(documents(*items), documents("a").withColumnRenamed("doc_id", "item_id").limit(0)).count() == 0


def test_repeated_lines_keep_their_first_occurrence(documents):
    line = " ".join(words(40, 11))
    texts = [line + "\nshort", "own words only in this line here\n" + line.upper() + "!", line, None, "short\nshort"]
    left = {r.doc_id: r.text for r in without_repeated_lines(documents(*texts)).collect()}
    assert left == {0: texts[0], 1: "own words only in this line here", 2: "", 3: None, 4: "short\nshort"}
    short = {r.doc_id: r.text for r in without_repeated_lines(documents(*texts, "\n\nShort."), least_words=1).collect()}
    assert short == {0: texts[0], 1: "own words only in this line here", 2: "", 3: None, 4: "", 5: "\n"}
    assert few_edits(np.arange(10), [np.append(np.arange(9), 99)]).all()


@pytest.mark.parametrize("block", [4096, 3])
def test_every_line_with_few_edits_is_found(documents, monkeypatch, block):
    """Made-up lines, each followed by a copy in which a tenth of the words, or one more, are edited."""
    monkeypatch.setattr(fuzzy_lines, "NODE_BLOCK", block)
    draw, texts, similar = random.Random(4), [], []
    common = words(12, 1)
    for k in range(400):
        size = draw.choice([10, 11, 19, 20, 29, 40, 75, 100, 200])
        line, edits = words(size, 100 + k), size // 10 + k % 2
        if k % 10 == 0 and size > 20:
            line[:12] = common
        copy = list(line)
        for at in draw.sample(range(size), edits):
            copy[at] = "edited" + "abcdefghij"[at % 10] * 3
        texts += [" ".join(line), " ".join(copy)]
        similar.append(k % 2 == 0)
    rows = {r.doc_id: r.n_removed_lines for r in without_repeated_lines(documents(*texts)).collect()}
    assert [rows[2 * k + 1] == 1 for k in range(400)] == similar
    assert not any(rows[2 * k] for k in range(400))


def test_lines_with_few_edits_share_a_block_whatever_their_length_and_words():
    """Made-up lines, with copies in which as many words are edited as may be: each pair has a block and its parities in common."""
    draw = np.random.default_rng(3)
    for size, kinds in [(10, 1), (10, 2), (30, 3), (90, 1 << 32), (150, 1 << 32), (300, 1 << 32), (1500, 1 << 32)]:
        lines = draw.integers(0, kinds, (120_000 // size, size), np.uint32)
        copies = lines.copy()
        for copy in copies:
            copy[draw.permutation(size)[: size // 10]] = draw.integers(0, 1 << 32, size // 10, np.uint32)
        met = np.zeros(len(lines), bool)
        for sides in zip(*(fuzzy_lines.line_blocks(side.ravel(), np.full(len(side), size)) for side in (lines, copies))):
            one, two = ({(line, node): marks for line, node, *marks in zip(*map(np.ndarray.tolist, (line, nodes, *marks)))} for line, nodes, marks in sides)
            for at in one.keys() & two.keys():
                met[at[0]] |= sum((a ^ b).bit_count() for a, b in zip(one[at], two[at])) <= min(24, 2 * (size // 10))
        assert met.all(), (size, kinds)


def test_repeated_lines_of_few_different_words(documents):
    texts = ["tick " * 10, "tick " * 9 + "tock", "tick " * 8 + "tock tock tack"]
    assert [r.n_removed_lines for r in without_repeated_lines(documents(*texts)).orderBy("doc_id").collect()] == [0, 1, 0]


def test_licenses_match_by_canonical_text(spark, documents):
    mit = (Path(__file__).parents[2] / "stepflow/llm/license_texts/MIT").read_text()
    texts = [*ODD, "Copyright (c) 2020 Somebody\n\n" + mit.replace(" ", "\n ").upper(), mit[:-40], "Text.\nReleased under the MIT Licence!"]
    rows = {r.doc_id: r for r in license_scan(documents(*texts), known_licenses(spark)).collect()}
    assert {k for k, r in rows.items() if r.license_id} == {8} and rows[8].license_id == "MIT"
    assert rows[10].notices == ["MIT"] and rows[0].notices == []


def test_long_licenses_and_general_notices(spark, documents):
    folder = Path(__file__).parents[2] / "stepflow/llm/license_texts"
    names = ["Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"]
    notices = {
        "This file is distributed under the terms of the GNU General Public License v2.": ["GPL-2.0"],
        "# SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0)": ["GPL-2.0-only", "MIT"],
        "Available under the Apache License, Version 2.0": ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "We went under the bridge without a license.": [],
    }
    rows = {r.doc_id: r for r in license_scan(documents(*[(folder / n).read_text() for n in names], *notices), known_licenses(spark)).collect()}
    assert [rows[k].license_id for k in range(5)] == names
    assert [rows[5 + k].notices for k in range(5)] == list(notices.values())


def test_toxicity_on_held_out_texts(documents):
    """Made-up texts: rude words stand in for real ones."""
    texts = [" ".join(words(50, k) + (["rudeword", "nastyword"][: 1 + k % 2] if k % 3 == 0 else [])) for k in range(300)]
    docs = documents(*texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")).where("doc_id < 200")
    rows = toxicity_scores(docs, train_severity(docs, labels)).where("doc_id >= 200").collect()
    assert np.mean([r.kept == (r.doc_id % 3 != 0) for r in rows]) > 0.97
    assert all(r.kept for r in toxicity_scores(documents(*ODD), train_severity(docs, labels.limit(0))).collect())


def test_toxicity_training_brings_little_to_the_driver(documents, monkeypatch):
    """Made-up long texts; each has thousands of features, of which few tell anything."""
    docs = documents(*[" ".join(words(2000, k) + ["rudeword"] * (k % 2)) for k in range(60)])
    kind, fetched = type(docs), []
    for name in ("toArrow", "toPandas"):

        def fetch(df, real=getattr(kind, name)):
            rows = real(df)
            fetched.append(len(pickle.dumps(rows)))
            return rows

        monkeypatch.setattr(kind, name, fetch)
    model = train_severity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert len(model.features) and sum(fetched) < 60_000
    plain = documents(*["same words"] * 8)
    assert not len(train_severity(plain, plain.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))).features)


def test_languages_on_held_out_texts(documents):
    """Made-up languages: two alphabets."""
    docs = documents(*[" ".join(words(60, k, "abcdef" if k % 2 else "uvwxyz")) for k in range(300)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("zz"))
    network = train_languages(docs, F.col("doc_id") < 200)
    again = train_languages(docs.repartition(7, "text"), F.col("doc_id") < 200)
    assert np.array_equal(network.weights, again.weights) and train_languages(docs.limit(0), F.lit(True)) is None
    rows = predict_languages(docs.where("doc_id >= 200"), network).collect()
    assert np.mean([r.lang_pred == ("aa" if r.doc_id % 2 else "zz") for r in rows]) > 0.97
    odd = {r.doc_id: r.lang_pred for r in predict_languages(documents(None, "", "12 !", "abc"), network).collect()}
    assert [odd[k] for k in range(3)] == ["und"] * 3 and odd[3] in ("aa", "zz")


def test_few_edits_agrees_with_the_full_edit_distance():
    def distance(one, two):
        row = list(range(len(two) + 1))
        for i, a in enumerate(one, 1):
            new = [i]
            for j, b in enumerate(two, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return row[-1]

    draw = np.random.default_rng(1)
    for _ in range(100):
        one, others = draw.integers(0, 6, draw.integers(5, 45)), []
        for _ in range(6):
            words = list(one)
            for _ in range(draw.integers(0, 6)):
                at = draw.integers(0, len(words))
                words[at : at + draw.integers(0, 2)] = draw.integers(0, 6, draw.integers(0, 2))
                words = words or [0]
            others.append(np.array(words))
        assert few_edits(one, others).tolist() == [10 * distance(one, w) <= max(len(one), len(w)) for w in others]


def test_hashing_words_takes_little_memory():
    """The hash of a word does not depend on where it stands, and no array of eight bytes per byte of text is held."""
    line = " ".join(words(500, 1)) + " "
    data = np.frombuffer((line * 800 + "x" * 300_000 + " " + line).encode(), np.uint8)
    tracemalloc.start()
    hashes, _, first = word_hashes(data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first.tolist() == [0, 801 * 500 + 1] and (hashes[:-501].reshape(800, 500) == hashes[-500:]).all()
    assert peak < 16 * len(data)


def test_long_texts_are_cut_some_at_a_time():
    spans = [{"start": 0, "end": 400}]
    batch = pa.RecordBatch.from_pylist([{"doc_id": k, "text": "x" * 500_000, "spans": spans} for k in range(20)])
    cut = list(repeated_spans._cut([batch]))
    assert sum(part.num_rows for part in cut) == 20
    assert max(part.nbytes for part in cut) <= SLICE_BYTES + 10_000
