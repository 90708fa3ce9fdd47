"""Phrase mining and its trie against plain counts, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepflow.llm import phrases
from stepflow.llm.double_array import DoubleArrayTrie
from stepflow.llm.phrases import collocations


def plain_collocations(rows, least, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(zip(*[words[j:] for j in range(k)]))
    for lang, every in counts.items():
        kept = {p: n for p, n in every.items() if n >= least}
        inside = {part for p, n in kept.items() for part in (p[1:], p[:-1]) if len(p) > 2 and kept[part] == n}
        ranked = []
        for p, a in kept.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * totals[lang] // (kept[p[:k]] * kept[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), a, kept[p[:k]], kept[p[k:]], totals[lang], score))
        found += [(lang, k, p.decode(), *rest) for k, (_, _, p, *rest) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("in_a_trie", [1_000_000, 7])
def test_collocations_equal_plain_counts(spark, monkeypatch, in_a_trie):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", in_a_trie)
    draw, rows = random.Random(5), [(None, "en"), ("", None), (" \t\n", "en"), ("one", "en"), ("a b. c", None), ("É É,\x1c É x É É É", "fr")]
    for k in range(60):
        words = draw.choices(["The", "cat", "sat", "on", "a", "mat", "mat.", "dog,", "ran", "new york city", "É"], [5, 3, 2, 2, 4, 2, 1, 1, 1, 1, 1], k=80)
        rows.append(("".join(w + draw.choice([" ", " ", " ", "\t", "  ", "\n"]) for w in words), draw.choice(["en", "en", "de", None])))
    rows.append(("to be " * 2000, "xx"))
    docs = spark.createDataFrame([(k, *row, "x", 1) for k, row in enumerate([*rows, rows[6]])], "doc_id long, text string, lang string, word string, n int")
    assert sorted(map(tuple, collocations(docs.repartition(3), 6, 40).collect())) == plain_collocations([*rows, rows[6]], 6, 40)


def test_no_texts_no_phrases(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations(docs).collect() == []


def test_trie_counts_every_row():
    draw = np.random.default_rng(1)
    text = (draw.pareto(0.7, 20_000) * 3).clip(0, 900).astype(np.int32)
    text[draw.integers(0, len(text), 300)] = -1
    rows = {tuple(text[at : at + size].tolist()) for at, size in zip(draw.integers(0, len(text) - 5, 9_000), draw.integers(1, 6, 9_000))}
    rows = np.array([[*row, *[-1] * (5 - len(row))] for row in rows if -1 not in row], np.int32)
    seen = Counter(tuple(text[at : at + k].tolist()) for k in range(1, 6) for at in range(len(text) - k + 1))
    found = DoubleArrayTrie(rows).occurrences(text)
    assert found.tolist() == [seen[tuple(row[row >= 0].tolist())] for row in rows]
    assert DoubleArrayTrie(rows[:0]).occurrences(text).tolist() == []
