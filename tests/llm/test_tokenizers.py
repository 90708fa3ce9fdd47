"""Byte-level BPE and token alignment against the tokenizer libraries' own results, on small made-up texts."""

import hashlib
import random
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from stepflow.llm.byte_bpe import ByteCodec, decode_texts, encode_texts, rank_table
from stepflow.llm.token_alignment import TokenizerPair, align_tokens, describe_groups, group_sizes, link_statistics, linkable_pairs
from stepflow.llm import tokens
from stepflow.llm.tokens import TextEncoder, encoder, tokenizer_file

TEXTS = [None, "", " ", " \n\t", "one", "é漢字   x", "<|endoftext|> <s> a", "It's 1234 o'clock...  and\n\nnot late", "word " * 3000, "x" * 5000, "It's 1234", "a \t \t b", " a b ", "a\n b\n\n c", "a \xa0 \xa0 b"]


@pytest.fixture(scope="module")
def ranks():
    return Path(tokenizer_file("byte_bpe_multi_50k.tiktoken")).read_bytes()


def test_parts_of_a_text_give_the_ids_of_the_whole(ranks):
    codec, draw = ByteCodec(rank_table(ranks)), random.Random(1)
    mixed = ["".join(draw.choices(" \n\t \x1c a1.'st漢é́_½", k=draw.randint(1, 60))) for _ in range(3_000)]
    for text in [*mixed, " " * 3000 + "a", "a" + "\n" * 3000, "b" + " " * 2000 + "\n x"]:
        assert codec.encode(text, 3) == np.array(codec.split.encode_ordinary(text), "<u4").tobytes()


def test_texts_survive_a_round_trip(documents, ranks):
    texts = [*TEXTS, "x" + " " * 1_000_000 + "y"]
    rows = {r.doc_id: r for r in decode_texts(encode_texts(documents(*texts), ranks), ranks).collect()}
    assert [bytes(rows[k].decoded).decode() for k in range(len(texts))] == [t or "" for t in texts]
    assert len(rows[0].ids) == 0 and encode_texts(documents("a").limit(0), ranks).count() == 0


def test_group_sizes_equal_the_common_ends():
    draw = random.Random(2)
    for _ in range(500):
        size = draw.randint(1, 60)
        a, b = (sorted({size, *draw.sample(range(1, size + 1), draw.randint(0, size))}) for _ in range(2))
        left, right = group_sizes(a, b)
        common = sorted({*a} & {*b})
        assert [a[k - 1] for k in np.cumsum(left)] == common and [b[k - 1] for k in np.cumsum(right)] == common


def test_alignment_and_its_statistics(documents):
    a, b = Path(tokenizer_file("byte_bpe_50k.json")).read_text(), Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    pair, links, groups = TokenizerPair(a, b), [], []
    whole = Tokenizer.from_str(a)
    whole.encode_special_tokens = True
    for text in TEXTS:
        one = whole.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        two = pair.b.encode(text) if text else []
        ends = [np.cumsum([0, *(len(t[k]) for k in ids)]).tolist() for ids, t in ((one, pair.a_bytes), (two, pair.b_bytes))]
        same = b"".join(pair.a_bytes[k] for k in one) == b"".join(pair.b_bytes[k] for k in two)
        cuts = sorted({*ends[0]} & {*ends[1]}) if same else [0]
        own = [[ids[e.index(x) : e.index(y)] for ids, e in zip((one, two), ends)] for x, y in zip(cuts, cuts[1:])]
        groups.append(";".join("|".join(",".join(map(str, side)) for side in group) for group in own))
        links.append([(left[-1], right[-1]) for left, right in own])
    counts = Counter(link for own in links for link in own)
    best = {b_id: max(n for (_, other), n in counts.items() if other == b_id) for _, b_id in counts}

    pairs, n_b = linkable_pairs(pair.a_bytes, pair.b_bytes), len(pair.b_bytes)
    rows = link_statistics(describe_groups(documents(*TEXTS), a, b, pairs), pairs, n_b)
    rows = {r.doc_id: r for r in rows.collect()}
    aligned = {r.doc_id: np.frombuffer(r.a_ids, "<i4").tolist() for r in align_tokens(documents(*TEXTS), a, b).collect()}
    assert all(aligned[k] == whole.encode(" " + text, add_special_tokens=False).ids for k, text in enumerate(TEXTS) if aligned[k])
    for k, own in enumerate(links):
        row = rows[k]
        assert (row.n_groups, row.n_links, row.count_sum) == (len(own), len(own), sum(counts[link] for link in own))
        assert row.n_best == sum(counts[link] == best[link[1]] for link in own)
        assert row.groups_sha256 == (hashlib.sha256(groups[k].encode()).hexdigest() if own else "")
    assert rows[8].n_a > 3000 and rows[0].n_a == 0
    assert align_tokens(documents("a").limit(0), a, b).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts_for_all_letters_and_blanks(name):
    definition, draw = Path(tokenizer_file(name)).read_text(), random.Random(4)
    whole, encode = Tokenizer.from_str(definition), encoder(definition).encode
    texts = [f"{c} x{c}{c.upper()}y" for c in map(chr, range(128, sys.maxunicode)) if c.isalpha() and not "\u3400" < c < "\ud7a4" and c < "\U00020000"]
    letters = [*" \t\n\xa0\u2003ab1.,'\u0301", " ", " ", "\u0130", "\ufb2a", "\u0958", "ss", "'s"]
    texts += ["".join(draw.choices(letters, k=draw.randint(1, 14))) for _ in range(20_000)]
    wrong = [t for t in texts if np.frombuffer(encode(t), "<u4").tolist() != whole.encode(t, add_special_tokens=False).ids]
    assert wrong == []


def test_a_full_table_of_pieces_keeps_those_in_use(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_PIECES", 100)
    definition = Path(tokenizer_file("byte_bpe_50k.json")).read_text()
    table, encode, encoded = (own := TextEncoder(definition)).spaced, own.encode, []
    word = table.word
    table.word = lambda piece: encoded.append(piece) or word(piece)
    rare = ["".join(random.Random(k).choices("abcdefgh", k=9)) for k in range(1_000)]
    for piece in rare:
        text = f"the common {piece}"
        assert np.frombuffer(encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoded.count("common") == 1 and len(table) + len(table.older) <= 210
