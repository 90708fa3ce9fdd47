"""Align the tokens of two tokenizers over the same bytes.

Both token sequences of a text cover the same bytes. Where a token of each ends at the same byte, the
text can be cut without splitting a token, so these offsets divide it into the smallest groups of tokens
that correspond. Most groups are one token on each side. The aligner therefore keeps the current shift between
the two indexes, probes ever longer stretches at that shift, and resolves only what interrupts them.

The last tokens of a group end together and are linked. One's bytes then end with the other's, which
bounds the pairs that can ever be linked by the two vocabularies, whatever the corpus: `linkable_pairs`
lists them, so the counts of all links fit a small array.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stepflow.llm.byte_bpe import ByteCodec
from stepflow.llm.textarrays import slices

TASK_BYTES = 500_000
MOST_WORDS = 300_000

_BLANKS = re.compile(r"\s\s")
_WORDS = re.compile(r"(?<=\S)(?= (?s:.))")

_loaded: dict[tuple[str, bytes], "TokenizerPair"] = {}


def group_sizes(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Numbers of tokens on each side of every group, from the end offsets of both sides' tokens.

    Both lists ascend and end with the same offset.
    """
    i, j, n, m, left, right = 0, 0, len(a), len(b), [], []
    while i < n:
        step = 1
        while step:  # one-to-one tokens at the current shift: double the stretch while it holds, then halve it
            end = i + step
            if end <= n and j + step <= m and a[i:end] == b[j : j + step]:
                left += [1] * step
                right += [1] * step
                i, j, step = end, j + step, step * 2
            else:
                while step > 1:
                    step //= 2
                    if i + step <= n and j + step <= m and a[i : i + step] == b[j : j + step]:
                        left += [1] * step
                        right += [1] * step
                        i, j = i + step, j + step
                step = 0
        if i < n:  # an irregular group: move the side that is behind until both end together
            p, q, x, y = i, j, a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            i, j = i + 1, j + 1
            left.append(i - p)
            right.append(j - q)
    return left, right


def byte_level_tokens(definition: str) -> list[bytes]:
    """Bytes of each id of a byte-level BPE tokenizer file, whose entries write every byte as one letter."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    vocabulary = json.loads(definition)["model"]["vocab"]
    added = {token["content"] for token in json.loads(definition)["added_tokens"]}
    return [bytes(map(value.get, token)) for token in sorted(vocabulary.keys() - added, key=vocabulary.get)]


def piece_tokens(model) -> list[bytes]:
    """Bytes of each id of a SentencePiece model: byte pieces are that byte, U+2581 is a space."""
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]


class TokenizerPair:
    """Side A: a byte-level BPE tokenizer file's content. Side B: a SentencePiece model's content.

    Ids of side A must follow the order of its merges, as they do in such files; they then are ranks.
    """

    def __init__(self, a: str, b: bytes):
        from sentencepiece import SentencePieceProcessor

        self.b = SentencePieceProcessor(model_proto=b)
        self.a_bytes, self.b_bytes = byte_level_tokens(a), piece_tokens(self.b)
        if any(b" " in token.lstrip(b" ") for token in self.b_bytes):
            raise ValueError("the second tokenizer has tokens that go on across a space")
        self.a = ByteCodec({token: k for k, token in enumerate(self.a_bytes)})
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))

    def align(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Align words, each after a space: a_ids, b_ids, a_sizes, b_sizes, and each word's first place in
        a_ids, b_ids and the sizes, with the total last. A word whose bytes side B changes has no tokens."""
        one, two, ends, at, encode = [], [], [], 0, self.a.split.encode_ordinary
        for word, ids in zip(words, self.b.encode(words, num_threads=1)):
            data = b" " + word.encode()
            if b"".join([self.b_bytes[k] for k in ids]) == data:
                one += encode(" " + word) if len(word) < 100 else np.frombuffer(self.a.encode(" " + word), "<u4").tolist()
                two += ids
                at += len(data)
            ends.append(at)
        one, two = np.array(one, "<i4"), np.array(two, "<i4")
        a_ends, b_ends = np.cumsum(self.a_sizes[one]), np.cumsum(self.b_sizes[two])
        left, right = (np.array(side, "<i4") for side in group_sizes(a_ends.tolist(), b_ends.tolist()))
        groups = a_ends[np.cumsum(left) - 1]
        return one, two, left, right, *(np.searchsorted(of, [0, *ends], "right") for of in (a_ends, b_ends, groups))


def tokenizer_pair(a: str, b: bytes) -> TokenizerPair:
    """This worker's pair of tokenizers."""
    if (a, b) not in _loaded:
        _loaded.clear()
        _loaded[a, b] = TokenizerPair(a, b)
    return _loaded[a, b]


def text_words(text: str | None) -> list[str]:
    """Cut a text (with a space put before it) before spaces that follow other text, and drop these spaces.

    No token of either side goes on across such a space, so words can be aligned apart from each other.
    """
    if not text:
        return []
    if _BLANKS.search(text) or text[0] == " " or text[-1] == " ":
        first, *rest = _WORDS.split(text)
        return [first, *(word[1:] for word in rest)]
    return text.split(" ")


def _aligned_texts(batches, a: str, b: bytes, values: Callable[..., list]):
    """(doc_ids, for each text its words' values) of slices of texts; the list of a text that has no tokens is empty.

    Words repeat, so a bounded table keeps the values of those met so far. The new words of a slice are
    aligned together, and values makes a list from what `TokenizerPair.align` returns.
    """
    pair, known = tokenizer_pair(a, b), {}
    for batch in slices(batches, limit=TASK_BYTES):
        texts = [text_words(text) for text in batch.column("text").to_pylist()]
        if len(known) > MOST_WORDS:
            known = {}
        new = [*{word for words in texts for word in words if word not in known}]
        if new:
            aligned = pair.align(new)
            empty = np.diff(aligned[4]) == 0
            known.update(zip(new, (None if gone else value for gone, value in zip(empty.tolist(), values(*aligned)))))
        found = [[known[word] for word in words] for words in texts]
        yield batch.column("doc_id"), [[] if None in row else row for row in found]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def align_tokens(docs: DataFrame, a: str, b: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: a_ids and b_ids, the ids of both tokenizers, and a_sizes and b_sizes, the tokens of each group.

    All four are sequences of little-endian 32-bit integers. a is the content of a byte-level BPE tokenizer's
    JSON file, b that of a SentencePiece model, which puts a space before the text; a gets the same space.
    Names of special tokens inside texts are plain text. NULL and empty texts, and those whose bytes
    the second tokenizer changes, have empty sequences. Very long texts are aligned whole. Rows that repeat an
    id or have none are treated like any other, further columns are ignored, and an empty table gives no rows.
    """

    def values(one, two, left, right, *firsts):
        cuts = zip((one, two, left, right), (firsts[0], firsts[1], firsts[2], firsts[2]))
        return [*zip(*([part[x:y].tobytes() for x, y in zip(first.tolist(), first[1:].tolist())] for part, first in cuts))]

    def align(batches):
        for ids, texts in _aligned_texts(batches, a, b, values):
            columns = [pa.array([b"".join([word[k] for word in words]) for words in texts], pa.binary()) for k in range(4)]
            yield pa.record_batch([ids, *columns], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return _texts(docs, id_col, text_col).mapInArrow(align, "doc_id long, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary")


def linkable_pairs(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """Sorted keys a * len(b_tokens) + b of all pairs of ids of which one's bytes end with the other's."""
    keys = []
    for outer, inner, key in ((a_tokens, b_tokens, lambda x, y: x * len(b_tokens) + y), (b_tokens, a_tokens, lambda x, y: y * len(b_tokens) + x)):
        ids: dict[bytes, list[int]] = {}
        for k, token in enumerate(inner):
            ids.setdefault(token, []).append(k)
        keys += [key(x, y) for x, token in enumerate(outer) for at in range(len(token)) for y in ids.get(token[at:], ())]
    return np.unique(np.array(keys, np.int64))


def describe_groups(docs: DataFrame, a: str, b: bytes, pairs: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What `align_tokens` finds in each row, in short: doc_id, n_a, n_b, n_groups, groups_sha256, links.

    links has the place in pairs of the last tokens of every group (little-endian 32-bit integers), and
    groups_sha256 is a checksum of the groups, written `a1,a2|b1;a3|b2,b3` (empty where there are none).
    """

    def values(one, two, left, right, *firsts):
        sides = []
        for ids, sizes in ((one, left), (two, right)):
            names, ends = [*map(str, ids.tolist())], np.cumsum(sizes).tolist()
            sides.append([names[end - 1] if size == 1 else ",".join(names[end - size : end]) for end, size in zip(ends, sizes.tolist())])
        groups = [x + "|" + y for x, y in zip(*sides)]
        keys = one[np.cumsum(left) - 1].astype(np.int64) * len(tokenizer_pair(a, b).b_bytes) + two[np.cumsum(right) - 1]
        links, cuts = np.searchsorted(pairs, keys).astype("<i4").tobytes(), firsts[2].tolist()
        sizes = zip(*(np.diff(first).tolist() for first in firsts))
        return [(*n, ";".join(groups[x:y]), links[4 * x : 4 * y]) for n, x, y in zip(sizes, cuts, cuts[1:])]

    def describe(batches):
        for ids, texts in _aligned_texts(batches, a, b, values):
            rows = []
            for words in texts:
                n_a, n_b, n_groups, groups, links = zip(*words) if words else ((),) * 5
                digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if words else ""
                rows.append((sum(n_a), sum(n_b), sum(n_groups), digest, b"".join(links)))
            yield pa.record_batch([ids, *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))], names)

    names, kinds = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"], [*[pa.int64()] * 3, pa.string(), pa.binary()]
    return _texts(docs, id_col, text_col).mapInArrow(describe, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def count_links(described: DataFrame, pairs: np.ndarray) -> np.ndarray:
    """How many links of the corpus each of the linkable pairs has; at most one row a pair reaches the driver."""

    def count(batches):
        total = np.zeros(len(pairs), np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch.column("links").to_pylist()), "<i4")
            total += np.bincount(links, minlength=len(pairs))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["pair", "n"])

    found = described.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(pairs), np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts


def link_statistics(described: DataFrame, pairs: np.ndarray, n_b: int) -> DataFrame:
    """Replace links by n_links, n_best (links whose count is the highest of their B id) and count_sum."""
    counts = count_links(described, pairs)
    highest = np.zeros(n_b, np.int64)
    np.maximum.at(highest, pairs % n_b, counts)
    best = counts == highest[pairs % n_b]

    def measure(batches):
        for batch in batches:
            rows = [np.frombuffer(links.as_buffer(), "<i4") for links in batch.column("links")]
            new = [[len(links) for links in rows], [np.count_nonzero(best[links]) for links in rows], [int(counts[links].sum()) for links in rows]]
            yield pa.record_batch([*kept(batch), *(pa.array(column, pa.int64()) for column in new)], names)

    def kept(batch):
        return [batch.column(name) for name in names[:-3]]

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    return described.mapInArrow(measure, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long")
