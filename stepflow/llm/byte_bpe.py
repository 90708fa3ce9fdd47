"""Byte-level BPE by the tiktoken library: whole texts to token ids, and ids back to bytes.

The library splits a text by a pattern and merges the bytes of each match. Its pattern engine keeps a
stack for white space that grows with the run's length and fails at about a million characters, and a call
holds all ids of its text as objects. Long texts are therefore cut where the pattern always ends a match:

- between a letter or digit and a following space or line feed;
- around long runs of white space. Such a run is one match, but for its last character if more text
  follows, which starts the next match.

Neither cut changes an id.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stepflow.llm.textarrays import slices

# How these vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 100_000

# Unicode white space, as the split pattern understands it.
_BLANKS = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_LONG_BLANK = re.compile("[" + "".join(map(chr, _BLANKS)) + "]{1000,}")
_CUT = re.compile(r"(?<=[^\W_])(?=[ \n])")

_loaded: dict[tuple[bytes, str], "ByteCodec"] = {}


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text into (part, whether it is one match of white space), without changing its matches."""
    at = 0
    for run in _LONG_BLANK.finditer(text) if len(text) >= 1000 else ():
        end = run.end() - (run.end() < len(text))
        yield from _short_parts(text[at : run.start()], size)
        yield text[run.start() : end], True
        at = end
    yield from _short_parts(text[at:], size)


def _short_parts(text: str, size: int) -> Iterator[tuple[str, bool]]:
    at = 0
    while len(text) - at > size:
        cut = _CUT.search(text, at + size)
        if not cut:
            break
        yield text[at : cut.start()], False
        at = cut.start()
    if at < len(text):
        yield text[at:], False


def rank_table(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a rank file, which has a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class ByteCodec:
    """Encoder and decoder for a table of tokens and their ranks."""

    def __init__(self, table: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import tiktoken

        self.split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.one = tiktoken.Encoding("one", pat_str=r"(?s).+", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str | None, size: int = PART_CHARS) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. A NULL is an empty text; no token is special."""
        parts = ((self.one if blank else self.split).encode_ordinary(part) for part, blank in text_parts(text or "", size))
        return b"".join(np.array(ids, "<u4").tobytes() for ids in parts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for, whether or not they are valid UTF-8."""
        return self.split.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def codec(ranks: bytes, pattern: str) -> ByteCodec:
    """This worker's codec for a rank file."""
    if (ranks, pattern) not in _loaded:
        _loaded.clear()
        _loaded[ranks, pattern] = ByteCodec(rank_table(ranks), pattern)
    return _loaded[ranks, pattern]


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every row; ids are little-endian unsigned 32-bit integers.

    ranks is the content of a rank file. NULL and empty texts have no ids. Very long texts are encoded
    whole, part after part. Rows that repeat an id or have none are encoded like any other, columns
    besides the two named ones are ignored, and an empty table gives no rows.
    """

    def encode(batches):
        of = codec(ranks, pattern).encode
        for batch in slices(batches):
            ids = [of(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids, decoded) from a table of doc_id and ids; decoded holds raw bytes, NULL ids give none."""

    def decode(batches):
        of = codec(ranks, pattern).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [of(ids.as_py() or b"") for ids in part.column("ids")]
                yield pa.record_batch([*part.columns, pa.array(found, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
