"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

Tokenizers of the supported kinds never join characters across a single space: such a space starts
a new token (byte-level pieces) or is dropped (pieces with word ends). A text is therefore cut before
these spaces, and the ids of its pieces, kept in a bounded table, are put together again. The result
equals encoding the text as a whole. Texts that hold the name of an added token are encoded as a whole.
"""

from __future__ import annotations

import os
import re
from operator import itemgetter

END_ID = 2
MOST_PIECES = 300_000

_CUT = re.compile(r"(?<=\S)(?= )")
_INSIDE_BLANKS = re.compile(r" \s(?<=\s\s\s)")  # a space between blanks; starting with it makes the search fast
_loaded: dict[str, "TextEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in plain)}


class _Pieces(dict):
    """Maps a piece of text without spaces to its ids, as little-endian unsigned 32-bit bytes.

    before is what precedes each piece: a space or nothing. bare is the table with nothing before.
    older holds the pieces from before the table was last full; those that come again move back.
    """

    def __init__(self, tokenizer, before: str, bare: "_Pieces | None"):
        self.normalize = tokenizer.normalizer and tokenizer.normalizer.normalize_str
        self.split, self.tokenize = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.before, self.bare = before, self if bare is None else bare
        self.lowers = bool(self.normalize) and self.normalize("Ab") == "ab"
        self.mark = self.split(before + "a")[0][0][:-1]
        self.letters = _byte_letters()
        self.older: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, piece: str) -> bytes:
        if (ids := self.older.get(piece)) is not None:
            self[piece] = ids
            return ids
        if piece.isalpha():
            self[piece] = ids = self.word(piece)
            return ids
        head, line, tail = piece.partition("\n")
        if head and tail and not head[-1].isspace() and not tail[0].isspace():
            ids = self[head] + self.bare[line] + self.bare[tail]
        elif piece[-1:] in (",", ".") and piece[:-1].isalpha() and (piece.isascii() or not self.normalize or self.normalize(piece[:-1]).isalpha()):
            ids = self[piece[:-1]] + self.bare[piece[-1]]
        else:
            ids = self.whole(self.before + piece)
        self[piece] = ids
        return ids

    def word(self, piece: str) -> bytes:
        """Letters only are never split further, so they go straight to the merge table."""
        if self.normalize:
            plain = piece.lower() if self.lowers and piece.isascii() else self.normalize(piece)
            if not plain.isalpha():  # some letters become a letter and a mark, between which the tokenizer splits
                return self.whole(self.before + piece)
            if plain != piece:
                return self[plain]
            piece = plain
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.tokenize(self.mark + piece)])

    def whole(self, text: str) -> bytes:
        """Any text, by the tokenizer's own steps."""
        text = self.normalize(text) if self.normalize else text
        return b"".join([self.packed[t.id] for part, _ in self.split(text) for t in self.tokenize(part)])


class TextEncoder:
    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.tokenizer = tokenizer
        self.added = [token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()]
        self.bare = _Pieces(tokenizer, "", None)
        self.spaced = _Pieces(tokenizer, " ", self.bare)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text. A NULL is an empty text. The name of an added token becomes that token."""
        if not text:
            return b""
        plain = text.lower()
        if any(name in plain for name in self.added):
            return b"".join([self.bare.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        for table in (self.bare, self.spaced):
            if len(table) > MOST_PIECES:
                table.older = dict(table)
                table.clear()
        if "  " in text or text[-1] == " " or _INSIDE_BLANKS.search(text):
            return b"".join(map(self.bare.whole, _CUT.split(text)))
        first, *rest = text.split(" ")
        return (self.bare[first] if first else b"") + b"".join(itemgetter(*rest, "")(self.spaced)[:-1] if rest else ())


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer definition (the content of its JSON file)."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = TextEncoder(definition)
    return _loaded[definition]
