"""Token ids of whole texts by a public BPE vocabulary whose tokens never span white space."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

LETTER, NUMBER, BLANK = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\x09-\x0d\x20\x85\xa0"
#: How the vocabulary's own splitter cuts lower-case Latin-1 text before merging.
PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{NUMBER}]|[^{BLANK}{LETTER}{NUMBER}]+")
MOST_WORDS = 600_000
CAME_SLOTS = 1 << 22


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level BPE writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of UTF-8 words, kept for words that came more than once lately.

    Words of Latin-1 characters are split here and merged by the tokenizer's model, which skips
    its slower normalizing; all others go through the tokenizer whole. Both give the same ids.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        #: Marks the words that came once, by their hash. Most never come again, so their ids are not kept.
        self.came = bytearray(CAME_SLOTS)

    def _ids(self, text: str) -> bytes:
        if "<|" in text or max(text) > "\xff":
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        pieces = PIECE.findall(text.lower())
        if pieces != [text]:
            return b"".join([self[p.encode()] for p in pieces])
        shown = text.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._ids(word.decode("utf-8", "replace"))
        slot = hash(word) % CAME_SLOTS
        if self.came[slot]:
            self[word] = ids
        self.came[slot] = 1
        return ids

    def ids(self, text: bytes | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        if len(self) > MOST_WORDS:
            self.clear()
            self.came = bytearray(CAME_SLOTS)
        return b"".join(map(self.__getitem__, text.split())) if text else b""


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The `WordIds` of a vocabulary, loaded once for all tasks that a Python worker runs."""
    return WordIds(path)
