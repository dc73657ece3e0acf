"""Encoding texts by their repeated pieces.

Byte-level tokenizers split a text by a pattern before they merge bytes. No
match of it spans a single space between two visible characters, so a text is
cut there, and the ids of a piece are kept for its next occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_CUT = re.compile(r"(?<!\s) (?!\s)")

# Pieces and words kept by a worker (some 150 MB), and the longest that is kept.
# Merging a new word takes far longer than splitting a new piece into known ones.
KEPT_PIECES = 150_000
KEPT_WORDS = 600_000
LONGEST = 100
_MARKS = (1 << 22) - 1


class PieceEncoder:
    """Encodes texts as little-endian 32-bit ids.

    ``encode_words`` gives the ids of each match of the pattern in that form;
    ``kept_pieces`` and ``kept_words`` limit what is remembered. Most words never
    come again; ``spare`` saves their memory by keeping a word only when it is met
    for the second time.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], kept_pieces: int = KEPT_PIECES,
                 kept_words: int = KEPT_WORDS, spare: bool = False):
        self._encode_words = encode_words
        self._kept_pieces = kept_pieces
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._kept_words = kept_words
        self._spare = spare
        self._met = bytearray(_MARKS + 1 if spare else 0)

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        split = [[p] if p[:1] == " " and p[1:].isalpha() else PATTERN.findall(p) for p in pieces]
        words = self._words
        new = [*{w for ws in split for w in ws if w not in words}]
        ids = dict(zip(new, self._encode_words(new), strict=True))
        short = {w: i for w, i in ids.items() if len(w) <= LONGEST}
        if self._spare:
            met, marks = self._met, {w: hash(w) & _MARKS for w in short}
            short = {w: i for w, i in short.items() if met[marks[w]]}
            for at in marks.values():
                met[at] = 1
        words.update(short)
        return {p: b"".join([words.get(w) or ids[w] for w in ws]) for p, ws in zip(pieces, split, strict=True)}

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self._pieces) > self._kept_pieces:
            self._pieces.clear()
        if len(self._words) > self._kept_words:
            self._words.clear()
            self._met = bytearray(len(self._met))
        known = self._pieces
        first, *rest = text.split(" ")
        ids = [*map(known.get, rest)]
        if None in ids:
            new = {p for p, i in zip(rest, ids, strict=True) if i is None}
            if "" in new or [*map(str.strip, new)] != [*new]:  # longer white space, which the pattern may split elsewhere
                first, *rest = _CUT.split(text)
                ids = [*map(known.get, rest)]
                new = {p for p, i in zip(rest, ids, strict=True) if i is None}
            found = {p[1:]: i for p, i in self._learn([f" {p}" for p in new]).items()}
            ids = [i or found[p] for p, i in zip(rest, ids, strict=True)]
            known.update({p: i for p, i in found.items() if p and len(p) <= LONGEST and p.strip() == p})
        return b"".join([self._learn([first])[first], *ids] if first else ids)
