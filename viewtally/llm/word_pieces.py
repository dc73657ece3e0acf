"""Counting greedy word pieces in linear time.

A word is cut into the longest pieces that the vocabulary has, from left to
right. Instead of starting again after each piece, a trie of the pieces has
failure links: where a word leaves the trie, the link says in which node the
walk goes on, and how many pieces that completes. So each byte is read once,
and only the number of pieces is kept, never the pieces.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import read_ranks
from .rows import free_names, read_table, text_of

VOCABULARY = "byte_bpe_50k.tiktoken"
UNKNOWN = 1  # a word that the vocabulary can't spell counts as one piece


class PieceCounter:
    """Counts the pieces of words.

    ``first`` are the pieces that may begin a word, ``later`` those that may
    follow. A node's ``links`` entry is the node where the walk goes on, and
    ``popped`` the pieces that this completes; -1 if the word can't be spelt.
    """

    KEPT = 300_000

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]):
        self._children: list[dict[int, int]] = [{}, {}]  # the roots of first and later pieces
        self._whole = bytearray(2)
        for root, pieces in enumerate((first, later)):
            for piece in pieces:
                if piece:
                    node = root
                    for byte in piece:
                        node = self._children[node].setdefault(byte, len(self._children))
                        if node == len(self._children):
                            self._children.append({})
                            self._whole.append(0)
                    self._whole[node] = 1
        self._links, self._popped = [-1] * len(self._children), [0] * len(self._children)
        waiting = deque([0, 1])
        while waiting:
            node = waiting.popleft()
            for byte, child in self._children[node].items():
                if self._whole[child]:
                    self._links[child], self._popped[child] = 1, 1
                else:
                    at, pieces = self._links[node], self._popped[node]
                    while at >= 0 and byte not in self._children[at]:
                        pieces += self._popped[at]
                        at = self._links[at]
                    if at >= 0:
                        self._links[child], self._popped[child] = self._children[at][byte], pieces
                waiting.append(child)
        self._known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """The number of greedy longest pieces; UNKNOWN if a part has none, 0 for an empty word."""
        children, links, popped = self._children, self._links, self._popped
        node = total = 0
        for byte in word:
            while byte not in children[node]:
                total += popped[node]
                node = links[node]
                if node < 0:
                    return UNKNOWN
            node = children[node][byte]
        while node > 1:
            total += popped[node]
            node = links[node]
        return total if node >= 0 else UNKNOWN

    def count_text(self, text: str) -> tuple[int, int]:
        """Words between ASCII white space, and their pieces."""
        if len(self._known) > self.KEPT:
            self._known.clear()
        words, known = text.encode().split(), self._known
        counts = [*map(known.get, words)]
        if None in counts:
            new = {w: self.count(w) for w, n in zip(words, counts, strict=True) if n is None}
            counts = [new[w] if n is None else n for w, n in zip(words, counts, strict=True)]
            known.update({w: n for w, n in new.items() if len(w) <= 100})
        return len(words), sum(counts)


def read_vocabulary(path: str) -> tuple[list[bytes], list[bytes]]:
    """Pieces that begin a word, in the file those after a space, and pieces
    within words. Single bytes may begin a word too, so each word can be spelt."""
    tokens = [*read_ranks(path)]
    later = [t for t in tokens if t.strip() == t]
    return [t[1:] for t in tokens if t[:1] == b" " and t[1:].strip()] + [t for t in later if len(t) == 1], later


@cache
def _worker_counter(path: str) -> PieceCounter:
    return PieceCounter(*read_vocabulary(path))


def count_pieces(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Adds ``n_words`` and ``n_pieces``; both are 0 for null texts and those
    without words. Columns of ``docs`` with these names stay, and the new ones get
    an underscore in front. The vocabulary must be readable on every worker."""

    @F.pandas_udf("n_words bigint, n_pieces bigint")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counter = _worker_counter(vocabulary_path)
        return pd.DataFrame([counter.count_text(t) for t in texts], columns=["n_words", "n_pieces"])

    (held,) = free_names(docs, "counted")
    names = free_names(docs, "n_words", "n_pieces")
    both = docs.withColumn(held, counted(text_of("text")))
    return both.select(*[f"`{c}`" for c in docs.columns], F.col(held)["n_words"].alias(names[0]), F.col(held)["n_pieces"].alias(names[1]))


def vocabulary_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and word pieces of each of ``documents``."""
    return count_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary_file()).drop("text")
