"""Byte-level BPE encoding and decoding from a table of ranks.

A word that is in the vocabulary as a whole is found through a minimal perfect
hash, which keeps one slot a token and needs no probing. For other words a heap
holds the ranks of neighbouring parts, linked in both directions, and the
lowest rank is merged first: n log n steps, however long the word.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pieces import PieceEncoder
from .rows import free_names, read_table, text_of

RANKS = "byte_bpe_50k.tiktoken"

# Words that a worker remembers.
KEPT_WORDS = 300_000

_KEYS_A_BUCKET = 4
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _slot(hashes: np.ndarray, shift: np.ndarray | int, slots: int) -> np.ndarray:
    mixed = (hashes ^ np.asarray(shift, "u8") * _STEP) * _MIX
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(slots)


class PerfectHash:
    """Minimal perfect hash of byte strings: each bucket of keys has a shift
    that sends its keys to free slots, or the slot itself if it has one key."""

    def __init__(self, keys: list[bytes]):
        self._keys = np.empty(len(keys), object)
        hashes = self._hashes(keys)
        self._shifts = np.zeros(len(keys) // _KEYS_A_BUCKET + 1, "i8")
        self._order = np.zeros(len(keys), "i8")
        free = np.ones(len(keys), bool)
        buckets: dict[int, list[int]] = {}
        for i, b in enumerate((hashes % np.uint64(len(self._shifts))).tolist()):
            buckets.setdefault(b, []).append(i)
        left = None
        for b, own in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(own) == 1:
                left = left if left is not None else np.flatnonzero(free).tolist()
                at = np.array([left.pop()])
                self._shifts[b] = -1 - at[0]
            else:
                for start in range(0, 1 << 30, 64):
                    tries = _slot(hashes[own][None, :], np.arange(start, start + 64)[:, None], len(keys))
                    fits = free[tries].all(1) & (np.diff(np.sort(tries, 1), axis=1) > 0).all(1)
                    if fits.any():
                        self._shifts[b] = start + fits.argmax()
                        at = tries[fits.argmax()]
                        break
            free[at] = False
            self._order[at] = own
        self._keys[:] = [keys[i] for i in self._order]

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, keys), "u8", len(keys))

    def find(self, keys: list[bytes]) -> list[int]:
        """The position of each key among those that the hash was built from, or -1."""
        if not keys or not len(self._keys):
            return [-1] * len(keys)
        hashes = self._hashes(keys)
        shifts = self._shifts[(hashes % np.uint64(len(self._shifts))).astype("i8")]
        slots = np.where(shifts < 0, -1 - shifts, _slot(hashes, np.maximum(shifts, 0), len(self._keys)).astype("i8"))
        own = self._keys[slots]
        return [i if k == o else -1 for i, k, o in zip(self._order[slots].tolist(), keys, own, strict=True)]


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a word: the neighbours with the lowest rank merge first, the leftmost among equals."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        # stale if a part was merged since: its start is gone or its neighbour has another end
        if middle <= i or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, -1
        if stop < n:
            before[stop] = i
            rank = ranks.get(word[i : end[stop]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        left = before[i]
        if left >= 0:
            rank = ranks.get(word[left:stop])
            if rank is not None:
                heapq.heappush(heap, (rank, left, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


class ByteBpe:
    """Encoder and decoder of one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._ids = np.fromiter(ranks.values(), "<u4", len(ranks))
        self._whole = PerfectHash([*ranks])
        self._tokens = {i: t for t, i in ranks.items()}
        self._pieces = PieceEncoder(self._encode_words, kept_words=KEPT_WORDS, spare=True)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        data = [w.encode() for w in words]
        return [
            self._ids[at].tobytes() if at >= 0 else np.array(merge(w, self._ranks), "<u4").tobytes()
            for w, at in zip(data, self._whole.find(data), strict=True)
        ]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self._pieces.encode(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _worker_bpe(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``ids``, the token ids as little-endian unsigned 32-bit integers, and
    ``decoded``, the bytes that they stand for. Null texts count as empty, which
    have no ids. Columns of ``docs`` with these names stay, and the new ones get
    an underscore in front. The file of ranks must be readable on every worker."""

    @F.pandas_udf("ids binary, decoded binary")
    def coded(texts: pd.Series) -> pd.DataFrame:
        bpe = _worker_bpe(ranks_path)
        ids = [bpe.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    return _with_struct(docs, coded(text_of("text")), ["ids", "decoded"])


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``n_tokens`` and the SHA-256 of ids (``ids_sha256``) and of the
    decoded bytes (``decoded_sha256``), without moving either out of the worker."""

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = _worker_bpe(ranks_path), []
        for text in texts:
            ids = bpe.encode(text)
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return _with_struct(docs, digests(text_of("text")), ["n_tokens", "ids_sha256", "decoded_sha256"])


def _with_struct(docs: DataFrame, struct, fields: list[str]) -> DataFrame:
    (held,) = free_names(docs, "coded")
    names = free_names(docs, *fields)
    return docs.withColumn(held, struct).select(
        *[f"`{c}`" for c in docs.columns], *[F.col(held)[f].alias(n) for f, n in zip(fields, names, strict=True)]
    )


def ranks_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and round-trip digests of each of ``documents``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return token_digests(docs, ranks_file()).drop("text")
