"""Tokenized documents in binary files that can be read from any position.

A file holds blocks of ids, then what is needed to find things in it:

* blocks of 4,096 ids: their minimum is subtracted, the rest is packed at the
  width that fits 95 of 100 ids, and the high bits of the others follow in a
  list of exceptions (patched frame of reference);
* the documents' ids and sizes, the start of every block, and a footer.

Numbers are little-endian. Tasks write their files under names of their own,
and only files that a finished task reports count, so a lost executor leaves
nothing half-written behind in the result.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir, write_once
from .pieces import PieceEncoder
from .rows import read_table, text_of

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# The library is slow on words that it hasn't seen, so a worker remembers many (some 250 MB).
KEPT_PIECES = 600_000

BLOCK = 4096
PERCENTILE = 95
_LANES = 64  # a block is 64 rows of 64 lanes; each lane packs its 64 values into as many words as the width
_BLOCKS_AT_ONCE = 256
_HEAD = struct.Struct("<IHHB3x")  # minimum, ids, exceptions, width
_FOOT = struct.Struct("<QQQ8s")  # start of the index, documents, blocks
_MAGIC = b"TOKPFOR1"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, BLOCK) values below 2**width as (blocks, width, lanes) words."""
    rows = values.reshape(-1, _LANES, _LANES).astype("<u8")
    words = np.zeros((len(rows), width, _LANES), "<u8")
    for j in range(_LANES if width else 0):
        word, shift = divmod(j * width, 64)
        words[:, word] |= rows[:, j] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= rows[:, j] >> np.uint64(64 - shift)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    rows = np.zeros((len(words), _LANES, _LANES), "<u8")
    mask = np.uint64((1 << width) - 1)
    for j in range(_LANES if width else 0):
        word, shift = divmod(j * width, 64)
        rows[:, j] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            rows[:, j] |= words[:, word + 1] << np.uint64(64 - shift)
        rows[:, j] &= mask
    return rows.reshape(-1, BLOCK).astype("<u4")


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of the ids; the last one may be short."""
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1] if len(ids) else 0, "<u4")
    padded[: len(ids)] = ids
    blocks = padded.reshape(count, BLOCK)
    lowest = blocks.min(1)
    rest = blocks - lowest[:, None]
    fitting = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.ceil(np.log2(fitting.astype("f8") + 1)).astype("i8")
    out = [b""] * count
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        packed = _pack(rest[own] & np.uint32((1 << width) - 1), width)
        high = rest[own] >> np.uint32(width) if width < 32 else np.zeros_like(rest[own])
        for k, at in enumerate(own.tolist()):
            patched = np.flatnonzero(high[k])
            size = min(BLOCK, len(ids) - at * BLOCK)
            head = _HEAD.pack(int(lowest[at]), size, len(patched), width)
            out[at] = b"".join((head, packed[k].tobytes(), patched.astype("<u2").tobytes(), high[k][patched].tobytes()))
    return out


def decode_blocks(data: bytes, starts: list[int]) -> np.ndarray:
    """The ids of the blocks at ``starts`` of ``data``."""
    heads = [_HEAD.unpack_from(data, s) for s in starts]
    out = np.zeros((len(starts), BLOCK), "<u4")
    for width in {h[3] for h in heads}:
        own = [i for i, h in enumerate(heads) if h[3] == width]
        words = [np.frombuffer(data, "<u8", width * _LANES, starts[i] + _HEAD.size) for i in own]
        out[own] = _unpack(np.stack(words).reshape(len(own), width, _LANES), width)
    for i, (lowest, _, exceptions, width) in enumerate(heads):
        at = starts[i] + _HEAD.size + width * _LANES * 8
        patched = np.frombuffer(data, "<u2", exceptions, at)
        out[i, patched] |= np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions) << np.uint32(width)
        out[i] += np.uint32(lowest)
    return np.concatenate([out[i, : h[1]] for i, h in enumerate(heads)]) if heads else np.zeros(0, "<u4")


@dataclass
class TokenWriter:
    """Writes documents' ids to an open binary stream."""

    stream: object
    _waiting: list[bytes] = field(default_factory=list)
    _held: int = 0
    _at: int = len(_MAGIC)
    _starts: list[int] = field(default_factory=list)
    _documents: list[int | None] = field(default_factory=list)
    _sizes: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.stream.write(_MAGIC)

    def add(self, document: int | None, ids: bytes) -> None:
        self._documents.append(document)
        self._sizes.append(len(ids) // 4)
        self._waiting.append(ids)
        self._held += len(ids) // 4
        if self._held >= _BLOCKS_AT_ONCE * BLOCK:
            self._flush(self._held // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self._waiting), "<u4")
        for block in encode_blocks(ids[:count]):
            self._starts.append(self._at)
            self.stream.write(block)
            self._at += len(block)
        self._waiting, self._held = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> None:
        self._flush(self._held)
        named = np.array([d if d is not None else 0 for d in self._documents], "<i8")
        null = np.array([d is None for d in self._documents], "u1")
        for part in (named, null, np.array(self._sizes, "<u8"), np.array(self._starts, "<u8")):
            self.stream.write(part.tobytes())
        self.stream.write(_FOOT.pack(self._at, len(named), len(self._starts), _MAGIC))
        self.stream.close()

    @property
    def totals(self) -> tuple[int, int]:
        """Documents and ids so far."""
        return len(self._sizes), sum(self._sizes)


class TokenReader:
    """Reads a file's documents, or any range of its ids."""

    def __init__(self, source: object):
        self._source = source
        size = source.size()
        index, documents, blocks, magic = _FOOT.unpack(source.read_at(_FOOT.size, size - _FOOT.size))
        if magic != _MAGIC:
            raise ValueError("not a token file")
        data = source.read_at(size - _FOOT.size - index, index)
        named, null = np.frombuffer(data, "<i8", documents), np.frombuffer(data, "u1", documents, 8 * documents)
        self.documents = [None if n else d for d, n in zip(named.tolist(), null.tolist(), strict=True)]
        self.sizes = np.frombuffer(data, "<u8", documents, 9 * documents).astype("i8")
        self._starts = [*np.frombuffer(data, "<u8", blocks, 17 * documents).tolist(), index]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only their blocks are read."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, -(-stop // BLOCK)
        offset = self._starts[first]
        data = self._source.read_at(self._starts[last] - offset, offset)
        return decode_blocks(data, [s - offset for s in self._starts[first:last]])[start - first * BLOCK : stop - first * BLOCK]

    def __iter__(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document with its start and ids, read some blocks at a time."""
        stops = np.cumsum(self.sizes)
        at = 0
        while at < len(stops):
            start = int(stops[at] - self.sizes[at])
            upto = max(at + 1, int(np.searchsorted(stops, start + _BLOCKS_AT_ONCE * BLOCK, "right")))
            ids = self.ids(start, int(stops[upto - 1]))
            for k in range(at, upto):
                begin = int(stops[k] - self.sizes[k])
                yield self.documents[k], begin, ids[begin - start : int(stops[k]) - start]
            at = upto


@cache
def _worker_encoder(path: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path).model
    # the model's alphabet has a printable character for each byte
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: b for b in plain} | {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in plain)}

    def encode_words(words: list[str]) -> list[bytes]:
        spelt = [w.encode().decode("latin-1").translate(letters) for w in words]
        return [np.array([t.id for t in model.tokenize(w)], "<u4").tobytes() for w in spelt]

    return PieceEncoder(encode_words, KEPT_PIECES)


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode documents and write their ids in ascending order of ``doc_id``.

    Each text is followed by ``end_id``; null texts count as empty, and null
    ids come first. Rows with equal ids follow each other in the order of their
    texts' hashes. Returns a row per file, written once: ``part`` (its place in
    the order), ``path``, ``documents``, ``tokens`` and ``start``, the ids in the
    files before it.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, encoder = None, _worker_encoder(tokenizer_path)
        for batch in batches:
            if writer is None:
                part = TaskContext.get().partitionId()
                store, place = fs.FileSystem.from_uri(folder)
                store.create_dir(place, recursive=True)
                name = f"tokens-{part:06d}-{uuid.uuid4().hex}.bin"
                writer = TokenWriter(store.open_output_stream(f"{place}/{name}"))
            for document, null, text in zip(batch["doc_id"].tolist(), batch["null"].tolist(), batch["text"], strict=True):
                writer.add(None if null else int(document), encoder.encode(text) + end)
        if writer is not None:
            writer.close()
            documents, tokens = writer.totals
            yield pd.DataFrame({"part": [part], "path": [f"{folder}/{name}"], "documents": [documents], "tokens": [tokens]})

    ids = F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("doc_id")
    rows = docs.select(ids, F.col("doc_id").isNull().alias("null"), text_of("text").alias("text"))
    order = [F.col("null").desc(), F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = write_once(ordered.mapInPandas(write, "part bigint, path string, documents bigint, tokens bigint"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start`` among all ids, ``n_tokens``
    and ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as source:
                    rows = [(d, start + at, len(ids), zlib.crc32(ids)) for d, at, ids in TokenReader(source)]
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    count = max(1, files.count())
    return files.select("path", "start").repartition(count, "path").mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the tokens of ``documents`` and reads them back."""
    docs = read_table(spark, base_dir, "documents")
    return read_tokens(write_tokens(docs, tokenizer_file(), fresh_dir(spark, "tokens")))
