"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with counts. A byte costs the code
length that the longest context which has seen it gives, plus an escape for
each longer context that hasn't; the language with the shortest code for the
whole text wins. The statistics are frozen after training, so the lengths of
all languages sit in one table, and a text is a walk through one shared tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import free_names, read_table

ORDER = 4
UNKNOWN = "und"

# Training text per language. Labelled texts are cut into pieces, and of different pieces beyond it some are drawn.
SAMPLE_BYTES = 1_000_000
PIECE = 2048

# A text that costs more bits a byte than this may be in none of the languages. Then its words decide.
MAX_BITS = 6.5

# Words are in none of the languages if they take so many bits more than characters drawn at random.
MAX_EXCESS = 64

# Words without digits, as keys and codes belong to no language.
_WORD = re.compile(r"\b[^\W\d_]+\b")
_END = 0xFF  # never part of UTF-8
_BLOCK = 1 << 18


@dataclass(frozen=True)
class Model:
    """``step`` leads from a node and a byte's class to the longer node; node 0
    is none, node 1 the root. ``cost`` and ``escape`` have bits per language."""

    languages: list[str]
    classes: np.ndarray
    step: np.ndarray
    cost: np.ndarray
    escape: np.ndarray
    order: int


def train(texts: dict[str, list[str]], order: int = ORDER, sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Count byte contexts of up to ``order`` bytes in each language's texts."""
    languages = sorted(texts)
    data = [np.frombuffer(bytes([_END]).join(t.encode() for t in texts[k])[:sample_bytes], "u1") for k in languages]
    used = np.unique(np.concatenate([np.zeros(0, "u1"), *data]))
    used = used[used != _END]
    classes = np.zeros(256, "i8")
    classes[used] = np.arange(1, len(used) + 1)
    width, many = len(used) + 1, len(languages)

    # the counts of all strings of k bytes, by language; strings seen once give way to escapes
    strings, node_of = [np.zeros(1, "u8")], [np.ones(1, "i8")]
    cost, escape = [np.zeros((1, many)), np.full((1, many), 8.0)], [np.zeros((1, many))]
    steps, nodes = [], 2
    for k in range(1, order + 2):
        found = []
        for x in data:
            windows = np.lib.stride_tricks.sliding_window_view(x, k) if len(x) >= k else np.zeros((0, k), "u1")
            windows = windows[(windows != _END).all(1)]
            packed = np.zeros(len(windows), "u8")
            for i in range(k):
                packed = packed << np.uint64(8) | windows[:, i]
            found.append(np.unique(packed, return_counts=True))
        here = np.unique(np.concatenate([np.zeros(0, "u8"), *[f[0] for f in found]]))
        n = np.zeros((len(here), many))
        for j, (s, c) in enumerate(found):
            n[np.searchsorted(here, s), j] = c
        # context totals, from all strings
        parent = np.searchsorted(strings[-1], here >> np.uint64(8))
        parent_known = (parent < len(strings[-1])) & (strings[-1][np.minimum(parent, len(strings[-1]) - 1)] == here >> np.uint64(8))
        here, n, parent = here[parent_known], n[parent_known], parent[parent_known]
        total, kinds = np.zeros((len(strings[-1]), many)), np.zeros((len(strings[-1]), many))
        np.add.at(total, parent, n)
        np.add.at(kinds, parent, n > 0)
        own = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
        shorter = np.uint64((1 << 8 * max(k - 2, 0)) - 1)
        up = escape[-1][np.searchsorted(strings[-2], strings[-1] & shorter)] if k > 1 else 0
        escape.append(own + up)
        kept = (n.sum(1) > 1) | (k == 1)
        here, n, parent = here[kept], n[kept], parent[kept]
        suffix = np.searchsorted(strings[-1], here & np.uint64((1 << 8 * (k - 1)) - 1))
        fallback = cost[-1][suffix] + own[parent]
        seen = -np.log2(np.maximum(n, 1) / np.maximum(total + kinds, 1)[parent])
        cost.append(np.where(n > 0, seen, fallback))
        ids = np.arange(nodes, nodes + len(here))
        steps.append((node_of[-1][parent], classes[(here & np.uint64(255)).astype("i8")], ids))
        strings.append(here)
        node_of.append(ids)
        nodes += len(here)

    # what a node adds beyond the escapes of the contexts that are longer than its own
    net = [np.zeros((1, many)), np.full((1, many), 8.0)]
    for k in range(1, order + 2):
        parent = np.searchsorted(strings[k - 1], strings[k] >> np.uint64(8))
        net.append(cost[k + 1] - escape[k][parent])
    inner = nodes - len(strings[-1])
    step = np.zeros((inner, width), "i4")
    for a, b, c in steps:
        step[a, b] = c
    contexts = np.concatenate([np.zeros((1, many)), *escape[1:]])
    return Model(languages, classes.astype("u1"), step.ravel(), np.concatenate(net).astype("f4"), contexts.astype("f4"), order)


def _blocks(texts: list[bytes], order: int) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Joined texts of about a quarter megabyte, with the start and text of each part.
    Parts of text -1 only separate, or repeat the context of a long text's next part."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), _BLOCK):
            parts += [(-1, text[at - order : at] if at else bytes([_END])), (i, text[at : at + _BLOCK])]
            size += len(parts[-1][1])
            if size >= _BLOCK:
                yield b"".join(p for _, p in parts), *_starts(parts)
                parts, size = [], 0
    if parts:
        yield b"".join(p for _, p in parts), *_starts(parts)


def _starts(parts: list[tuple[int, bytes]]) -> tuple[list[int], list[int]]:
    return np.cumsum([0, *[len(p) for _, p in parts[:-1]]]).tolist(), [i for i, _ in parts]


def code_lengths(model: Model, texts: list[bytes]) -> np.ndarray:
    """Bits that each text (rows) takes in each language (columns)."""
    out = np.zeros((len(texts), len(model.languages)))
    width = len(model.step) // max(1, len(model.escape))
    for block, starts, owners in _blocks(texts, model.order):
        raw = np.frombuffer(block, "u1")
        classes = model.classes[raw]
        node = model.step[width + classes.astype("i4")]
        longest = np.where(node > 0, node, 1)
        for k in range(2, model.order + 2):
            if k == model.order + 1:
                context = longest.copy()
            longer = np.zeros_like(node)
            longer[1:] = model.step[node[:-1] * width + classes[1:]]
            longest = np.where(longer > 0, longer, longest)
            node = longer
        before = np.ones_like(context)
        before[1:] = context[:-1]
        ends = raw == _END
        longest[ends] = before[ends] = 0
        sums = np.add.reduceat(model.cost[longest] + model.escape[before], starts, axis=0, dtype="f8")
        own = np.array(owners)
        np.add.at(out, own[own >= 0], sums[own >= 0])
    return out


def identify(model: Model, texts: list[str | None]) -> pd.DataFrame:
    """``lang``, ``score`` (the language's share of the probability), ``bits`` a
    byte, and whether the text ``fits`` a language or is too short to tell.
    Texts that are null or have no letter are unknown. Equal code lengths go to
    the first language in the order of their names. A model without languages
    knows none, and any text with a letter fits."""
    told = [any(map(str.isalpha, t or "")) for t in texts]
    out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "bits": 0.0, "fits": told})
    if model.languages and any(told):
        data = [t.encode() for t, ok in zip(texts, told, strict=True) if ok]
        bits = code_lengths(model, data)
        best = bits.argmin(1)
        least = bits.min(1)
        out.loc[told, "lang"] = np.array(model.languages, object)[best]
        out.loc[told, "score"] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        out.loc[told, "bits"] = least / [len(x) for x in data]
        costly = np.flatnonzero(out["bits"] > MAX_BITS)
        out.loc[costly, "fits"] = excess(model, [texts[i] for i in costly]) <= MAX_EXCESS
    return out


def excess(model: Model, texts: list[str]) -> np.ndarray:
    """Bits that the words of each text, in lower case, take in the best language
    beyond those of a model without language: any of the 95 printable characters
    of ASCII, or any byte of other letters. It grows with the length of a text in no language."""
    words = [" ".join(_WORD.findall(t)).lower().encode() for t in texts]
    free = [np.where(np.frombuffer(w, "u1") < 128, np.log2(95), 8.0).sum() for w in words]
    return code_lengths(model, words).min(1) - free


def fit(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Train on a frame of ``lang`` and ``text``; rows with a null in either are left out.

    Every language is learnt, however few, long or often repeated its texts
    are: equal pieces count once, and of more than ``sample_bytes`` of different
    ones about so many are drawn by their hashes. That much reaches the driver.
    """
    most = max(1, sample_bytes // PIECE)
    pieces = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.explode(pieces).alias("piece"))
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("piece"), F.lit(1 << 30)) / (1 << 30))
    different = rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("different"))
    drawn = rows.join(F.broadcast(different), "lang").where(F.col("draw") * F.col("different") < 1.2 * most)
    texts: dict[str, list[str]] = {}
    for r in drawn.select("lang", "piece").distinct().orderBy("lang", "piece").toLocalIterator():
        texts.setdefault(r.lang, []).append(r.piece)
    return train(texts, sample_bytes=sample_bytes)


def language(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct of ``lang``, ``score``, ``bits`` and ``fits`` for each text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, bits double, fits boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return identify(shared.value, texts.tolist())

    return of(text)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth, by its id's CRC-32."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 5 == 0


def drop_unknown(docs: DataFrame) -> DataFrame:
    """The documents in one of the languages that their own labels teach. Those
    go whose text is null, has no letter, or fits no language. Without any label
    there is nothing to fit, and all texts with a letter stay."""
    (found,) = free_names(docs, "language")
    told = language(docs.sparkSession, fit(docs.where(~held_out())), F.col("text"))
    kept = docs.withColumn(found, told).where(F.col(found)["fits"])
    return kept.select(*[f"`{c}`" for c in docs.columns])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each of ``documents``, learnt from four fifths of their labels."""
    docs = read_table(spark, base_dir, "documents")
    model = fit(docs.where(~held_out()).select("lang", "text"))
    found = docs.select("doc_id", held_out().alias("held_out"), language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.col("found.bits").alias("bits_per_byte"))
