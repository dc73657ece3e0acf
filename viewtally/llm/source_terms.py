"""How the sources of a corpus differ in their words.

Words are found as pointers into the Arrow buffer of the texts. The pointers are
sorted by slices of eight letters: words that agree in one slice are told apart
by the next, until a word is alone or ends. Equal runs are one word, and
give its occurrences and documents for each language and source. What is left
for Spark to add up is one row for each word, source and slice of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import write_once
from .rows import join_groups, read_table

# A language keeps the words that are in so many of its documents.
MIN_DOCUMENTS = 3

# Distinctive words reported for each source.
TOP_TERMS = 200

# Shares are whole numbers in so many parts.
PARTS = 1_000_000_000

# Bytes of text sorted at once, and rows that are compared at once.
_SLICE = 1 << 24
_ROWS = 1 << 16
_CELLS = 1 << 22

# Letters are A-Z, in lower case, a-z and all bytes of other letters; anything else is 0.
_LETTERS = np.zeros(256, "u1")
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def _slices(letters: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight letters of each word as a number, of which ``left`` belong to it."""
    windows = np.ndarray(len(letters) - 7, ">u8", letters, strides=(1,))
    unused = 8 * (8 - np.minimum(left, 8)).astype("u8")
    return windows[starts].astype("u8") >> unused << unused


def equal_runs(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word the number of its run; equal words share one. Eight zeros follow the letters."""
    run = np.unique(_slices(letters, starts, sizes), return_inverse=True)[1]
    depth, used = 8, int(run.max(initial=-1)) + 1
    going_on = np.flatnonzero(sizes > depth)
    while len(going_on):
        _, at, counts = np.unique(run[going_on], return_inverse=True, return_counts=True)
        alone = counts[at] == 1  # and longer than what has ended in its run
        run[going_on[alone]] = used + np.arange(alone.sum())
        used += int(alone.sum())
        going_on = going_on[~alone]
        keys = _slices(letters, starts[going_on] + depth, sizes[going_on] - depth)
        order = np.lexsort((keys, run[going_on]))
        runs, keys = run[going_on][order], keys[order]
        new = np.ones(len(order), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (keys[1:] != keys[:-1])
        run[going_on[order]] = used + np.cumsum(new) - 1
        used += int(new.sum())
        depth += 8
        going_on = going_on[sizes[going_on] > depth]
    return run


def _strings(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters[places])]).cast(pa.string())


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Groups, words, occurrences and documents, for texts that lie one after the
    other in ``data`` (bytes) and belong to ``groups``."""
    letters = np.concatenate([_LETTERS[data[offsets[0] : offsets[-1]]], np.zeros(8, "u1")])
    offsets = offsets - offsets[0]
    change = np.zeros(len(letters) + 1, bool)
    inside = letters != 0
    change[0], change[1:-1] = inside[0], inside[1:] != inside[:-1]
    edges = np.flatnonzero(change)
    # a text may begin with a letter right behind the last letter of the text before
    within = offsets[1:-1][(letters[offsets[1:-1]] != 0) & ~change[offsets[1:-1]]]
    edges = np.sort(np.concatenate([edges, np.repeat(np.unique(within), 2)])).reshape(-1, 2)
    starts, sizes = edges[:, 0], edges[:, 1] - edges[:, 0]

    run = equal_runs(letters, starts, sizes)
    document = np.searchsorted(offsets, starts, "right") - 1
    pairs, times = np.unique(run * len(groups) + document, return_counts=True)
    many = int(groups.max(initial=0)) + 1
    keys, at, documents = np.unique(pairs // len(groups) * many + groups[pairs % len(groups)], return_inverse=True, return_counts=True)
    example = np.zeros(int(run.max(initial=-1)) + 1, "i8")
    example[run] = np.arange(len(run))
    shown = example[keys // many]
    return keys % many, _strings(letters, starts[shown], sizes[shown]), np.bincount(at, times, len(keys)).astype("i8"), documents


def _parts(data: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Parts of a very long text that end with whole words."""
    while start < stop:
        end = min(stop, start + _SLICE)
        while end < stop and (rest := _LETTERS[data[end : end + _SLICE]]).all():
            end += len(rest)
        if end < stop:
            end += int(np.argmin(rest))
        yield start, end
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lang, source, term, n and documents; one without a term for each group that occurs."""
    for batch in batches:
        names = pa.table({"lang": batch["lang"], "source": batch["source"]})
        own = names.group_by(["lang", "source"]).aggregate([])
        code = {pair: i for i, pair in enumerate(zip(*own.to_pydict().values(), strict=True))}
        groups = np.array([code[pair] for pair in zip(*names.to_pydict().values(), strict=True)], "i8")
        texts = batch["text"].cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", "u1")

        def rows(group: np.ndarray, term: pa.Array, n: np.ndarray, documents: np.ndarray, own: pa.Table = own) -> list[pa.RecordBatch]:
            table = own.take(pa.array(group)).append_column("term", term)
            return table.append_column("n", pa.array(n, "i8")).append_column("documents", pa.array(documents, "i8")).combine_chunks().to_batches()

        none = np.zeros(len(code), "i8")
        yield from rows(np.arange(len(code)), pa.nulls(len(code), pa.string()), none, none)
        at = 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE, "right")) - 1)
            if offsets[upto] - offsets[at] <= _SLICE:
                yield from rows(*count_terms(data, offsets[at : upto + 1], groups[at:upto]))
            else:  # one text
                found = [count_terms(data, np.array(part), groups[at:upto])[1:3] for part in _parts(data, *offsets[at : at + 2])]
                both = pa.concat_tables([pa.table({"term": t, "n": n}) for t, n in found]).group_by("term").aggregate([("n", "sum")])
                group = np.full(both.num_rows, groups[at])
                yield from rows(group, both["term"].combine_chunks(), both["n_sum"].to_numpy(), np.ones(both.num_rows, "i8"))
            at = upto


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 and the smoothed share of a word, in PARTS, rounded down."""
    whole = (n + 1).cast("decimal(19,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", whole, F.greatest(total + terms, F.lit(1)).cast("decimal(19,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare_sources(key: tuple, words: pa.Table, sources: pa.Table) -> pa.Table:
    """For each pair of a language's sources, the divergence over these words."""
    names = sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    terms = words["term"].combine_chunks().dictionary_encode()
    row, column = terms.indices.to_numpy(), np.array([place[s] for s in words["source"].to_pylist()], "i8")
    order, many = np.argsort(row, kind="stable"), max(1, _CELLS // len(names))
    row, column, share = row[order], column[order], words["share"].to_numpy()[order]
    sums = np.zeros((len(names), len(names)), "i8")
    for first in range(0, len(terms.dictionary), many):
        own = slice(*np.searchsorted(row, [first, first + many]))
        shares = np.tile(sources["unseen"].to_numpy(), (min(many, len(terms.dictionary) - first), 1))
        shares[row[own] - first, column[own]] = share[own]
        for i in range(len(names)):
            sums[i] += ((shares[:, i : i + 1] - shares) ** 2 // shares).sum(0)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    source = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": source.take(pa.array(a)), "item": source.take(pa.array(b)), "value": sums[a, b]})


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, rows_at_once: int = _ROWS) -> DataFrame:
    """Which sources of a language differ most, and in which words.

    ``docs`` has text, lang and source; nulls count as empty. Words are runs of
    ASCII letters, in lower case, and other letters. A language keeps those in
    ``min_documents`` of its rows or more. In a source, each has a share p, and
    p differs from another share q by ``(p - q)² / q``, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has the sum over all words against each other source of the
    language. Part ``term`` has the ``top`` words that the source uses more than the
    language does. Ties are in the order of the items. An only source without kept
    words, and an empty table, give no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = texts.mapInArrow(_count, "lang string, source string, term string, n bigint, documents bigint")
    word = Window.partitionBy("lang", "term")
    # one shuffle serves the sums of each source and those of the language
    sums = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = sums.select("*", F.sum("documents").over(word).alias("in_lang"), F.sum("n").over(word).alias("lang_n"),
                       (F.min("source").over(word) == F.col("source")).alias("leads"))
    kept = write_once(kept.where((F.col("in_lang") >= min_documents) | F.col("term").isNull()).drop("documents", "in_lang"), "terms")

    words = kept.where("term IS NOT NULL")
    langs = kept.groupBy("lang").agg(F.count_if(F.col("leads") & F.col("term").isNotNull()).alias("terms"), F.sum(F.when(F.col("leads"), F.col("lang_n"))).alias("lang_total"))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("term").alias("used")).join(langs, "lang")
    sources = write_once(sources.withColumn("unseen", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    count = words.count()
    named = sources.select(F.struct("lang", "source").alias("group"), "total", "terms", "lang_total", "used")
    shares = join_groups(words.withColumn("group", F.struct("lang", "source")), named, "group", "used", count).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("usual"))
    shares = write_once(shares, "shares")

    typical = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                   _divergence(F.col("share"), F.col("usual")).alias("value"))
    parts = -(-count // rows_at_once) or 1
    split = shares.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    everywhere = sources.select("lang", "source", "unseen", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("shard"))
    pairs = split.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(
        _compare_sources, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs.withColumn("part", F.lit("pair"))).unionByName(ranked(typical).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ in their words, by language."""
    return divergence(read_table(spark, base_dir, "documents"))
