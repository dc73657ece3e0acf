"""Integer vectors, and comparing many of them with all others.

The rows to search lie in shards and the questions in blocks; each task gets
one of both, so its memory has a bound, whatever the size of the table. Inside
a task, rows lie in cells, for which a caller gives a bound of the scores. The
cells are visited in the order of their bounds until none can add anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256

# Rows of a shard and of a block at most, on average.
SHARD_ROWS = 65_536
BLOCK_ROWS = 8_192

# Questions answered at once in a task.
_TOGETHER = 1_024

# Below any score, as vectors are shorter than 2 ** 31; and above.
LOWEST, HIGHEST = -(2**62), 2**62


def _whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Which vectors take part, and those with ``floor(SCALE * x)`` for each component."""
    rows = pc.list_parent_indices(vectors).to_numpy()
    numbers = np.floor(SCALE * vectors.flatten().cast("double").to_numpy(zero_copy_only=False))
    finite = np.where(np.isfinite(numbers), numbers, np.inf)
    squares = np.bincount(rows, np.minimum(np.abs(finite), 1e100) ** 2, len(vectors))
    good = vectors.is_valid().to_numpy(zero_copy_only=False) & (squares < float(HIGHEST))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)[good]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("i4")
    return good, pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers[good[rows]].astype("i8")))


def integer_vectors(frame: DataFrame, id_column: str, vector_column: str, label: Column | None = None) -> DataFrame:
    """``id``, ``label`` and ``vector``: whole numbers, ``floor(256 * x)`` for each component x.

    Rows take no part if their id or vector is null, a component is null or not
    finite, or the vector is so long (2 ** 31) that a score might not fit a
    long. Of rows with one id, one takes part: that with the greatest vector.
    """
    rows = frame.select(
        F.col(f"`{id_column}`").cast("bigint").alias("id"),
        (F.lit(None) if label is None else label).cast("bigint").alias("label"),
        F.col(f"`{vector_column}`").alias("vector"),
    ).where("id IS NOT NULL AND vector IS NOT NULL")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = _whole_numbers(batch["vector"])
            kept = batch.select(["id", "label"]).filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([*kept.columns, vectors], ["id", "label", "vector"])

    whole = rows.mapInArrow(convert, "id bigint, label bigint, vector array<bigint>")
    return whole.groupBy("id").agg(F.max(F.struct("vector", "label")).alias("row")).select("id", "row.label", "row.vector")


def matrix(vectors: pa.ChunkedArray, n: int) -> np.ndarray:
    """The vectors as rows; all have one length."""
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.reshape(n, -1 if n and len(flat) else 0)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype("f8") ** 2).sum(1))


def computable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in the type that gives exact products fastest: doubles hold whole numbers up to 2 ** 53."""
    exact = max([0, *lengths(a)]) * max([0, *lengths(b)]) < 2**52
    return (a.astype("f8"), b.astype("f8")) if exact else (a, b)


def dealt_out(rows: DataFrame, column: str, most: int, least: int = 1) -> tuple[DataFrame, int]:
    """The rows, dealt evenly by id over numbers in ``column`` with about ``most`` rows each, and how many numbers there are."""
    count = max(least, -(-rows.count() // most))
    return rows.withColumn(column, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")), count


def in_all(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Each row once for each of the numbers below ``count``."""
    return rows.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))


def compare(points: DataFrame, questions: DataFrame, answer: Callable[[pa.Table, pa.Table], list[np.ndarray]], columns: list[str]) -> DataFrame:
    """``answer(points, questions)`` for the rows with equal ``shard`` and ``block``.
    It returns a long for each of ``columns``. Vectors of different lengths never meet."""
    key = ["dimension", "shard", "block"]
    # with columns of its own, the second frame may come from the same rows as the first
    questions = questions.toDF(*questions.columns)
    left, right = (f.withColumn("dimension", F.size("vector")).groupBy(*key) for f in (points, questions))

    def both(a: pa.Table, b: pa.Table) -> pa.Table:
        found = answer(a, b) if a.num_rows and b.num_rows else [np.zeros(0, "i8") for _ in columns]
        return pa.table(dict(zip(columns, found, strict=True)))

    return left.cogroup(right).applyInArrow(both, ", ".join(f"{c} bigint" for c in columns))


def _firsts(k: int, question: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
    """The first ``k`` rows of each question, and their ranks from 0."""
    order = np.lexsort((ids, -scores, question))
    question, ids, scores = question[order], ids[order], scores[order]
    rank = np.arange(len(question)) - np.searchsorted(question, question)
    return [x[rank < k] for x in (question, ids, scores, rank)]


def best_first(vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray, questions: np.ndarray, own: np.ndarray,
               upper: np.ndarray, k: int, floor: np.ndarray, ceiling: np.ndarray) -> list[np.ndarray]:
    """The ``k`` best rows for each question: places of questions, ids and scores.

    Cell i is the rows from ``cells[i]`` to ``cells[i + 1]``, by ascending id.
    ``upper`` bounds the scores of each question (rows) in each cell (columns).
    Scores below ``floor`` or above ``ceiling`` don't count, nor does the row
    whose id is the question's ``own``. Of equal scores, smaller ids come first.
    """
    vectors, questions = computable(vectors, questions)
    floor, order = floor.copy(), np.argsort(-upper, axis=1, kind="stable")
    best = [np.zeros(0, "i8") for _ in range(3)]
    start, width = 0, 1
    while start < len(cells) - 1:
        following = order[:, start : start + width]
        asking, at = np.nonzero(np.take_along_axis(upper, following, 1) >= floor[:, None])
        if not len(asking):
            break
        visited = following[asking, at]
        by_cell = np.argsort(visited, kind="stable")
        each, starts = np.unique(visited[by_cell], return_index=True)
        parts = [best]
        for cell, who in zip(each, np.split(asking[by_cell], starts[1:]), strict=True):
            rows = slice(cells[cell], cells[cell + 1])
            scores = questions[who] @ vectors[rows].T
            scores[(scores > ceiling[who, None]) | (ids[rows] == own[who, None])] = LOWEST
            enough = scores.max(1) >= floor[who]
            who, scores = who[enough], scores[enough]
            first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(scores, first, 1)
            i, j = np.nonzero((values >= floor[who, None]) & (values > LOWEST))
            parts.append([who[i], ids[rows][first[i, j]], values[i, j].astype("i8")])
        *best, rank = _firsts(k, *map(np.concatenate, zip(*parts, strict=True)))
        last = rank == k - 1
        floor[best[0][last]] = best[2][last]
        start, width = start + width, 2 * width
    return best


def in_parts(count: int) -> Iterator[slice]:
    """Slices of so many questions as are answered at once."""
    return (slice(i, i + _TOGETHER) for i in range(0, count, _TOGETHER))
