"""Hard negatives for contrastive training.

A hard negative of an anchor and a positive is a vector of another label that
scores almost as high as the positive, but not so high that it may be a
mislabelled one. Angles to a few reference directions are stored with each
vector. The angle between two vectors lies between the difference and the sum
of their angles to any reference; its cosines, times the lengths, bound their
score. Only windows of vectors whose bounds overlap the wanted scores are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_once
from .vectors import BLOCK_ROWS, HIGHEST, LOWEST, SHARD_ROWS, best_first, compare, dealt_out, in_all, in_parts, lengths, matrix

POSITIVES = 5
NEGATIVES = 3

# A negative's score in per cent of the positive's.
LEAST, MOST = 50, 95

# Reference directions: the vectors of so many rows.
REFERENCES = 16

# Vectors of a window at most.
WINDOW = 128

# More than what rounding can change an angle by.
_MARGIN = 1e-6


def _angles(vectors: np.ndarray, references: list[np.ndarray]) -> np.ndarray:
    """Angles of the vectors (rows) to the references of their dimension (columns)."""
    fitting = [r / np.linalg.norm(r) for r in references if len(r) == vectors.shape[1]]
    if not fitting:
        return np.zeros((len(vectors), 0))
    cosines = vectors @ np.array(fitting).T / np.maximum(lengths(vectors), 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def with_angles(vectors: DataFrame, references: list[np.ndarray]) -> DataFrame:
    """The frame with ``angles`` to the references."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            found: list[np.ndarray] = [np.zeros(0)] * table.num_rows
            sizes = np.array([len(v) for v in table["vector"]], "i8")
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for i, angles in zip(at, _angles(matrix(table["vector"].take(pa.array(at)), len(at)), references), strict=True):
                    found[i] = angles
            yield from table.append_column("angles", pa.array(found, pa.list_(pa.float64()))).to_batches()

    return vectors.mapInArrow(add, "id bigint, label bigint, vector array<bigint>, angles array<double>")


class Windows:
    """Vectors of one label each, near to one another in their angles.

    ``order`` sorts the vectors by window, and by id within one; window i is
    ``order[cuts[i] : cuts[i + 1]]``.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, angles: np.ndarray, most: int = WINDOW) -> None:
        nearest = angles.argmin(1) if angles.shape[1] else np.zeros(len(ids), "i8")
        angle = angles.min(1) if angles.shape[1] else np.zeros(len(ids))
        order = np.lexsort((ids, angle, nearest, labels))
        place = np.arange(len(ids)) - np.searchsorted(labels[order], labels[order])
        self.cuts = np.append(np.flatnonzero(place % most == 0), len(ids))
        starts, window = self.cuts[:-1], np.repeat(np.arange(len(self.cuts) - 1), np.diff(self.cuts))
        self.order = order[np.lexsort((ids[order], window))]
        self.labels = labels[self.order][starts]
        self.nearest, self.farthest = np.minimum.reduceat(angles[self.order], starts), np.maximum.reduceat(angles[self.order], starts)
        length = lengths(vectors[self.order])
        self.shortest, self.longest = np.minimum.reduceat(length, starts), np.maximum.reduceat(length, starts)

    def bounds(self, anchors: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each anchor (rows) may have in each window (columns)."""
        least, most = np.zeros((len(anchors), len(self.labels))), np.full((len(anchors), len(self.labels)), np.pi)
        for own, near, far in zip(angles.T[:, :, None], self.nearest.T, self.farthest.T, strict=True):
            least = np.maximum(least, np.maximum(own - far, near - own))
            most = np.minimum(most, np.minimum(own + far, 2 * np.pi - own - near))
        high, low = np.cos(np.maximum(least - _MARGIN, 0)), np.cos(np.minimum(most + _MARGIN, np.pi))
        length = lengths(anchors)[:, None]
        slack = 1 + 1e-9 * length * self.longest
        upper = length * np.where(high > 0, self.longest, self.shortest) * high + slack
        return length * np.where(low > 0, self.shortest, self.longest) * low - slack, upper


def _best(k: int, same_label: bool):
    """The best vectors of the same or of other labels, for anchors with limits ``floor`` and ``ceiling``."""

    def answer(points: pa.Table, anchors: pa.Table) -> list[np.ndarray]:
        vectors, asking = matrix(points["vector"], points.num_rows), matrix(anchors["vector"], anchors.num_rows)
        ids, labels, request = (points["id"].to_numpy(), points["label"].to_numpy(), anchors["request"].to_numpy())
        windows = Windows(vectors, ids, labels, matrix(points["angles"], len(ids)))
        vectors, ids, angles = vectors[windows.order], ids[windows.order], matrix(anchors["angles"], len(request))
        own, label, floor, ceiling = (anchors[c].to_numpy() for c in ("id", "label", "floor", "ceiling"))
        found = []
        for part in in_parts(len(request)):
            lower, upper = windows.bounds(asking[part], angles[part])
            overlapping = (lower <= ceiling[part, None]) & ((windows.labels == label[part, None]) == same_label)
            upper = np.where(overlapping, upper, -np.inf)
            at, near, score = best_first(vectors, ids, windows.cuts, asking[part], own[part], upper, k, floor[part], ceiling[part])
            found.append((own[part][at], request[part][at], near, score))
        return [np.concatenate(x) for x in zip(*found, strict=True)]

    return answer


def _share(score: Column, per_cent: int) -> Column:
    """That share of a score, rounded down, without a product too large for a long."""
    rest = F.pmod(score, F.lit(100))
    return F.call_function("div", score - rest, F.lit(100)) * per_cent + F.floor(rest * per_cent / 100)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST,
                   most: int = MOST, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has ``id``, ``label`` and ``vector``, as :func:`integer_vectors`
    makes them; rows without a label take no part. An anchor's positives are the
    vectors of its label with the largest inner products. Their negatives are
    the ``negatives`` vectors of other labels with the largest products among
    those that have ``least`` to ``most`` per cent of the positive's. Ties go to
    smaller ids; vectors of different lengths never meet. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive without such negatives, and an empty table, give no rows.
    """
    spark = vectors.sparkSession
    labelled = vectors.where("label IS NOT NULL")
    drawn = labelled.orderBy(F.xxhash64("id")).limit(REFERENCES).collect()
    references = [r for r in (np.array(row.vector, "f8") for row in drawn) if r.any()]
    rows = write_once(with_angles(labelled.select("id", "label", "vector"), references), "angles")
    points, shards = dealt_out(rows, "shard", shard_rows, spark.sparkContext.defaultParallelism)
    anchors, blocks = dealt_out(rows.where(is_anchor), "block", block_rows)
    points = in_all(points, "block", blocks)
    columns = ["anchor_id", "request", "id", "score"]

    def first(found: DataFrame, count: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    all_scores = [F.lit(0).cast("bigint").alias("request"), F.lit(LOWEST).alias("floor"), F.lit(HIGHEST).alias("ceiling")]
    alike = compare(points, in_all(anchors.select("*", *all_scores), "shard", shards), _best(positives, True), columns)
    pairs = write_once(first(alike, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    limits = pairs.select(F.col("anchor_id").alias("id"), F.col("positive_id").alias("request"),
                          (-_share(-score, least)).alias("floor"), _share(score, most).alias("ceiling"))
    requests = anchors.join(limits.where("floor <= ceiling"), "id")
    other = first(compare(points, in_all(requests, "shard", shards), _best(negatives, False), columns), negatives)
    found = other.select("anchor_id", F.col("request").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
