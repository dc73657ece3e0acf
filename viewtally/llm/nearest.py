"""Exact search for the vectors with the largest inner products.

Each shard is a ball tree: a query's product with any vector of a ball is at
most that with its centre, plus the query's length times the radius. Balls
whose bound is below the kth best score so far are left out, and the others
are searched in the order of their bounds. A block of queries first searches
one shard; the scores found there are where all other shards start from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import write_once
from .rows import read_table
from .vectors import BLOCK_ROWS, HIGHEST, LOWEST, SHARD_ROWS, best_first, compare, dealt_out, in_all, in_parts, integer_vectors, lengths, matrix

TOP = 5

# Vectors of a leaf at most.
LEAF = 128


class BallTree:
    """Balls around halves of halves of the vectors.

    ``order`` sorts the vectors by leaf, and by id within one; leaf i is
    ``order[leaves[i] : leaves[i + 1]]``. ``levels`` has the centres and radii
    from the root to the leaves; ball i holds balls 2i and 2i + 1 of the next level.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf: int = LEAF) -> None:
        vectors = vectors.astype("f8")
        order, cuts = np.argsort(ids, kind="stable"), np.array([0, len(vectors)])
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            sizes = np.diff(cuts)
            centres = np.add.reduceat(vectors[order], cuts[:-1]) / sizes[:, None]
            away = lengths(vectors[order] - np.repeat(centres, sizes, 0))
            self.levels.append((centres, np.maximum.reduceat(away, cuts[:-1])))
            if sizes.max() <= leaf:
                break
            middles = (cuts[:-1] + cuts[1:]) // 2
            for a, middle, b in zip(cuts[:-1], middles, cuts[1:], strict=True):
                own = vectors[order[a:b]]
                widest = own[:, np.ptp(own, axis=0).argmax()]
                order[a:b] = order[a:b][np.argpartition(widest, middle - a)]
            cuts = np.sort(np.concatenate([cuts, middles]))
        self.leaves = cuts
        self.order = order[np.lexsort((ids[order], np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))))]

    def bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The largest score that each leaf (columns) may hold for each query
        (rows); minus infinity where a ball around it stays below ``floor``."""
        length = lengths(queries)[:, None]
        open_balls = np.ones((len(queries), 1), bool)
        for centres, radii in self.levels:
            open_balls = np.repeat(open_balls, len(radii) // open_balls.shape[1], axis=1)
            upper = np.full(open_balls.shape, -np.inf)
            wanted = np.flatnonzero(open_balls.any(0))
            centres, radii = centres[wanted], radii[wanted]
            # a little more than the bound, for what rounding may have lost
            slack = 1 + 1e-9 * length * (lengths(centres) + radii)
            upper[:, wanted] = queries @ centres.T + length * radii + slack
            upper[~open_balls] = -np.inf
            open_balls = upper >= floor[:, None]
        return np.where(open_balls, upper, -np.inf)


def _search(k: int):
    def answer(points: pa.Table, queries: pa.Table) -> list[np.ndarray]:
        ids, vectors = points["id"].to_numpy(), matrix(points["vector"], points.num_rows)
        tree = BallTree(vectors, ids)
        ids, vectors = ids[tree.order], vectors[tree.order]
        asked, asking, floors = queries["id"].to_numpy(), matrix(queries["vector"], queries.num_rows), queries["floor"].to_numpy()
        found = []
        for part in in_parts(len(asked)):
            own, floor = asked[part], floors[part]
            upper = tree.bounds(asking[part].astype("f8"), floor)
            at, near, score = best_first(vectors, ids, tree.leaves, asking[part], own, upper, k, floor, np.full(len(own), HIGHEST))
            found.append((own[at], near, score))
        return [np.concatenate(x) for x in zip(*found, strict=True)]

    return answer


def nearest(points: DataFrame, queries: DataFrame, k: int = TOP, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` points with the largest inner products for each query (all, if fewer).

    Both frames have ``id`` and ``vector``, as :func:`integer_vectors` makes
    them. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to
    smaller ids. A point with the query's id is the query itself and doesn't
    count, nor do points whose vectors have another length. Queries without any
    point, and empty tables, give no rows.
    """
    spark = points.sparkSession
    points, shards = dealt_out(points.select("id", "vector"), "shard", shard_rows, spark.sparkContext.defaultParallelism)
    queries, blocks = dealt_out(queries.select("id", "vector"), "block", block_rows)
    columns = ["query_id", "id", "score"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    # block b begins in shard b, counted round
    at_home = points.where(F.col("shard") < blocks).withColumn(
        "block", F.explode(F.sequence("shard", F.lit(blocks - 1), F.lit(shards)))
    )
    home = (F.col("block") % shards).alias("shard")
    begun = write_once(
        compare(at_home, queries.select("*", home, F.lit(LOWEST).alias("floor")), _search(k), columns), "first-shard"
    )
    floors = begun.groupBy("query_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    going_on = queries.join(floors.select(F.col("query_id").alias("id"), "floor"), "id", "left").fillna(LOWEST, "floor")
    elsewhere = in_all(going_on, "shard", shards).where(F.col("shard") != F.col("block") % shards)
    found = begun.unionByName(compare(in_all(points, "block", blocks), elsewhere, _search(k), columns))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The nearest ``embeddings`` of each whose id is divisible by ``every``."""
    vectors = write_once(integer_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    found = nearest(vectors, vectors.where(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
