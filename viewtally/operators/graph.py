"""Connected components of large graphs, and households found with them.

``components`` keeps a graph as edges from a larger to a smaller node and
alternates two steps until nothing changes. In the first, every node sends its
larger neighbours to its smallest neighbour; in the second, its smaller ones.
No step adds edges, long chains shorten by a factor each round, and in the end
every node has one edge, to the smallest node of its component. Each round is
written once under the checkpoint folder, so lineage stays one round long.
Aggregations combine map-side, and adaptive execution splits the join of a
node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import write_once


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as edges (a, b) between long ids.

    Returns (node, component), the component being its smallest node. Repeated
    edges and loops are harmless; a node with only a loop is not returned.
    """
    edges = write_once(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            roots = edges.select("b").distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                roots.select("b", F.col("b").alias("component"))
            )
        before = now
        edges = write_once(_link_smaller(write_once(_link_larger(edges), "edges")), "edges")


def device_edges(log: DataFrame) -> DataFrame:
    """Distinct (Mac, Contract) pairs, both non-null."""
    return log.where(F.col("Contract").isNotNull() & F.col("Mac").isNotNull()).select("Mac", "Contract").distinct()


def connected_components(log: DataFrame) -> DataFrame:
    """Households: contracts linked through shared devices.

    One row per non-null contract: the smallest contract of its component
    (binary order) and the component's size. Contracts get long ids in their
    binary order first, and every device links its contracts to the smallest.
    """
    ids = write_once(
        log.where(F.col("Contract").isNotNull())
        .select("Contract")
        .distinct()
        .orderBy("Contract")
        .select("Contract", F.monotonically_increasing_id().alias("id")),
        "contract-ids",
    )
    uses = write_once(device_edges(log).join(ids, "Contract").select("Mac", "id"), "device-edges")
    lowest = uses.groupBy("Mac").agg(F.min("id").alias("low"))
    found = components(uses.join(lowest, "Mac").where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b")))
    labels = ids.join(found, ids["id"] == found["node"], "left").select(
        "Contract", F.coalesce("component", "id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    names = ids.select(F.col("id").alias("component"), F.col("Contract").alias("name"))
    return labels.join(sizes.join(names, "component"), "component").select(
        "Contract", F.col("name").alias("component"), "component_size"
    )
