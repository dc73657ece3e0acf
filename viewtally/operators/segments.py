"""Viewing-taste segments: k-means over each contract's category shares.

A contract's features are the shares of its reported viewing time in the five
report categories (each total over the contract's grand total). Contracts
without positive reported time have no shares and are left out. Clustering is
Spark ML's distributed k-means (k-means|| initialisation, Lloyd iterations);
only the k centres travel to the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import CategorySpec

DEFAULT_K = 4
DEFAULT_SEED = 7


def share_columns(spec: CategorySpec) -> list[str]:
    return [f"{c.name}Share" for c in spec.categories]


def category_shares(report: DataFrame, spec: CategorySpec) -> DataFrame:
    """Per non-null contract with positive reported time: its share in each report category."""
    grand = sum((F.col(c) for c in spec.report_columns), F.lit(0))
    with_grand = report.where(F.col("Contract").isNotNull()).withColumn("__grand", grand).where(
        F.col("__grand") > 0
    )
    return with_grand.select(
        "Contract",
        *[(F.col(c.column) / F.col("__grand")).cast("double").alias(s)
          for c, s in zip(spec.categories, share_columns(spec))],
    )


def kmeans_segments(report: DataFrame, spec: CategorySpec, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                    max_iter: int = 30) -> DataFrame:
    """Contract, segment (0..k-1) and the share features it was clustered on; ``k`` is at least 2."""
    if k < 2:
        raise ValueError(f"k-means needs at least two segments, got k={k}")
    shares = category_shares(report, spec)
    cols = share_columns(spec)
    if shares.isEmpty():
        return shares.select("Contract", F.lit(None).cast("int").alias("segment"), *cols)
    features = VectorAssembler(inputCols=cols, outputCol="__features").transform(shares)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="__features",
                   predictionCol="segment").fit(features)
    return model.transform(features).select("Contract", F.col("segment").cast("int"), *cols)
