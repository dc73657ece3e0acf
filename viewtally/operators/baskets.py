"""Apps that are used together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import write_once
from ..sources.csv_export import persisted

MIN_PER_CENT = 1


def app_combinations(log: DataFrame, min_per_cent: int = MIN_PER_CENT) -> DataFrame:
    """Sets of two or more apps that contracts use on the same day, in at least
    ``min_per_cent`` of all (contract, day) pairs, and how much more often than by chance.

    Frequent sets are grown by Spark's FP-growth, which sends each task only the
    parts of a day's apps that concern its own. Only single apps that are frequent
    themselves are looked up for the lift, and there are at most as many as a day
    has apps, times ``100 / min_per_cent``.
    """
    baskets = log.dropna(subset=["Contract", "AppName", "log_date"]).groupBy("Contract", "log_date").agg(F.collect_set("AppName").alias("items")).select("items")
    # FP-growth goes through the baskets several times, and once more for each use of its sets
    with persisted(baskets):
        total = baskets.count()
        # a hair less, as the product with the total may come out above a whole number
        found = FPGrowth(itemsCol="items", minSupport=min_per_cent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
        found = write_once(found.where(F.col("freq") * 100 >= F.lit(min_per_cent) * total), "frequent-apps")
    alone = found.where(F.size("items") == 1).agg(F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], "freq")))).scalar()
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("apps"), F.col("freq").alias("n_baskets"), alone.alias("alone"))
    chance = F.aggregate("apps", F.lit(1.0), lambda so_far, app: so_far * F.col("alone")[app] / total)
    support = F.col("n_baskets") / total
    return sets.select("apps", "n_baskets", support.alias("support"), (support / chance).alias("lift"))
