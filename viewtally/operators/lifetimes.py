"""How long contracts and devices stay: streaks, survival and handovers.

Each answer shuffles the log once, by contract or device. Map tasks first
reduce a heavy key to its days, so it arrives as few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A contract without rows for so many days has ended.
SILENT_DAYS = 7


def _last_day(log: DataFrame) -> Column:
    """The last day of the whole log, as a scalar subquery."""
    return log.select(F.max("log_date")).scalar()


def _named(log: DataFrame) -> DataFrame:
    return log.where(F.col("Contract").isNotNull() & F.col("log_date").isNotNull())


def viewing_streaks(log: DataFrame) -> DataFrame:
    """Each contract's longest run of consecutive days with rows (the latest of
    equally long ones), and whether it reaches the log's last day."""
    days = _named(log).groupBy("Contract").agg(F.array_sort(F.collect_set("log_date")).alias("days"))
    # within a run, the day minus its place among the contract's days stays the same
    runs = (
        days.select("Contract", F.posexplode("days").alias("i", "day"))
        .groupBy("Contract", F.date_sub("day", F.col("i")).alias("run"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_days"), F.max("day").alias("last_day"), F.min("day").alias("first_day"))
    )
    longest = runs.groupBy("Contract").agg(F.max(F.struct("n_days", "last_day", "first_day")).alias("run"))
    return longest.select("Contract", "run.first_day", "run.last_day", "run.n_days", (F.col("run.last_day") == _last_day(log)).alias("ongoing"))


def contract_survival(log: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """The share of contracts that still watch so many days after their first day.

    Contracts that were seen within the last ``silent_days`` are open cases: they
    count as being at risk up to their present age, and never as ended. From one
    row per age on, nothing grows with the log but its number of days.
    """
    seen = _named(log).groupBy("Contract").agg(F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    ages = seen.groupBy(F.datediff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.datediff(_last_day(log), "last") >= silent_days).alias("n_ended")
    )
    table = ages.agg(F.map_from_entries(F.collect_list(F.struct("days", F.struct("n", "n_ended")))).alias("at"), F.max("days").alias("oldest"))
    rows = table.where("oldest IS NOT NULL").select("at", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("days"))
    known = F.try_element_at("at", F.col("days"))
    rows = rows.select("days", *[F.coalesce(known[c], F.lit(0)).cast("bigint").alias(c) for c in ("n", "n_ended")])
    older = Window.orderBy(F.desc("days"))
    rows = rows.withColumn("at_risk", F.sum("n").over(older)).withColumn("stay", 1 - F.col("n_ended") / F.col("at_risk"))
    return rows.select("days", "at_risk", "n_ended", F.product("stay").over(Window.orderBy("days")).alias("survival"))


def device_handovers(log: DataFrame) -> DataFrame:
    """Devices that went from one contract to another, and whether an earlier
    contract still used the device on that day or later."""
    tenures = _named(log).where("Mac IS NOT NULL").groupBy("Mac", "Contract").agg(
        F.min("log_date").alias("first"), F.max("log_date").alias("last")
    )
    order = Window.partitionBy("Mac").orderBy("first", "Contract")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return tenures.select(
        "Mac", F.lag("Contract").over(order).alias("from_contract"), F.col("Contract").alias("to_contract"),
        F.col("first").alias("handover_day"), (F.max("last").over(before) >= F.col("first")).alias("overlaps"),
    ).where("from_contract IS NOT NULL")
