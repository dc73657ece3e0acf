"""Which contracts come back after the day they were first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contract_retention(log: DataFrame) -> DataFrame:
    """Per first day and days since: contracts first seen then, and those active again.

    Every first day has a row for each day up to the log's last, quiet days
    included. The log is shuffled once, by contract, as sets of days; what
    follows has at most one row per pair of days.
    """
    days = (
        log.where(F.col("Contract").isNotNull() & F.col("log_date").isNotNull())
        .groupBy("Contract")
        .agg(F.collect_set("log_date").alias("days"))
    )
    visits = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    cells = visits.groupBy("first_day", F.datediff("day", "first_day").alias("later")).agg(
        F.count(F.lit(1)).alias("n"))
    cohorts = cells.groupBy("first_day").agg(
        F.map_from_entries(F.collect_list(F.struct("later", "n"))).alias("active"))
    last_day = log.select(F.max("log_date")).scalar()
    rows = cohorts.select(
        "first_day",
        F.explode(F.sequence(F.lit(0), F.datediff(last_day, "first_day"))).alias("days_later"),
        F.col("active")[F.lit(0)].alias("n_contracts"),
        "active",
    )
    n_active = F.coalesce(F.try_element_at("active", F.col("days_later")), F.lit(0)).cast("bigint")
    return rows.select("first_day", "days_later", "n_contracts", n_active.alias("n_active"),
                       (n_active / F.col("n_contracts")).alias("retention"))
