"""Audience and viewing time per category: cube, forecast and level shifts.

The log is reduced to one row per category, day and contract before anything
else, so that heavy contracts shrink in the map tasks and distinct contracts
need no second pass. Series per category have one value a day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import write_once

MIN_PERIOD_DAYS = 7

# Rows of one contract, week, category and weekday that one task of the cube takes.
CUBE_ROWS_A_TASK = 200_000


def viewing_cube(categorized: DataFrame, rows_a_task: int = CUBE_ROWS_A_TASK) -> DataFrame:
    """Contracts and viewing time for every combination of week, category and
    weekday, with all subtotals. A column that a subtotal leaves out is null.

    A contract's rows are brought together, in tasks of about ``rows_a_task``
    rows, and each of its combinations is counted there once; viewing time needs
    no contracts and is summed apart.
    """
    levels = ["week_start", "category", "weekday"]
    week = F.date_trunc("week", F.col("log_date")).cast("date")
    rows = write_once(categorized.where("log_date IS NOT NULL").groupBy(
        week.alias("week_start"), F.col("Category").alias("category"), (F.weekday("log_date") + 1).alias("weekday"), "Contract"
    ).agg(F.sum("TotalDuration").alias("duration")), "contract-weekdays")
    durations = rows.groupBy(*levels).agg(F.sum("duration").alias("duration")).cube(*levels).agg(F.sum("duration").alias("duration"))

    subsets = [[c for i, c in enumerate(levels) if bits >> i & 1] for bits in range(2 ** len(levels))]
    combinations = F.array(*[F.struct(*[(F.col(c) if c in kept else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in levels])
                             for kept in subsets])
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // rows_a_task + 1)
    found = rows.where("Contract IS NOT NULL").repartition(tasks, "Contract").select("Contract", F.explode(combinations).alias("at"))
    contracts = found.select("Contract", "at.*").distinct().groupBy(*levels).agg(F.count(F.lit(1)).alias("n_contracts"))

    both = durations.withColumn("n_contracts", F.lit(0)).unionByName(contracts.withColumn("duration", F.lit(None).cast("bigint")))
    return both.groupBy(*levels).agg(
        F.sum("n_contracts").alias("n_contracts"), F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("total_duration")
    )


def daily_series(categorized: DataFrame) -> DataFrame:
    """Per category that occurs: ``series``, with ``day``, ``duration`` and
    ``contracts`` (distinct) for each day from the log's first to its last, in order."""
    dated = categorized.where("log_date IS NOT NULL")
    per_contract = dated.groupBy("Category", "log_date", "Contract").agg(F.sum("TotalDuration").alias("duration"))
    per_day = per_contract.groupBy("Category", "log_date").agg(F.sum("duration").alias("duration"), F.count("Contract").alias("contracts"))
    known = per_day.groupBy(F.col("Category").alias("category")).agg(
        F.map_from_entries(F.collect_list(F.struct("log_date", F.struct("duration", "contracts")))).alias("known")
    )
    first, last = (dated.select(f("log_date")).scalar() for f in (F.min, F.max))

    def figures(day: Column) -> Column:
        found = F.try_element_at("known", day)
        return F.struct(day.alias("day"), *[F.coalesce(found[c], F.lit(0)).cast("bigint").alias(c) for c in ("duration", "contracts")])

    rows = known.withColumn("days", F.sequence(first, last, F.expr("INTERVAL 1 DAY")))
    return rows.select("category", F.transform("days", figures).alias("series"))


def weekly_forecast(categorized: DataFrame) -> DataFrame:
    """Viewing time and audience expected for each of the seven days after the log.

    The forecast of a weekday is the mean of its latest figure and the forecast
    before it, so that a figure counts half as much as the one a week later. The errors
    are those that the same forecast made for the last seven days of the log, on average;
    null if the log spans under 14 days.
    """
    series = daily_series(categorized)
    ahead = series.select("category", "series", F.element_at("series", -1)["day"].alias("last"), F.explode(F.sequence(F.lit(1), F.lit(7))).alias("ahead"))
    same_weekday = F.filter("series", lambda x: F.pmod(F.datediff("last", x["day"]) + F.col("ahead"), F.lit(7)) == 0)
    rows = ahead.select("category", "series", F.date_add("last", F.col("ahead")).alias("log_date"), same_weekday.alias("figures"))

    def forecast(figures: Column, name: str) -> Column:
        return F.aggregate(figures, F.lit(None).cast("double"), lambda so_far, x: F.coalesce((so_far + x[name]) / 2, x[name].cast("double")))

    def error(name: str) -> Column:
        earlier = F.slice("figures", 1, F.greatest(F.size("figures") - 1, F.lit(0)))
        return F.abs(forecast(earlier, name) - F.element_at("figures", -1)[name])

    names = ("duration", "contracts")
    rows = rows.select("category", "log_date", (F.size("series") >= 14).alias("enough"), *[forecast(F.col("figures"), n).alias(n) for n in names],
                       *[F.when(F.size("series") >= 14, error(n)).alias(f"{n}_error") for n in names])
    errors = rows.groupBy("category").agg(*[F.avg(f"{n}_error").alias(f"{n}_error") for n in names])
    return rows.select("category", "log_date", *names).join(errors, "category")


def level_periods(values: np.ndarray, least: int = MIN_PERIOD_DAYS) -> list[int]:
    """Where periods of a steady level begin in a series, 0 first.

    The split costs the squared distances from each period's mean, and a price
    for each period that grows with how much the series changes from day to day.
    Of the cheapest splits, it is that with the fewest periods and earliest shifts.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (values.astype("f8"), values.astype("f8") ** 2))
    price = np.mean(np.diff(values.astype("f8")) ** 2) * np.log(n) if n > 1 else 0.0
    close = 1e-9 * (squares[-1] + 1)

    def costs(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    # cheapest[i]: of splitting what begins at day i into the present number of periods
    cheapest = np.array([*(costs(i, np.array([n]))[0] if n - i >= min(least, n) else np.inf for i in range(n)), np.inf])
    best, total, cuts, periods = [0], cheapest[0] + price, [], 1
    while (periods + 1) * least <= n:
        periods += 1
        longer, cut = np.full(n + 1, np.inf), np.zeros(n + 1, "i8")
        for i in range(n - periods * least + 1):
            ends = np.arange(i + least, n - (periods - 1) * least + 1)
            options = costs(i, ends) + cheapest[ends]
            cut[i] = ends[np.argmax(options <= options.min() + close)]  # the earliest
            longer[i] = options.min()
        cuts.append(cut)
        cheapest = longer
        if cheapest[0] + periods * price < total - close:
            total, best = cheapest[0] + periods * price, [0]
            for at in reversed(cuts):
                best.append(int(at[best[-1]]))
    return best


def level_shifts(categorized: DataFrame) -> DataFrame:
    """Periods in which a category's daily audience kept one level, with the
    change from the period before. A task gets one category: a value for each day."""

    def split(category: pd.DataFrame) -> pd.DataFrame:
        series = pd.DataFrame(list(category["series"][0]))
        starts = level_periods(series["contracts"].to_numpy())
        ends = [*starts[1:], len(series)]
        level = [series["contracts"][a:b].mean() for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({
            "category": category["category"][0], "from_day": series["day"].iloc[starts].to_list(), "to_day": series["day"].iloc[[b - 1 for b in ends]].to_list(),
            "level": level, "change": pd.Series(level).diff(),
        })

    return daily_series(categorized).groupBy("category").applyInPandas(
        split, "category string, from_day date, to_day date, level double, change double"
    )
