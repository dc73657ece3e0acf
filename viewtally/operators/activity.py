"""Per-contract analytics: activity, trends, devices and category preferences.

Everything per contract and day is first reduced to one row per (contract,
day) with map-side combining, so a hot contract costs at most one row per day
by the time any window or second aggregation sees it. Windows are partitioned
by contract over those daily rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.categories import CategorySpec
from .audits import sum_or_zero


def contract_days(log: DataFrame, non_null: bool = True) -> DataFrame:
    """One row per (contract, day with rows): row count and summed duration (0 if none)."""
    if non_null:
        log = log.where(F.col("Contract").isNotNull())
    return log.groupBy("Contract", "log_date").agg(
        F.count(F.lit(1)).alias("n_rows"), sum_or_zero("TotalDuration").alias("day_total")
    )


def contract_activity_days(log: DataFrame) -> DataFrame:
    """Per contract (null a group): active days, rows and total duration."""
    days = contract_days(log, non_null=False)
    return days.groupBy("Contract").agg(
        F.count("log_date").cast("bigint").alias("active_days"),
        sum_or_zero("n_rows").alias("n_rows"),
        sum_or_zero("day_total").alias("total_duration"),
    )


def contract_first_last_seen(log: DataFrame) -> DataFrame:
    """Per contract: first and last day seen and active days."""
    days = contract_days(log)
    return days.groupBy("Contract").agg(
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        F.count("log_date").cast("bigint").alias("active_days"),
    )


def new_contracts_per_day(log: DataFrame) -> DataFrame:
    """Per day: active contracts, how many are seen for the first time, and the rest."""
    days = contract_days(log, non_null=False).select("Contract", "log_date")
    first = F.min("log_date").over(Window.partitionBy("Contract"))
    known = F.col("Contract").isNotNull()
    flagged = days.withColumn("is_new", known & (F.col("log_date") == first))
    return (
        flagged.groupBy("log_date")
        .agg(
            F.count("Contract").cast("bigint").alias("n_active"),
            F.count(F.when(F.col("is_new"), F.lit(1))).alias("n_new"),
        )
        .withColumn("n_returning", F.col("n_active") - F.col("n_new"))
    )


def rolling_7day_totals(log: DataFrame, days: int = 7) -> DataFrame:
    """Per contract and active day: the day's total and the trailing calendar-window total."""
    daily = contract_days(log).select("Contract", "log_date", "day_total")
    w = Window.partitionBy("Contract").orderBy(F.unix_date("log_date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trailing_7d", F.sum("day_total").over(w).cast("bigint"))


def contract_day_outliers(log: DataFrame, min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Days on which a contract watched far more than its own usual daily amount."""
    daily = contract_days(log).select("Contract", "log_date", "day_total")
    per = Window.partitionBy("Contract")
    stats = (
        daily.withColumn("n_days", F.count(F.lit(1)).over(per))
        .withColumn("mean", F.avg("day_total").over(per).cast("double"))
        .withColumn("stddev", F.stddev_pop("day_total").over(per).cast("double"))
    )
    return stats.where(
        (F.col("n_days") >= min_days) & (F.col("day_total") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
    ).select("Contract", "log_date", "day_total", "mean", "stddev")


def weekday_weekend_split(log: DataFrame) -> DataFrame:
    """Per contract: viewing time on weekdays and on weekends."""
    weekend = F.dayofweek("log_date").isin(1, 7)
    return (
        log.where(F.col("Contract").isNotNull())
        .groupBy("Contract")
        .agg(
            sum_or_zero(F.when(~weekend, F.col("TotalDuration"))).alias("weekday_total"),
            sum_or_zero(F.when(weekend, F.col("TotalDuration"))).alias("weekend_total"),
        )
    )


def device_count_per_contract(log: DataFrame) -> DataFrame:
    """Per contract: distinct devices and rows."""
    pairs = log.where(F.col("Contract").isNotNull()).groupBy("Contract", "Mac").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs.groupBy("Contract").agg(
        F.count("Mac").cast("bigint").alias("n_devices"), sum_or_zero("n").alias("n_rows")
    )


def device_contract_pairs(log: DataFrame) -> DataFrame:
    """Distinct (device, contract) pairs, both non-null."""
    return log.where(F.col("Contract").isNotNull() & F.col("Mac").isNotNull()).select("Mac", "Contract").distinct()


def shared_devices(log: DataFrame) -> DataFrame:
    """Devices seen under two or more contracts, with those contracts (sorted)."""
    return (
        device_contract_pairs(log)
        .groupBy("Mac")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.sort_array(F.collect_list("Contract")).alias("contracts"))
        .where(F.col("n_contracts") >= 2)
    )


def _named_totals(report: DataFrame, spec: CategorySpec) -> list[tuple[str, Column]]:
    return [(c.name, F.col(c.column)) for c in spec.categories]


def _favourite(spec: CategorySpec) -> tuple[Column, Column]:
    """Name and total of the report category with the largest total (ties go to
    the earlier category); both null when no total is above 0."""
    top = F.greatest(*[F.col(c.column) for c in spec.categories])
    pick = F.coalesce(*[F.when(F.col(c.column) == top, F.lit(c.name)) for c in spec.categories])
    return F.when(top > 0, pick), F.when(top > 0, top).cast("bigint")


def most_watched_category(report: DataFrame, spec: CategorySpec) -> DataFrame:
    """Per contract: the report category with the largest total."""
    name, total = _favourite(spec)
    return report.where(F.col("Contract").isNotNull()).select("Contract", name.alias("most_watched"), total.alias("max_duration"))


def period_comparison(before: DataFrame, after: DataFrame, spec: CategorySpec) -> DataFrame:
    """Two period reports side by side: contracts won, lost and kept, the change
    of each total, and the favourite category of each period."""
    columns = spec.report_columns

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.where(F.col("Contract").isNotNull()).select(
            "Contract", F.struct(*columns).alias(name), _favourite(spec)[0].alias(f"favourite_{name}"))

    both = side(before, "before").join(side(after, "after"), "Contract", "full")
    status = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "lost").otherwise("kept")

    def total(name: str, column: str) -> Column:
        return F.coalesce(F.col(name)[column], F.lit(0))

    changes = [(total("after", c) - total("before", c)).alias(f"{c.removesuffix('Duration')}Change") for c in columns]
    return both.select("Contract", status.alias("status"), *changes, "favourite_before", "favourite_after")


def contract_taste(report: DataFrame, spec: CategorySpec) -> DataFrame:
    """Per contract: the report categories it watched (total above 0), in report order."""
    named = _named_totals(report, spec)
    taste = F.array_compact(F.array(*[F.when(c > 0, F.lit(name)) for name, c in named]))
    return report.where(F.col("Contract").isNotNull()).select(
        "Contract", taste.alias("taste")
    ).withColumn("n_categories", F.size("taste").cast("int"))


def long_report(report: DataFrame, spec: CategorySpec) -> DataFrame:
    """Unpivot a fixed-column report to (Contract, category name, duration)."""
    pairs = ", ".join(f"'{c.name}', `{c.column}`" for c in spec.categories)
    return report.selectExpr("Contract", f"stack({len(spec.categories)}, {pairs}) AS (category, duration)")


def category_share(report: DataFrame, spec: CategorySpec) -> DataFrame:
    """Per contract and report category: its share of the contract's reported time."""
    grand = sum((F.col(c) for c in spec.report_columns), F.lit(0))
    with_grand = report.where(F.col("Contract").isNotNull()).withColumn("__grand", grand).where(
        F.col("__grand") > 0
    )
    long = with_grand.selectExpr(
        "Contract", "__grand",
        "stack({n}, {pairs}) AS (category, duration)".format(
            n=len(spec.categories),
            pairs=", ".join(f"'{c.name}', `{c.column}`" for c in spec.categories),
        ),
    )
    return long.select(
        "Contract", "category", F.col("duration").cast("bigint").alias("duration"),
        (F.col("duration") / F.col("__grand")).cast("double").alias("share"),
    )


def top_contracts_per_category(report: DataFrame, spec: CategorySpec, k: int = 10) -> DataFrame:
    """For each report category, the ``k`` contracts with the most time.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``k`` rows per category.
    """
    long = long_report(report.where(F.col("Contract").isNotNull()), spec)
    w = Window.partitionBy("category").orderBy(F.col("duration").desc(), F.col("Contract").asc())
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "Contract",
                F.col("duration").cast("bigint").alias("duration"))
    )
