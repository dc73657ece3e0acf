"""Audits of the viewing log: counts, data quality, record versions, skew and
stage-to-stage reconciliation.

Distinct counts are computed in two levels (first the distinct keys, then
their count), which keeps every step a plain partial/final hash aggregation
instead of an expanded distinct plan, and lets map-side combining absorb hot
keys before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.categories import CategorySpec

RECORD_COLUMNS = ("_id", "file_name", "ingest_ts", "Contract", "Mac", "AppName", "TotalDuration")


def sum_or_zero(col: str | Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def fill_day_span(daily: DataFrame, value: str, groups: Sequence[str] = (), date_col: str = "log_date"
                  ) -> DataFrame:
    """Complete a frame of one row per (groups, day) with every day from the
    earliest to the latest day of the whole frame, ``value`` 0 where missing.

    ``daily`` is small by construction (days times groups), so the window
    that finds the span runs over it directly. The earliest row of each group
    expands into the whole span and every other row stands for itself; one
    aggregation then merges them, so the input of ``daily`` is computed once.
    """
    everything = Window.partitionBy()
    per_group = Window.partitionBy(*groups) if groups else everything
    day = F.col(date_col)
    framed = daily.where(day.isNotNull()).select(
        *groups, date_col, value,
        F.min(date_col).over(everything).alias("__lo"),
        F.max(date_col).over(everything).alias("__hi"),
        F.min(date_col).over(per_group).alias("__first"),
    )
    spread = framed.select(
        *groups, date_col, value,
        F.explode(
            F.when(day == F.col("__first"), F.sequence("__lo", "__hi", F.expr("INTERVAL 1 DAY")))
            .otherwise(F.array(day))
        ).alias("__day"),
    )
    return spread.groupBy(*groups, "__day").agg(
        F.coalesce(F.sum(F.when(F.col("__day") == day, F.col(value))), F.lit(0)).cast("bigint").alias(value)
    ).withColumnRenamed("__day", date_col)


def count_per_day(log: DataFrame) -> DataFrame:
    """Rows per day, with 0 for days of the span that have none."""
    counts = log.where(F.col("log_date").isNotNull()).groupBy("log_date").agg(F.count(F.lit(1)).alias("n_rows"))
    return fill_day_span(counts, "n_rows").select("log_date", "n_rows")


def count_total(log: DataFrame) -> DataFrame:
    """All rows in one figure, with the number of distinct days they span."""
    per_day = log.groupBy("log_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.agg(
        sum_or_zero("n").alias("n_rows"), F.count("log_date").cast("bigint").alias("n_days")
    )


def distinct_apps(log: DataFrame) -> DataFrame:
    """Each distinct app code, null included, with its row count."""
    return log.groupBy("AppName").agg(F.count(F.lit(1)).alias("n_rows"))


def row_copies(raw_flat: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct rows over every record column (nulls equal) and how often each arrived."""
    return raw_flat.groupBy(*RECORD_COLUMNS, *extra).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_exact_rows(log: DataFrame) -> DataFrame:
    """One copy of every log row, with the number of identical rows received."""
    return row_copies(log).select(*RECORD_COLUMNS, "copies")


def duplicate_id_conflicts(log: DataFrame) -> DataFrame:
    """Record ids delivered in more than one differing version."""
    return (
        row_copies(log)
        .groupBy("_id")
        .agg(
            F.sum("copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("n_versions") > 1)
    )


def data_quality_by_day(log: DataFrame) -> DataFrame:
    """Per day: rows, nulls, negative and zero durations, exact repeats, late rows.

    ``log`` is the flat log plus a boolean ``null_source`` column. One
    aggregation over the distinct rows computes everything: each distinct row
    carries its copy count, so counts of the original rows are weighted sums.
    """
    copies = row_copies(log, extra=("log_date", "null_source"))
    w = F.col("copies")

    def weighted(cond: Column) -> Column:
        return sum_or_zero(F.when(cond, w))

    late = F.to_date("ingest_ts") > F.col("log_date")
    return (
        copies.groupBy("log_date")
        .agg(
            sum_or_zero(w).alias("n_rows"),
            weighted(F.col("null_source")).alias("null_source"),
            weighted(F.col("Contract").isNull()).alias("null_contract"),
            weighted(F.col("AppName").isNull()).alias("null_app"),
            weighted(F.col("TotalDuration").isNull()).alias("null_duration"),
            weighted(F.col("TotalDuration") < 0).alias("negative_duration"),
            weighted(F.col("TotalDuration") == 0).alias("zero_duration"),
            (F.sum(w) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
            weighted(late).alias("late_rows"),
        )
    )


def late_rows(log: DataFrame) -> DataFrame:
    """Rows received one or more calendar days after their file's day."""
    days_late = F.datediff(F.to_date("ingest_ts"), F.col("log_date"))
    return (
        log.withColumn("days_late", days_late.cast("int"))
        .where(F.col("days_late") >= 1)
        .groupBy("log_date", "days_late")
        .agg(F.count(F.lit(1)).alias("n_rows"), sum_or_zero("TotalDuration").alias("total_duration"))
    )


def hot_contracts(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Contracts holding at least ``min_share`` of all rows (null contract in
    the denominator only). The total is a scalar subquery, not a join."""
    total = log.select(F.count(F.lit(1))).scalar()
    counts = log.where(F.col("Contract").isNotNull()).groupBy("Contract").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.where(F.col("n_rows") >= F.lit(min_share) * total).select(
        "Contract", "n_rows", (F.col("n_rows") / total).cast("double").alias("share")
    )


def strip_space(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def unknown_app_codes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """App codes that fall to 'other', with volume and the catalog code they
    resemble. The log is summed by code first, so the joins see distinct codes."""
    codes = catalog.where(F.col("app_code").isNotNull()).select(F.col("app_code").alias("near_code")).distinct()
    used = log.groupBy("AppName").agg(
        F.count(F.lit(1)).alias("n_rows"), sum_or_zero("TotalDuration").alias("total_duration")
    )
    unknown = used.join(codes, F.col("AppName") == F.col("near_code"), "left_anti")
    near = F.upper(strip_space(F.col("AppName")))
    return unknown.join(codes, near == F.col("near_code"), "left").select("AppName", "n_rows", "total_duration", "near_code")


def daily_category_totals(categorized: DataFrame) -> DataFrame:
    """Per day and category: rows, distinct contracts and total duration."""
    per_contract = categorized.groupBy("log_date", "Category", "Contract").agg(
        F.count(F.lit(1)).alias("n"), F.sum("TotalDuration").alias("d")
    )
    return per_contract.groupBy("log_date", "Category").agg(
        sum_or_zero("n").alias("n_rows"),
        F.count("Contract").cast("bigint").alias("n_contracts"),
        sum_or_zero("d").alias("total_duration"),
    )


def day_over_day_change(categorized: DataFrame) -> DataFrame:
    """Per category present anywhere and every day of the span: the day's total,
    the previous calendar day's and the change."""
    daily = categorized.groupBy("Category", "log_date").agg(F.sum("TotalDuration").alias("total"))
    w = Window.partitionBy("Category").orderBy("log_date")
    return (
        fill_day_span(daily, "total", ["Category"])
        .select("Category", "log_date", "total")
        .withColumn("prev_total", F.lag("total").over(w))
        .withColumn("change", (F.col("total") - F.col("prev_total")).cast("bigint"))
    )


def measure_sum(measures: Sequence[str]) -> Column:
    """Row-wise sum of measure columns, nulls counting as 0."""
    total = None
    for m in measures:
        term = F.coalesce(F.col(m), F.lit(0))
        total = term if total is None else total + term
    return total


def stage_totals(parts: Sequence[DataFrame], names: Sequence[str], key: str = "Contract") -> DataFrame:
    """Per key, the sum of each named measure over all stage frames.

    Every frame holds the key and some of the measures; they are stacked by
    name and aggregated once, so the stages never need to be joined. Grouping
    matches null keys to each other, and a measure missing for a key is 0.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(key).agg(*[sum_or_zero(n).alias(n) for n in names])


def reconcile(raw: DataFrame, totals: DataFrame, report: DataFrame, spec: CategorySpec) -> DataFrame:
    """Follow every contract through three stages and flag disagreement.

    ``raw``: categorized log rows; ``totals``: category totals
    (Contract, Category, TotalDuration); ``report``: a period report. A contract
    is balanced when raw = grouped = report + other. The stages meet in one
    aggregation by contract: one shuffle of per-stage partial sums, whatever
    the number of stages.
    """
    names = ["raw_total", "grouped_total", "report_total", "other_total"]
    parts = [
        raw.select("Contract", F.col("TotalDuration").alias("raw_total")),
        totals.select(
            "Contract",
            F.col("TotalDuration").alias("grouped_total"),
            F.when(F.col("Category") == F.lit(spec.other_label), F.col("TotalDuration")).alias("other_total"),
        ),
        report.select("Contract", measure_sum(spec.report_columns).alias("report_total")),
    ]
    balanced = (F.col("raw_total") == F.col("grouped_total")) & (
        F.col("grouped_total") == F.col("report_total") + F.col("other_total")
    )
    return stage_totals(parts, names).withColumn("balanced", balanced)


class UnbalancedError(AssertionError):
    """Some contract's totals disagree between stages."""


def assert_balanced(reconciled: DataFrame) -> None:
    """Fail the run when any contract is not balanced (reports up to 10)."""
    bad = reconciled.where(~F.col("balanced")).limit(10).collect()
    if bad:
        raise UnbalancedError(f"unbalanced contracts: {[r['Contract'] for r in bad]}")


def reconcile_stacked_period(stacked: DataFrame, period: DataFrame, spec: CategorySpec) -> DataFrame:
    """Stacked rows summed per contract against the period report."""
    parts = [
        stacked.select("Contract", measure_sum(spec.report_columns).alias("stacked_total")),
        period.select("Contract", measure_sum(spec.report_columns).alias("period_total")),
    ]
    return stage_totals(parts, ["stacked_total", "period_total"]).withColumn(
        "equal", F.col("stacked_total") == F.col("period_total")
    )
