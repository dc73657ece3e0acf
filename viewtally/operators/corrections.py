"""Corrections to daily reports that went out before all records had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import CategorySpec
from .reports import category_sum, report_measures

# A day's report goes out this many days after the day began.
PUBLISHED_AFTER_DAYS = 2


def restated_rows(categorized: DataFrame, spec: CategorySpec, after_days: int = PUBLISHED_AFTER_DAYS) -> DataFrame:
    """Rows of the full daily report that are missing from the published one or differ in a sum.

    Both reports come from one aggregation: the published sums add only the
    rows that had arrived in time. ``is_new`` marks rows not published before.
    """
    in_time = F.to_date("ingest_ts") < F.date_add("log_date", after_days)
    both = (
        categorized.withColumn("__published", F.when(in_time, F.col("TotalDuration")))
        .groupBy("log_date", "Contract")
        .agg(
            *report_measures(spec),
            *[category_sum(c.label, "__published").alias(f"__{c.column}") for c in spec.categories],
            (F.count(F.when(in_time, F.lit(1))) == 0).alias("is_new"),
        )
    )
    changed = F.col("is_new")
    for column in spec.report_columns:
        changed = changed | (F.col(column) != F.col(f"__{column}"))
    return both.where(changed).select("log_date", "Contract", *spec.report_columns, "is_new")
