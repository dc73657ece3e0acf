"""Category totals and the three report shapes.

* period report: one row per contract over a whole range, fixed columns;
* stacked report: one row per contract and day, fixed columns, optionally
  without the day column (the classic layout);
* single-day report: one row per contract, one column per category present.

Fixed-column reports are one aggregation with one conditional sum per
report column, so they plan a single shuffle whatever the number of days;
partial (map-side) aggregation also absorbs hot contracts before the shuffle.
Input frames are flat logs with a ``Category`` column (see
``Categories.apply``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.categories import CategorySpec


def category_totals(categorized: DataFrame, keys: Sequence[str] = ("Contract",)) -> DataFrame:
    """Long table: summed duration per key and category (null when every
    duration of the group is null)."""
    return categorized.groupBy(*keys, "Category").agg(F.sum("TotalDuration").alias("TotalDuration"))


def category_sum(label: str, measure: str = "TotalDuration") -> Column:
    """Sum of the measure over rows of one category; 0 when there are none."""
    return F.coalesce(F.sum(F.when(F.col("Category") == F.lit(label), F.col(measure))), F.lit(0)).cast(
        "bigint"
    )


def report_measures(spec: CategorySpec, include_other: bool = False) -> list[Column]:
    cols = [category_sum(c.label).alias(c.column) for c in spec.categories]
    if include_other:
        cols.append(category_sum(spec.other_label).alias(spec.other_column))
    return cols


def report_schema(spec: CategorySpec, include_other: bool = False) -> T.StructType:
    """Schema of a fixed-column report: Contract, then one bigint per report column."""
    columns = spec.report_columns + ([spec.other_column] if include_other else [])
    return T.StructType([T.StructField("Contract", T.StringType())]
                        + [T.StructField(c, T.LongType()) for c in columns])


def period_report(categorized: DataFrame, spec: CategorySpec, include_other: bool = False,
                  by: Sequence[str] = ()) -> DataFrame:
    """Contract and one duration column per report category, over all input rows.

    'Other' rows add to no column unless ``include_other``; a contract with
    only such rows still gets a row of zeros. ``by`` names columns that tell
    several reports apart.
    """
    return categorized.groupBy(*by, "Contract").agg(*report_measures(spec, include_other))


def report_from_totals(totals: DataFrame, spec: CategorySpec) -> DataFrame:
    """The period report built from the long category totals (the pivot step):
    one conditional sum per report column, 0 where a contract lacks the category."""
    return totals.groupBy("Contract").agg(*report_measures(spec))


def stacked_report(
    categorized: DataFrame, spec: CategorySpec, keep_day: bool = False, include_other: bool = False,
    by: Sequence[str] = ()
) -> DataFrame:
    """One fixed-column report row per day and contract.

    Without ``keep_day`` the day is dropped, as in the classic layout, and
    identical rows of different days are legitimate. ``by`` names columns that
    tell several reports apart.
    """
    report = categorized.groupBy(*by, "log_date", "Contract").agg(*report_measures(spec, include_other))
    return report if keep_day else report.drop("log_date")


def pivot_categories(totals: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """One column per category found (binary order), summed; empty cells null.

    Pass ``labels`` to skip the extra pass that discovers them.
    """
    grouped = totals.groupBy("Contract")
    pivoted = grouped.pivot("Category", list(labels)) if labels is not None else grouped.pivot("Category")
    return pivoted.agg(F.sum("TotalDuration"))


def select_categories(wide: DataFrame, spec: CategorySpec, key: str = "Contract") -> DataFrame:
    """Key plus the report categories in report order; absent ones become null."""
    cols = [F.col(key)]
    for label in spec.labels:
        cols.append(F.col(f"`{label}`") if label in wide.columns else F.lit(None).cast("bigint").alias(label))
    return wide.select(*cols)


def rename_categories(wide: DataFrame, spec: CategorySpec) -> DataFrame:
    """Rename category labels to report column names; absent labels are ignored."""
    mapping = {k: v for k, v in spec.label_to_column().items() if k in wide.columns}
    return wide.withColumnsRenamed(mapping)


def fill_zero(wide: DataFrame, key: str = "Contract") -> DataFrame:
    """Replace nulls in the measure columns with 0; the key keeps its nulls."""
    measures = [c for c in wide.columns if c != key]
    return wide.fillna(0, subset=measures) if measures else wide


def single_day_report(categorized: DataFrame, spec: CategorySpec) -> DataFrame:
    """A day's report with a column per category present, 'other' kept.

    Columns follow the binary order of the category labels, renamed to report
    names. One aggregation reads the day once and produces, per contract, the
    sum and the row count of every known category; that small result is
    checkpointed, the categories with rows are read off its counts, and the
    report is selected from it.
    """
    labels = [*spec.labels, spec.other_label]
    wide = categorized.groupBy("Contract").agg(
        *[category_sum(label).alias(f"__sum{i}") for i, label in enumerate(labels)],
        *[F.count(F.when(F.col("Category") == F.lit(label), F.lit(1))).alias(f"__n{i}")
          for i, label in enumerate(labels)],
    ).checkpoint()
    counts = wide.agg(*[F.sum(f"__n{i}") for i in range(len(labels))]).first()
    present = sorted(
        ((label, i) for i, label in enumerate(labels) if (counts[i] or 0) > 0),
        key=lambda p: p[0].encode("utf-8"),
    )
    rename = spec.label_to_column()
    return wide.select("Contract", *[F.col(f"__sum{i}").alias(rename.get(label, label)) for label, i in present])


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    """Append reports with the same columns, without re-aggregating."""
    if not reports:
        raise ValueError("no reports to append")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    return out
