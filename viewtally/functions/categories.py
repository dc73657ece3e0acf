"""Content categories: which app code counts as which category, and which
report column each category feeds.

A :class:`CategorySpec` is immutable configuration. It is either the default
mapping below or built from an ``app_catalog`` table with
:func:`spec_from_catalog`. Categorizing a row is a plain ``CASE`` expression,
so it stays inside whole-stage codegen and costs nothing extra per row.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label of every app code that no category claims, null included (Vietnamese
# for "other").
OTHER_LABEL = unicodedata.normalize("NFC", "Khác")

# Report column that holds the "other" total when a report keeps it.
OTHER_COLUMN = "OtherDuration"

# Largest catalog that is turned into an in-memory expression. Bigger catalogs
# are joined instead (see categorize()).
MAX_INLINE_CODES = 10_000


@dataclass(frozen=True)
class ReportCategory:
    """One content category and the report column it feeds."""

    label: str
    column: str
    order: int
    codes: tuple[str, ...]

    @property
    def name(self) -> str:
        """Short name of the category: its report column without 'Duration'."""
        return self.column[: -len("Duration")] if self.column.endswith("Duration") else self.column


@dataclass(frozen=True)
class CategorySpec:
    """Ordered report categories plus the fallback label for unknown apps."""

    categories: tuple[ReportCategory, ...]
    other_label: str = OTHER_LABEL
    other_column: str = OTHER_COLUMN

    def __post_init__(self) -> None:
        seen: set[str] = set()
        for cat in self.categories:
            for code in cat.codes:
                if code in seen:
                    raise ValueError(f"app code {code!r} is mapped twice")
                seen.add(code)

    @property
    def report_columns(self) -> list[str]:
        return [c.column for c in self.categories]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.categories]

    @property
    def labels(self) -> list[str]:
        return [c.label for c in self.categories]

    def label_to_column(self) -> dict[str, str]:
        return {c.label: c.column for c in self.categories}

    def category_of(self, app: Column) -> Column:
        """Category label of an app code: exact, case-sensitive match; else other."""
        expr = None
        for cat in self.categories:
            cond = app.isin(list(cat.codes))
            expr = F.when(cond, F.lit(cat.label)) if expr is None else expr.when(cond, F.lit(cat.label))
        if expr is None:
            return F.lit(self.other_label)
        return expr.otherwise(F.lit(self.other_label))


def _nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


# The default mapping of the box feed: app codes, category
# label (Vietnamese), report column and report order. Note that the
# entertainment category (KPLUS, RELAX) feeds TVDuration while the television
# category (CHANNEL, VOD) feeds RelaxDuration; the names are kept as they are.
DEFAULT_SPEC = CategorySpec(
    categories=(
        ReportCategory(_nfc("Giải trí"), "TVDuration", 1, ("KPLUS", "RELAX")),
        ReportCategory(_nfc("Phim ảnh"), "MovieDuration", 2, ("FIMS",)),
        ReportCategory(_nfc("Trẻ em"), "ChildDuration", 3, ("CHILD",)),
        ReportCategory(_nfc("Thể thao"), "SportDuration", 4, ("SPORT",)),
        ReportCategory(_nfc("Truyền hình"), "RelaxDuration", 5, ("CHANNEL", "VOD")),
    )
)


def spec_from_rows(rows: list[tuple[str, str, str, int]], other_label: str = OTHER_LABEL) -> CategorySpec:
    """Build a spec from ``(app_code, category, report_column, report_order)`` rows."""
    by_label: dict[str, dict] = {}
    for code, label, column, order in rows:
        entry = by_label.setdefault(label, {"column": column, "order": order, "codes": []})
        if entry["column"] != column or entry["order"] != order:
            raise ValueError(f"category {label!r} has conflicting report columns")
        entry["codes"].append(code)
    cats = [
        ReportCategory(label, e["column"], int(e["order"]), tuple(sorted(e["codes"])))
        for label, e in by_label.items()
    ]
    cats.sort(key=lambda c: (c.order, c.column))
    columns = [c.column for c in cats]
    if len(set(columns)) != len(columns):
        raise ValueError("two categories feed the same report column")
    return CategorySpec(tuple(cats), other_label=other_label)


@dataclass(frozen=True)
class Categories:
    """A category spec plus, for catalogs too large to inline, the catalog to join."""

    spec: CategorySpec
    catalog: DataFrame | None = None

    def apply(self, log: DataFrame, app_col: str = "AppName", out_col: str = "Category") -> DataFrame:
        """Append the category of every row; every row is kept."""
        if self.catalog is None:
            return categorize(log, self.spec, app_col, out_col)
        return categorize_by_join(log, self.catalog, app_col, out_col, self.spec.other_label)


def spec_from_catalog(catalog: DataFrame, max_codes: int = MAX_INLINE_CODES,
                      max_categories: int = MAX_INLINE_CODES) -> Categories:
    """Read an ``app_catalog`` table into a category mapping.

    At most ``max_codes + 1`` rows reach the Spark driver. A catalog within
    that bound becomes an inline ``CASE`` expression. A larger one keeps only
    its (few) categories on the Spark driver and is joined against the log.
    """
    rows = (
        catalog.select("app_code", "category", "report_column", "report_order")
        .limit(max_codes + 1)
        .collect()
    )
    if len(rows) <= max_codes:
        return Categories(spec_from_rows([(r[0], r[1], r[2], r[3]) for r in rows]))
    cats = (
        catalog.select("category", "report_column", "report_order")
        .distinct()
        .limit(max_categories + 1)
        .collect()
    )
    if len(cats) > max_categories:
        raise ValueError("app_catalog holds more categories than a report can have columns")
    spec = CategorySpec(
        tuple(
            sorted(
                (ReportCategory(r[0], r[1], int(r[2]), ()) for r in cats),
                key=lambda c: (c.order, c.column),
            )
        )
    )
    if len({c.column for c in spec.categories}) != len(spec.categories):
        raise ValueError("two categories feed the same report column")
    twice = catalog.groupBy("app_code").count().where("count > 1").first()
    if twice:
        raise ValueError(f"app code {twice[0]!r} is mapped twice")
    return Categories(spec, catalog)


def categorize(log: DataFrame, spec: CategorySpec, app_col: str = "AppName", out_col: str = "Category") -> DataFrame:
    """Append the category of every row; every row is kept."""
    return log.withColumn(out_col, spec.category_of(F.col(app_col)))


def categorize_by_join(
    log: DataFrame, catalog: DataFrame, app_col: str = "AppName", out_col: str = "Category",
    other_label: str = OTHER_LABEL,
) -> DataFrame:
    """Categorize against a catalog too large to inline: an equi-join on the
    app code. Adaptive execution turns it into a broadcast join when the
    catalog is small at run time and keeps a shuffle join otherwise."""
    cat = catalog.select(F.col("app_code").alias("__code"), F.col("category").alias("__category"))
    joined = log.join(cat, F.col(app_col) == F.col("__code"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__category"), F.lit(other_label))).drop(
        "__code", "__category"
    )
