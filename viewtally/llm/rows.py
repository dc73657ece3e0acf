"""Telling rows apart and joining groups of very unequal size.

A document is identified by its id (null counts as an id of its own) and the
SHA-256 of its text, so repeated ids with different texts stay apart. Working
columns get names that the input doesn't use, so any extra column is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import write_once

ROW_KEY = ("row_id", "row_digest")

# A key with more than one row in so many is joined by broadcast.
HOT_SHARE = 1000

# Row keys are broadcast up to this number, about 50 MB.
BROADCAST_KEYS = 500_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """The text, empty where null."""
    return F.coalesce(F.col(f"`{column}`"), F.lit(""))


def text_digest(column: str) -> Column:
    """SHA-256 of the text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(text_of(column), 256))


def row_key(id_column: str, text_column: str) -> tuple[Column, Column]:
    """The two non-null columns of ROW_KEY."""
    row_id = F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))
    return row_id.alias(ROW_KEY[0]), text_digest(text_column).alias(ROW_KEY[1])


def free_names(frame: DataFrame, *names: str) -> list[str]:
    """The names, with underscores before those that the frame already uses."""
    used = {c.lower() for c in frame.columns}
    out = []
    for name in names:
        while name.lower() in used:
            name = f"_{name}"
        out.append(name)
    return out


def if_few(keys: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """The written frame, to be broadcast in a join if it has few enough rows."""
    return F.broadcast(keys) if keys.count() <= most else keys


def _with_key(docs: DataFrame, keys: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, list[str]]:
    names = free_names(docs, *ROW_KEY)
    row_id, digest = row_key(id_column, text_column)
    return docs.select("*", row_id.alias(names[0]), digest.alias(names[1])), keys.select(*ROW_KEY).toDF(*names), names


def keep_rows(docs: DataFrame, keys: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents whose ROW_KEY is in ``keys``; of repeated rows, one."""
    rows, wanted, names = _with_key(docs, keys, id_column, text_column)
    (copy,) = free_names(rows, "copy")
    numbered = rows.join(wanted, names, "left_semi").withColumn(
        copy, F.row_number().over(Window.partitionBy(*names).orderBy(*names))
    )
    return numbered.where(F.col(copy) == 1).select(*[f"`{c}`" for c in docs.columns])


def drop_rows(docs: DataFrame, keys: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents whose ROW_KEY isn't in ``keys``. Few keys are broadcast, so the texts stay where they are."""
    rows, unwanted, names = _with_key(docs, write_once(keys.select(*ROW_KEY), "row-keys"), id_column, text_column)
    return rows.join(if_few(unwanted), names, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of rows with the one row that ``groups`` has for their key.

    ``size`` is the column of ``groups`` that says how many of the ``total``
    rows hold the key. Keys with over a thousandth of all rows, of which there
    are fewer than a thousand, are broadcast; so no key fills one task.
    """
    hot = F.broadcast(groups.where(F.col(size) * HOT_SHARE > total))
    rest = groups.where(F.col(size) * HOT_SHARE <= total)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rest, key))
