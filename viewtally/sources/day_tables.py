"""Tables kept by day, in which days are replaced all at once.

New rows go to a folder of their own, ``<table>/rows/build=<name>``, that no
reader looks at yet. One small file added to ``<table>/days`` then makes them
the current rows of their days. A run that stops before that file is in place
changes nothing, and no old rows are deleted. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAYS_SCHEMA = "log_date date, version bigint, build string"


def _entries(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(DAYS_SCHEMA).parquet(f"{table}/days")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DAYS_SCHEMA)


def current_versions(spark: SparkSession, table: str) -> DataFrame:
    """(log_date, version, build) of the rows that count; empty if there is no table yet."""
    return _entries(spark, table).groupBy("log_date").agg(
        F.max("version").alias("version"), F.max_by("build", "version").alias("build"))


def next_version(spark: SparkSession, table: str) -> int:
    return (_entries(spark, table).agg(F.max("version")).first()[0] or 0) + 1


def replace_days(rows: DataFrame, days: DataFrame, table: str) -> None:
    """Make ``rows`` the whole content of ``days`` (log_date, version).

    The version must be higher than the day's current one. A day without rows
    becomes empty.
    """
    build = f"b{uuid.uuid4().hex}"
    rows.write.partitionBy("log_date").parquet(f"{table}/rows/build={build}")
    entries = days.select("log_date", F.col("version").cast("bigint"), F.lit(build).alias("build"))
    entries.coalesce(1).write.mode("append").parquet(f"{table}/days")


def read_days(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The current rows of every day, with the columns of ``schema``."""
    stored = T.StructType([*schema.fields, T.StructField("build", T.StringType())])
    rows = spark.read.schema(stored).parquet(f"{table}/rows")
    # At most one row per calendar day, so this side is always small.
    current = F.broadcast(current_versions(spark, table).select("log_date", "build"))
    return rows.join(current, ["log_date", "build"], "left_semi").select(*schema.names)
