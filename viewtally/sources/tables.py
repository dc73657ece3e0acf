"""Reading the landed tables of a warehouse folder.

Every table is one parquet dataset ``<base_dir>/<name>.parquet``. The viewing
log is exposed flat: the record fields are lifted out of ``_source`` and every
row gets its ``log_date`` from its file name. Only the fields a query uses are
read: Catalyst prunes nested ``_source`` fields down to the parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.categories import Categories, spec_from_catalog
from ..functions.days import log_date_of

LOG_FIELDS = ("Contract", "Mac", "AppName", "TotalDuration")

VIEW_LOG = "view_log"
LOG_LINES = "log_lines"
LANDED_FILES = "landed_files"
INGEST_LEDGER = "ingest_ledger"
REPORT_REQUESTS = "report_requests"
APP_CATALOG = "app_catalog"

# Declared schemas of the landed tables that are read as streams.
VIEW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField(
            "_source",
            T.StructType(
                [
                    T.StructField("Contract", T.StringType()),
                    T.StructField("Mac", T.StringType()),
                    T.StructField("AppName", T.StringType()),
                    T.StructField("TotalDuration", T.LongType()),
                ]
            ),
        ),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def flatten_log(raw: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Lift the record fields out of ``_source`` and date each row by its file.

    Fields are null where ``_source`` is null. Columns: log_date, _id,
    file_name, ingest_ts, Contract, Mac, AppName, TotalDuration.
    """
    return raw.select(
        log_date_of(F.col("file_name")).alias("log_date"),
        "_id",
        "file_name",
        "ingest_ts",
        *[F.col("_source").getField(f).alias(f) for f in LOG_FIELDS],
        *extra,
    )


def read_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat viewing log of a warehouse folder (see flatten_log)."""
    return flatten_log(read_table(spark, base_dir, VIEW_LOG))


def read_categories(spark: SparkSession, base_dir: str) -> Categories:
    """The category mapping of a warehouse folder's ``app_catalog``."""
    return spec_from_catalog(read_table(spark, base_dir, APP_CATALOG))
