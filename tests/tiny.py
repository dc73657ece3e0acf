"""A tiny warehouse folder built from rows written in the tests.

All contracts, devices, ids and lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

SOURCE_TYPE = pa.struct(
    [("Contract", pa.string()), ("Mac", pa.string()), ("AppName", pa.string()), ("TotalDuration", pa.int64())]
)
VIEW_LOG_SCHEMA = pa.schema(
    [("_id", pa.string()), ("file_name", pa.string()), ("ingest_ts", pa.timestamp("us")), ("_source", SOURCE_TYPE)]
)
CATALOG_SCHEMA = pa.schema(
    [("app_code", pa.string()), ("category", pa.string()), ("report_column", pa.string()),
     ("report_order", pa.int32())]
)
LINES_SCHEMA = pa.schema([("file_path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])

# The app catalog the tables carry: code, category, report column, order.
CATALOG = [
    ("KPLUS", "Giải trí", "TVDuration", 1),
    ("RELAX", "Giải trí", "TVDuration", 1),
    ("FIMS", "Phim ảnh", "MovieDuration", 2),
    ("CHILD", "Trẻ em", "ChildDuration", 3),
    ("SPORT", "Thể thao", "SportDuration", 4),
    ("CHANNEL", "Truyền hình", "RelaxDuration", 5),
    ("VOD", "Truyền hình", "RelaxDuration", 5),
]


def record(rid: str, day: str, contract, app, duration, mac="AABBCCDDEEFF", late_days: int = 0,
           null_source: bool = False) -> dict:
    d = dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(days=late_days, hours=12)
    src = None if null_source else {"Contract": contract, "Mac": mac, "AppName": app, "TotalDuration": duration}
    return {"_id": rid, "file_name": f"{day}.json", "ingest_ts": d, "_source": src}


def write_dir(base: str, log: list[dict], lines: list[tuple] | None = None) -> str:
    os.makedirs(base, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(log, schema=VIEW_LOG_SCHEMA), os.path.join(base, "view_log.parquet"))
    cat = [dict(zip(CATALOG_SCHEMA.names, r)) for r in CATALOG]
    pq.write_table(pa.Table.from_pylist(cat, schema=CATALOG_SCHEMA), os.path.join(base, "app_catalog.parquet"))
    if lines is not None:
        rows = [dict(zip(LINES_SCHEMA.names, r)) for r in lines]
        pq.write_table(pa.Table.from_pylist(rows, schema=LINES_SCHEMA), os.path.join(base, "log_lines.parquet"))
    return base


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
