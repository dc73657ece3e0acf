"""Converting ARC web archives to WARC.

ARC, the older format, comes in two versions that differ in the fields of a
record's header line; both declare a record's length there. A first pass over
the files parses the headers and hashes the payloads. Records with one payload
are then ranked across all files: the first is a ``response``, the others become
``revisit`` records that refer to it. A second pass writes a WARC file for each
ARC file. Payloads never leave the task that reads them.

Files are read and written through their URIs, so any store that pyarrow
supports will do. A task writes under a name of its own, and only files that a
finished task reports count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import write_once
from .rows import join_groups

# Fields of a record's header line by version of the format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
WARC_VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMPRESSION = 1


@dataclass
class ArcRecord:
    """A record's header fields and its content, which begins with the HTTP headers if it has any."""

    place: int
    fields: dict[str, str]
    content: bytes
    truncated: bool

    @property
    def parts(self) -> tuple[bytes, bytes]:
        """HTTP headers with their blank line, and the payload."""
        if not self.content.startswith(b"HTTP/"):
            return b"", self.content
        ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := self.content.find(mark)) >= 0]
        cut = sum(min(ends)) if ends else len(self.content)
        return self.content[:cut], self.content[cut:]


def http_header(head: bytes, name: str) -> str | None:
    """A header's value, or null if it isn't there."""
    for line in head.splitlines()[1:]:
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("latin-1")
    return None


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an uncompressed ARC stream, without its own description.

    Raises ValueError if the stream doesn't begin with such a description or a
    header line lacks fields. A last record that is shorter than it declares is
    marked as truncated.
    """
    opening = stream.readline()
    if not opening:
        return
    version = stream.readline()
    fields = ARC_FIELDS.get(version.split(b" ")[0])
    length = opening.split(b" ")[-1].strip()
    if not opening.startswith(b"filedesc://") or fields is None or not length.isdigit():
        raise ValueError("not an ARC file of version 1 or 2")
    stream.read(int(length) - len(version))
    place = 0
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "surrogateescape").rstrip("\r\n").rsplit(" ", len(fields) - 1)  # addresses may hold spaces
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"record {place} has no valid ARC header: {line[:200]!r}")
        size = int(values[-1])
        content = stream.read(size)
        yield ArcRecord(place, dict(zip(fields, values, strict=True)), content, len(content) < size)
        place += 1


def warc_date(date: str) -> str:
    """An ARC date, 14 digits or fewer, as a WARC date; missing parts are the earliest."""
    digits = (date if date.isdigit() else "") + "19700101000000"[len(date) if date.isdigit() else 0 :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(source: str, place: int) -> str:
    """The same identifier whenever a record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{place}')}>"


def warc_record(headers: dict[str, object], content: bytes) -> bytes:
    """A record as a gzip member of its own. Headers without a value are left out."""
    lines = [WARC_VERSION, *[f"{k}: {v}".encode("utf-8", "surrogateescape") for k, v in headers.items() if v is not None]]
    lines.append(b"Content-Length: %d" % len(content))
    return gzip.compress(b"\r\n".join([*lines, b"", content, b"", b""]), _COMPRESSION, mtime=0)


@dataclass
class WarcRecord:
    headers: dict[str, str] = field(default_factory=dict)
    content: bytes = b""


def read_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """The records of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        record = WarcRecord()
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            record.headers[name] = value.strip()
        record.content = stream.read(int(record.headers["Content-Length"]))
        yield record


def _open(uri: str) -> BinaryIO:
    store, place = fs.FileSystem.from_uri(uri)
    raw = io.BufferedReader(store.open_input_stream(place, compression=None))
    return gzip.GzipFile(fileobj=raw) if uri.endswith(".gz") else raw


def _payloads(number_header: str):
    def payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = []
                with _open(path) as stream:
                    for record in read_arc(stream):
                        head, payload = record.parts
                        number = http_header(head, number_header) or ""
                        rows.append((path, record.place, int(number) if number.lstrip("-").isdigit() else None,
                                     payload_digest(payload), len(payload)))
                out = pd.DataFrame(rows, columns=["path", "place", "number", "digest", "bytes"])
                yield out.astype({"number": "Int64"})

    return payloads


def _writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        for batch in batches:
            for path, revisits in zip(batch["path"], batch["revisits"], strict=True):
                name = f"{path.rsplit('/', 1)[-1].split('.arc')[0]}-{uuid.uuid4().hex}.warc.gz"
                firsts = {r["place"]: r for r in revisits} if revisits is not None else {}
                count = 0
                with _open(path) as stream, store.open_output_stream(f"{place}/{name}", compression=None) as out:
                    out.write(warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(path, -1), "WARC-Filename": name,
                                           "WARC-Date": warc_date(""), "Content-Type": "application/warc-fields"},
                                          b"software: ARC conversion\r\n"))
                    for record in read_arc(stream):
                        out.write(_converted(path, record, firsts.get(record.place)))
                        count += 1
                yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    return write


def _converted(path: str, record: ArcRecord, first: dict | None) -> bytes:
    head, payload = record.parts
    headers: dict[str, object] = {
        "WARC-Type": "revisit" if first else "response" if head else "resource",
        "WARC-Record-ID": record_id(path, record.place),
        "WARC-Target-URI": record.fields["url"],
        "WARC-Date": warc_date(record.fields["date"]),
        "WARC-IP-Address": record.fields["ip"] if record.fields["ip"] not in ("", "-", "0.0.0.0") else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response" if head else record.fields["mime"],
    }
    if record.truncated:
        headers["WARC-Truncated"] = "unspecified"
    if first:
        number = first["first_number"]
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(first["first_path"], first["first_place"]),
            "X-Refers-To-Number": int(number) if number is not None and number == number else None,
            "X-Payload-Length": len(payload),
        }
    return warc_record(headers, head if first else head + payload)


def convert(arcs: DataFrame, folder: str, number_header: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Convert the ARC files whose URIs are in the column ``path`` to WARC files in ``folder``.

    Of records with equal payloads of ``min_revisit_bytes`` or more, the first is
    kept whole: that with the smallest number in its HTTP header
    ``number_header``, then by file and place; records without a number come last.
    Repeated paths count once. Returns ``path`` and ``records`` of each WARC file.
    """
    arcs = arcs.select("path").distinct()
    count = max(1, arcs.count())
    arcs = write_once(arcs.repartition(count, "path"), "arc-files")
    found = write_once(
        arcs.mapInPandas(_payloads(number_header), "path string, place bigint, number bigint, digest string, bytes bigint"),
        "payloads",
    ).where(F.col("bytes") >= min_revisit_bytes)
    rank = F.struct(F.col("number").isNull().alias("last"), "number", "path", "place")
    firsts = found.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = write_once(
        firsts.select("digest", "n", F.col("first.number").alias("first_number"), F.col("first.path").alias("first_path"),
                      F.col("first.place").alias("first_place")),
        "first-payloads",
    )
    revisits = join_groups(found, firsts, "digest", "n", found.count()).where("path <> first_path OR place <> first_place")
    by_file = revisits.groupBy("path").agg(
        F.collect_list(F.struct("place", "first_number", "first_path", "first_place")).alias("revisits")
    )
    told = arcs.join(by_file, "path", "left").repartition(count, "path")
    return write_once(told.mapInPandas(_writer(folder), "path string, records bigint"), "warc-files")


def _readable(address: str) -> str:
    """The address with %XX for each byte that isn't UTF-8, as old archives have them."""
    return re.sub("[\udc80-\udcff]", lambda m: f"%{ord(m[0]) - 0xDC00:02X}", address)


def read_records(warcs: DataFrame, number_header: str) -> DataFrame:
    """The converted records of WARC files (column ``path``), without their payloads.

    Columns: ``number``, ``record_type``, ``payload_digest`` and ``payload_bytes``
    (both of the full payload, also for revisits), ``refers_to`` (the number of
    the record that a revisit refers to), ``url`` and ``date``. Raises ValueError
    if a response's payload doesn't have the digest that its header gives.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["number", "record_type", "payload_digest", "payload_bytes", "refers_to", "url", "date"]
        for batch in batches:
            for path in batch["path"]:
                rows = []
                with _open(path) as stream:
                    for record in read_warc(stream):
                        h = record.headers
                        if h["WARC-Type"] == "warcinfo":
                            continue
                        head, payload = ArcRecord(0, {}, record.content, False).parts
                        digest, number = h["WARC-Payload-Digest"].removeprefix("sha1:"), http_header(head, number_header)
                        if h["WARC-Type"] != "revisit" and payload_digest(payload) != digest:
                            raise ValueError(f"{path}: the payload of {h['WARC-Record-ID']} is damaged")
                        size = int(h.get("X-Payload-Length", len(payload)))
                        first = h.get("X-Refers-To-Number")
                        rows.append((int(number) if number else None, h["WARC-Type"], digest, size,
                                     int(first) if first else None, _readable(h["WARC-Target-URI"]), h["WARC-Date"]))
                yield pd.DataFrame(rows, columns=columns).astype({"number": "Int64", "refers_to": "Int64"})

    schema = "number bigint, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, url string, date string"
    return warcs.select("path").repartition(max(1, warcs.count()), "path").mapInPandas(read, schema)
