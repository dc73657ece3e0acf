"""Converting small ARC files, made up for the test, to WARC and back."""

from __future__ import annotations

import gzip

import pytest

from viewtally.llm import archives
from viewtally.session import fresh_dir

V1 = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def _arc(opening: bytes, records: list[tuple[str, int | None, bytes]]) -> bytes:
    out = b"filedesc://x 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(opening), opening)
    for url, number, payload in records:
        named = b"X-No: %d\r\n" % number if number is not None else b""
        content = b"HTTP/1.1 200 OK\r\n" + named + b"\r\n" + payload
        more = b"200 - - 0 f " if opening is V2 else b""
        out += b"%s 1.2.3.4 20200102030405 text/html %s%d\n%s\n" % (url.encode("utf-8", "surrogateescape"), more, len(content), content)
    return out


def test_arc_files_become_warc_records(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(_arc(V1, [("http://a/with space", 5, b"same"), ("http://b", 2, b"\n\nother \xff"), ("http://e", None, b"")]))
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(_arc(V2, [("http://c", 3, b"same"), ("http://d", 9, b"same"), ("http://f", 7, b"")])))
    arcs = spark.createDataFrame([(f"file://{tmp_path}/{n}",) for n in ("a.arc", "b.arc.gz", "a.arc")], "path string")
    warcs = archives.convert(arcs, fresh_dir(spark, "test-warc"), "X-No")
    got = {r.url: r for r in archives.read_records(warcs, "X-No").collect()}
    assert {u: (r.number, r.record_type, r.payload_bytes, r.refers_to) for u, r in got.items()} == {
        "http://a/with space": (5, "revisit", 4, 3),
        "http://b": (2, "response", 9, None),
        "http://c": (3, "response", 4, None),
        "http://d": (9, "revisit", 4, 3),
        "http://e": (None, "revisit", 0, 7),
        "http://f": (7, "response", 0, None),
    }
    assert got["http://d"].payload_digest == archives.payload_digest(b"same")
    assert got["http://b"].date == "2020-01-02T03:04:05Z"


def test_addresses_that_are_not_utf8_survive(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(_arc(V1, [("http://a/caf\udce9", 1, b"x"), ("http://a/café", 2, b"y")]))
    warcs = archives.convert(spark.createDataFrame([(f"file://{tmp_path}/a.arc",)], "path string"), fresh_dir(spark, "test-warc"), "X-No")
    assert {r.number: r.url for r in archives.read_records(warcs, "X-No").collect()} == {1: "http://a/caf%E9", 2: "http://a/café"}
    none = archives.convert(spark.createDataFrame([], "path string"), fresh_dir(spark, "test-warc"), "X-No")
    assert archives.read_records(none, "X-No").count() == 0


def test_files_of_other_kinds_are_refused(tmp_path):
    path = tmp_path / "x.arc"
    path.write_bytes(b"hello\nworld\n")
    with open(path, "rb") as stream, pytest.raises(ValueError, match="not an ARC file"):
        list(archives.read_arc(stream))
    path.write_bytes(b"")
    with open(path, "rb") as stream:
        assert list(archives.read_arc(stream)) == []
