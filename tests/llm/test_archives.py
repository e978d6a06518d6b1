"""Conversion of hand-made ARC files of both versions, and the round trip through WARC."""

from __future__ import annotations

import gzip

import pytest

from panelbrew.llm.archives import parse_arc, payload_digest, read_arc, read_warc, to_warc, write_warc
from pyspark.sql import functions as F

HEAD = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n"


def arc(version, records):
    fields = {1: b"URL IP-address Archive-date Content-type Archive-length",
              2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    extra = b"" if version == 1 else b" 200 - - 0 made.arc"
    block = b"%d 0 test\n%s\n" % (version, fields[version])
    out = b"filedesc://made.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (extra, len(block), block)
    for url, content in records:
        out += b"%s 1.2.3.4 20010203040506 text/html%s %d\n%s\n" % (url, extra, len(content), content)
    return out


def test_round_trip(spark, tmp_path):
    # made-up pages, among them ones that look like record borders
    tricky = b"a\r\n\r\nWARC/1.1\r\nhttp://x 1.2.3.4 2001 text/html 5\n\x00\xff"
    first = [(b"http://a/with blank", HEAD % 1 + tricky), (b"http://b/", HEAD % 2 + b"same"), (b"dns:b", b"no http")]
    second = [(b"http://c/", HEAD % 3 + b"same"), (b"http://d/", HEAD % 4), (b"http://e/", HEAD % 5 + "é漢".encode())]
    folder = tmp_path / "arc"
    folder.mkdir()
    (folder / "one.arc").write_bytes(arc(1, first))
    (folder / "two.arc.gz").write_bytes(gzip.compress(arc(2, second)))
    records = read_arc(spark, str(folder))
    number = F.regexp_extract("http_head", r"X-Number: (\d+)", 1).try_cast("long")
    write_warc(to_warc(records, number), str(tmp_path / "warc"))
    found = {r.url: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == 6
    assert bytes(found["http://a/with blank"].payload) == tricky
    assert found["http://b/"].record_type == "revisit" and found["http://b/"].payload is None
    assert found["http://b/"].refers_to == found["http://c/"].record_id
    assert found["http://b/"].digest == payload_digest(b"same")
    assert found["dns:b"].record_type == "resource"
    assert bytes(found["http://d/"].payload) == b""
    assert found["http://e/"].date == "2001-02-03T04:05:06Z"
    assert bytes(found["http://e/"].payload).decode() == "é漢"


def test_broken_files_raise():
    good = arc(1, [(b"http://a/", b"text")])
    for data in (good[:-3], b"no archive\n", good.replace(b"1 0 test", b"7 0 test")):
        with pytest.raises(ValueError):
            list(parse_arc(data))
