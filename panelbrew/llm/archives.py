"""Legacy ARC web archives converted to WARC.

An ARC file opens with a version block that names the fields of every record's header line;
each record's content has the length that its header declares. The converter synthesises
what WARC asks for beyond that: record identifiers, ISO timestamps, record types and
digests. A payload is stored once, and other records of it become revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields by ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records handed on at once, in bytes.
BATCH_BYTES = 8 << 20

_ARC = pa.schema([("file", pa.string()), ("position", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
                  ("date", pa.string()), ("content_type", pa.string()), ("http_head", pa.string()),
                  ("payload", pa.binary()), ("digest", pa.string())])
_ARC_COLUMNS = ("file string, position long, url string, ip string, date string, content_type string, "
                "http_head string, payload binary, digest string")
_WARC = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
                   ("digest", pa.string()), ("refers_to", pa.string()), ("http_head", pa.string()), ("payload", pa.binary())])
_WARC_COLUMNS = ("record_id string, record_type string, url string, date string, digest string, refers_to string, "
                 "http_head string, payload binary")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(content: bytes) -> tuple[str | None, bytes]:
    """HTTP status line and headers, if the content has them, and the payload after them."""
    if content.startswith(b"HTTP/"):
        head, blank, payload = content.partition(b"\r\n\r\n")
        if blank:
            return head.decode("latin-1"), payload
    return None, content


def parse_arc(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and content of each record after the version block.

    Raises ValueError where a header line or a declared length doesn't fit the file.
    """
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, names = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end]
        length = line.rpartition(b" ")[2]
        if end < 0 or not length.isdigit() or end + 1 + int(length) > len(data):
            raise ValueError(f"no ARC record at byte {at}")
        content = data[end + 1:end + 1 + int(length)]
        if names is None:
            names = ARC_FIELDS.get(content[:1])
            if not line.startswith(b"filedesc://") or names is None:
                raise ValueError("no ARC version block")
        else:
            values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
            if len(values) != len(names):
                raise ValueError(f"{len(values)} header fields at byte {at}, expected {len(names)}")
            yield at, dict(zip(names, values)), content
        at = end + 1 + int(length)
        while data[at:at + 1] in (b"\n", b"\r"):  # what parts records
            at += 1


def _batches(rows: Iterator[tuple], schema: pa.Schema, payload: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[payload] or b"") + 500
        if size > BATCH_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder, plain or gzipped, with their payload digests."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, content in zip(batch["path"], batch["content"]):
                    for at, header, body in parse_arc(content.as_py()):
                        head, payload = _split_http(body)
                        yield (path.as_py(), at, header["url"], header["ip"], header["date"], header["content_type"],
                               head, payload, payload_digest(payload))

        yield from _batches(rows(), _ARC, 7)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, _ARC_COLUMNS)


def to_warc(records: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """WARC records for parsed ARC records.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the largest
    ``order`` (null is smallest; file and position part ties) keeps the payload as a
    ``response``, and the others are ``revisit`` records that refer to it. Records without
    HTTP headers become ``resource`` records in place of responses.
    """
    place = F.struct(order.alias("order"), F.col("file"), F.col("position"))
    ranked = records.withColumn("place", place)
    originals = (ranked.where(F.length("payload") >= min_bytes).groupBy("digest").agg(F.max("place").alias("original")))
    joined = ranked.join(originals, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("place"), F.lit(False))

    @F.arrow_udf("string")
    def identifier(file: pa.Array, position: pa.Array) -> pa.Array:
        return pa.array([None if f is None else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{f}#{p}')}>"
                         for f, p in zip(file.to_pylist(), position.to_pylist())], pa.string())

    stamp = F.rpad(F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", ""), 14, "0")
    return joined.select(
        identifier("file", "position").alias("record_id"),
        F.when(revisit, "revisit").when(F.col("http_head").isNull(), "resource").otherwise("response").alias("record_type"),
        "url", "ip", F.regexp_replace(stamp, r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z").alias("date"),
        "content_type", "digest", F.when(revisit, identifier("original.file", "original.position")).alias("refers_to"),
        "http_head", F.when(~revisit, F.col("payload")).alias("payload"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records as gzipped files into a new folder, one file per partition."""

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))

    http = F.col("http_head").isNotNull()
    head = F.encode(F.coalesce(F.concat("http_head", F.lit("\r\n\r\n")), F.lit("")), "ISO-8859-1")
    block = F.concat(head, F.coalesce("payload", F.lit(b"")))
    profile = F.when(F.col("record_type") == "revisit", REVISIT_PROFILE)
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", profile),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # the writer ends each value with the line feed that also ends a record
    record = F.concat(F.encode(header, "UTF-8"), block, F.lit(b"\r\n\r"))
    records.select(record.cast("string").alias("value")).write.option("compression", "gzip").text(path)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a plain or gzipped WARC file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        header = {name: value for name, _, value in (line.partition(": ") for line in lines)}
        low = end + 4
        high = low + int(header["Content-Length"])
        yield header, data[low:high]
        at = high + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder; revisits have no payload but its digest."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch["content"]:
                    for header, block in parse_warc(content.as_py()):
                        head, payload = _split_http(block)
                        yield (header["WARC-Record-ID"], header["WARC-Type"], header.get("WARC-Target-URI"),
                               header["WARC-Date"], header["WARC-Payload-Digest"].removeprefix("sha1:"),
                               header.get("WARC-Refers-To"), head, None if header["WARC-Type"] == "revisit" else payload)

        yield from _batches(rows(), _WARC, 7)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _WARC_COLUMNS)
