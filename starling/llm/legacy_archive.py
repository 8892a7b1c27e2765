"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of the header line
of every record; version 1 has five fields, version 2 has ten.  The last field
is the length of the record.  WARC records need more than ARC keeps, so record
identifiers, timestamps and digests are derived from what is there.

Of records with equal payloads one keeps it and the others become revisit
records that refer to it.  Archives are gzip-compressed WARC files
written by Spark's text writer, so they reach any store and survive lost executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line by ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 16 << 20
HEAD_END = re.compile(rb"\r?\n\r?\n")
RECORD_SCHEMA = "record_id string, url string, ip string, date string, http_head binary, payload binary, payload_digest string"
READ_SCHEMA = "record_type string, record_id string, refers_to string, url string, date string, payload_digest string, payload_bytes long, http_head binary, payload binary"


def opened(data: bytes) -> BinaryIO:
    """An archive as a stream that is unpacked while it is read, if it is gzip-compressed as a whole or by record."""
    stream = io.BytesIO(data)
    return gzip.GzipFile(fileobj=stream) if data.startswith(b"\x1f\x8b") else stream


def in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of up to 1000 rows, closed once they hold ``BATCH_BYTES`` of binary values."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind] for kind in kinds]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if len(held) == 1000 or size >= BATCH_BYTES:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers and payload; lines may end with or without a carriage return."""
    end = HEAD_END.search(content)
    return (content[: end.start()], content[end.end() :]) if end else (b"", content)


def parse_arc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record of one ARC file, compressed or not, without its version block."""
    stream, fields = opened(data), ARC_FIELDS[b"1"]
    while line := stream.readline():
        if not line.strip(b"\r\n"):
            continue
        if not line.endswith(b"\n"):
            raise ValueError("ARC record without content")
        line = line.rstrip(b"\r\n")
        parts = line.split(b" ")
        length = int(parts[-1])
        content = stream.read(length)
        if len(content) < length:
            raise ValueError("ARC record is cut short")
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS[content[:1]]
        else:
            # A URL may hold spaces; the other fields may not.
            url = b" ".join(parts[: len(parts) - len(fields) + 1])
            values = [url, *parts[len(parts) - len(fields) + 1 :]]
            yield {k: v.decode("utf-8", "replace") for k, v in zip(fields, values)}, content


def warc_date(stamp: str) -> str:
    """``YYYYMMDDhhmmss``, or a shorter start of it, as a WARC timestamp."""
    digits = re.sub(r"\D", "", stamp)[:14]
    full = digits + "19700101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def convert_arc(archives: DataFrame) -> DataFrame:
    """One row for every record of ``archives(content binary)``, whole ARC files such as ``binaryFile`` reads.

    HTTP headers are split from the payload where a record has them.  The same
    record always gets the same identifier.  Null and empty files have no records.
    """

    def rows(archive: bytes) -> Iterator[tuple]:
        for head, content in parse_arc(archive):
            http, payload = split_http(content) if content.startswith(b"HTTP/") else (b"", content)
            date = warc_date(head["date"])
            name = uuid.uuid5(uuid.NAMESPACE_URL, f"{head['url']} {date} {hashlib.sha1(content).hexdigest()}")
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield f"urn:uuid:{name}", head["url"], head["ip"], date, http, payload, digest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                yield from in_batches(rows(archive.as_py() or b""), RECORD_SCHEMA)

    return archives.select("content").mapInArrow(run, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str, order: str, least_revisit_bytes: int = 0) -> None:
    """Write ``records`` (see :func:`convert_arc`) as WARC files below ``path``.

    Of records with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the largest ``order`` is a response and the others revisit it.
    Records that tie for the largest ``order`` are all responses; a record
    without an ``order`` is one only if all of its equals lack it.
    """
    newest = (
        records.where(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max(F.struct(order, "record_id")).alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", F.col(f"kept.{order}").alias("kept_order"), F.col("kept.record_id").alias("kept_id"))
    )
    joined = records.join(newest, "payload_digest", "left").withColumn("revisit", F.col("kept_id").isNotNull() & ~F.col(order).eqNullSafe(F.col("kept_order")))
    http = F.when(F.octet_length("http_head") > 0, F.concat(F.col("http_head"), F.lit("\r\n\r\n").cast("binary"))).otherwise(F.lit("").cast("binary"))
    block = F.concat(http, F.when(F.col("revisit"), F.lit("").cast("binary")).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").when(F.octet_length("http_head") > 0, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("X-Payload-Length", F.octet_length("payload").cast("string")),
        F.when(F.col("revisit"), F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", F.concat(F.lit("<"), "kept_id", F.lit(">"))))).otherwise(""),
        F.when(F.octet_length("http_head") > 0, line("Content-Type", F.lit("application/http; msgtype=response"))).otherwise(""),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    # The writer ends each row with the last line feed of the record.
    text = F.concat(head.cast("binary"), F.col("block"), F.lit("\r\n\r").cast("binary")).cast("string")
    written = joined.withColumn("block", block).select(text.alias("value"))
    written.write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of every record of one WARC file, compressed or not."""
    stream = opened(data)
    while line := stream.readline():
        if not line.strip(b"\r\n"):
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        lines = [x.decode("utf-8", "replace") for x in iter(lambda: stream.readline().rstrip(b"\r\n"), b"")]
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        length = int(head["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("WARC record is cut short")
        yield head, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for every record of the WARC files below ``path``; a revisit's payload is null."""

    def rows(archive: bytes) -> Iterator[tuple]:
        for head, block in parse_warc(archive):
            http, payload = split_http(block) if head.get("content-type", "").startswith("application/http") else (b"", block)
            kind = head["warc-type"]
            size = int(head.get("x-payload-length", len(payload)))
            name, kept = (head[k].strip("<>") if k in head else None for k in ("warc-record-id", "warc-refers-to"))
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
            yield kind, name, kept, head.get("warc-target-uri"), head.get("warc-date"), digest, size, http, None if kind == "revisit" else payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                yield from in_batches(rows(archive.as_py()), READ_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, READ_SCHEMA)
