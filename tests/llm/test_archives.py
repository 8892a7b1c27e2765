"""ARC files as archives keep them: compressed by record, with plain line feeds, or cut short. All pages are made up."""

import base64
import gzip
import hashlib

import pytest

from starling.llm import legacy_archive

HEAD = b"filedesc://a 0.0.0.0 20010203040506 text/plain 5\n1 0 x\n"


def record(url, content):
    return b"%s 1.2.3.4 20010203 text/html %d\n%s\n" % (url, len(content), content)


def test_compressed_files_and_line_ends(spark):
    page = "<p>é\n\nb</p>".encode()
    heads = [b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n", b"HTTP/1.0 200 OK\nA: b\n\n"]
    records = [record(b"http://a.example/%d" % i, head + page) for i, head in enumerate(heads)]
    files = [HEAD + b"".join(records), gzip.compress(HEAD + b"".join(records)), b"".join(map(gzip.compress, [HEAD, *records]))]
    for data in files:
        rows = legacy_archive.convert_arc(spark.createDataFrame([(data,)], "content binary")).collect()
        assert [bytes(r.payload) for r in rows] == [page, page]
        assert {r.payload_digest for r in rows} == {base64.b32encode(hashlib.sha1(page).digest()).decode()}


def test_large_records_close_their_batch():
    rows = ((b"x" * 6_000_000,) for _ in range(9))
    assert [b.num_rows for b in legacy_archive.in_batches(rows, "payload binary")] == [3, 3, 3]


def test_damaged_files_are_refused():
    for data in (HEAD + record(b"http://a.example/", b"abc")[:-3], HEAD + b"http://a.example/ 1"):
        with pytest.raises(ValueError):
            list(legacy_archive.parse_arc(data))
    with pytest.raises(ValueError):
        list(legacy_archive.parse_warc(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"))
