"""Archives read back what was written, and filters skip records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan

from tallyspark.llm.warc import WarcReader, archived_pages, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string, digest int"
PAGES = [(1, "http://a.org/x y", "<p>é</p>", "", 0), (2, None, "<p>é</p>", "", 0), (7, "http://a.org", "<p>é</p>", "", 0), (3, "http://b.org", None, "", 0), (4, "http://b.org", "", "", 0),
         (5, "http://c.org", "x\r\n\r\ny" * 200_000, "", 0), (None, "http://c.org", "<p>é</p>", "", 0), (6, "http://d.org\r\nWARC-Type: none", "unique", "", 0)]


def test_round_trip(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), f"file://{scratch}/archive")
    found = {r.record_id: r for r in read_archives(spark, f"file://{scratch}/archive").collect()}
    assert len(found) == len(PAGES)
    keeper = {1: 7, 2: 7, 3: 4}
    for page_id, url, html, *_ in PAGES:
        r, payload = found[f"urn:page:{'' if page_id is None else page_id}"], (html or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r.payload_length == len(payload)
        assert r.target_uri == (url and " ".join(url.split()))
        if page_id in keeper:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{keeper[page_id]}", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_filters_reach_the_reader(spark, scratch):
    path = f"file://{scratch}/archive"
    write_archives(spark.createDataFrame(PAGES, SCHEMA), path)
    found = read_archives(spark, path).where("record_type = 'revisit' and target_uri in ('http://b.org', 'http://c.org') and payload_length < 5")
    assert [r.record_id for r in found.collect()] == ["urn:page:3"]
    reader = WarcReader({"path": path, "payload": "false"})
    left = list(reader.pushFilters([EqualTo(("record_type",), "response"), GreaterThan(("payload_length",), 5)]))
    rows = [row for part in reader.partitions() for batch in reader.read(part) for row in batch.to_pylist()]
    assert left == [GreaterThan(("payload_length",), 5)] and len(rows) == 5 and all(row["payload"] is None for row in rows)


def test_small_payloads_and_empty_tables(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, SCHEMA), f"file://{scratch}/small", least_bytes=1)
    assert read_archives(spark, f"file://{scratch}/small").where("record_type = 'revisit'").count() == 2
    write_archives(spark.createDataFrame([], SCHEMA), f"file://{scratch}/none")
    assert read_archives(spark, f"file://{scratch}/none").count() == 0


def test_other_records_and_false_headers(spark, scratch):
    """Made-up records: extracted text under another file name, and a response with a wrong digest and length."""
    def record(kind: str, content: str, block: bytes) -> bytes:
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nWARC-Payload-Digest: sha1:WRONG\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.warc.wet.gz", "wb") as out:
        out.write(record("conversion", "text/plain", b"one\r\n\r\ntwo") + record("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nbody"))
    digest = {payload: base64.b32encode(hashlib.sha1(payload).digest()).decode() for payload in (b"one\r\n\r\ntwo", b"body")}
    for measure, want in {False: ["WRONG", "WRONG", 10, 9], True: [*digest.values(), 10, 4]}.items():
        text, page = read_archives(spark, f"file://{scratch}/in", measure=measure).orderBy("record_type").collect()
        assert (bytes(text.payload), bytes(page.payload)) == tuple(digest)
        assert [text.payload_digest, page.payload_digest, text.payload_length, page.payload_length] == want
    with open(f"{scratch}/in/b.warc", "wb") as out:
        out.write(b"WARC/1.1")
    with pytest.raises(Exception, match="compressed record by record"):
        read_archives(spark, f"file://{scratch}/in").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_of_whole_tables(spark, data_root, folder):
    pages, ids = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "html").collect(), defaultdict(list)
    for page_id, html in pages:
        ids[html or ""].append(page_id)
    want = []
    for html, same in ids.items():
        payload = html.encode()
        measured = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want += [(i, *measured, *(("response", None) if i == max(same) else ("revisit", max(same)))) for i in same]
    assert sorted(map(tuple, archived_pages(spark, f"{data_root}/{folder}").collect())) == sorted(want)
