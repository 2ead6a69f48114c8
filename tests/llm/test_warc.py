import base64
import gzip
import hashlib
from pathlib import Path

from coffer.llm import warc

PAGES = [
    (1, "http://a.org/", "<p>same</p>", 1),
    (2, "http://b.org/", "<p>same</p>", 2),
    (3, None, None, 3),
    (4, "http://c.org/é\r\nX: y", "", 4),
    (5, "http://d.org/", "ünï\r\n\r\n<b>WARC/1.1</b>" * 20_000, None),
    (6, "http://e.org/", "x", 6),
    (6, "http://e.org/", "x", 6),
    (None, "http://f.org/", "no key", 7),
]


def archive(spark, path, smallest=0):
    pages = spark.createDataFrame(PAGES, "id bigint, url string, html string, key int").drop("key").repartition(3)
    warc.write_archive(warc.archive_records(pages, "id", "url", "html", smallest), path)
    return warc.read_archive(spark, path)


def test_round_trip(spark, tmp_path):
    found = archive(spark, str(tmp_path / "a")).collect()
    assert len(found) == len(PAGES)
    by_id = {r.record_id: r for r in found}
    for key, url, html, _ in PAGES:
        r, payload = by_id[f"urn:page:{'' if key is None else key}"], (html or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (None if r.record_type == "revisit" else payload)
        assert r.target_uri == (url and url.replace("\r\n", "%0D%0A"))
    assert {k: r.refers_to for k, r in by_id.items() if r.refers_to} == {"urn:page:1": "urn:page:2", "urn:page:3": "urn:page:4"}


def test_short_payloads_are_stored_each_time(spark, tmp_path):
    assert [r.record_id for r in archive(spark, str(tmp_path / "a"), 5).where("record_type = 'revisit'").collect()] == ["urn:page:1"]


def test_every_stretch_size_reads_each_record_once(spark, tmp_path):
    archive(spark, str(tmp_path / "a"))
    for size in (97, 400, 10_000):
        read = spark.read.format("warc").option("stretchBytes", size).schema("record_id string, payload_bytes bigint").load(str(tmp_path / "a"))
        assert read.count() == len(PAGES)


def test_filters_reach_the_source(spark, tmp_path):
    found = archive(spark, str(tmp_path / "a"))
    revisits = found.where("record_type = 'revisit' and payload_bytes > 0")
    assert [r.record_id for r in revisits.collect()] == ["urn:page:1"]
    assert found.where("record_id in ('urn:page:5', 'urn:page:6')").count() == 3
    assert found.where("target_uri like 'http://a%'").count() == 1
    reader = warc.WarcReader(str(tmp_path / "a"), found.schema, 1 << 20)
    tests = [warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_bytes",), 3)]
    assert list(reader.pushFilters(tests)) == tests[1:]


def test_archive_is_plain_gzip_and_empty_input_reads_empty(spark, tmp_path):
    archive(spark, str(tmp_path / "a"))
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "a").glob("*.warc.gz"))
    assert text.count(b"WARC/1.1\r\nWARC-Type") == len(PAGES)
    none = spark.createDataFrame([], "id bigint, url string, html string")
    warc.write_archive(warc.archive_records(none, "id", "url", "html"), str(tmp_path / "b"))
    assert warc.read_archive(spark, str(tmp_path / "b")).count() == 0


# Made-up records as other programs write them: header, block, payload and its length.
HTTP = "Content-Type: application/http; msgtype=response"
FOREIGN = [
    ("warcinfo", "Content-Type: application/warc-fields", b"software: x\r\n\r\nformat: WARC", b"software: x\r\n\r\nformat: WARC", 27),
    ("conversion", "Content-Type: text/plain", "première\r\n\r\nWARC/1.0\r\n\r\nend".encode(), "première\r\n\r\nWARC/1.0\r\n\r\nend".encode(), 28),
    ("resource", "X: y", b"", b"", 0),
    ("response", HTTP, b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n<p>no\r\n\r\nlength", b"<p>no\r\n\r\nlength", 15),
    ("response", HTTP, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n6;a=b\r\n world\r\n0\r\n\r\n", b"hello world", 11),
    ("response", HTTP, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nalready joined", b"already joined", 14),
    ("response", HTTP, b"HTTP/1.0 200 OK\nServer: old\n\nbody", b"body", 4),
    ("revisit", HTTP, b"HTTP/1.1 200 OK\r\nContent-Length: 77\r\n\r\n", None, 77),
    ("revisit", "X: y", b"", None, None),
]


def test_records_of_other_writers(spark, tmp_path):
    records = [
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{i}>\r\n{line}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
        for i, (kind, line, block, _, _) in enumerate(FOREIGN)
    ]
    files = {
        "plain.warc": b"".join(records), "each.warc.gz": b"".join(map(gzip.compress, records)),
        "whole.warc.gz": gzip.compress(b"".join(records)), "text.warc.wet.gz": b"".join(map(gzip.compress, records)),
    }
    wanted = [(str(i), kind, payload, size) for i, (kind, _, _, payload, size) in enumerate(FOREIGN)]
    for name, data in files.items():
        folder = tmp_path / name.replace(".", "-")
        folder.mkdir()
        (folder / name).write_bytes(data)
        found = warc.read_archive(spark, str(folder)).orderBy("record_id").collect()
        assert [(r.record_id, r.record_type, r.payload, r.payload_bytes) for r in found] == wanted, name
        sizes = warc.read_archive(spark, str(folder), "record_id string, payload_bytes bigint").orderBy("record_id").collect()
        assert [tuple(r) for r in sizes] == [(i, size) for i, _, _, size in wanted], name
