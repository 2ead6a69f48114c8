"""WARC archives as a Spark data source, and archiving pages without storing a payload twice.

Reading plans one partition per stretch of an archive, takes filters on header fields
before any payload is looked at, and skips the payloads of records that a filter rejects
or whose payload no column asks for. Archives are mostly compressed record by record, so a
reader can start in the middle of a file at the next record. In an uncompressed file a
payload may hold text that looks like a record, so such a file is read from its start.

A record's payload is its block, without the HTTP header where the block is an HTTP message.

The source and its files live on any store that pyarrow's file systems reach.
"""

from __future__ import annotations

import base64
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, payload_digest string, refers_to string, "
    "payload_bytes bigint, payload binary"
)
_HEADERS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "date": b"warc-date",
    "target_uri": b"warc-target-uri",
    "payload_digest": b"warc-payload-digest",
    "refers_to": b"warc-refers-to",
}
_GZIP = b"\x1f\x8b\x08"
_READ = 1 << 20
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
# Archives, and the extracted text (wet) and metadata (wat) that crawls publish beside them.
_FILE_NAME = re.compile(r"\.warc(\.wet|\.wat)?(\.gz)?$", re.IGNORECASE)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@dataclass
class Stretch(InputPartition):
    """The records of a file that start from ``start`` up to, not including, ``end``."""

    file: str
    start: int
    end: int


def _fields(head: bytes) -> dict[bytes, str]:
    lines = (line.partition(b":") for line in head.splitlines()[1:])
    return {name.strip().lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _column_value(column: str, fields: dict[bytes, str]) -> str | None:
    value = fields.get(_HEADERS[column])
    if value is None:
        return None
    if column == "payload_digest":
        return value.partition(":")[2] or value
    return value.removeprefix("<").removesuffix(">")


def _accepts(test: Filter, value: str | None) -> bool:
    if isinstance(test, EqualTo):
        return value is not None and value == test.value
    if isinstance(test, In):
        return value is not None and value in test.value
    return value is not None and value.startswith(test.value)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, stretch_bytes: int) -> None:
        self.path, self.columns, self.stretch_bytes = path, schema.names, stretch_bytes
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith)) and len(test.attribute) == 1 and test.attribute[0] in _HEADERS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> Sequence[Stretch]:
        store, path = _store(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        files = [f for f in found if f.is_file and _FILE_NAME.search(f.path) and "/_" not in f.path.removeprefix(path)]
        sizes = [(f, self.stretch_bytes if _compressed(f.path) else max(f.size, 1)) for f in files]
        return [Stretch(f.path, at, min(at + size, f.size)) for f, size in sizes for at in range(0, f.size, size)]

    def read(self, partition: Stretch | None) -> Iterator[tuple]:
        if partition is None:  # an archive without files
            return
        body_wanted = "payload" in self.columns
        block_wanted = body_wanted or "payload_bytes" in self.columns
        with _store(self.path)[0].open_input_file(partition.file) as file:
            found = _records(file, partition.start, partition.end) if _compressed(partition.file) else _parsed(iter(lambda: file.read(_READ), b""))
            for fields, block in found:
                if not all(_accepts(t, _column_value(t.attribute[0], fields)) for t in self.tests):
                    continue
                row = {c: _column_value(c, fields) for c in self.columns if c in _HEADERS}
                if block_wanted:
                    row["payload"], row["payload_bytes"] = _payload(fields, block, body_wanted)
                yield tuple(row.get(c) for c in self.columns)


def _compressed(file: str) -> bool:
    return file.lower().endswith(".gz")


def _payload(fields: dict[bytes, str], block: Callable[[bool], bytes], wanted: bool) -> tuple[bytes | None, int | None]:
    """A record's payload, cut short unless ``wanted``, and its length.

    A revisit has no payload of its own; its length is the one that its HTTP header gives, if any.
    """
    revisit = fields.get(b"warc-type") == "revisit"
    length = int(fields.get(b"content-length", 0))
    if not fields.get(b"content-type", "").lower().startswith("application/http"):
        return (None, None) if revisit else (block(True) if wanted else b"", length)
    message = block(wanted and not revisit)
    end = _HTTP_HEADER_END.search(message)
    start = end.end() if end else len(message)
    http = _fields(message[:start])
    if revisit:
        given = http.get(b"content-length", "")
        return None, int(given) if given.isdecimal() else None
    if "chunked" in http.get(b"transfer-encoding", "").lower():
        payload = _unchunked(block(True)[start:])
        return payload, len(payload)
    return message[start:], length - start


def _unchunked(body: bytes) -> bytes:
    """An HTTP body without the lengths between its chunks; unchanged if a crawler has already taken them out."""
    parts: list[bytes] = []
    at = 0
    while at < len(body):
        line = body.find(b"\r\n", at)
        size = body[at:line].partition(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return body
        if not int(size, 16):
            break
        parts.append(body[line + 2 : line + 2 + int(size, 16)])
        at = line + 4 + int(size, 16)
    return b"".join(parts)


def _parsed(pieces: Iterator[bytes]) -> Iterator[tuple[dict[bytes, str], Callable[[bool], bytes]]]:
    """The header fields of every record in unpacked data, and a function that returns its block.

    The function returns the whole block, or only the part that holds its first header
    lines. What isn't asked for is passed over as it is unpacked.
    """
    out = bytearray()

    def step() -> bool:
        piece = next(pieces, None)
        out.extend(piece or b"")
        return piece is not None

    while True:
        while not out or out[0] in b"\r\n":
            if out:
                del out[0]
            elif not step():
                return
        while _BLANK_LINE not in out and step():
            pass
        if not out.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {bytes(out[:40])!r}")
        length = out.find(_BLANK_LINE) if _BLANK_LINE in out else len(out)
        fields = _fields(bytes(out[:length]))
        del out[: length + len(_BLANK_LINE)]
        left = int(fields.get(b"content-length", 0))

        def block(whole: bool, length: int = left) -> bytes:
            while len(out) < length and (whole or _BLANK_LINE not in out) and step():
                pass
            return bytes(out[:length])

        yield fields, block
        while len(out) < left:
            left -= len(out)
            out.clear()
            if not step():
                return
        del out[:left]


def _records(file, start: int, end: int) -> Iterator[tuple[dict[bytes, str], Callable[[bool], bytes]]]:
    """What ``_parsed`` finds in each compressed member that starts in the stretch: one record, or all of a file packed as a whole."""
    file.seek(start)
    data, at = b"", start

    def more() -> bool:
        nonlocal data
        got = file.read(_READ)
        data += got
        return bool(got)

    def begins(i: int) -> bool:
        while len(data) < i + 4096 and more():
            pass
        try:
            return zlib.decompressobj(31).decompress(data[i : i + 4096], 8).startswith(b"WARC/")
        except zlib.error:
            return False

    while at < end:
        i = data.find(_GZIP)
        if i < 0:
            at, data = at + max(0, len(data) - 2), data[-2:]
            if not more():
                return
            continue
        at, data = at + i, data[i:]
        if at >= end:
            return
        if not begins(0):
            at, data = at + 1, data[1:]
            continue
        unpack = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal data, at
            while not unpack.eof and (data or more()):
                piece = unpack.decompress(data)
                at, data = at + len(data) - len(unpack.unused_data), unpack.unused_data
                yield piece

        yield from _parsed(pieces())


@dataclass
class Written(WriterCommitMessage):
    file: str


class WarcWriter(DataSourceWriter):
    """Each task writes a file of its own under ``_temporary``; the commit moves the files of successful tasks up."""

    def __init__(self, path: str, overwrite: bool) -> None:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder or with mode append")
        self.path, self.run = path, uuid.uuid4().hex

    def write(self, iterator: Iterator[Row]) -> Written:
        store, path = _store(self.path)
        folder = posixpath.join(path, "_temporary", self.run)
        store.create_dir(folder, recursive=True)
        file = posixpath.join(folder, f"part-{uuid.uuid4().hex}.warc.gz")
        with store.open_output_stream(file, compression=None) as out:
            for row in iterator:
                out.write(_record(row))
        return Written(file)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = _store(self.path)
        for message in filter(None, messages):
            store.move(message.file, posixpath.join(path, posixpath.basename(message.file)))

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = _store(self.path)
        for message in filter(None, messages):
            store.delete_file(message.file)


def _line(text: str | None) -> str:
    """A header value; line breaks, which would end it, are percent-encoded."""
    return (text or "").replace("\r", "%0D").replace("\n", "%0A")


def _record(row: Row) -> bytes:
    payload = b"" if row.record_type == "revisit" else bytes(row.payload or b"")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode() + payload
    head = [
        "WARC/1.1", f"WARC-Type: {row.record_type}", f"WARC-Record-ID: <{_line(row.record_id)}>", f"WARC-Date: {row.date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row.payload_digest)).decode()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if row.target_uri is not None:
        head.append(f"WARC-Target-URI: {_line(row.target_uri)}")
    if row.record_type == "revisit":
        head += [f"WARC-Refers-To: <{_line(row.refers_to)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode("utf-8", "replace") + _BLANK_LINE + block + _BLANK_LINE) + pack.flush()


class WarcSource(DataSource):
    """``format("warc")``: a folder of ``.warc`` files, plain or with ``.gz``. Option ``stretchBytes``: most bytes of a file per partition."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("stretchBytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def read_archive(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of an archive. Name only the ``columns`` you need (as DDL): payloads are skipped without theirs."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(path)


def record_name(key: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")))


def archive_records(pages: DataFrame, key: str, url: str, html: str, smallest_revisit: int = 0, date: datetime | None = None) -> DataFrame:
    """A WARC record for every page, in the columns that ``write_archive`` takes (digests in hexadecimal).

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the
    largest key is stored in full and the others refer to it. A null payload is empty. The
    roles are found on digests alone; payloads then join them by page, which spreads them
    evenly however many pages are equal. A null key is a key of its own, below all others.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    digests = pages.select(F.col(key).alias("key"), F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("bigint").alias("payload_bytes")).distinct()
    stored = digests.where(F.col("payload_bytes") >= smallest_revisit).groupBy("sha1").agg(F.max("key").alias("stored_key"))
    roles = digests.join(stored, "sha1", "left").select(
        F.col("key").alias("page"), F.col("sha1").alias("digest"), "payload_bytes",
        F.when(~F.col("key").eqNullSafe(F.col("stored_key")), F.col("stored_key")).alias("refers_to"),
    )
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return rows.join(roles, F.col("key").eqNullSafe(F.col("page")) & (F.col("sha1") == F.col("digest"))).select(
        record_name("key").alias("record_id"), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.lit(when).alias("date"), "target_uri", F.col("sha1").alias("payload_digest"),
        F.when(F.col("refers_to").isNotNull(), record_name("refers_to")).alias("refers_to"), "payload_bytes",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Adds the records to the archive at ``path``, one compressed file per task."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def page_key(name: str) -> Column:
    """The page key that a record's name holds, as text; null for none."""
    return F.nullif(F.regexp_replace(F.col(name), "^urn:page:", ""), F.lit(""))
