"""Web archives: writes pages as WARC 1.1 records and reads archives in splits.

Every record is a gzip member of its own. A reading task gets a byte range of a file, looks for places where a member
could start, and accepts one only if it decompresses to a WARC header. It then reads member after member and owns the
records that start in its range, so that tasks share a large archive without an index and each record is read once.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.files import create, open_file, output_folder
from strata.llm.text import chunks
from strata.session import new_run_folder

GZIP_START = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ_BYTES = 1 << 20
FILE_BYTES = 1 << 30
ID_PREFIX = "urn:page:"

_BREAKS = re.compile(r"[\r\n]+")

RECORDS = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
           "refers_to string, payload binary")


def digest(payload: bytes) -> str:
    """The bare base32 SHA-1 of a payload, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, first_id: int, date: str, level: int) -> bytes:
    """One gzip member. A record whose page is not ``first_id`` is a revisit and holds no payload."""
    revisit = first_id != page_id
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{ID_PREFIX}{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", _BREAKS.sub(" ", url or "")),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("X-Payload-Length", str(len(payload)))]
    if revisit:
        fields += [("WARC-Refers-To", f"<{ID_PREFIX}{first_id}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + body + b"\r\n\r\n") + pack.flush()


def _parse(record: bytes) -> tuple:
    """The columns of ``RECORDS``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    body = rest[:int(fields.get("content-length", len(rest)))]
    http = "application/http" in fields.get("content-type", "")
    payload = body.partition(b"\r\n\r\n")[2] if http else body
    kind = fields.get("warc-type")
    revisit = kind == "revisit"
    known = fields.get("warc-payload-digest", "").rpartition(":")[2]
    size = int(fields.get("x-payload-length", 0)) if revisit else len(payload)
    return (fields.get("warc-record-id", "").strip("<>"), kind, fields.get("warc-target-uri"),
            known if revisit else digest(payload), size,
            fields.get("warc-refers-to", "").strip("<>") or None, None if revisit else payload)


class _Window:
    """A file read forward in steps, with some bytes kept."""

    def __init__(self, stream: BinaryIO, start: int):
        self._stream, self.start, self.data = stream, start, b""
        stream.seek(start)

    def more(self) -> bool:
        new = self._stream.read(READ_BYTES)
        self.data += new
        return bool(new)

    def skip_to(self, place: int) -> None:
        self.data, self.start = self.data[place - self.start:], place


def _member(window: _Window) -> tuple[bytes, int] | None:
    """The record at the window's start and where it ends, or None if no WARC record starts there.

    The window is not moved."""
    unpack, out, place, checked = zlib.decompressobj(31), [], 0, False
    while True:
        try:
            out.append(unpack.decompress(window.data[place:place + READ_BYTES]))
        except zlib.error:
            return None
        place = min(place + READ_BYTES, len(window.data))
        if not checked:
            out = [b"".join(out)]
            if not out[0].startswith(VERSION[:len(out[0])]):
                return None
            checked = len(out[0]) >= len(VERSION)
        if unpack.eof and not checked:
            return None
        if unpack.eof:
            return b"".join(out), window.start + place - len(unpack.unused_data)
        if place == len(window.data) and not window.more():
            return None


def read_range(stream: BinaryIO, start: int, end: int) -> Iterator[tuple]:
    """The records that start at a byte of [``start``, ``end``)."""
    window = _Window(stream, start)
    while True:
        found = window.data.find(GZIP_START)
        if found < 0:
            window.skip_to(window.start + max(0, len(window.data) - len(GZIP_START) + 1))
            if window.start >= end or not window.more():
                return
            continue
        window.skip_to(window.start + found)
        if window.start >= end:
            return
        if (member := _member(window)) is None:
            window.skip_to(window.start + 1)
            continue
        record, after = member
        yield _parse(record)
        window.skip_to(after)


def write_archives(pages: DataFrame, least_revisit_bytes: int = 0, folder: str | None = None,
                   date: str | None = None, level: int = 4) -> DataFrame:
    """Archives every row of ``pages`` (page_id, url, html) and returns the files: path, records, bytes.

    The payload is the html in UTF-8, empty if null. Of pages with equal payloads of at least
    ``least_revisit_bytes`` bytes the one with the smallest page_id is stored as a response, the others as revisits
    that refer to it. Pages without a page_id are archived too; among copies they are revisits, unless none has an id. Of pages that
    share the smallest page_id of a payload each is a response. An empty table writes no file. ``folder`` is a URI, by default a
    new folder in the shared storage."""
    spark = pages.sparkSession
    folder = folder or output_folder(spark, "archives")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    key = F.struct(F.sha2(F.col("html").cast("binary"), 256).alias("hash"), F.octet_length("html").alias("size"))
    copies = (rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy(key.alias("key"))
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1"))
    known = rows.withColumn("key", key).join(copies.drop("pages"), "key", "left").select(
        "page_id", "url", "html", F.coalesce("first_id", "page_id").alias("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, stream = [], None
        for batch in batches:
            for part in chunks(batch, "html"):
                for page_id, url, html, first_id in zip(*(c.to_pylist() for c in part.columns)):
                    if stream is None or size >= FILE_BYTES:
                        if stream:
                            stream.close()
                            done.append((path, records, size))
                        (path, stream), records, size = create(folder, "pages", ".warc.gz"), 0, 0
                    record = _record(page_id, url, html.encode(), first_id, date, level)
                    stream.write(record)
                    records, size = records + 1, size + len(record)
        if stream:
            stream.close()
            done.append((path, records, size))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "records", "bytes"])

    listed = new_run_folder(spark, "archive-list")
    known.mapInArrow(run, "path string, records long, bytes long").write.parquet(listed)
    return spark.read.parquet(listed)


def read_archives(files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Every record of the gzipped archives in ``files`` (path, bytes), in splits of ``split_bytes``.

    Columns: record_id, record_type, target_uri, payload_digest and payload_bytes (of the full payload, also for revisits),
    refers_to, payload (null for revisits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.int64() if " long" in f else pa.binary() if " binary" in f else pa.string() for f in RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows, size = [], 0
                with open_file(path) as stream:
                    for row in read_range(stream, start, start + split_bytes):
                        rows.append(row)
                        size += row[4]
                        if size >= 4 << 20 or len(rows) >= 4096:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    splits = files.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)),
                                                       F.lit(split_bytes))).alias("start"))
    tasks = max(1, min(splits.count(), files.sparkSession.sparkContext.defaultParallelism * 8))
    return splits.repartition(tasks, "path", "start").mapInArrow(run, RECORDS)


def page_records(records: DataFrame) -> DataFrame:
    """Records that :func:`write_archives` made, by page: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    return records.select(
        F.substring_index("record_id", ":", -1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.substring_index("refers_to", ":", -1).try_cast("long").alias("refers_to"))
