"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends
with a seek table in the Zstandard seekable format, a skippable frame that plain
decoders pass over, so that any record can be read without the rest. Repeated
payloads are stored once; the other records revisit the one that holds them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import persisted
from starmart.session import fresh_dir

#: Frames close at this much uncompressed data, bundles at this much compressed data.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

#: Numbers of the Zstandard seekable format: the skippable frame's magic number and the footer's.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_INDEX = "page_id string, bundle string, frame int, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
_RECORDS = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"

_ID = "urn:x-page:"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record: the page as an HTTP response, or a revisit of the page ``refers_to``."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if refers_to is not None else head + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_ID}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:  # white space and control characters can't stand in a header
        fields.append(("WARC-Target-URI", _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<{_ID}{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[tuple]:
    """(page id, url, payload size, digest, type, refers to, payload) of each record in a frame."""
    at = 0
    while at < len(data):
        split = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
        begin, size = split + 4, int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", begin) + 4
        payload_bytes = int(re.search(rb"Content-Length: (\d+)", data[begin:body])[1])
        payload, kind = data[body : begin + size], fields["WARC-Type"]
        stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and digest(payload) != stated:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        ids = [fields[k][1:-1].removeprefix(_ID) or None if k in fields else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
        yield ids[0], fields.get("WARC-Target-URI"), payload_bytes, stated, kind, ids[1], payload if kind == "response" else None
        at = begin + size + 4


class BundleWriter:
    """Writes records into one seekable bundle and lists where each went."""

    def __init__(self, path: str, frame_bytes: int):
        import zstandard

        self.path, self.frame_bytes = path, frame_bytes
        self.zstd = zstandard.ZstdCompressor(level=3)
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(inner.rpartition("/")[0])
        self.out = system.open_output_stream(inner, compression=None)  # the frames are compressed already
        self.written, self.frames, self.waiting, self.size = 0, [], [], 0

    def add(self, page_id: str | None, data: bytes) -> Iterator[tuple]:
        self.waiting.append((page_id, self.size, data))
        self.size += len(data)
        if self.size >= self.frame_bytes:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        """Close the frame and return an index row for each of its records."""
        if not self.waiting:
            return
        packed = self.zstd.compress(b"".join(data for *_, data in self.waiting))
        self.out.write(packed)
        for page_id, offset, data in self.waiting:
            yield page_id, self.path, len(self.frames), self.written, len(packed), offset, len(data)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.waiting, self.size = [], 0

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def seek_table(bundle) -> list[tuple[int, int]]:
    """(offset, compressed size) of each frame of an open bundle, read from its end."""
    bundle.seek(bundle.size() - 9)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    bundle.seek(bundle.size() - 9 - 8 * count)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", bundle.read(8 * count)):
        frames.append((at, packed))
        at += packed
    return frames


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to`` as text, ``url`` and ``html``: what each record will hold.

    Of equal payloads of at least ``min_bytes``, the page with the largest
    ``page_id`` holds the content. Which page that is gets decided on digests
    alone; the contents are dealt out by page.
    """
    base = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    named = base.withColumn("content", F.sha2("html", 256)).withColumn("page", F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    narrow = named.where(F.octet_length("html") >= min_bytes).select("page_id", "page", "content")
    holders = narrow.groupBy("content").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1 AND holder IS NOT NULL")
    revisits = narrow.join(holders, "content").where("NOT page_id <=> holder").select("page", "content", F.col("holder").cast("string").alias("refers_to")).distinct()
    return named.join(revisits, ["page", "content"], "left").select(F.col("page_id").cast("string").alias("page_id"), "refers_to", "url", "html")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` into bundles under ``folder``; return the record index.

    The index maps each ``page_id`` to its bundle, frame and place within the
    decompressed frame. Every attempt of a task writes files of its own, and
    the index names only those of attempts that succeeded.

    NULL html is an empty payload. A missing url leaves out the target header.
    Repeated rows get a record each, under the same identifier. Pages without
    an id never hold content for others unless all their copies lack one; then
    each is stored. An empty table writes no bundle. Other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        bundle, number = None, 0
        for batch in batches:
            rows: list[tuple] = []
            for page_id, refers_to, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle is None:
                    name = f"{context.partitionId():06d}-{context.taskAttemptId()}-{number}.warc.zst"
                    bundle, number = BundleWriter(f"{folder}/{name}", frame_bytes), number + 1
                rows += bundle.add(page_id, record(page_id, url, html.encode(), refers_to, date))
                if bundle.written >= bundle_bytes:
                    rows += bundle.flush()
                    bundle.close()
                    bundle = None
            if rows:
                yield _batch(rows, _INDEX)
        if bundle:
            rows = list(bundle.flush())
            bundle.close()
            if rows:
                yield _batch(rows, _INDEX)

    return persisted(with_revisits(pages, min_bytes).mapInArrow(write, _INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, read frame by frame.

    The payload of each response is checked against its digest. Revisits carry
    the size and digest of the payload they refer to, and no content.
    """
    bundles = index.select("bundle").distinct()
    count = bundles.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, inner = fs.FileSystem.from_uri(path)
            with system.open_input_file(inner) as bundle:
                for offset, size in seek_table(bundle):
                    bundle.seek(offset)
                    yield _batch(list(parse(zstandard.ZstdDecompressor().decompress(bundle.read(size)))), _RECORDS)

    return bundles.repartition(max(1, count)).mapInArrow(read, _RECORDS)


def read_record(index_row) -> bytes:
    """The raw record that a row of the index points to, from its frame alone."""
    import zstandard

    system, inner = fs.FileSystem.from_uri(index_row["bundle"])
    with system.open_input_file(inner) as bundle:
        bundle.seek(index_row["frame_offset"])
        frame = zstandard.ZstdDecompressor().decompress(bundle.read(index_row["frame_bytes"]))
    return frame[index_row["record_offset"] : index_row["record_offset"] + index_row["record_bytes"]]


_KINDS = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = [pa.array(c, type=_KINDS[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def archive_round_trip(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and return what reads back from them."""
    folder = fresh_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, min_bytes))
