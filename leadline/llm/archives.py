"""WARC archives in seekable Zstandard bundles.

A bundle is one file of independent Zstandard frames, each with whole records, and ends
with a seek table in the Zstandard seekable format, so any tool for that format can open
it.  The index maps each record to its bundle, its frame and its place within the
frame; one record is read by decompressing one frame.

Records with equal payloads are stored once: the record with the largest id holds the
payload, and the others are ``revisit`` records that refer to it.  A null payload
counts as empty.  Rows that repeat the holder's id are all responses.  The payload travels
only from the input table to its bundle.

Files are written by the tasks through ``pyarrow.fs``, under names of their own for each
attempt.  The index lists only the files of attempts that succeeded, so what a lost
executor leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, saved_table
from .words import prepare

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "id: bigint, file: string, frame: int, frame_at: bigint, start: bigint, length: bigint"
RECORDS = "id: bigint, url: string, record_type: string, refers_to: bigint, payload_digest: string, payload_bytes: bigint"
URL_SAFE = "".join(chr(c) for c in range(33, 127))


def record(row_id: int | None, url: str | None, payload: bytes, digest: bytes, holder: int | None, date: str) -> bytes:
    """One WARC record; with ``holder`` a revisit that keeps the HTTP header only."""
    name = "" if row_id is None else row_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if holder is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if holder is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{name}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=URL_SAFE)}")
    if holder is not None:
        lines += [f"WARC-Refers-To: <urn:record:{holder}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, bytes, int]:
    """Headers, HTTP header and payload of the record at ``start``, and where the next one starts."""
    split = data.index(b"\r\n\r\n", start)
    headers = dict(line.split(": ", 1) for line in data[start:split].decode().split("\r\n")[1:])
    end = split + 4 + int(headers["Content-Length"])
    http = data.index(b"\r\n\r\n", split + 4) + 4
    return headers, data[split + 4:http], data[http:end], end + 4


class Bundle:
    """Writes records to one file, frame by frame."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.path, self.out = path, store.open_output_stream(name, compression=None)
        self.at, self.frames, self.buffer, self.held, self.rows = 0, [], [], 0, []

    def add(self, row_id: int | None, data: bytes) -> None:
        self.rows.append((row_id, self.path, len(self.frames), self.at, self.held, len(data)))
        self.buffer.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.buffer:
            packed = zstandard.ZstdCompressor().compress(b"".join(self.buffer))
            self.out.write(packed)
            self.frames.append((len(packed), self.held))
            self.at, self.buffer, self.held = self.at + len(packed), [], 0

    def close(self) -> pa.RecordBatch:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*self.rows, strict=True)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                               ["id", "file", "frame", "frame_at", "start", "length"])


def frames(path: str) -> Iterator[bytes]:
    """Decompressed frames of a bundle, one at a time, as its seek table lists them."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table, at = file.read_at(8 * count, size - 9 - 8 * count), 0
        for packed, plain in struct.iter_unpack("<II", table):
            yield zstandard.ZstdDecompressor().decompress(file.read_at(packed, at), max_output_size=plain)
            at += packed


def read_record(file: str, frame_at: int, start: int, length: int) -> bytes:
    """One record by its index entry."""
    store, name = fs.FileSystem.from_uri(file)
    with store.open_input_file(name) as source:
        source.seek(frame_at)
        with zstandard.ZstdDecompressor().stream_reader(source) as plain:
            skipped = 0
            while skipped < start:
                skipped += len(plain.read(min(start - skipped, 1 << 20)))
            out = b""
            while len(out) < length:
                out += plain.read(length - len(out))
            return out


def write_archives(pages: DataFrame, key: str, url: str, payload: str, folder: str | None = None,
                   least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row and return the index (``id, file, frame, frame_at, start, length``).

    ``folder`` must be visible to all executors; it defaults to a new one in the session's
    checkpoint folder.  Payloads below ``least_bytes`` are never replaced by a revisit.
    """
    spark = pages.sparkSession
    prepare(spark)
    folder = folder or f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    content = F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        content.alias("payload"), F.unhex(F.sha1(content)).alias("digest"))
    shared = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    told = rows.join(shared, "digest", "left").withColumn("holder", F.expr("if(id = holder, null, holder)"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for digest, row_id, link, data, holder in zip(*(batch[c] for c in ("digest", "id", "url", "payload", "holder")), strict=True):
                bundle = bundle or Bundle(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                bundle.add(row_id.as_py(), record(row_id.as_py(), link.as_py(), data.as_py(), digest.as_py(), holder.as_py(), date))
                if bundle.at >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return saved_table(told.select("digest", "id", "url", "payload", "holder").mapInArrow(write, INDEX))


def _number(urn: str | None) -> int | None:
    found = re.search(r"-?\d+", urn or "")
    return int(found[0]) if found else None


def read_archives(spark: SparkSession, index: DataFrame) -> DataFrame:
    """What the records of all bundles in ``index`` say; digest and size are taken from stored payloads."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in (f for path in batch["file"].to_pylist() for f in frames(path)):
                rows, at = [], 0
                while at < len(data):
                    head, http, payload, at = parse_record(data, at)
                    digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
                    if head["WARC-Type"] == "revisit":
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    else:
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((_number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
                                 _number(head.get("WARC-Refers-To")), digest, size))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      ["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes"])

    files = index.select("file").distinct()
    return files.repartition(max(files.count(), 1)).mapInArrow(read, RECORDS)
