"""Web archives (WARC) in seekable Zstandard bundles, with an index from records to frames.

A bundle holds frames that decompress independently, and ends in a seek table: a skippable
frame with the sizes of all others. The index names each record's bundle, frame and place in
the frame, so one record costs one small read. Payloads that repeat are stored once; later
records revisit the first.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import work_dir

#: Payloads below this size are always stored.
LEAST_SHARED_BYTES = 100
#: Uncompressed bytes after which a frame ends, and compressed bytes after which a bundle does.
FRAME_BYTES, BUNDLE_BYTES = 1_000_000, 128_000_000
#: Marks of the seekable format: the skippable frame that holds the table, and the end of the table.
TABLE_MARK, END_MARK = 0x184D2A5E, 0x8F92EAB1
CRLF = b"\r\n"
INDEX = "record string, bundle string, frame int, place long, size long"


def record_bytes(record: str, url: str | None, payload: bytes | None, size: int, digest: str, first: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the record `first` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if first is not None else 'response'}",
        f"WARC-Record-ID: <urn:record:{record}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: <urn:record:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if first is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode("utf-8", "replace") + 2 * CRLF + block + 2 * CRLF


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Each record's header fields, payload, and the payload size that its HTTP header states."""
    at = 0
    while at < len(data):
        end = data.index(2 * CRLF, at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        begin, at = end + 4, end + 4 + int(fields["Content-Length"]) + 4
        http, _, payload = data[begin : at - 4].partition(2 * CRLF)
        yield fields, payload, int(http.rpartition(b": ")[2])


class Bundle:
    """Collects records into frames and writes them to one file."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = fs.FileSystem.from_uri(self.path)
        self.file = files.open_output_stream(path, compression=None)
        self.records: list[bytes] = []
        self.held = self.written = 0
        self.sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame that the record goes to, and its place there."""
        if self.held >= FRAME_BYTES:
            self.end_frame()
        place = len(self.sizes), self.held
        self.records.append(record)
        self.held += len(record)
        return place

    def end_frame(self) -> None:
        frame = zstandard.compress(b"".join(self.records), 3)
        self.file.write(frame)
        self.sizes.append((len(frame), self.held))
        self.written += len(frame)
        self.records, self.held = [], 0

    def close(self) -> None:
        if self.records:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, END_MARK)
        self.file.write(struct.pack("<II", TABLE_MARK, len(table)) + table)
        self.file.close()


@lru_cache(maxsize=8)
def seek_table(bundle: str) -> list[tuple[int, int, int]]:
    """Where each frame of a bundle begins, its length, and its length decompressed, from the table at the end."""
    files, path = fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as file:
        count, _, mark = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if mark != END_MARK:
            raise ValueError(f"{bundle} has no seek table")
        table = file.read_at(8 * count, file.size() - 9 - 8 * count)
    frames, begin = [], 0
    for size, content in struct.iter_unpack("<II", table):
        frames.append((begin, size, content))
        begin += size
    return frames


def read_frame(bundle: str, frame: int) -> bytes:
    """One frame, decompressed; no other part of the bundle but its seek table is read."""
    begin, size, content = seek_table(bundle)[frame]
    files, path = fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as file:
        return zstandard.decompress(file.read_at(size, begin), content)


def write_archives(
    df: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url", payload: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write every row as a record and return the index: record, bundle, frame, place, size.

    Of equal payloads of LEAST_SHARED_BYTES or more, the record with the smallest key is the
    response. A null payload is empty, a null URL is left out. `folder` is a URI or path of
    storage that all executors share, by default a new folder under spark.checkpoint.dir. A
    task that runs again writes new bundles; the index, which is written last, names only those
    of tasks that succeeded. Other columns are not read.
    """
    spark = df.sparkSession
    folder = folder or work_dir(spark, "archives")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    rows = df.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    shared = rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("key").alias("first"), F.count("key").alias("n"))
    rows = rows.join(shared.where("n > 1").select("digest", "first"), "digest", "left")
    again = F.col("first") != F.col("key")
    rows = rows.select(
        F.col("key").cast("string"), "url", F.when(~F.coalesce(again, F.lit(False)), F.col("payload")), "size", "digest", F.when(again, F.col("first")).cast("string")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            index = []
            for record, target, text, size, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle is None or bundle.written >= BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = Bundle(folder)
                data = record_bytes(record or "", target, text.encode() if text is not None else None, size, digest, first, date)
                index.append((record, bundle.path, *bundle.add(data), len(data)))
            yield _index_batch(index)
        if bundle:
            bundle.close()

    path = f"{folder}/index"
    rows.mapInArrow(write, INDEX).write.parquet(path)
    return spark.read.schema(INDEX).parquet(path)


def _index_batch(index: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
    columns = list(zip(*index, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["record", "bundle", "frame", "place", "size"])


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles in an index: record, record_type, payload, payload_bytes, payload_digest, refers_to.

    Size and digest are taken from the payload itself, or from the header where a revisit has none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda uri: uri[len("<urn:record:") : -1] or None
        for batch in batches:
            for bundle, frame in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                for fields, payload, size in parse_records(read_frame(bundle, frame)):
                    record, kind = name(fields["WARC-Record-ID"]), fields["WARC-Type"]
                    if kind == "revisit":
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append((record, kind, None, size, digest, name(fields["WARC-Refers-To"])))
                    else:
                        rows.append((record, kind, payload, len(payload), sha256(payload).hexdigest(), None))
                kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["record", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"])

    frames = index.select("bundle", "frame").distinct()
    return frames.mapInArrow(
        read, "record string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string"
    )
