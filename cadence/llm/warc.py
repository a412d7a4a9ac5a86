"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress alone; a seek table in a
skippable last frame lists their sizes. The index maps every record to its
bundle, frame and offset inside the frame, so one record costs one frame.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.storage import stored
from cadence.session import new_work_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Payloads below this size are always stored, never referred to.
LEAST_SHARED = 100

# Zstandard seekable format: skippable frame, seek table footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:x-page:"

INDEX_SCHEMA = ("page_id long, bundle string, frame int, frame_start long, frame_bytes long, "
                "record_start long, record_bytes long")


class BundleWriter:
    """Appends records to one file in frames of about ``FRAME_BYTES``."""

    def __init__(self, sink: BinaryIO):
        self.sink, self.codec = sink, zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.written = 0
        self.open = io.BytesIO()

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and offset inside the frame at which the record starts."""
        place = len(self.frames), self.open.tell()
        self.open.write(record)
        if self.open.tell() >= FRAME_BYTES:
            self._flush()
        return place

    def _flush(self) -> None:
        plain = self.open.getvalue()
        if plain:
            packed = self.codec.compress(plain)
            self.sink.write(packed)
            self.frames.append((len(packed), len(plain)))
            self.written += len(packed)
            self.open = io.BytesIO()

    def finish(self) -> list[tuple[int, int]]:
        """Write the seek table; returns start and size of every frame."""
        self._flush()
        table = b"".join(struct.pack("<II", *x) for x in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        starts, at = [], 0
        for packed, _ in self.frames:
            starts.append((at, packed))
            at += packed
        return starts


def read_seek_table(source: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the end of a bundle of ``size`` bytes."""
    source.seek(size - 9)
    frames, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the file does not end in a seek table")
    width = 12 if flags & 0x80 else 8
    source.seek(size - 9 - frames * width)
    table, starts, at = source.read(frames * width), [], 0
    for k in range(frames):
        packed = struct.unpack_from("<I", table, k * width)[0]
        starts.append((at, packed))
        at += packed
    return starts


def warc_record(page_id: int | None, url: str | None, digest: str, payload: bytes | None,
                refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record when ``refers_to`` names the stored response."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    name = "" if page_id is None else str(page_id)
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{RECORD_URN}{name}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        fields.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{RECORD_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = head + (payload or b"")
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(plain: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of every record in a decompressed frame."""
    at = 0
    while at < len(plain):
        end = plain.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in plain[at:end].decode().split("\r\n")[1:])
        start, at = end + 4, end + 4 + int(fields["Content-Length"])
        yield fields, plain[plain.index(b"\r\n\r\n", start) + 4:at]
        at += 4


def _page_id(urn: str) -> int | None:
    name = urn.strip("<>").removeprefix(RECORD_URN)
    return int(name) if name else None


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) and return the stored record index.

    A null html is an empty payload, a null url is left out. Of records with
    equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    smallest page_id keeps the payload and the others refer to it; rows that
    repeat that id keep it too. Null ids come last and are referred to by
    nobody. Texts of any length are stored whole; other columns are not read.
    ``folder`` must be reachable from every executor. Each task writes
    files of its own name; files of failed attempts are not in the index.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Only ids and digests of copies meet; payloads move by page, or stay where they are if the revisits are few.
    shared = stored(rows.filter(F.octet_length("payload") >= LEAST_SHARED).select("page_id", "digest"), "warc-digests")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = stored(shared.join(first.drop("n"), "digest").filter("refers_to is not null and not page_id <=> refers_to")
                      .select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "refers_to")
                      .distinct(), "warc-revisits")
    rows = (rows.join(revisits, F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest")),
                      "left")
            .select("page_id", "url", "digest", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                    "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        writer = sink = None
        index: list[list] = []

        def close() -> pa.RecordBatch:
            frames = writer.finish()
            sink.close()
            rows = [(i, name, k, *frames[k], start, size) for i, name, k, start, size in index]
            index.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()),
                    strict=True)], names=[x.split()[0] for x in INDEX_SCHEMA.split(", ")])

        for batch in batches:
            for row in range(batch.num_rows):
                page, url, digest, payload, refers = (c[row].as_py() for c in batch.columns)
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    sink = system.open_output_stream(f"{root}/{name}", compression=None)
                    writer = BundleWriter(sink)
                record = warc_record(page, url, digest, payload, refers, date)
                index.append([page, name, *writer.add(record), len(record)])
                if writer.written >= BUNDLE_BYTES:
                    yield close()
                    writer = None
        if writer is not None:
            yield close()

    return stored(rows.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the indexed bundles, decoded frame by frame.

    Columns ``page_id``, ``record_type``, ``refers_to``, ``payload_digest``
    and ``payload`` (null for revisits). The digest of a response is computed
    from the payload that was read. Frames, not bundles, are dealt to tasks.
    """
    frames = index.select("bundle", "frame_start", "frame_bytes").distinct()
    names = ["page_id", "record_type", "refers_to", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for frame in batch.to_pylist():
                with system.open_input_file(f"{root}/{frame['bundle']}") as source:
                    source.seek(frame["frame_start"])
                    plain = zstandard.ZstdDecompressor().decompress(source.read(frame["frame_bytes"]))
                rows = []
                for fields, payload in parse_records(plain):
                    kind = fields["WARC-Type"]
                    kept = kind == "response"
                    rows.append((_page_id(fields["WARC-Record-ID"]), kind,
                                 None if kept else _page_id(fields["WARC-Refers-To"]),
                                 hashlib.sha256(payload).hexdigest() if kept
                                 else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 payload if kept else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return frames.mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_digest string, payload binary")


def read_record(folder: str, entry: dict) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of the one record that an index row names, from its frame alone."""
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{root}/{entry['bundle']}") as source:
        start, size = read_seek_table(source, source.size())[entry["frame"]]
        source.seek(start)
        plain = zstandard.ZstdDecompressor().decompress(source.read(size))
    return next(parse_records(plain[entry["record_start"]:entry["record_start"] + entry["record_bytes"]]))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record with its full payload's digest."""
    folder = new_work_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    records = stored(read_archives(index, folder).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                     .drop("payload"), "warc-records")
    sizes = (records.filter(f"record_type = 'response' and payload_bytes >= {LEAST_SHARED}")
             .groupBy("payload_digest").agg(F.max("payload_bytes").alias("full_bytes")))
    revisits = (records.filter("record_type = 'revisit'").join(sizes, "payload_digest")
                .withColumn("payload_bytes", F.col("full_bytes")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.filter("record_type = 'response'").select(columns).unionByName(revisits.select(columns))
