"""Web archives in seekable Zstandard bundles.

Each task writes its records to bundle files (``.warc.zst``). A bundle is a row of independent
Zstandard frames of several records each, followed by a seek table in the public seekable format,
which other readers skip. So any frame can be read alone: all of them by many tasks at once, or
only those that hold wanted records. The index maps each record to its bundle, its frame and its
place inside the frame.

A payload that an earlier record has already is not stored again: a revisit record refers to it.

Files are written through Arrow's file systems (local or mounted folders, and the object stores
and HDFS that Arrow knows). Spark commits the index as a table, and only bundles that it names
count. What a lost or repeated task left behind has another name and is never read.
"""

from __future__ import annotations

import datetime
import struct
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Uncompressed bytes after which a frame ends, and compressed ones after which a bundle does.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
# A payload shorter than this is stored again rather than referred to.
REVISIT_BYTES = 100

# Numbers of the seekable format: the seek table's frame, its end, and the size of its footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER_BYTES = 9

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "<urn:record:"
INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"
RECORD_SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The Arrow file system of a folder given as Spark names it, and the path there."""
    if folder.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(folder)


def mark_revisits(pages: DataFrame, record_id: str, payload: str) -> DataFrame:
    """Records to write: record_id, url, payload, payload_digest, payload_bytes and refers_to.

    Of records with equal payloads of at least ``REVISIT_BYTES`` bytes, those with the smallest
    id keep it; the others refer to that id and lose theirs. Rows are told apart without moving
    payloads: only digests are grouped. A NULL payload counts as empty; a NULL id comes after
    all others and is never referred to.
    """
    content = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(record_id).alias("id"), F.col("url").alias("url"), content.alias("payload")).withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    long_enough = rows.filter(F.col("payload_bytes") >= REVISIT_BYTES).select("id", "payload_digest")
    firsts = long_enough.groupBy("payload_digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = (
        long_enough.join(firsts, "payload_digest")
        .filter(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
        .select(F.col("id").alias("again"), F.col("payload_digest").alias("digest"), "first")
        .distinct()
    )
    same = F.col("id").eqNullSafe(F.col("again")) & (F.col("payload_digest") == F.col("digest"))
    return rows.join(repeated, same, "left").select(
        F.col("id").cast("string").alias("record_id"), "url", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
        "payload_digest", "payload_bytes", F.col("first").cast("string").alias("refers_to"),
    )


def _record(row: dict, date: str) -> bytes:
    """One WARC record. Characters that could end a header line are percent-encoded."""

    def quoted(text: str) -> str:
        return urllib.parse.quote(text, safe="!#$%&'()*+,/:;=?@[]~")

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (row["payload"] or b"")
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": None if row["record_id"] is None else f"{ID_PREFIX}{quoted(row['record_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quoted(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"{ID_PREFIX}{quoted(row['refers_to'])}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _Bundle:
    """One bundle file, written frame by frame."""

    def __init__(self, folder: str):
        system, path = open_folder(folder)
        self.name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        self.file = system.open_output_stream(f"{path.rstrip('/')}/{self.name.rsplit('/', 1)[1]}", compression=None)
        self.compressor = zstandard.ZstdCompressor(write_content_size=True)
        self.frames: list[tuple[int, int]] = []

    def add_frame(self, records: bytes) -> None:
        frame = self.compressor.compress(records)
        self.file.write(frame)
        self.frames.append((len(frame), len(records)))

    def size(self) -> int:
        return sum(compressed for compressed, _ in self.frames)

    def close(self) -> None:
        """Append the seek table: both sizes of each frame, then how many there are."""
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.file.close()


def write_bundles(records: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write records, as :func:`mark_revisits` gives them, to bundles below ``folder``; returns the index.

    The index (record_id, bundle, frame, and offset and length inside the uncompressed frame) is
    stored there as well, in the table ``index``. ``date`` is the records' date in ISO form with
    a final Z, by default the present. No records give no bundles.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, waiting, places = None, bytearray(), []
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                record = _record(row, date)
                bundle = bundle or _Bundle(folder)
                places.append((row["record_id"], bundle.name, len(bundle.frames), len(waiting), len(record)))
                waiting += record
                if len(waiting) >= FRAME_BYTES:
                    bundle.add_frame(bytes(waiting))
                    waiting = bytearray()
                    if bundle.size() >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
                    yield _index_rows(places)
                    places = []
        if bundle:
            if waiting:
                bundle.add_frame(bytes(waiting))
            bundle.close()
            yield _index_rows(places)

    records.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return records.sparkSession.read.parquet(f"{folder}/index")


def _index_rows(places: list[tuple]) -> pa.RecordBatch:
    types = {"record_id": pa.string(), "bundle": pa.string(), "frame": pa.int32(), "offset": pa.int64(), "length": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array([place[i] for place in places], kind) for i, kind in enumerate(types.values())], names=list(types)
    )


def seek_table(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Where each frame of a bundle begins, and its compressed size."""
    file.seek(size - FOOTER_BYTES)
    count, flags, magic = struct.unpack("<IBI", file.read(FOOTER_BYTES))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    entry = 12 if flags & 0x80 else 8
    file.seek(size - FOOTER_BYTES - count * entry)
    table = file.read(count * entry)
    frames, at = [], 0
    for i in range(count):
        (length,) = struct.unpack_from("<I", table, i * entry)
        frames.append((at, length))
        at += length
    return frames


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record that begins at ``start`` and where the next one does."""
    head_end = data.index(b"\r\n\r\n", start)
    lines = data[start:head_end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    begin = head_end + 4
    end = begin + int(fields["Content-Length"])
    http_end = data.index(b"\r\n\r\n", begin, end)
    http = dict(line.split(": ", 1) for line in data[begin:http_end].decode().split("\r\n")[1:])

    def plain(name: str) -> str | None:
        value = fields.get(name)
        return None if value is None else urllib.parse.unquote(value.removeprefix(ID_PREFIX).removesuffix(">"))

    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": plain("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
        "refers_to": plain("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": int(http["Content-Length"]), "payload": None if revisit else data[http_end + 4 : end],
    }, end + 4


def _record_rows(records: Iterable[dict]) -> pa.RecordBatch:
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])
    return pa.RecordBatch.from_pylist(list(records), schema)


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the bundles that ``index`` names, frame by frame.

    Columns: record_id, record_type (response or revisit), url (percent-encoded), refers_to,
    payload_digest and payload_bytes (of the full payload) and payload (NULL for a revisit).
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.column("bundle").to_pylist():
                system, path = open_folder(bundle)
                with system.open_input_file(path) as file:
                    found = seek_table(file, file.size())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bundle] * len(found)), pa.array([a for a, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())],
                    names=["bundle", "start", "size"],
                )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                data, at, found = _frame(frame["bundle"], frame["start"], frame["size"]), 0, []
                while at < len(data):
                    record, at = parse_record(data, at)
                    found.append(record)
                yield _record_rows(found)

    listed = index.select("bundle").distinct().mapInArrow(frames, "bundle string, start long, size long")
    # Frames are dealt out anew, so that one large bundle is read by many tasks.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(tasks, "bundle", "start").mapInArrow(records, RECORD_SCHEMA)


def _frame(bundle: str, start: int, size: int) -> bytes:
    system, path = open_folder(bundle)
    with system.open_input_file(path) as file:
        file.seek(start)
        return zstandard.ZstdDecompressor().decompress(file.read(size))


def fetch_records(wanted: DataFrame) -> DataFrame:
    """Only the records of some rows of the index; columns as in :func:`read_bundles`.

    Rows of one frame come to one task, which reads and unpacks the frame once.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, frames, data = None, {}, {}
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if opened != row["bundle"]:
                    system, path = open_folder(row["bundle"])
                    with system.open_input_file(path) as file:
                        frames = dict(enumerate(seek_table(file, file.size())))
                    opened, data = row["bundle"], {}
                if row["frame"] not in data:
                    data = {row["frame"]: _frame(row["bundle"], *frames[row["frame"]])}
                found.append(parse_record(data[row["frame"]], row["offset"])[0])
            yield _record_rows(found)

    together = wanted.select("bundle", "frame", "offset").repartition("bundle", "frame")
    return together.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(records, RECORD_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index that :func:`write_bundles` stored below ``folder``."""
    return spark.read.parquet(f"{folder}/index")
