"""WARC archives of web pages in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  Each bundle ends
with a seek table (a skippable frame, as in the public Zstandard seekable
format), so a reader reaches any frame without the ones before it.  An index
maps every record to its bundle, frame and offset inside the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confab.llm.tables import read_table, saved
from confab.session import work_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the HTTP header of its page but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = "".join(url.split())
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    block = http + (payload if refers_to is None else b"")
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at an offset of a frame, and where the next one starts."""
    body = data.index(b"\r\n\r\n", at) + 4
    fields = _fields(data[at : body - 4])
    end = body + int(fields["Content-Length"])
    start = data.index(b"\r\n\r\n", body, end) + 4
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    record = {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(_fields(data[body : start - 4])["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": data[start:end] if fields["WARC-Type"] == "response" else None,
    }
    if record["payload"] is not None and _base32(hashlib.sha1(record["payload"]).digest()) != record["payload_digest"]:
        raise ValueError(f"page {record['page_id']}: the payload doesn't have its digest")
    return record, end + 4


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


class _Bundle:
    """Writes one bundle, frame by frame; a frame's index entries are known once it is written."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.at, self.frames = 0, []
        self.records: list[tuple[int | None, int, int]] = []
        self.parts, self.size = [], 0

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        self.records.append((page_id, self.size, len(record)))
        self.parts.append(record)
        self.size += len(record)
        return self.end_frame() if self.size >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        if not self.parts:
            return []
        packed = self.packer.compress(b"".join(self.parts))
        self.file.write(packed)
        rows = [(page_id, self.path, self.at, len(packed), start, size) for page_id, start, size in self.records]
        self.frames.append((len(packed), self.size))
        self.at += len(packed)
        self.records, self.parts, self.size = [], [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()
        return rows


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the end of a bundle."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    at, frames = 0, []
    for packed, _ in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)):
        frames.append((at, packed))
        at += packed
    return frames


def _open(path: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(path)
    return store.open_input_file(path)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``) and return the index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is stored whole and the others refer to it.  A NULL html is an
    empty payload.  ``folder`` must be reachable from all executors by a URI that
    pyarrow opens (a mounted path, HDFS, S3, GCS).  A task that is run again
    writes a new bundle; the index names only those of tasks that finished.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha1(payload)
    keepers = pages.select("page_id", digest.alias("digest")).groupBy("digest").agg(F.max("page_id").alias("keeper"))
    rows = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest")).join(keepers, "digest")
    revisit = (F.length("payload") >= min_revisit_bytes) & (F.col("page_id") != F.col("keeper"))
    rows = rows.select("page_id", "url", "payload", "digest", F.when(revisit, F.col("keeper")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _INDEX.split(", ")]
        kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
        batch_of = lambda found: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds, strict=True)], names)
        bundle = None
        for batch in batches:
            found = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                page_id, url, data, digest, refers_to = (x.as_py() for x in row)
                bundle = bundle or _Bundle(folder)
                found += bundle.add(page_id, _record(page_id, url, data, _base32(bytes.fromhex(digest)), refers_to, date))
                if bundle.at >= BUNDLE_BYTES:
                    found += bundle.close()
                    bundle = None
            if found:
                yield batch_of(found)
        if bundle and (found := bundle.close()):
            yield batch_of(found)

    return saved(rows.mapInArrow(run, _INDEX), "warc-index")


_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_RECORD_TYPE = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def read_archive(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index names, read frame by frame.

    The digest of every stored payload is checked.  Revisits have a NULL payload,
    but the size and digest of the page they stand for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["bundle"]:
                with _open(path.as_py()) as file:
                    for start, size in read_seek_table(file):
                        data, at, found = zstandard.decompress(file.read_at(size, start)), 0, []
                        while at < len(data):
                            record, at = _parse(data, at)
                            found.append(record)
                        yield pa.RecordBatch.from_pylist(found, _RECORD_TYPE)

    # Names are tiny, so adaptive execution would merge them into one task; it leaves a stated number of partitions alone.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("bundle").distinct().repartition(tasks).mapInArrow(run, _RECORD)


def fetch_records(index: DataFrame) -> DataFrame:
    """The records of some rows of an index; only their frames are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["bundle"]) as file:
                    data = zstandard.decompress(file.read_at(row["frame_bytes"], row["frame_start"]))
                yield pa.RecordBatch.from_pylist([_parse(data, row["record_start"])[0]], _RECORD_TYPE)

    return index.mapInArrow(run, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and describe its records."""
    index = write_archive(read_table(spark, folder, "pages"), work_dir(spark, "warc"))
    return read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
