"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with a seek table (the
public "seekable format": a skippable frame with the sizes of all frames), so a reader jumps to any
frame. The index maps each record to its bundle, frame and offset inside the frame. Pages with equal
payloads are stored once: the others become ``revisit`` records without a payload.

Bundles are written by the tasks themselves to shared storage, under names of their own. Only those
that a finished task has listed are ever read, so a lost executor leaves no half-written archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import staged
from footfall.session import work_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

# Of the seekable format: magic number of the skippable frame, and the number that ends the file.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "record_id string, page_id bigint, bundle string, frame int, record_offset bigint, record_bytes bigint"
_READ = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _lines(first: str, headers: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in headers.items() if v is not None), "", ""]).encode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> tuple[str, bytes]:
    """The id and the bytes of one record. A revisit keeps the HTTP headers and leaves out the payload."""
    record_id = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    target = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit and refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _lines("WARC/1.1", headers) + block + b"\r\n\r\n"


def read_record(frame: bytes, at: int) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """WARC headers, HTTP headers, payload and end of the record that starts at ``at``."""

    def headers(start: int) -> tuple[dict[str, str], int]:
        end = frame.index(b"\r\n\r\n", start)
        lines = frame[start:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    warc, block = headers(at)
    http, payload = headers(block)
    end = block + int(warc["Content-Length"])
    return warc, http, frame[payload:end], end + 4


class BundleWriter:
    """One bundle: frames of at least ``FRAME_BYTES`` of records, then the seek table."""

    def __init__(self, path: str) -> None:
        files, name = pafs.FileSystem.from_uri(path)
        files.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.out = files.open_output_stream(name, compression=None)
        self.path, self.frames, self.held, self.size = path, [], bytearray(), 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and offset of the record."""
        if len(self.held) >= FRAME_BYTES:
            self.flush()
        place = len(self.frames), len(self.held)
        self.held += record
        return place

    def flush(self) -> None:
        packed = self.packer.compress(bytes(self.held))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.size += len(packed)
        self.held = bytearray()

    def close(self) -> None:
        if self.held:
            self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, path: str) -> None:
        files, name = pafs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], dict[str, str], bytes]:
        return read_record(self.frame(frame), offset)[:3]


def _rows_to_batch(rows: list[tuple], types: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)], names=[n for n, _ in types])


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html); returns the index.

    Of rows with equal payloads, the one with the largest page_id (null lowest) is the response and
    the others refer to it. Rows that repeat both page_id and payload are each a response. A null
    html is an empty payload. ``folder`` must be storage that all executors share.
    """
    types = [("record_id", pa.string()), ("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("record_offset", pa.int64()), ("record_bytes", pa.int64())]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, rows = None, []
        for batch in batches:
            for page_id, url, html, keep_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    writer = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                revisit = copies is not None and page_id != keep_id
                record_id, record = write_record(page_id, url, html.encode(), keep_id, revisit, date)
                rows.append((record_id, page_id, writer.path, *writer.add(record), len(record)))
                if writer.size >= BUNDLE_BYTES:
                    writer.close()
                    yield _rows_to_batch(rows, types)
                    writer, rows = None, []
        if writer is not None:
            writer.close()
            yield _rows_to_batch(rows, types)

    html = F.coalesce("html", F.lit(""))
    digest = F.sha1(html.cast("binary"))
    shared = pages.groupBy(digest.alias("of")).agg(F.max("page_id").alias("keep_id"), F.count("*").alias("copies")).where("copies > 1")
    rows = pages.select("page_id", "url", html.alias("html"), digest.alias("digest")).join(shared, F.col("digest") == F.col("of"), "left")
    return staged(rows.select("page_id", "url", "html", "keep_id", "copies").mapInArrow(write, _INDEX), "warc-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that an index lists, with its payload checked against its digest."""
    types = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]

    def number(name: str | None) -> int | None:
        return int(name[10:-1]) if name and name.startswith("<urn:page:") else None

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            reader = BundleReader(path)
            for i in range(len(reader.frames)):
                frame, at, rows = reader.frame(i), 0, []
                while at < len(frame):
                    warc, http, payload, at = read_record(frame, at)
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if warc["WARC-Type"] == "response" and digest_of(payload) != digest:
                        raise ValueError(f"{path}: the payload of {warc['WARC-Record-ID']} does not match its digest")
                    rows.append(
                        (number(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest, warc["WARC-Type"], number(warc.get("WARC-Refers-To")), warc.get("WARC-Target-URI"), payload)
                    )
                yield _rows_to_batch(rows, types)

    bundles = index.select("bundle").distinct()
    # One task for each bundle, as the few short rows would otherwise be read by one.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, _READ)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to bundles in the session's shared work folder and read every record back."""
    return read_bundles(write_bundles(pages, work_path(pages.sparkSession, "warc")))
