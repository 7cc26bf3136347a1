"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with
a seek table of its frames, itself a frame that ordinary decompressors skip. The
index gives for every record its bundle, its frame and its place in the frame, so
a single record is read by decompressing one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.corpus import read_corpus, saved
from kiln.session import job_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
LEVEL = 3
#: Records read by one task, in bytes before compression.
TASK_BYTES = 16 << 20
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Numbers that mark a skippable frame and a seek table in the seekable Zstandard format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, offset long, length long"
READ = "page_id long, record_type string, refers_to long, payload_digest string, payload binary"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload but names the page that has it."""
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date, "WARC-Target-URI": url and "".join(url.split()), "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To-Page-ID": refers_to,
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record in a decompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(head["Content-Length"])
        block = frame[end + 4:at]
        yield head, block[block.index(b"\r\n\r\n") + 4:]
        at += 4


class BundleWriter:
    """Writes records to a new bundle; ``add`` returns each record's frame, offset and length."""

    def __init__(self, root: str):
        files, folder = fs.FileSystem.from_uri(root)
        files.create_dir(folder, recursive=True)
        # A task that is run again writes another file; only what the index names counts.
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = files.open_output_stream(f"{folder}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.held = bytearray()
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        if self.held and len(self.held) + len(record) > FRAME_BYTES:
            self.end_frame()
        self.held += record
        return len(self.frames), len(self.held) - len(record), len(record)

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=LEVEL).compress(bytes(self.held))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.written += len(packed)
        self.held.clear()

    def close(self) -> None:
        if self.held:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, root: str, name: str):
        files, folder = fs.FileSystem.from_uri(root)
        self.file = files.open_input_file(f"{folder}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)))
        self.frames, at = [], 0
        for packed, raw in sizes:
            self.frames.append((at, packed, raw))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, raw = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=raw)


def write_archives(pages: DataFrame, root: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) to bundles under ``root``.

    Returns the index: ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
    Of equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the smallest
    page_id is stored and the others refer to it; where rows repeat that id, each
    is stored. A null page is an empty payload. ``root`` has to be storage that all
    tasks reach, and ``date`` is the capture date of pages that state none.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = saved(digested.filter(F.length("payload") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-payloads")
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    records = digested.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for row in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (c[row].as_py() for c in batch.columns)
                if bundle and bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
                bundle = bundle or BundleWriter(root)
                place = bundle.add(record_bytes(page_id, url, payload, digest, refers_to, date))
                places.append((page_id, bundle.name, *place))
            if places:
                yield pa.RecordBatch.from_arrays([
                    pa.array(c, t) for c, t in zip(zip(*places), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    ["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return saved(records.mapInArrow(write, INDEX), "warc-index")


def read_archives(index: DataFrame, root: str) -> DataFrame:
    """Read all records of the indexed frames back.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_digest`` as the
    record states it, and ``payload`` (null for revisits). A response whose payload
    doesn't have the stated digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, name = None, None
        for batch in batches:
            for wanted, frame in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if wanted != name:
                    bundle, name = BundleReader(root, wanted), wanted
                rows = []
                for head, payload in parse_records(bundle.frame(frame)):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                    revisit = head["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {head['WARC-Record-ID']} in {name}")
                    page, refers_to = head.get("WARC-Page-ID"), head.get("WARC-Refers-To-Page-ID")
                    rows.append((page and int(page), head["WARC-Type"], refers_to and int(refers_to), digest,
                                 None if revisit else payload))
                yield pa.RecordBatch.from_arrays([
                    pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()))],
                    ["page_id", "record_type", "refers_to", "payload_digest", "payload"])

    written = index.agg(F.sum("length")).first()[0] or 0
    frames = (index.select("bundle", "frame").distinct().repartition(1 + written // TASK_BYTES, "bundle")
              .sortWithinPartitions("bundle", "frame"))
    return frames.mapInArrow(read, READ)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and describe every record as it is read back.

    A revisit's payload size is that of the record it refers to.
    """
    root = job_dir(spark, "warc")
    index = write_archives(read_corpus(spark, base_dir, "pages"), root)
    rows = saved(read_archives(index, root).select(
        "page_id", F.length("payload").cast("long").alias("own_bytes"), "payload_digest", "record_type", "refers_to"), "warc-records")
    stored = rows.filter("record_type = 'response'").join(
        rows.filter("refers_to IS NOT NULL").select("payload_digest").distinct(), "payload_digest", "left_semi").groupBy(
        "payload_digest").agg(F.max("own_bytes").alias("stored_bytes"))
    return rows.join(stored, "payload_digest", "left").select(
        "page_id", F.coalesce("own_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
