"""Scanned images held as whole files, and the CSV annotations that name them."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.linalg import parts
from kiln.session import job_dir
from kiln.sources.tables import read_table
from kiln.sources.writers import write_version

# A file name and a digit, each plain or in double quotes (a doubled quote stands for one).
ANNOTATION = r'\A(?:"(?:[^"]++|"")++"|[^",]+),(?:"[0-9]"|[0-9])\z'
IMAGE_TYPE = "channels int, height int, width int, pixels array<int>"
FILES_AT_ONCE = 256
PNG_START = b"\x89PNG\r\n\x1a\n"
PNG_CHANNELS = {0: 1, 2: 3}  # colour type: grey, RGB


def read_png(content: bytes | None) -> tuple[int, int, int, np.ndarray] | None:
    """Channels, height, width and samples (plane by plane) of a PNG file, or None.

    Reads 8-bit grey and RGB images that are neither interlaced nor filtered;
    anything else, and any file that is cut short or damaged, gives None.
    """
    if not content or not content.startswith(PNG_START):
        return None
    at, header, packed, kind = len(PNG_START), None, [], b""
    while kind != b"IEND":
        if at + 12 > len(content):
            return None
        size, kind = struct.unpack_from(">I4s", content, at)
        body = content[at + 8:at + 8 + size]
        check = content[at + 8 + size:at + 12 + size]
        if len(check) < 4 or zlib.crc32(kind + body) != int.from_bytes(check, "big"):
            return None
        if kind == b"IHDR" and size == 13:
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            packed.append(body)
        at += 12 + size
    if header is None or header[2] != 8 or header[3] not in PNG_CHANNELS or any(header[4:]):
        return None
    width, height, channels = header[0], header[1], PNG_CHANNELS[header[3]]
    try:
        samples = np.frombuffer(zlib.decompress(b"".join(packed)), np.uint8)
    except zlib.error:
        return None
    if not width or not height or len(samples) != height * (1 + width * channels):
        return None
    rows = samples.reshape(height, -1)
    if rows[:, 0].any():
        return None
    planes = rows[:, 1:].reshape(height, width, channels).transpose(2, 0, 1)
    return channels, height, width, planes.ravel().astype(np.int32)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode files a few hundred at a time, as images take many times the memory of their files."""
    for batch in parts(batches, FILES_AT_ONCE):
        images = [read_png(c) or (None, None, None, None) for c in batch.column("content").to_pylist()]
        *sizes, pixels = zip(*images)
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_name"), *[pa.array(s, pa.int32()) for s in sizes], pa.array(pixels, pa.list_(pa.int32()))],
            ["file_name", "channels", "height", "width", "pixels"])


def reconcile_annotations(annotations: DataFrame, files: DataFrame) -> DataFrame:
    """Every annotation with its decoded image, or the reason why it has none.

    ``annotations`` has ``line_id`` and ``line``, one CSV record each; ``files``
    has ``file_id``, ``file_name`` and ``content``. ``status`` is ``bad_line``,
    ``missing_file``, ``unreadable_file`` or ``ok``. Names match exactly; of files
    sharing a name the smallest id counts. The ``line`` is kept.
    """
    fields = F.from_csv("line", "file_name string, label string", {"escape": '"'})
    lines = annotations.select("line_id", "line", F.coalesce(F.col("line").rlike(ANNOTATION), F.lit(False)).alias("good"))
    good = lines.filter("good").select("line_id", "line", fields.alias("f")).select(
        "line_id", "line", "f.file_name", F.col("f.label").cast("int").alias("label"))
    bad = lines.filter("NOT good").select("line_id", "line", F.lit("bad_line").alias("status"))

    first = Window.partitionBy("file_name").orderBy("file_id")
    images = (files.select("file_name", "file_id", "content").withColumn("place", F.row_number().over(first))
              .filter("place = 1").select("file_name", "content").mapInArrow(_decode, f"file_name string, {IMAGE_TYPE}")
              .withColumn("found", F.lit(True)))
    status = (F.when(F.col("found").isNull(), "missing_file")
              .when(F.col("channels").isNull(), "unreadable_file").otherwise("ok"))
    return (good.join(images, "file_name", "left")
            .select("line_id", "line", "file_name", "label", status.alias("status"), "channels", "height", "width", "pixels")
            .unionByName(bad, allowMissingColumns=True))


def reconcile_image_annotations(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Account for every annotation of the scans; unusable ones are also written with their line and reason."""
    rows = reconcile_annotations(read_table(spark, base_dir, "scan_annotations"), read_table(spark, base_dir, "scan_files"))
    write_version(rows.filter("status <> 'ok'").select("line_id", "line", "status"),
                  f"{out_root or job_dir(spark, 'reconcile_image_annotations')}/unusable")
    return rows.drop("line")
