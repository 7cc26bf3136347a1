"""Annotated scans: CSV records, PNG files and the reasons for unusable annotations."""

from __future__ import annotations

import os
import struct
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from kiln.sources import scans
from kiln.sources.scans import read_png, reconcile_annotations, reconcile_image_annotations
from kiln.sources.writers import read_latest


def png(width: int, height: int, channels: int, samples: bytes) -> bytes:
    """An unfiltered 8-bit PNG file of interleaved samples."""
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    step = width * channels
    rows = b"".join(b"\0" + samples[y * step:(y + 1) * step] for y in range(height))
    head = struct.pack(">IIBBBBB", width, height, 8, 0 if channels == 1 else 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


GREY, COLOUR = png(2, 1, 1, bytes([7, 255])), png(2, 1, 3, bytes([1, 2, 3, 4, 5, 6]))


def test_png_cut_anywhere_is_unreadable():
    assert read_png(GREY)[3].tolist() == [7, 255]
    assert all(read_png(GREY[:n]) is None for n in range(len(GREY)))


def test_every_annotation_is_accounted_for(spark):
    # Made-up annotation lines, some of them deliberately malformed.
    lines = ['a.png,3', '"b, ""x"".png","4"', 'A.png,3', 'cut.png,1', 'a.png,5', None, '', ' ', 'a.png', 'a.png,12',
             'a.png,x', ',3', '"",3', '"a.png,3', 'a"b.png,3', '"a.png" ,3', 'a.png,3,4', 'a.png,3\n']
    annotations = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    files = spark.createDataFrame([(5, "a.png", COLOUR), (2, "a.png", GREY), (3, 'b, "x".png', COLOUR), (4, "cut.png", GREY[:-3])],
                                  "file_id long, file_name string, content binary")
    rows = {r.line_id: r for r in reconcile_annotations(annotations, files).collect()}
    assert len(rows) == len(lines)
    assert [rows[i].status for i in range(5)] == ["ok", "ok", "missing_file", "unreadable_file", "ok"]
    assert {rows[i].status for i in range(5, len(lines))} == {"bad_line"}
    assert (rows[0].label, rows[0].channels, rows[0].height, rows[0].width, rows[0].pixels) == (3, 1, 1, 2, [7, 255])
    assert (rows[1].file_name, rows[1].channels, rows[1].pixels) == ('b, "x".png', 3, [1, 4, 2, 5, 3, 6])
    assert rows[3].pixels is None and rows[5].file_name is None


def test_unusable_annotations_are_written(spark, tiny, tmp_path):
    rows = reconcile_image_annotations(spark, tiny, str(tmp_path))
    assert rows.count() == spark.read.parquet(os.path.join(tiny, "scan_annotations.parquet")).count()
    assert rows.filter((F.col("status") == "ok") & (F.size("pixels") != F.expr("channels * height * width"))).count() == 0
    assert read_latest(spark, str(tmp_path / "unusable")).count() == rows.filter("status <> 'ok'").count()


def test_files_are_decoded_in_small_pieces():
    """Made-up files, none of them an image: each still gives a row."""
    names = [f"{i}.png" for i in range(600)]
    batch = pa.RecordBatch.from_arrays([pa.array(names), pa.array([b"no image", None] * 300)], ["file_name", "content"])
    found = list(scans._decode([batch]))
    assert max(b.num_rows for b in found) <= scans.FILES_AT_ONCE
    assert [n for b in found for n in b.column("file_name").to_pylist()] == names
    assert all(b.column("pixels").null_count == b.num_rows for b in found)
