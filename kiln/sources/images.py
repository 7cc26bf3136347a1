"""Garment image table: distinct images, validity rules, split loading, annotated files.

An image is one ``image_id`` (rows sharing an id are copies). It is *valid*
when its label is 0..9 and its pixel array holds exactly 784 values in 0..255.
Jobs that only need well-formed pixels use :func:`well_formed`, which checks the
array length but not the label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.linalg import parts
from kiln.session import job_dir
from kiln.sources.tables import read_table
from kiln.sources.writers import write_version

SIDE = 28
PIXELS = SIDE * SIDE
CLASSES = 10
SPLITS = ("train", "test")

# Garment class names by label code 0..9.
CLASS_NAMES = ["tunic", "slacks", "sweater", "gown", "parka", "clog", "blouse", "trainer",
               "satchel", "boot"]
FOOTWEAR = (5, 7, 9)


def distinct_images(df: DataFrame) -> DataFrame:
    """One row per image_id (copies are identical)."""
    return df.dropDuplicates(["image_id"])


def well_formed(df: DataFrame) -> DataFrame:
    """Distinct images whose pixel array has exactly 784 values."""
    return distinct_images(df).filter(F.size("pixels") == PIXELS)


def invalid_reason() -> F.Column:
    in_range = F.forall("pixels", lambda v: v.isNotNull() & (v >= 0) & (v <= 255))
    return (F.when(F.col("label").isNull(), F.lit("null label"))
            .when((F.col("label") < 0) | (F.col("label") >= CLASSES), F.lit("label out of range"))
            .when(F.size("pixels") != PIXELS, F.lit("wrong pixel count"))
            .when(~in_range, F.lit("pixel out of range")))


def classify_split(images: DataFrame, split: str) -> DataFrame:
    """Distinct images of ``split`` with a ``reason`` (null when valid)."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")
    return (distinct_images(images.filter(F.col("split") == F.lit(split)))
            .withColumn("reason", invalid_reason()))


def valid_split(images: DataFrame, split: str) -> DataFrame:
    """Valid images of ``split``: image_id, label, pixels."""
    return (classify_split(images, split).filter(F.col("reason").isNull())
            .select("image_id", "label", "pixels"))


def valid_labels(images: DataFrame, split: str) -> DataFrame:
    """``image_id`` and ``label`` of the valid images of ``split``; pixels are only looked at where they lie."""
    judged = images.filter(F.col("split") == F.lit(split)).select("image_id", "label", invalid_reason().alias("reason"))
    return distinct_images(judged).filter(F.col("reason").isNull()).select("image_id", "label")


def _pack(batches):
    """Lists of 784 pixels as one byte each; null where a pixel is missing or not in 0..255, and where the list is null."""
    for batch in parts(batches):
        pixels = batch.column("pixels")
        values = pixels.flatten().fill_null(-1).to_numpy().reshape(-1, PIXELS)
        good = np.zeros(len(pixels), dtype=bool)
        good[pixels.is_valid().to_numpy(zero_copy_only=False)] = ((values >= 0) & (values <= 255)).all(axis=1)
        ends = np.cumsum([0, *pixels.is_valid().to_numpy(zero_copy_only=False) * PIXELS], dtype=np.int32)
        filled = pa.Array.from_buffers(pa.binary(), len(pixels), [None, pa.py_buffer(ends), pa.py_buffer(values.astype(np.uint8))])
        yield pa.RecordBatch.from_arrays([batch.column("image_id"), batch.column("label"),
                                          pc.if_else(pa.array(good), filled, None)], ["image_id", "label", "pixels"])


def packed_split(images: DataFrame, split: str) -> DataFrame:
    """Valid images of ``split`` as in :func:`valid_split`, their pixels as a binary value of one byte each.

    They are packed before copies are removed, so that an image takes 784 bytes
    wherever it is sent or kept, not four times as many.
    """
    usable = F.when(F.col("label").between(0, CLASSES - 1) & (F.size("pixels") == PIXELS), F.col("pixels")).alias("pixels")
    rows = images.filter(F.col("split") == F.lit(split)).select("image_id", "label", usable)
    return distinct_images(rows.mapInArrow(_pack, "image_id long, label int, pixels binary")).filter(F.col("pixels").isNotNull())


def load_garment_split(spark: SparkSession, base_dir: str, split: str = "train",
                       out_root: str | None = None) -> DataFrame:
    """Valid labelled images of one split; the rest are written to quarantine with a reason."""
    rows = classify_split(read_table(spark, base_dir, "garment_images"), split)
    root = out_root or job_dir(spark, "load_garment_split")
    write_version(rows.filter(F.col("reason").isNotNull()), f"{root}/quarantine/{split}")
    return rows.filter(F.col("reason").isNull()).select("image_id", "label", "pixels")


def train_test(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    images = read_table(spark, base_dir, "garment_images")
    return valid_split(images, "train"), valid_split(images, "test")


def packed_train_test(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    images = read_table(spark, base_dir, "garment_images")
    return packed_split(images, "train"), packed_split(images, "test")


def _bytes_to_ints(data):
    """Arrow-batched decode of image bytes to unsigned ints."""
    import pandas as pd
    return pd.Series([np.frombuffer(b, dtype=np.uint8).astype(np.int32) if b is not None else None
                      for b in data])


def read_annotated_images(spark: SparkSession, annotations_csv: str, image_dir: str) -> DataFrame:
    """Join an annotation CSV (file name, label) to the image files it names, decoded.

    The CSV (with a header) names a file in its first column and gives its
    label in the second. Files are decoded by Spark's image source (pixel bytes
    in BGR order for colour images); the bytes become an int array in a
    vectorised Arrow UDF, after the join, as bytes take a quarter of the room.
    Output: file, label, height, width, channels, pixels and problem, one row per annotation: ``missing file`` or ``unreadable image`` where
    there are no pixels, else null.
    """
    decode = F.pandas_udf(_bytes_to_ints, T.ArrayType(T.IntegerType()))
    ann = spark.read.option("header", "true").option("mode", "FAILFAST").csv(annotations_csv)
    file_col, label_col = ann.columns[0], ann.columns[1]
    ann = ann.select(F.trim(F.col(file_col)).alias("file"),
                     F.col(label_col).cast("int").alias("label"))
    imgs = spark.read.format("image").option("dropInvalid", "false").load(image_dir).select(
        F.element_at(F.split("image.origin", "/"), -1).alias("file"), F.col("image.height").alias("height"),
        F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"))
    found, readable = F.col("height").isNotNull(), F.col("height") > 0
    joined = ann.join(imgs, "file", "left").withColumn("pixels", decode("data"))
    return joined.select("file", "label", *[F.when(readable, F.col(c)).alias(c) for c in ("height", "width", "channels", "pixels")],
                         F.when(~found, "missing file").when(~readable, "unreadable image").alias("problem"))


def label_name(label: F.Column) -> F.Column:
    """Class name for a label code; null for null or unlisted codes."""
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return F.when((label >= 0) & (label < CLASSES), F.element_at(names, (label + 1).cast("int")))


IMAGE_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])
