"""Training samples from annotated scans, and scans classified by a network or any other model."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import dense, gradient
from kiln.plans.networks import train_garment_mlp
from kiln.session import job_dir
from kiln.sources.images import CLASSES, SIDE
from kiln.sources.scans import reconcile_annotations
from kiln.sources.tables import read_table
from kiln.sources.writers import write_version

ImageTransform = Callable[[Column, Column, Column, Column], Column]


def channel_mean(pixels: Column, channels: Column, plane: Column, place: Column) -> Column:
    """Mean over the channels of the value at ``place`` of each plane of ``plane`` values."""
    total = F.aggregate(F.sequence(F.lit(0), channels - 1), F.lit(0.0), lambda sum_, c: sum_ + F.get(pixels, c * plane + place))
    return total / channels


def cut_or_pad(side: int = SIDE) -> ImageTransform:
    """Grey values in [0, 1] of the upper left ``side`` x ``side`` pixels, 0 where the image has none."""
    def transform(pixels: Column, channels: Column, height: Column, width: Column) -> Column:
        def value(place: Column) -> Column:
            row, column = F.floor(place / side).cast("int"), place % side
            inside = (row < height) & (column < width)
            return F.when(inside, channel_mean(pixels, channels, height * width, row * width + column) / 255).otherwise(0.0)

        return F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), value)

    return transform


def one_hot(label: Column) -> Column:
    """1 at the label's index, 0 elsewhere."""
    return F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda i: (i == label).cast("double"))


def training_samples(images: DataFrame, image_transform: ImageTransform = cut_or_pad(),
                     label_transform: Callable[[Column], Column] = one_hot) -> DataFrame:
    """Features and target of every usable image, by transforms that the caller may replace."""
    parts = [F.col(c) for c in ("pixels", "channels", "height", "width")]
    return images.filter("status = 'ok'").select(
        "line_id", "file_name", "label", image_transform(*parts).alias("features"), label_transform(F.col("label")).alias("target"))


def scan_training_set(spark: SparkSession, base_dir: str, **transforms) -> DataFrame:
    """The annotated scans as 28 x 28 grey samples with one-hot targets."""
    images = reconcile_annotations(read_table(spark, base_dir, "scan_annotations"), read_table(spark, base_dir, "scan_files"))
    return training_samples(images, **transforms)


def apply_model(rows: DataFrame, load: Callable[[], Callable], features: str, width: int, output: str = "scores",
                batch: int = 1024) -> DataFrame:
    """Add what a model says of each row's ``features``, an array of ``width`` numbers.

    ``load`` returns a function from a NumPy matrix to a matrix with a row of scores each. It runs
    once in each worker process, not per batch, and may read a model of any kind. Null
    features aren't allowed.
    """
    predict = predict_batch_udf(load, return_type=T.ArrayType(T.DoubleType()), batch_size=batch, input_tensor_shapes=[[width]])
    # Else the planner would repeat the model for every use of its scores.
    return rows.withColumn(output, predict.asNondeterministic()(features))


def scan_label_audit(spark: SparkSession, base_dir: str, epochs: int = 10) -> DataFrame:
    """Every annotated scan with the class that a network trained on the garment images sees in it.

    ``conflicting`` marks files whose annotations disagree. Annotations take no part in training.
    """
    _, path = train_garment_mlp(spark, base_dir, [128], "adam", 0.001, 32, epochs, 5, "scan_label_audit")
    weights = spark.sparkContext.broadcast(gradient.load_weights(spark, path))

    def load():
        return lambda x: dense.softmax(dense.mlp_forward(weights.value, np.asarray(x, dtype=np.float64))[0])

    root = job_dir(spark, "scan_label_audit")
    samples = write_version(scan_training_set(spark, base_dir).select("line_id", "file_name", "label", "features"), f"{root}/samples")
    scored = apply_model(spark.read.parquet(samples), load, "features", SIDE * SIDE, "probabilities")
    same = Window.partitionBy("file_name")
    best = F.array_max("probabilities")
    result = scored.select("line_id", "file_name", "label", (F.array_position("probabilities", best) - 1).cast("int").alias("predicted"),
                           best.alias("probability")).withColumn("conflicting", F.min("label").over(same) < F.max("label").over(same))
    return spark.read.parquet(write_version(result, f"{root}/scans"))
