"""Garment image preparation: labels, pixel statistics and transforms, folds, PCA.

Pixel arrays are processed with Spark's higher-order array functions
(``transform``, ``zip_with``, ``aggregate``) so per-row work stays in the JVM.
Statistics fitted on training images (784 means and deviations, PCA loadings)
are bounded by the image size, so they are brought to the driver once and
applied as literal arrays. Whole-table reductions over the 784 positions run
as per-task NumPy partials on Arrow batches (see ``kiln.operators.linalg``).
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import linalg, ranking
from kiln.operators.ranking import seeded_uniform_sql
from kiln.sources.images import (CLASS_NAMES, PIXELS, distinct_images, label_name,
                                 load_garment_split, valid_split, well_formed)
from kiln.sources.tables import read_table

log = logging.getLogger(__name__)

_WELL_FORMED_SQL = "(SELECT DISTINCT * FROM garment_images WHERE len(pixels) = 784)"
_VALID_TRAIN_SQL = ("(SELECT DISTINCT image_id, label, pixels FROM garment_images WHERE split = 'train' "
                    "AND label BETWEEN 0 AND 9 AND len(pixels) = 784 "
                    "AND list_bool_and([p IS NOT NULL AND p BETWEEN 0 AND 255 FOR p IN pixels]))")
_VALID_TEST_SQL = _VALID_TRAIN_SQL.replace("'train'", "'test'")


def _images(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "garment_images")


def _train_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct training images with 784 values (labels not checked)."""
    return well_formed(_images(spark, base_dir).filter(F.col("split") == "train"))


# ---------------------------------------------------------------- loading and labels

LOAD_GARMENT_SPLIT_SQL = f"SELECT image_id, label, pixels FROM {_VALID_TRAIN_SQL}"


def load_garment_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid training images (the 'train' split of :func:`load_garment_split`)."""
    return load_garment_split(spark, base_dir, "train")


DECODE_GARMENT_LABELS_SQL = (
    "SELECT DISTINCT image_id, label, CASE label "
    + " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(CLASS_NAMES))
    + " END AS label_name FROM garment_images")


def decode_garment_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class name of each image's label code; null for null or unlisted codes."""
    d = distinct_images(_images(spark, base_dir)).select("image_id", "label")
    return d.select("image_id", "label", label_name(F.col("label")).alias("label_name"))


# ---------------------------------------------------------------- pixel statistics

PIXEL_FEATURE_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT image_id, pixels FROM garment_images WHERE split = 'train' AND len(pixels) = 784),
     u AS (SELECT unnest(range(784)) AS position, unnest(pixels) AS v FROM d)
SELECT CAST(position AS INTEGER) AS position, avg(v) AS mean, stddev_pop(v) AS std FROM u GROUP BY 1
"""


def position_stats(images: DataFrame, col: str = "pixels") -> DataFrame:
    """Per array position: mean and population standard deviation (map-side partial aggregates)."""
    pos = images.select(F.posexplode(col).alias("position", "v"))
    return (pos.groupBy("position")
            .agg(F.avg(F.col("v").cast("double")).alias("mean"),
                 F.stddev_pop(F.col("v").cast("double")).alias("std"))
            .select(F.col("position").cast("int"), "mean", "std"))


def pixel_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation of each of the 784 positions over training images."""
    return position_stats(_train_pixels(spark, base_dir))


TOTAL_PIXEL_INTENSITY_SQL = f"""
SELECT COUNT(*) AS images, CAST(COALESCE(SUM(list_sum(pixels)), 0) AS BIGINT) AS total
FROM {_WELL_FORMED_SQL}
"""


def total_pixel_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of well-formed distinct images and the exact sum of all their pixels."""
    d = well_formed(_images(spark, base_dir))
    row_sum = F.aggregate("pixels", F.lit(0).cast("long"), lambda acc, v: acc + v.cast("long"))
    return d.agg(F.count(F.lit(1)).alias("images"),
                 F.coalesce(F.sum(row_sum), F.lit(0)).cast("long").alias("total"))


# ---------------------------------------------------------------- per-image transforms

SCALE_PIXELS_SQL = f"""
SELECT image_id, [p / 255.0 FOR p IN pixels] AS scaled,
       [(p / 255.0 - 0.5) / 0.5 FOR p IN pixels] AS normalized
FROM {_WELL_FORMED_SQL}
"""


def scale_pixels(spark: SparkSession, base_dir: str, mean: float = 0.5, std: float = 0.5) -> DataFrame:
    """Pixels to [0, 1] and normalised with the given mean and deviation."""
    d = well_formed(_images(spark, base_dir))
    scaled = F.transform("pixels", lambda v: v.cast("double") / 255.0)
    normalized = F.transform("pixels", lambda v: (v.cast("double") / 255.0 - mean) / std)
    return d.select("image_id", scaled.alias("scaled"), normalized.alias("normalized"))


BINARIZE_PIXELS_SQL = f"""
SELECT image_id, [CAST(CASE WHEN p / 255.0 > 0.5 THEN 1 ELSE 0 END AS INTEGER) FOR p IN pixels] AS binary
FROM {_WELL_FORMED_SQL}
"""


def binarize_pixels(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """1 where the scaled pixel is strictly above the threshold, else 0."""
    d = well_formed(_images(spark, base_dir))
    binary = F.transform("pixels", lambda v: F.when(v.cast("double") / 255.0 > threshold, 1).otherwise(0))
    return d.select("image_id", binary.alias("binary"))


STANDARDIZE_PIXELS_SQL = f"""
WITH d AS (SELECT DISTINCT image_id, pixels FROM garment_images WHERE split = 'train' AND len(pixels) = 784),
     u AS (SELECT unnest(range(784)) AS position, unnest(pixels) AS v FROM d),
     st AS (SELECT list(avg_v ORDER BY position) AS m, list(sd ORDER BY position) AS s
            FROM (SELECT position, avg(v) AS avg_v, stddev_pop(v) AS sd FROM u GROUP BY 1))
SELECT g.image_id, g.split,
       [CASE WHEN st.s[i] = 0 THEN 0.0 ELSE (g.pixels[i] - st.m[i]) / st.s[i] END
        FOR i IN range(1, 785)] AS features
FROM {_WELL_FORMED_SQL} g, st
"""


def _stats_arrays(stats: DataFrame) -> tuple[list[float], list[float]]:
    rows = sorted(stats.collect(), key=lambda r: r["position"])
    return [float(r["mean"]) for r in rows], [float(r["std"]) for r in rows]


def standardize_with(df: DataFrame, col: str, means: list[float], stds: list[float]) -> F.Column:
    """(x - mean) / std per position with literal fitted arrays; 0 where std is 0."""
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in stds])
    centred = F.zip_with(col, m, lambda x, mu: x.cast("double") - mu)
    return F.zip_with(centred, s, lambda c, sd: F.when(sd == 0, F.lit(0.0)).otherwise(c / sd))


def standardize_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard scaling fitted on training images, applied to every image."""
    means, stds = _stats_arrays(pixel_feature_stats(spark, base_dir))
    d = well_formed(_images(spark, base_dir))
    return d.select("image_id", "split", standardize_with(d, "pixels", means, stds).alias("features"))


NORMALIZE_PIXELS_SQL = f"""
SELECT image_id,
       CASE WHEN list_sum([abs(p) FOR p IN pixels]) = 0 THEN [0.0 FOR p IN pixels]
            ELSE [p / list_sum([abs(q) FOR q IN pixels]) FOR p IN pixels] END AS l1,
       CASE WHEN list_sum([p * p FOR p IN pixels]) = 0 THEN [0.0 FOR p IN pixels]
            ELSE [p / sqrt(list_sum([CAST(q AS DOUBLE) * q FOR q IN pixels])) FOR p IN pixels] END AS l2
FROM {_WELL_FORMED_SQL}
"""


def row_norm(col: str, p: int) -> F.Column:
    """L1 (p=1) or L2 (p=2) norm of an array column."""
    if p == 1:
        return F.aggregate(col, F.lit(0.0), lambda acc, v: acc + F.abs(v.cast("double")))
    if p == 2:
        return F.sqrt(F.aggregate(col, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))
    raise ValueError("p must be 1 or 2")


def divide_by(col: str, norm_col: str) -> F.Column:
    """Each element divided by a per-row norm column; an all-zero row stays zero."""
    norm = F.col(norm_col)
    return F.transform(col, lambda v: F.when(norm == 0, F.lit(0.0)).otherwise(v.cast("double") / norm))


def normalize_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each image divided by its L1 and by its L2 norm.

    The norms are computed once per row as columns; the element-wise division
    then refers to them, so each row costs O(784).
    """
    d = well_formed(_images(spark, base_dir))
    with_norms = d.select("image_id", "pixels", row_norm("pixels", 1).alias("__n1"),
                          row_norm("pixels", 2).alias("__n2"))
    return with_norms.select("image_id", divide_by("pixels", "__n1").alias("l1"),
                             divide_by("pixels", "__n2").alias("l2"))


ONE_HOT_GARMENT_LABELS_SQL = """
WITH d AS (SELECT DISTINCT image_id, label FROM garment_images WHERE label IS NOT NULL),
     c AS (SELECT list_sort(list(DISTINCT label)) AS cls FROM d)
SELECT d.image_id, [CAST(CASE WHEN x = d.label THEN 1 ELSE 0 END AS INTEGER) FOR x IN c.cls] AS one_hot
FROM d, c
"""


def one_hot(label: F.Column, classes: list) -> F.Column:
    """Indicator array over the given sorted classes."""
    return F.array(*[F.when(label == F.lit(c), 1).otherwise(0) for c in classes])


def one_hot_garment_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot label vectors over the distinct labels seen, ascending."""
    d = distinct_images(_images(spark, base_dir)).filter(F.col("label").isNotNull()).select("image_id", "label")
    classes = sorted(r[0] for r in d.select("label").distinct().collect())
    return d.select("image_id", one_hot(F.col("label"), classes).alias("one_hot"))


# ---------------------------------------------------------------- cross products

PIXEL_GRAM_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT image_id, pixels FROM garment_images WHERE split = 'train' AND len(pixels) = 784),
     nz AS (SELECT image_id, pos, v FROM (SELECT image_id, unnest(range(784)) AS pos, unnest(pixels) AS v FROM d)
            WHERE v <> 0),
     prod AS (SELECT a.pos AS i, b.pos AS j, SUM(CAST(a.v AS BIGINT) * b.v) AS value
              FROM nz a JOIN nz b ON a.image_id = b.image_id GROUP BY 1, 2),
     grid AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j
              FROM range(784) t1(i), range(784) t2(j))
SELECT grid.i, grid.j, CAST(COALESCE(prod.value, 0) AS BIGINT) AS value
FROM grid LEFT JOIN prod ON prod.i = grid.i AND prod.j = grid.j
"""


def pixel_gram_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact X^T X over training images: all 784 x 784 cells as (i, j, value)."""
    return linalg.gram_cells(_train_pixels(spark, base_dir), "pixels", PIXELS)


# ---------------------------------------------------------------- positions and folds

MAKE_IMAGE_BATCHES_SQL = f"""
SELECT image_id, CAST((row_number() OVER (ORDER BY image_id) - 1) // 64 AS BIGINT) AS batch,
       CAST((row_number() OVER (ORDER BY image_id) - 1) % 64 AS INTEGER) AS position
FROM {_VALID_TRAIN_SQL}
"""


def make_image_batches(spark: SparkSession, base_dir: str, size: int = 64) -> DataFrame:
    """Valid training images cut into fixed-size batches in id order."""
    train = valid_split(_images(spark, base_dir), "train").select("image_id")
    return ranking.fixed_batches(train, ["image_id"], size).select("image_id", "batch", "position")


KFOLD_ASSIGN_SQL = f"""
WITH r AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS pos, COUNT(*) OVER () AS n
           FROM {_VALID_TRAIN_SQL}),
     q AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT image_id, CAST(CASE WHEN pos < rem * (q + 1) THEN pos // (q + 1)
                          ELSE rem + (pos - rem * (q + 1)) // q END AS INTEGER) AS fold
FROM q
"""


def kfold_assign(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Contiguous, unshuffled k folds of the valid training images in id order."""
    train = valid_split(_images(spark, base_dir), "train").select("image_id")
    return ranking.kfold(train, ["image_id"], k).select("image_id", "fold")


STRATIFIED_SEED = 0

STRATIFIED_KFOLD_ASSIGN_SQL = f"""
SELECT image_id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY {seeded_uniform_sql(STRATIFIED_SEED, 'image_id')},
                                image_id) - 1) % 5 AS INTEGER) AS fold
FROM {_VALID_TRAIN_SQL}
"""


def stratified_kfold_assign(spark: SparkSession, base_dir: str, k: int = 5,
                            seed: int = STRATIFIED_SEED) -> DataFrame:
    """Folds whose per-class counts differ by at most one (seeded, partition independent)."""
    train = valid_split(_images(spark, base_dir), "train").select("image_id", "label")
    return ranking.stratified_kfold(train, "image_id", "label", k, seed).select("image_id", "label", "fold")


POSITIONAL_SPLIT_IMAGES_SQL = f"""
SELECT image_id, CASE WHEN row_number() OVER (ORDER BY image_id) <= 5000 THEN 'fit' ELSE 'holdout' END AS part
FROM {_VALID_TRAIN_SQL}
"""


def positional_split_images(spark: SparkSession, base_dir: str, n: int = 5000) -> DataFrame:
    """The first n valid training images by id are 'fit', the rest 'holdout'."""
    train = valid_split(_images(spark, base_dir), "train").select("image_id")
    return ranking.positional_split(train, ["image_id"], n).select("image_id", "part")


# ---------------------------------------------------------------- contingency

LABEL_CONTINGENCY_SQL = f"""
WITH d AS (SELECT image_id, label, CAST(floor(list_sum(pixels) / 10000) AS BIGINT) AS band
           FROM {_WELL_FORMED_SQL} WHERE label IS NOT NULL),
     l AS (SELECT DISTINCT label FROM d), b AS (SELECT DISTINCT band FROM d),
     c AS (SELECT label, band, COUNT(*) AS n FROM d GROUP BY 1, 2)
SELECT l.label, b.band, COALESCE(c.n, 0) AS count
FROM l, b LEFT JOIN c ON c.label = l.label AND c.band = b.band
"""


def brightness_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled well-formed images with band = floor(pixel sum / 10000)."""
    d = well_formed(_images(spark, base_dir)).filter(F.col("label").isNotNull())
    total = F.aggregate("pixels", F.lit(0).cast("long"), lambda acc, v: acc + v.cast("long"))
    return d.select("image_id", "label", F.floor(total / 10000).cast("long").alias("band"))


def contingency(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every (a, b) pair of observed values, zeros included.

    A pivot on ``b`` produces the complete grid in one aggregate (the pivot
    values are the distinct b values, a small set), then it is unpivoted back.
    """
    wide = df.groupBy(a).pivot(b).count().fillna(0)
    value_cols = [c for c in wide.columns if c != a]
    if not value_cols:
        return df.select(a, b).limit(0).withColumn("count", F.lit(0).cast("long"))
    long = wide.unpivot([a], value_cols, b, "count")
    b_type = dict(df.dtypes)[b]
    return long.select(a, F.col(b).cast(b_type).alias(b), F.col("count").cast("long").alias("count"))


def label_contingency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image counts for every (label, brightness band) pair, zeros included."""
    return contingency(brightness_bands(spark, base_dir), "label", "band")


# ---------------------------------------------------------------- principal components

def _pca_fit(spark: SparkSession, base_dir: str, k: int):
    train = _train_pixels(spark, base_dir)
    n, mean, scatter = linalg.moments(train, "pixels", PIXELS)
    vals, ratio, vecs = linalg.pca_from_moments(n, scatter, k)
    return mean, vals, ratio, vecs


def pca_garment(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Leading principal components of the training images (covariance with n - 1)."""
    _, vals, ratio, vecs = _pca_fit(spark, base_dir, k)
    return linalg.components_frame(spark, vals, ratio, vecs)


def pca_project_garment(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every well-formed image projected on the training components (centred by the training mean).

    The projection is a (rows x 784) @ (784 x k) product per Arrow batch; the
    mean and loadings (784 x k numbers) travel with the task closure.
    """
    mean, _, _, vecs = _pca_fit(spark, base_dir, k)
    d = well_formed(_images(spark, base_dir)).select("image_id", "split", "pixels")
    return linalg.project_rows(d, "pixels", PIXELS, mean, vecs, ["image_id", "split"], "coordinates")


def randomized_pca_garment(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 7) -> DataFrame:
    """Approximate leading components by a randomised range finder with power iterations."""
    train = _train_pixels(spark, base_dir)
    vals, ratio, vecs = linalg.randomized_pca(train, "pixels", PIXELS, k, seed)
    return linalg.components_frame(spark, vals, ratio, vecs)
