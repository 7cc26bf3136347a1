"""Moments, principal components and distributed ranking against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import linalg, ranking


def _matrix_frame(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id long, v array<double>")


def test_moments_and_pca_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    n, mean, scatter = linalg.moments(_matrix_frame(spark, x).repartition(5), "v", 6)
    assert n == 300
    assert np.allclose(mean, x.mean(0))
    assert np.allclose(scatter / (n - 1), np.cov(x, rowvar=False))
    vals, ratio, vecs = linalg.pca_from_moments(n, scatter, 3)
    ev, evec = np.linalg.eigh(np.cov(x, rowvar=False))
    assert np.allclose(vals, ev[::-1][:3])
    assert np.allclose(ratio, ev[::-1][:3] / ev.sum())
    for c in range(3):
        assert abs(abs(vecs[:, c] @ evec[:, ::-1][:, c]) - 1) < 1e-8
        assert vecs[np.argmax(np.abs(vecs[:, c])), c] > 0


def test_merged_moments_equal_whole(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 4))
    whole = linalg.moments(_matrix_frame(spark, x), "v", 4)
    a = linalg.moments(_matrix_frame(spark, x[:70]), "v", 4)
    b = linalg.moments(_matrix_frame(spark, x[70:]), "v", 4)
    merged = linalg.merge_moments(a, b)
    assert merged[0] == whole[0] and np.allclose(merged[1], whole[1]) and np.allclose(merged[2], whole[2])


def test_gram_cells_are_exact_integers(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 256, (50, 5))
    df = spark.createDataFrame([(i, [int(v) for v in r]) for i, r in enumerate(x)], "id long, v array<int>")
    got = {(r["i"], r["j"]): r["value"] for r in linalg.gram_cells(df, "v", 5).collect()}
    want = x.T.astype(np.int64) @ x
    assert got == {(i, j): int(want[i, j]) for i in range(5) for j in range(5)}


def test_randomized_pca_is_close(spark):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    x = (rng.normal(size=(400, 20)) * np.linspace(10, 0.5, 20)) @ basis.T
    df = _matrix_frame(spark, x)
    vals, ratio, vecs = linalg.randomized_pca(df, "v", 20, 3, seed=1)
    n, _, scatter = linalg.moments(df, "v", 20)
    evals, eratio, evecs = linalg.pca_from_moments(n, scatter, 3)
    assert np.allclose(ratio, eratio, rtol=0.02)
    assert all(abs(vecs[:, c] @ evecs[:, c]) > 0.99 for c in range(3))
    assert np.allclose(vecs.T @ vecs, np.eye(3), atol=1e-6)


def test_global_rank_is_a_dense_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(7)
    ranked = ranking.global_rank(df, ["k"], buckets=9)
    rows = sorted((r["k"], r["rank"]) for r in ranked.collect())
    assert [r for _, r in rows] == list(range(5000))


def test_folds_splits_and_samples(spark):
    df = spark.range(0, 103).select(F.col("id").alias("image_id"), (F.col("id") % 3).cast("int").alias("label"))
    sizes = sorted(r[1] for r in ranking.kfold(df, ["image_id"], 5).groupBy("fold").count().collect())
    assert sizes == [20, 20, 21, 21, 21]
    folds = ranking.kfold(df, ["image_id"], 5).orderBy("image_id").collect()
    assert [r["fold"] for r in folds] == sorted(r["fold"] for r in folds)
    strat = ranking.stratified_kfold(df, "image_id", "label", 5, seed=3)
    per = strat.groupBy("label", "fold").count().collect()
    for lab in range(3):
        counts = [r["count"] for r in per if r["label"] == lab]
        assert max(counts) - min(counts) <= 1
    split = ranking.seeded_split(df, "image_id", 0.2, 42)
    chosen = {r["image_id"] for r in split.filter(F.col("subset") == "validation").collect()}
    assert len(chosen) == math.ceil(103 * 0.2)
    again = {r["image_id"] for r in ranking.seeded_split(df.repartition(4), "image_id", 0.2, 42)
             .filter(F.col("subset") == "validation").collect()}
    other = {r["image_id"] for r in ranking.seeded_split(df, "image_id", 0.2, 43)
             .filter(F.col("subset") == "validation").collect()}
    assert chosen == again and chosen != other
    draws = ranking.sample_with_replacement(df, "image_id", 500, 7).collect()
    assert sorted(r["draw"] for r in draws) == list(range(500))
    assert {r["image_id"] for r in draws} <= set(range(103))
