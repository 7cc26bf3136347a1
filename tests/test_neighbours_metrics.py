"""Neighbour search and metrics: worked fixtures and brute-force comparisons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import metrics
from kiln.plans.garment import contingency

POINTS = [[-1, 1], [-2, 2], [-3, 3], [1, 2], [2, 3], [3, 4], [4, 5]]
EXPECTED_KNN = [[0, 1, 3], [1, 0, 2], [2, 1, 0], [3, 4, 0], [4, 3, 5], [5, 4, 6], [6, 5, 4]]


def _frame(spark, pts):
    return spark.createDataFrame([(i, float(p[0]), float(p[1]), [float(v) for v in p]) for i, p in enumerate(pts)],
                                 "id long, x double, y double, v array<double>")


def _lists(edges, src="src", dst="dst"):
    out = {}
    for r in edges.orderBy(src, "rank").collect():
        out.setdefault(r[src], []).append(r[dst])
    return [out[i] for i in sorted(out)]


def _brute(pts, ids, k, include_self=True):
    out = {}
    for i, p in zip(ids, pts):
        d = np.sqrt(((pts - p) ** 2).sum(1))
        order = sorted((dd, j) for dd, j in zip(d, ids) if include_self or j != i)
        out[i] = [j for _, j in order[:k]]
    return out


def test_silhouette_fixture(spark):
    df = spark.createDataFrame([(i, [float(p)], c) for i, (p, c) in enumerate([(0, 0), (1, 0), (4, 1), (6, 1)])],
                               "id long, v array<double>, cluster int")
    r = metrics.silhouette(df, "id", "v", "cluster", 1, block_rows=2).collect()[0]
    assert r["points"] == 4 and round(r["silhouette"], 6) == 0.653734


def test_silhouette_of_single_and_equal_points_is_zero(spark):
    df = spark.createDataFrame([(1, [0.0], 0), (2, [5.0], 1), (3, [5.0], 2), (4, [5.0], 2)],
                               "id long, v array<double>, cluster int")
    r = metrics.silhouette(df, "id", "v", "cluster", 1, block_rows=2).collect()[0]
    assert r["points"] == 4 and r["silhouette"] == 0


def test_agreement_fixture(spark):
    pairs = spark.createDataFrame(list(zip([0, 0, 1, 1, 1, 1], [0, 0, 2, 2, 3, 3])), "a int, b int")
    cells = pairs.groupBy("a", "b").count()
    r = metrics.agreement_scores(cells, "a", "b").collect()[0]
    assert [round(r[k], 6) for k in ("ari", "nmi", "ami", "fm")] == [0.444444, 0.733680, 0.615385, 0.654654]


def test_contingency_fixture_includes_zeros(spark):
    df = spark.createDataFrame(list(zip("aaabbb", [1, 1, 2, 0, 1, 2])), "a string, b int")
    got = {(r["a"], r["b"]): r["count"] for r in contingency(df, "a", "b").collect()}
    assert got == {("a", 0): 0, ("a", 1): 2, ("a", 2): 1, ("b", 0): 1, ("b", 1): 1, ("b", 2): 1}


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 1)], "label int, predicted int")
    conf = metrics.confusion_counts(df, "label", "predicted")
    counts = {(r[0], r[1]): r[2] for r in conf.collect()}
    assert len(counts) == 9 and sum(counts.values()) == 4 and counts[(2, 2)] == 0
    rep = {r["class"]: r for r in metrics.classification_report(conf).collect()}
    assert rep["2"]["precision"] == 0.0 and rep["2"]["recall"] == 0.0 and rep["2"]["f1"] == 0.0
    assert rep["1"]["precision"] == pytest.approx(1 / 3) and rep["1"]["recall"] == 1.0
    assert rep["macro avg"]["support"] == 4


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 2, 4]], "v double")
    assert metrics.exact_quantile(df, "v", 0.1) == pytest.approx(1.4)
    assert metrics.exact_quantile(df, "v", 0.5) == pytest.approx(3.0)


def test_log_factorial_matches_lgamma(spark):
    import math
    df = spark.range(0, 3000, 7).select(F.col("id").alias("k"))
    got = df.select("k", metrics.log_factorial(F.col("k")).alias("v")).collect()
    for r in got:
        assert r["v"] == pytest.approx(math.lgamma(r["k"] + 1), rel=1e-12, abs=1e-12)
