"""Model fixtures from the published definitions: fits, SVMs, trees, outlier detectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import linear, newton, proximal, trees
from kiln.plans import contract_models
from kiln.plans.contract_models import elliptic_envelope, isolation_forest, polynomial_features, polynomial_fit
from kiln.plans.garment_models import FourierMap, fourier_features, fourier_weights

from .helpers import assert_matches_sql


@pytest.mark.parametrize("name", ["LINEAR_REGRESSION_PAYMENTS", "POLYNOMIAL_FEATURES_CONTRACTS",
                                  "MINMAX_SCALE_CONTRACT_TERMS", "COVARIANCE_AXES_BY_RENTER_TYPE"])
def test_contract_term_jobs_match_sql(spark, tiny, name):
    job = getattr(contract_models, name.lower())
    assert_matches_sql(job(spark, tiny), tiny, getattr(contract_models, f"{name}_SQL"))


def test_polynomial_fixtures(spark):
    df = spark.createDataFrame([(float(t), float(3 - 2 * t + t * t - t ** 3)) for t in range(5)], "t double, y double")
    assert np.allclose(polynomial_fit(df, F.col("t"), F.col("y"), 3), [3, -2, 1, -1], atol=1e-8)
    one = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    assert one.select(polynomial_features([F.col("a"), F.col("b")]).alias("f")).collect()[0]["f"] == \
        [1.0, 2.0, 3.0, 4.0, 6.0, 9.0]


def _fit(spark, rows, spec, epochs, classes=None, copies=500):
    """Fit on ``copies`` replicas of the rows: the mean loss, hence the optimum, is unchanged."""
    reps = [(i * len(rows) + r[0], r[1], r[2]) for i in range(copies) for r in rows]
    df = spark.createDataFrame(reps, "id long, x array<double>, y double").coalesce(1)
    return linear.fit_linear(df, "x", "y", 2, spec, epochs, 0, classes)


def test_linear_svm_fixture(spark):
    rows = [(0, [-1.0, -1.0], 1.0), (1, [-2.0, -1.0], 1.0), (2, [1.0, 1.0], 2.0), (3, [2.0, 1.0], 2.0)]
    spec = linear.LinearSpec("hinge", 1, l2=1.0 / 4, eta0=0.5, schedule="invscaling", average=True, batch=32)
    fit = _fit(spark, rows, spec, 40, classes=[2.0])
    w, b = fit["w"][:, 0], fit["b"][0]
    assert np.allclose(w, [0.5, 0.5], atol=0.05) and abs(b) < 0.1
    assert float(np.array([-0.5, -0.8]) @ w + b) < 0          # predicts class 1


def test_linear_svr_fixture(spark):
    rows = [(0, [1.0, 1.0], 1.0), (1, [2.0, 2.0], 2.0)]
    spec = linear.LinearSpec("epsilon", 1, l2=1.0 / 2, epsilon=0.1, eta0=0.5, schedule="invscaling",
                             average=True, batch=32)
    fit = _fit(spark, rows, spec, 40)
    w, b = fit["w"][:, 0], fit["b"][0]
    assert np.allclose(w, [0.4, 0.4], atol=0.05)
    assert float(np.array([1.0, 1.0]) @ w + b) == pytest.approx(1.1, abs=0.05)


def _clouds(spark, parts):
    """Two overlapping clouds; the third feature is always 0 and the fourth is noise."""
    rng = np.random.default_rng(4)
    y = np.arange(400) % 2
    x = np.column_stack([rng.normal(2.0 * y, 1), rng.normal(-1.0 * y, 1), np.zeros(400), rng.normal(0, 1, 400)])
    df = spark.createDataFrame([(r.tolist(), int(c)) for r, c in zip(x, y)], "x array<double>, y int")
    return df.repartition(parts).cache(), x, np.where(y == 1, 1.0, -1.0)


def test_nu_bounds_the_errors_and_the_support_rows(spark):
    df, x, y = _clouds(spark, 3)
    fit = proximal.fit_proximal(df, "x", "y", 4, "nu_svc", l2=1.0, nu=0.4, pairs=[(1, 0)], tol=1e-2)
    assert fit["converged"]
    short = fit["extra"][0] - y * (x @ fit["w"][:, 0] + fit["b"][0])
    # The corner of the loss is rounded over 0.1, and the fit ends slightly before the optimum.
    assert (short > 0.1).mean() <= 0.4 + 0.03 and (short > 0).mean() >= 0.4 - 0.03


def test_sparse_fit_is_the_same_for_any_partitioning(spark):
    fits = [proximal.fit_proximal(_clouds(spark, parts)[0], "x", "y", 4, "squared_hinge", l1=0.1, classes=[1], max_steps=30)
            for parts in (1, 7)]
    assert np.allclose(fits[0]["w"], fits[1]["w"], atol=1e-9)
    assert fits[0]["w"][2, 0] == 0 and fits[0]["w"][3, 0] == 0 and fits[0]["w"][0, 0] > 0.1


def test_sparse_margins_reach_the_minimum(spark):
    """Checked by the slopes of the objective, on data whose features depend on each other."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    x[:, 5] = 0
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=300) > 0).astype(int) + (x[:, 2] > 3)
    df = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "x array<double>, y int").repartition(3)
    fit = newton.fit_sparse_margins(df, "x", "y", 12, [0, 1, 2], 0.05, tol=1e-4)
    assert fit["converged"] and (fit["w"][5] == 0).all() and 0 < (fit["w"] != 0).sum() < 33
    for c in range(3):
        side, w = np.where(y == c, 1.0, -1.0), fit["w"][:, c]
        short = np.maximum(1 - side * (x @ w + fit["b"][c]), 0)
        slopes = -2 * x.T @ (side * short) / 300
        assert abs((side * short).sum()) < 1e-2
        assert slopes[w != 0] == pytest.approx(-0.05 * np.sign(w[w != 0]), abs=1e-3)
        assert (np.abs(slopes[w == 0]) <= 0.05 + 1e-3).all()


def test_tree_fixture(spark):
    df = spark.createDataFrame([([1.0, 1.0], 0.1), ([5.0, 5.0], 1.5)], "f array<double>, y double")
    edges = [np.array([1.0, 5.0]), np.array([1.0, 5.0])]
    forest = trees.grow(df, "f", "y", 2, 4, edges=edges)
    assert forest.predict(np.array([[4.0, 5.0]]))[0, 0] == pytest.approx(1.5)


def test_extra_trees_fit_planted_function(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 10, (400, 2))
    y = np.where(x[:, 0] > 5, 3.0, -1.0) + 0.5 * x[:, 1]
    df = spark.createDataFrame([([float(a), float(b)], float(t)) for (a, b), t in zip(x, y)], "f array<double>, y double")
    forest = trees.grow(df, "f", "y", 2, 8, trees=20, mode="random", seed=2)
    pred = forest.predict(x).mean(axis=1)
    assert 1 - ((pred - y) ** 2).sum() / ((y - y.mean()) ** 2).sum() > 0.95


def test_elliptic_envelope_flags_the_far_point(spark):
    rng = np.random.default_rng(0)
    pts = rng.multivariate_normal([0, 0], [[0.6, 0.4], [0.4, 0.6]], size=500).tolist() + [[5.5, 1.2]]
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)],
                               "ID_Contracts long, x double, y double")
    out = {r["ID_Contracts"]: r for r in elliptic_envelope(df, 0.1).collect()}
    assert out[500]["label"] == -1
    share = sum(1 for r in out.values() if r["label"] == -1) / len(out)
    assert abs(share - 0.1) < 0.01


def test_isolation_forest_isolates_the_outlier(spark):
    pts = [[-1, -2], [-3, -3], [-3, -4], [0, 0], [-50, 60]]
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)],
                               "ID_Contracts long, x double, y double")
    scores = {r["ID_Contracts"]: r["score"] for r in isolation_forest(df, n_trees=50, seed=1).collect()}
    assert min(scores, key=scores.get) == 4
    assert all(-0.5 <= s <= 0.5 for s in scores.values())


def test_features_computed_in_training_equal_stored_ones(spark):
    rows = [(i, i % 2, [math.sin(i), math.cos(3 * i)]) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, y int, x array<double>").coalesce(1)
    spec = linear.LinearSpec("hinge", 2, l2=1e-3, eta0=0.1)
    cosines = FourierMap(*fourier_weights(2, 3, 1.0, 0))
    stored = fourier_features(df, "x", 2, cosines.w, cosines.b, ["y"])
    want = linear.fit_linear(stored, "features", "y", 3, spec, 3, 0, [0, 1])
    got = linear.fit_linear(df, "x", "y", 2, spec, 3, 0, [0, 1], features=cosines, outputs=3)
    assert np.allclose(got["w"], want["w"]) and np.allclose(got["b"], want["b"])

