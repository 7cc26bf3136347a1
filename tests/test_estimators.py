"""Estimators: cross-validation, refitting, pipelines, saving; forests as tables of nodes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from kiln.operators import forests, trees
from kiln.operators.estimators import GaussianNaiveBayes, PolynomialRegression, cross_validate, r2_by_fold
from kiln.plans import contract_models, garment_models

from .helpers import assert_matches_sql


def predictions(frame, column="prediction", key="id"):
    return {r[key]: r[column] for r in frame.collect()}


def test_polynomials_of_all_folds_equal_separate_fits(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 3000, 90)
    rows = spark.createDataFrame([(i, i % 3, float(v), float(5 + v / 100 - (v / 900) ** 3 + rng.normal())) for i, v in enumerate(x)],
                                 "id long, fold int, x double, y double")
    estimator = PolynomialRegression(3, 1000.0)
    found = predictions(cross_validate(estimator, rows, 3))
    data = np.array(rows.collect())
    for fold in range(3):
        fit = np.polynomial.Polynomial.fit(*data[data[:, 1] != fold][:, 2:].T, 3)
        model = estimator.fit(rows.filter(F.col("fold") != fold))
        alone = predictions(model.transform(rows.filter(F.col("fold") == fold)))
        for i, _, v, _ in data[data[:, 1] == fold]:
            assert found[i] == pytest.approx(fit(v), rel=1e-6) == pytest.approx(alone[i], rel=1e-6)


def test_naive_bayes_of_all_folds_equals_separate_fits(spark):
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame([(i, i % 4, i % 3, (rng.normal(size=4) + i % 3).tolist()) for i in range(120)],
                                 "id long, fold int, label int, features array<double>")
    estimator = GaussianNaiveBayes(3, 4)
    together = cross_validate(estimator, rows, 4)
    assert together.filter("label = prediction").count() > 70
    found = predictions(together)
    for fold in range(4):
        alone = estimator.fit(rows.filter(F.col("fold") != fold)).transform(rows.filter(F.col("fold") == fold))
        assert all(found[i] == p for i, p in predictions(alone).items())


def test_naive_bayes_job_matches_sql(spark, tiny):
    assert_matches_sql(garment_models.gaussian_naive_bayes_garment(spark, tiny), tiny, garment_models.GAUSSIAN_NAIVE_BAYES_GARMENT_SQL)


def test_pipeline_is_refitted_saved_and_loaded(spark, tiny, tmp_path):
    """A pipeline on contracts with one setting changed between fits."""
    rows = contract_models.points(spark, tiny).select("ID_Contracts", "x", "y")
    scale = SQLTransformer(statement="SELECT *, x / 1000 AS thousands FROM __THIS__")
    model = PolynomialRegression(1, inputCol="thousands")
    pipeline = Pipeline(stages=[scale, model])
    line = predictions(pipeline.fit(rows).transform(rows), key="ID_Contracts")
    refitted = pipeline.fit(rows, {model.degree: 3})
    cubic = predictions(refitted.transform(rows), key="ID_Contracts")
    assert line != cubic
    refitted.write().save(str(tmp_path / "pipeline"))
    assert predictions(PipelineModel.load(str(tmp_path / "pipeline")).transform(rows), key="ID_Contracts") == cubic
    pipeline.write().save(str(tmp_path / "unfitted"))
    assert predictions(Pipeline.load(str(tmp_path / "unfitted")).fit(rows).transform(rows), key="ID_Contracts") == line


def test_scores_leave_out_folds_with_equal_labels(spark):
    rows = spark.createDataFrame([(0, 1.0, 1.0), (0, 3.0, 2.0), (1, 2.0, 5.0), (1, 2.0, 2.0)], "fold int, y double, p double")
    assert {r.fold: r.r2 for r in r2_by_fold(rows, "y", "p").collect()} == {0: 0.5, 1: None}


def test_payment_model_is_chosen_by_its_folds(spark, tiny):
    found = contract_models.select_payment_model(spark, tiny).toPandas()
    assert len(found) == contract_models.points(spark, tiny).count() and found.degree.nunique() == 1
    assert sorted(found.fold.unique()) == list(range(10))
    data = contract_models.points(spark, tiny).toPandas().merge(found, on="ID_Contracts")
    fit = np.polynomial.Polynomial.fit(data.x, data.y, int(found.degree[0]))
    assert data.predicted.to_numpy() == pytest.approx(fit(data.x.to_numpy()), rel=1e-6)


def test_forest_table_says_what_reaches_each_node(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, (300, 2))
    y = np.floor(x[:, 0]) + rng.normal(0, 0.1, 300)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "f array<double>, y double")
    forest = trees.grow(rows, "f", "y", 2, 5, trees=4, mode="random", seed=1)
    nodes = forests.to_nodes(spark, forest, forests.count_rows(rows, "f", "y", forest, 2), ["a", "b"])
    table = {(r.tree, r.node): r for r in nodes.collect()}

    def walk(tree, node, inside):
        row = table.pop((tree, node))
        assert row.rows == inside.sum() > 0 and row.value == pytest.approx(y[inside].mean())
        if row.feature is not None:
            below = x[:, "ab".index(row.feature)] <= row.threshold
            walk(tree, row.left_node, inside & below)
            walk(tree, row.right_node, inside & ~below)

    for tree in range(4):
        walk(tree, 0, np.ones(300, bool))
    assert not table
    again = forests.from_nodes(nodes, ["a", "b"])
    assert (again.predict(x) == forest.predict(x)).all()
    assert {(r.tree, r.nodes - 2 * r.leaves) for r in forests.describe(nodes).collect()} == {(t, -1) for t in range(4)}
