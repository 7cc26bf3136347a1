"""Image preparation against SQL and fixtures; network kernels against direct calculations."""

from __future__ import annotations

import numpy as np
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from kiln.operators import linalg
from kiln.operators import dense
from kiln.plans import garment

from .helpers import assert_matches_sql

SQL_CHECKED = ["DECODE_GARMENT_LABELS", "PIXEL_FEATURE_STATS", "TOTAL_PIXEL_INTENSITY", "SCALE_PIXELS",
               "BINARIZE_PIXELS", "STANDARDIZE_PIXELS", "NORMALIZE_PIXELS", "ONE_HOT_GARMENT_LABELS",
               "MAKE_IMAGE_BATCHES", "KFOLD_ASSIGN", "STRATIFIED_KFOLD_ASSIGN", "POSITIONAL_SPLIT_IMAGES",
               "LABEL_CONTINGENCY"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_image_jobs_match_sql(spark, tiny, name):
    assert_matches_sql(getattr(garment, name.lower())(spark, tiny), tiny, getattr(garment, f"{name}_SQL"))


Z = [[2.1, -1.9, 5.5], [-1.5, 2.4, 3.5], [0.5, -7.9, 5.6], [5.9, 2.3, -5.8]]


def test_preprocessing_fixture(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(Z)], "id long, v array<double>")
    stats = sorted(garment.position_stats(df, "v").collect())
    assert [round(r["mean"], 6) for r in stats] == [1.75, -1.275, 2.2]
    assert [round(r["std"], 6) for r in stats] == [2.714314, 4.200223, 4.694145]
    means, stds = [r["mean"] for r in stats], [r["std"] for r in stats]
    row0 = (df.filter("id = 0")
            .select(garment.standardize_with(df, "v", means, stds).alias("s"),
                    F.transform("v", lambda x: F.when(x > 0.5, 1).otherwise(0)).alias("b"),
                    garment.row_norm("v", 1).alias("n1"), garment.row_norm("v", 2).alias("n2"), "v")
            .collect()[0])
    assert [round(v, 6) for v in row0["s"]] == [0.128946, -0.148802, 0.703003]
    assert row0["b"] == [1, 0, 1]
    assert [round(v / row0["n1"], 6) for v in row0["v"]] == [0.221053, -0.2, 0.578947]
    assert [round(v / row0["n2"], 6) for v in row0["v"]] == [0.339461, -0.307132, 0.889065]


def test_pca_projection_law(spark, tiny):
    comps = {r["component"]: r for r in garment.pca_garment(spark, tiny, k=3).collect()}
    proj = garment.pca_project_garment(spark, tiny, k=3)
    train = proj.join(spark.read.parquet(f"{tiny}/garment_images.parquet").select("image_id", "split").distinct(),
                      ["image_id", "split"]).filter(F.col("split") == "train")
    for c in range(3):
        r = train.agg(F.avg(F.element_at("coordinates", c + 1)), F.var_samp(F.element_at("coordinates", c + 1))) \
            .collect()[0]
        assert abs(r[0]) < 1e-6 * max(1.0, comps[c]["explained_variance"])
        assert r[1] == pytest.approx(comps[c]["explained_variance"], rel=1e-6)


def test_backward_fixture():
    params = [np.array([[-3.0], [1.0]]), np.array([6.8813735870195432])]
    out, acts = dense.mlp_forward(params, np.array([[2.0, 0.0]]), hidden="tanh", output="tanh")
    assert round(float(out[0, 0]), 6) == 0.707107
    grads = dense.mlp_backward(params, acts, np.ones((1, 1)), hidden="tanh", output="tanh")
    assert np.allclose(grads[0][:, 0], [1.0, 0.0], atol=1e-6) and abs(grads[1][0] - 0.5) < 1e-6
    dx = (1 - out[0, 0] ** 2) * params[0][:, 0]
    assert np.allclose(dx, [-1.5, 0.5], atol=1e-6)


def test_network_scores_images_in_small_pieces():
    pixels = pa.array([[i % 256] * 784 for i in range(2100)], pa.list_(pa.int32()))
    sizes = [b.num_rows for b in linalg.parts([pa.RecordBatch.from_arrays([pixels], ["pixels"])])]
    assert sizes == [1024, 1024, 52]
