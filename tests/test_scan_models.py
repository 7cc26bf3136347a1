"""Samples from scans of any size, transforms of the caller's own, and models applied to them."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.plans import scan_models
from kiln.sources.scans import reconcile_annotations
from kiln.sources.tables import read_table


def expected_features(r) -> np.ndarray:
    grey = np.array(r.pixels, dtype=float).reshape(r.channels, r.height, r.width).mean(axis=0)[:28, :28] / 255
    return np.pad(grey, [(0, 28 - grey.shape[0]), (0, 28 - grey.shape[1])]).ravel()


def test_samples_equal_numpy(spark, tiny):
    images = reconcile_annotations(read_table(spark, tiny, "scan_annotations"), read_table(spark, tiny, "scan_files")).persist()
    samples = {r.line_id: r for r in scan_models.scan_training_set(spark, tiny).collect()}
    usable = images.filter("status = 'ok'").collect()
    assert len(samples) == len(usable) > 0
    for r in usable:
        assert samples[r.line_id].features == pytest.approx(expected_features(r))
        assert samples[r.line_id].target == np.eye(10)[r.label].tolist()
    own = scan_models.training_samples(images, lambda pixels, *_: F.slice(pixels, 1, 2), lambda label: label * 10).first()
    assert len(own.features) == 2 and own.target == own.label * 10
    images.unpersist()


def test_colour_with_equal_channels_is_grey(spark):
    plane = list(range(6))
    rows = spark.createDataFrame([(1, "a", 0, "ok", 1, 2, 3, plane), (2, "b", 0, "ok", 3, 2, 3, plane * 3), (3, "c", 0, "bad", None, None, None, None)],
                                 "line_id int, file_name string, label int, status string, channels int, height int, width int, pixels array<int>")
    grey, colour = scan_models.training_samples(rows).collect()
    assert grey.features == colour.features and sum(grey.features) == pytest.approx(15 / 255)


def test_a_model_is_loaded_once_per_worker(spark, tmp_path):
    """A stand-in for a user's own model that notes when it is loaded."""
    folder = str(tmp_path)

    def load():
        open(os.path.join(folder, f"{os.getpid()}-{uuid.uuid4().hex}"), "w").close()
        return lambda x: np.stack([x.sum(axis=1), x[:, 0]], axis=1)

    rows = spark.range(5000).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features")).repartition(4)
    found = scan_models.apply_model(rows, load, "features", 2, batch=100).collect()
    assert all(r.scores == [r.id + 1, r.id] for r in found) and len(found) == 5000
    loads = os.listdir(folder)
    assert len(loads) <= 4 * len({name.split("-")[0] for name in loads}) and len(loads) <= 8
