"""Images that are kept and sent as one byte a pixel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kiln.operators.gradient import _sum_cells
from kiln.plans import garment_models
from kiln.plans.garment_models import PIXEL_GROUP, _best_stumps, _weigh_values
from kiln.sources.images import PIXELS, packed_split, valid_labels, valid_split


def _images(spark):
    """Images made up for the test: copies, an unknown label, a missing pixel and one out of range among them."""
    rows = [(i, "train" if i % 3 else "test", i % 10, [(i * p) % 256 for p in range(PIXELS)]) for i in range(30)]
    rows += [rows[4], rows[5], (90, "train", 12, [0] * PIXELS), (91, "train", 1, [0] * 783), (92, "train", 1, [256] + [0] * 783)]
    return spark.createDataFrame(rows, "image_id long, split string, label int, pixels array<int>")


def test_packed_images_are_the_valid_ones(spark):
    for split in ("train", "test"):
        want = {r["image_id"]: (r["label"], bytes(r["pixels"])) for r in valid_split(_images(spark), split).collect()}
        packed = packed_split(_images(spark), split).collect()
        assert len(packed) == len(want)
        assert {r["image_id"]: (r["label"], bytes(r["pixels"])) for r in packed} == want
        assert sorted(map(tuple, valid_labels(_images(spark), split).collect())) == sorted((i, v[0]) for i, v in want.items())


def test_boosting_sends_only_the_best_stump_of_each_pixel_group():
    """Made-up images whose class is told by pixel 60 alone."""
    y = np.arange(40) % 2
    x = np.zeros((40, PIXELS), np.uint8)
    x[:, 60] = 100 + 50 * y
    batch = pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x]), pa.array(y)], ["pixels", "label"])
    found = [b.to_pylist()[0] for b in _best_stumps(_weigh_values([batch, batch], [], 256), 256)]
    assert len(found) == PIXELS // PIXEL_GROUP
    best = max(found, key=lambda r: r["kept"])
    assert best == {"pixel": 60, "bin": 100, "kept": 80.0, "total": 80.0, "left": 0, "right": 1}


def test_sums_reach_the_driver_once(spark, monkeypatch):
    """However many tasks add up, the driver gets as many numbers as the sum has."""
    seen, collect = [], type(spark.range(1)).toArrow
    monkeypatch.setattr(type(spark.range(1)), "toArrow", lambda df: seen.append(collect(df)) or seen[-1])
    partial = spark.range(0, 20, 1, 10).selectExpr("transform(sequence(1, 19), i -> double(i * id)) vector", "array(-1L) keys", "array(1D) metrics")
    total, scalars = _sum_cells(partial, 19)
    assert total.tolist() == [190.0 * i for i in range(1, 20)] and scalars == {-1: 20.0}
    assert sum(len(v) for v in seen[0]["vector"].to_pylist()) == 19


def test_vectors_lie_in_partitions_sized_by_rows(spark, monkeypatch):
    monkeypatch.setattr(garment_models, "VECTOR_ROWS", 2)
    rows = packed_split(_images(spark), "train")
    vectors = garment_models._vectors(rows, 0.5)
    assert vectors.rdd.getNumPartitions() == 10
    want = {r["image_id"]: [v * 0.5 for v in r["pixels"]] for r in rows.collect()}
    assert {r["image_id"]: r["features"].toArray().tolist() for r in vectors.collect()} == want
