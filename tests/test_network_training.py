"""Gradients against finite differences, and trained networks on planted data."""

from __future__ import annotations

import numpy as np
import pytest

from kiln.operators import dense, gradient


def loss(network, params, x, y):
    return dense.cross_entropy_rows(network.forward(params, x)[0], y).sum()


@pytest.mark.parametrize("network, params, width", [
    (dense.Perceptron(), dense.init_mlp([9, 5, 4, 3], 2), 9),
    ])
def test_gradients_agree_with_finite_differences(network, params, width):
    rng = np.random.default_rng(0)
    x, y = rng.random((4, width)), np.array([0, 2, 1, 2])
    out, state = network.forward(params, x)
    grads = network.backward(params, state, dense.softmax(out) - np.eye(3)[y])
    for array, grad in zip(params, grads):
        for place in rng.choice(array.size, min(6, array.size), replace=False):
            kept = array.flat[place]
            array.flat[place] = kept + 1e-5
            more = loss(network, params, x, y)
            array.flat[place] = kept - 1e-5
            less = loss(network, params, x, y)
            array.flat[place] = kept
            assert grad.flat[place] == pytest.approx((more - less) / 2e-5, rel=1e-4, abs=1e-6)


def test_input_gradient_agrees_with_finite_differences():
    params, x = dense.init_mlp([6, 8, 7, 3], 4), np.random.default_rng(1).random((5, 6))
    out, acts = dense.mlp_forward(params, x)
    grads = dense.input_gradient(params, acts, np.tile([0.0, 1.0, 0.0], (5, 1)))
    for j in range(6):
        step = np.eye(6)[j] * 1e-6
        slope = (dense.mlp_forward(params, x + step)[0] - dense.mlp_forward(params, x - step)[0])[:, 1] / 2e-6
        assert grads[:, j] == pytest.approx(slope, abs=1e-6)


def blocks(spark, count):
    """Dark images with noise and one bright block, whose place gives the class."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(count):
        x = np.where(rng.random((28, 28)) < 0.1, 60, 0)
        c = i % 3
        x[4 + 8 * c:10 + 8 * c, 8:20] = 220
        rows.append((i, c, x.ravel().tolist()))
    return spark.createDataFrame(rows, "image_id long, label int, pixels array<int>")


@pytest.mark.parametrize("kind, network, start", [
    ("sgd", dense.Perceptron(), lambda: dense.init_mlp([784, 16, 10], 1)),
    ("adam", dense.Perceptron(), lambda: dense.init_mlp([784, 16, 10], 1)),
    ])
def test_training_learns_planted_classes(spark, tmp_path, kind, network, start):
    rows, losses = gradient.shard(blocks(spark, 240), "image_id", 2), []
    rate = {"sgd": 0.05, "adam": 0.002, "momentum": 0.003}[kind]
    params = gradient.local_sgd(rows, "pixels", "label", 784, start(), dense.Optimizer(kind, rate), 5, 8, 0, network,
                                1 / 255.0, lambda epoch, p, stats: losses.append(stats["train_loss"]))
    rows.unpersist()
    assert losses[-1] < losses[0]
    gradient.save_weights(spark, params, str(tmp_path / "weights"))
    again = gradient.load_weights(spark, str(tmp_path / "weights"))
    assert all((a == b).all() for a, b in zip(params, again))
    scored = gradient.score(blocks(spark, 30), "pixels", 784, again, ["image_id", "label"], network, 1 / 255.0)
    assert gradient.evaluate(scored, "label")["accuracy"] > 0.9


def test_scoring_bounds_the_rows_in_memory(spark):
    class Bounded(dense.Perceptron):
        def forward(self, params, x):
            if len(x) > 1024:
                raise MemoryError(f"{len(x)} rows at once")
            return super().forward(params, x)

    images = spark.range(0, 3000, 1, 1).selectExpr("id AS image_id", "array(id % 2, 1) AS pixels")
    weights = [np.array([[2.0, 0.0], [0.0, 1.0]]), np.zeros(2)]
    scored = gradient.score(images, "pixels", 2, weights, ["image_id"], Bounded())
    assert scored.filter("predicted = 1 - image_id % 2").count() == 3000
