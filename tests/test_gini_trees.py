"""Decision trees and forests: leaves, folds, and nodes split over all images."""

from __future__ import annotations

import numpy as np
import pytest

from kiln.operators import gini_trees


def test_best_value_is_found_in_small_and_large_nodes():
    """Sorting a few images and counting many by value agree on where to split."""
    y = np.arange(600) % 2
    x = np.random.default_rng(0).integers(0, 256, (600, 60)).astype(np.uint8)
    x[:, 55] = 90 + 20 * y
    for count in (20, 600):
        assert gini_trees.split_below(x[:count], y[:count], np.ones(count, int), 2) in {(55, 90), (55, 109)}
    assert gini_trees.split_below(np.zeros((5, 60), np.uint8), y[:5], np.ones(5, int), 2) is None
