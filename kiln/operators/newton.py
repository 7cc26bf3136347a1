"""Sparse linear classifiers with squared hinge loss, fitted by Newton steps on a working set.

The objective of each class is the mean of max(0, 1 - y f)^2 over all rows, with f = x.w + b and
y = 1 for the class and -1 for all others, plus ``l1`` times the sum of absolute weights. A
round takes two jobs over the rows. The first sums slopes, and curvatures among the weights
that may move: those in use and those that the penalty doesn't hold at zero. The driver
solves this small model by coordinate descent. The second job tries step lengths along the way.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame

from kiln.operators.gradient import SUM_SCHEMA, _emit, _sum_cells
from kiln.operators.linalg import arrow_matrix

log = logging.getLogger(__name__)

#: Most weights that enter a round anew, the steepest first; bounds what is summed.
MOST_NEW = 100
#: Sweeps of coordinate descent on the small model, and the part of the first one's movement that ends them.
SWEEPS = 40
LEFT_OVER = 0.03
STEPS = 0.5 ** np.arange(12)


def least_slope(weights: np.ndarray, slopes: np.ndarray, l1: float) -> np.ndarray:
    """The slope of the whole objective that is nearest zero; zero at its minimum. The last weight is free."""
    held = np.where(weights != 0, slopes + l1 * np.sign(weights), np.sign(slopes) * np.maximum(np.abs(slopes) - l1, 0))
    held[-1] = slopes[-1]
    return held


def descend(weights: np.ndarray, slopes: np.ndarray, curves: np.ndarray, l1: float, free: np.ndarray) -> np.ndarray:
    """Lower the quadratic model over the given weights; ``free`` ones aren't penalised.

    Ends when a sweep moves weights by a small part of what the first one did.
    """
    moved, at = weights.copy(), slopes.copy()
    bends = np.maximum(np.diag(curves), 1e-12)
    penalty, first = np.where(free, 0.0, l1), None
    for _ in range(SWEEPS):
        furthest = 0.0
        for j in range(len(moved)):
            aim = moved[j] - at[j] / bends[j]
            change = np.sign(aim) * max(abs(aim) - penalty[j] / bends[j], 0.0) - moved[j]
            if change:
                moved[j] += change
                at += change * curves[j]
                furthest = max(furthest, abs(change) * bends[j])
        first = furthest if first is None else first
        if furthest <= LEFT_OVER * first:
            break
    return moved


def fit_sparse_margins(rows: DataFrame, x_col: str, y_col: str, dim: int, classes: list, l1: float, scale: float = 1.0,
                       tol: float = 1e-3, max_rounds: int = 100) -> dict:
    """Fit one model per class; ``rows`` should be cached.

    A class is done when the sum of its least slopes is below ``tol`` times that at the start.
    """
    sc = rows.sparkSession.sparkContext

    def add_up(measure, size: int) -> np.ndarray:
        def run(batches):
            total = np.zeros(size)
            for batch in batches:
                if batch.num_rows:
                    x = np.hstack([arrow_matrix(batch, x_col, dim) * scale, np.ones((batch.num_rows, 1))])
                    y = np.where(batch.column(1).to_numpy(zero_copy_only=False)[:, None] == np.asarray(classes), 1.0, -1.0)
                    total += measure(x, y)
            yield _emit(total, {})

        return _sum_cells(rows.select(x_col, y_col).mapInArrow(run, SUM_SCHEMA), size)[0]

    count = max(1.0, add_up(lambda x, y: np.array([len(x)]), 1)[0])
    weights = np.zeros((dim + 1, len(classes)))
    chosen: list[np.ndarray] = [np.array([dim])] * len(classes)
    start, converged, rounds = None, False, 0
    while True:
        shared = sc.broadcast((weights, chosen))

        def bend(x, y):
            weights, chosen = shared.value
            short = np.maximum(1 - y * (x @ weights), 0)
            slopes = -2 * x.T @ (y * short)
            inside = [x[np.ix_(short[:, c] > 0, part)] for c, part in enumerate(chosen)]
            return np.concatenate([slopes.ravel(), *((2 * part.T @ part).ravel() for part in inside)])

        sums = add_up(bend, weights.size + sum(len(part) ** 2 for part in chosen)) / count
        slopes, at, curves = sums[:weights.size].reshape(weights.shape), weights.size, []
        for part in chosen:
            curves.append(sums[at:at + len(part) ** 2].reshape(len(part), -1))
            at += len(part) ** 2
        left = np.array([np.abs(least_slope(weights[:, c], slopes[:, c], l1)).sum() for c in range(len(classes))])
        start = left if start is None else start
        converged = bool((left <= tol * start).all())
        if converged or rounds == max_rounds:
            break
        rounds += 1
        goal = weights.copy()
        for c, part in enumerate(chosen):
            goal[part, c] = descend(weights[part, c], slopes[part, c], curves[c], l1, part == dim)
        course = sc.broadcast((weights, goal - weights))

        def try_steps(x, y):
            weights, way = course.value
            now, change = y * (x @ weights), y * (x @ way)
            return np.concatenate([(np.maximum(1 - now - step * change, 0) ** 2).sum(axis=0) for step in (0.0, *STEPS)])

        losses = add_up(try_steps, (1 + len(STEPS)) * len(classes)).reshape(-1, len(classes)) / count
        sizes = [np.abs((weights + step * (goal - weights))[:dim]).sum(axis=0) for step in (0.0, *STEPS)]
        best = (losses + l1 * np.array(sizes)).argmin(axis=0)
        weights = weights + np.array([0.0, *STEPS])[best] * (goal - weights)
        for c in range(len(classes)):
            steep = np.abs(least_slope(weights[:, c], slopes[:, c], l1)) * (weights[:, c] == 0)
            steep[dim] = 0
            new = np.argsort(-steep, kind="stable")[:MOST_NEW]
            chosen[c] = np.unique(np.concatenate([np.flatnonzero(weights[:, c]), new[steep[new] > 0], [dim]]))
        shared.unpersist()
        course.unpersist()
    log.info("sparse margins: %d rounds, converged %s", rounds, converged)
    return {"w": weights[:dim], "b": weights[dim], "rounds": rounds, "converged": converged}
