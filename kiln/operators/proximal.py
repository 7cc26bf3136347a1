"""Linear models fitted by proximal steps on the gradient over all rows.

Every step is one Spark job: tasks stream their rows and add up the gradient, the
driver moves the weights (accelerated, Beck and Teboulle 2009) and shrinks them by
the L1 penalty, so weights of unused features are exactly zero. The result depends
neither on how the rows are partitioned nor on how many there are.

Objectives, as means over the rows of an output, with f = x.w + b:

* ``squared_hinge``: max(0, 1 - y f)^2;
* ``nu_svc``: -nu rho + max(0, rho - y f), with the margin rho learned;
* ``nu_svr``: nu e + max(0, |y - f| - e), with the tube width e >= 0 learned;
* ``one_class``: -rho + max(0, rho - f) / nu, without an intercept.

The corner of each max(0, z) is rounded over ``ROUNDING``, which gives it a gradient.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame

from kiln.operators.gradient import SUM_SCHEMA, _emit, _sum_cells
from kiln.operators.linalg import arrow_matrix

log = logging.getLogger(__name__)

ROUNDING = 0.1
LOSSES = ("squared_hinge", "nu_svc", "nu_svr", "one_class")


def _slopes(loss: str, f: np.ndarray, y: np.ndarray, extra: np.ndarray, nu: np.ndarray,
            rounding: float) -> tuple[np.ndarray, np.ndarray]:
    """Derivatives of each row's loss by f and by the learned margin or width."""
    if loss == "squared_hinge":
        return -2 * y * np.maximum(0.0, 1 - y * f), np.zeros_like(f)
    if loss == "nu_svc":
        beyond = np.clip((extra - y * f) / rounding, 0, 1)
        return -y * beyond, beyond - nu
    if loss == "nu_svr":
        beyond = np.clip((np.abs(f - y) - extra) / rounding, 0, 1)
        return np.sign(f - y) * beyond, nu - beyond
    beyond = np.clip((extra - f) / rounding, 0, 1)
    return -beyond / nu, beyond / nu - 1


def _targets(y: np.ndarray, classes: list | None, pairs: list[tuple] | None) -> np.ndarray:
    """One column per output; rows of neither class of a pair are NaN there."""
    if pairs is not None:
        first, second = np.array(pairs).T
        return np.where(y[:, None] == first, 1.0, np.where(y[:, None] == second, -1.0, np.nan))
    if classes is not None:
        return np.where(y[:, None] == np.asarray(classes), 1.0, -1.0)
    return y.reshape(len(y), -1).astype(np.float64)


def fit_proximal(rows: DataFrame, x_col: str, y_col: str, dim: int, loss: str, l2: float = 0.0, l1: float = 0.0,
                 nu: float = 0.5, classes: list | None = None, pairs: list[tuple] | None = None, scale: float = 1.0,
                 tol: float = 1e-3, max_steps: int = 5000, rounding: float = ROUNDING) -> dict:
    """Fit one linear model per class, per pair of classes, or to the numbers in ``y_col``.

    ``rows`` should be cached. The fit ends when the gradient is below ``tol``
    times the largest one a row can cause on average; ``converged`` says whether
    it did. A ``nu`` beyond what the smaller class of a pair allows is lowered to
    that bound, and a pair with one class only always votes for that class.
    """
    if loss not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}")
    spark = rows.sparkSession
    outputs = len(pairs or classes or [0])

    def add_up(per_batch, size: int) -> np.ndarray:
        def run(batches):
            total = np.zeros(size)
            for batch in batches:
                if batch.num_rows:
                    y = _targets(batch.column(1).to_numpy(zero_copy_only=False), classes, pairs)
                    total += per_batch(arrow_matrix(batch, x_col, dim) * scale, y).ravel()
            yield _emit(total, {})
        return _sum_cells(rows.select(x_col, y_col).mapInArrow(run, SUM_SCHEMA), size)[0]

    def measure(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        used = ~np.isnan(y)
        return np.stack([used.sum(axis=0), (x * x).sum(axis=1) @ used, (y > 0).sum(axis=0)])

    count, squares, positive = add_up(measure, 3 * outputs).reshape(3, outputs)
    some = np.maximum(count, 1)
    bounds = np.full(outputs, nu)
    if loss == "nu_svc":
        bounds = np.minimum(nu, 2 * np.minimum(positive, count - positive) / some)
    size = squares / some + 2
    steepest = np.sqrt(size) / (nu if loss == "one_class" else 1.0)
    bend = 2.0 if loss == "squared_hinge" else 1 / (rounding * (nu if loss == "one_class" else 1.0))
    rate = 1 / (bend * size + l2)

    # Rows of the parameters: the weights, the intercept, and the margin or width.
    now = np.zeros((dim + 2, outputs))
    ahead, speed, converged, step = now, np.ones(outputs), False, 0
    while not converged and step < max_steps:
        step += 1
        shared = spark.sparkContext.broadcast(ahead)

        def slope(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            at = shared.value
            by_f, by_extra = _slopes(loss, x @ at[:dim] + at[dim], np.nan_to_num(y), at[dim + 1], bounds, rounding)
            by_f, by_extra = np.where(np.isnan(y), 0, by_f), np.where(np.isnan(y), 0, by_extra)
            return np.vstack([x.T @ by_f, by_f.sum(axis=0), by_extra.sum(axis=0)])

        gradient = add_up(slope, now.size).reshape(now.shape) / some
        shared.unpersist()
        gradient[:dim] += l2 * ahead[:dim]
        if loss == "one_class":
            gradient[dim] = 0
        new = ahead - rate * gradient
        new[:dim] = np.sign(new[:dim]) * np.maximum(np.abs(new[:dim]) - rate * l1, 0)
        if loss == "nu_svr":
            new[dim + 1] = np.maximum(new[dim + 1], 0)
        left = np.linalg.norm(ahead - new, axis=0) / rate
        converged = bool((left <= tol * steepest).all())
        # An output that starts to move back loses its speed.
        speed = np.where(((ahead - new) * (new - now)).sum(axis=0) > 0, 1.0, speed)
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead, now, speed = new + (speed - 1) / faster * (new - now), new, faster
    if not converged:
        log.warning("%s: not converged after %d steps", loss, step)
    intercept = now[dim]
    if pairs is not None:
        intercept = np.where(positive == count, 1.0, np.where(positive == 0, -1.0, intercept))
    return {"w": now[:dim], "b": intercept, "extra": now[dim + 1], "steps": step, "converged": converged}
