"""Linear models fitted by distributed stochastic subgradient steps.

One Spark job per epoch: every shard starts from the broadcast weights, streams its
rows through mini-batch steps of its loss plus penalty, optionally
keeps the running average of its iterates, and emits its result weighted by
its row count; the shards are then averaged (model averaging). The
objective of each model is the stated one; only (features x outputs) weights
travel.

Losses (per output j, score f = x.W[:, j] + b[j]):

* ``hinge`` / ``squared_hinge`` / ``log``: classification with y in {-1, +1};
* ``huber`` / ``epsilon`` / ``squared_epsilon``: regression.

Penalty: ``l2`` * |W|^2 / 2 + ``l1`` * |W|_1; the L1 part is applied as an
exact proximal (soft-threshold) step, so weights of features that never vary
stay exactly zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.dense import list_column
from kiln.operators.gradient import SUM_SCHEMA, _emit, _sum_cells
from kiln.operators.linalg import PART_ROWS, arrow_matrix, parts, stored_matrix

Features = Callable[[np.ndarray], np.ndarray]


@dataclass
class LinearSpec:
    loss: str
    outputs: int
    l2: float = 0.0
    l1: float = 0.0
    epsilon: float = 0.1
    eta0: float = 0.01
    schedule: str = "invscaling"   # "invscaling": eta0 / t^0.25; "inverse": eta0 / (1 + eta0 * l2 * t)
    average: bool = False
    batch: int = 32


def _targets(y: np.ndarray, rows: int, classes: list | None) -> np.ndarray:
    if classes is not None:
        return np.where(y[:, None] == np.asarray(classes)[None, :], 1.0, -1.0)
    return y.reshape(rows, -1).astype(np.float64)


def _grad(spec: LinearSpec, f: np.ndarray, y: np.ndarray) -> np.ndarray:
    """d loss / d f per row and output, averaged over rows."""
    if spec.loss == "hinge":
        g = -y * (y * f < 1)
    elif spec.loss == "squared_hinge":
        g = -2 * y * np.maximum(0.0, 1 - y * f)
    elif spec.loss == "log":
        g = -y / (1 + np.exp(np.clip(y * f, -50, 50)))
    elif spec.loss == "huber":
        g = np.clip(f - y, -spec.epsilon, spec.epsilon)
    elif spec.loss == "epsilon":
        g = np.sign(f - y) * (np.abs(f - y) > spec.epsilon)
    elif spec.loss == "squared_epsilon":
        g = 2 * np.sign(f - y) * np.maximum(0.0, np.abs(f - y) - spec.epsilon)
    else:
        raise ValueError(f"unknown loss {spec.loss!r}")
    return g / len(f)


def objective(spec: LinearSpec, f: np.ndarray, y: np.ndarray) -> float:
    """Summed loss over the rows (without the penalty)."""
    if spec.loss == "hinge":
        v = np.maximum(0.0, 1 - y * f)
    elif spec.loss == "squared_hinge":
        v = np.maximum(0.0, 1 - y * f) ** 2
    elif spec.loss == "log":
        v = np.logaddexp(0.0, -y * f)
    elif spec.loss == "huber":
        r = np.abs(f - y)
        v = np.where(r <= spec.epsilon, 0.5 * r * r, spec.epsilon * (r - 0.5 * spec.epsilon))
    elif spec.loss == "epsilon":
        v = np.maximum(0.0, np.abs(f - y) - spec.epsilon)
    else:
        v = np.maximum(0.0, np.abs(f - y) - spec.epsilon) ** 2
    return float(v.sum())


def fit_linear(shards: DataFrame, x_col: str, y_col: str, dim: int, spec: LinearSpec, epochs: int,
               seed: int, classes: list | None = None, scale: float = 1.0, tol: float | None = None,
               log=None, patience: int = 5, features: Features | None = None, outputs: int | None = None) -> dict:
    """Fit by per-shard steps and averaging. Returns weights, intercepts and a fit report.

    With ``features`` the model is fitted on what that function makes of the scaled rows,
    ``outputs`` numbers each. They are computed as they are needed and never stored.

    With ``tol`` the loop stops once the mean loss of a row and output has not
    fallen by ``tol`` below its best for ``patience`` epochs (``converged`` is True).
    """
    sc = shards.sparkSession.sparkContext
    w, b, t0 = np.zeros((outputs or dim, spec.outputs)), np.zeros(spec.outputs), 0
    mapped = sc.broadcast(features)
    at_once = spec.batch * max(1, PART_ROWS // spec.batch)
    history, best, waited = [], np.inf, 0
    while len(history) < epochs and waited < patience:
        bc = sc.broadcast((w, b, t0))

        def run(batches, bc=bc, epoch=len(history)):
            from pyspark import TaskContext
            w_, b_, t = bc.value
            w_, b_ = w_.copy(), b_.copy()
            aw, ab, count, n, loss = np.zeros_like(w_), np.zeros_like(b_), 0, 0, 0.0
            rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
            for bt in batches:
                if not bt.num_rows:
                    continue
                stored = stored_matrix(bt, x_col, dim)
                col = bt.column(y_col)
                flat = col.flatten() if pa.types.is_list(col.type) else col
                y = _targets(flat.to_numpy(zero_copy_only=False), bt.num_rows, classes)
                order = rng.permutation(len(stored))
                for s in range(0, len(stored), spec.batch):
                    if s % at_once == 0:
                        x = stored[order[s:s + at_once]].astype(np.float64) * scale
                        x = mapped.value(x) if mapped.value else x
                    rows, targets = x[s % at_once:s % at_once + spec.batch], y[order[s:s + spec.batch]]
                    t += 1
                    count += 1
                    if spec.schedule == "inverse":
                        lr = spec.eta0 / (1.0 + spec.eta0 * max(spec.l2, 1e-12) * t)
                    else:
                        lr = spec.eta0 / t ** 0.25
                    f = rows @ w_ + b_
                    loss += objective(spec, f, targets)
                    g = _grad(spec, f, targets)
                    w_ -= lr * (rows.T @ g + spec.l2 * w_)
                    b_ -= lr * g.sum(axis=0)
                    if spec.l1 > 0:
                        w_ = np.sign(w_) * np.maximum(np.abs(w_) - lr * spec.l1, 0.0)
                    if spec.average:
                        aw += (w_ - aw) / count
                        ab += (b_ - ab) / count
                n += len(stored)
            if spec.average:
                w_, b_ = aw, ab
            yield _emit(np.concatenate([w_.ravel(), b_]) * n, {-1: float(n), -2: loss, -3: float(count * n)})

        vec, scal = _sum_cells(shards.mapInArrow(run, SUM_SCHEMA), w.size + b.size)
        bc.unpersist()
        n = scal.get(-1, 0.0)
        if not n:
            raise ValueError("no training rows")
        w, b = (vec / n)[:w.size].reshape(w.shape), (vec / n)[w.size:]
        t0 += max(int(round(scal[-3] / n)), 1)
        loss = scal[-2] / n / spec.outputs
        history.append(loss)
        if log is not None:
            log.info("epoch %d: training loss %.6g", len(history) - 1, loss)
        if tol is not None:
            waited = waited + 1 if loss > best - tol else 0
        best = min(best, loss)
    mapped.unpersist()
    return {"w": w, "b": b, "epochs": len(history), "converged": waited >= patience, "loss": history}


def decision_scores(df: DataFrame, x_col: str, dim: int, w: np.ndarray, b: np.ndarray, keep: list[str],
                    scale: float = 1.0, out: str = "scores", features: Features | None = None) -> DataFrame:
    """x.W + b for every row as an array column, where x is what ``features`` makes of the scaled row."""
    fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    bc = df.sparkSession.sparkContext.broadcast((w, b, features))

    def run(batches):
        for bt in parts(batches):
            ww, bb, map_rows = bc.value
            x = arrow_matrix(bt, x_col, dim) * scale
            s = (map_rows(x) if map_rows else x) @ ww + bb
            yield pa.RecordBatch.from_arrays([bt.column(k) for k in keep] + [list_column(s)], names=keep + [out])
    return df.select(*keep, x_col).mapInArrow(run, schema)


def argmax_class(scores: str, classes: list) -> F.Column:
    """Class with the highest score; the first (smallest) on ties."""
    arr = F.array(*[F.lit(c) for c in classes])
    return F.element_at(arr, F.array_position(F.col(scores), F.array_max(F.col(scores))).cast("int"))
