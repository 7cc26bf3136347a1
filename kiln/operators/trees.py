"""Regression trees grown level by level from distributed histograms.

Trees are stored in heap order (children of node i are 2i+1 and 2i+2) as NumPy
arrays, so a forest of any number of trees is a few small arrays that travel
to the tasks. Growing a level is one Spark job (two for random thresholds):
each task routes its rows to the current leaves of every tree and adds
(weight, weight*y, weight*y^2) into per (tree, node, feature, bin) cells, or
node minima and maxima for random thresholds; an aggregate sums the cells and
the driver chooses the splits. The cell count depends on trees, nodes, features
and bins, not on rows.

* ``mode="best"``: the quantile-bin edge with the largest drop in weighted
  squared error (histogram split search, as in MLlib and LightGBM);
* ``mode="random"``: one threshold per feature drawn uniformly between the
  node's minimum and maximum, best of those kept (extremely randomised trees,
  Geurts, Ernst and Wehenkel 2006).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.gradient import SUM_SCHEMA, _emit, _sum_cells
from kiln.operators.linalg import arrow_matrix

MINMAX_SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("lo", T.DoubleType()),
                              T.StructField("hi", T.DoubleType())])


@dataclass
class Forest:
    trees: int
    depth: int
    feature: np.ndarray = field(default=None)    # (trees, nodes), -1 for a leaf
    threshold: np.ndarray = field(default=None)
    value: np.ndarray = field(default=None)

    def __post_init__(self):
        nodes = 2 ** (self.depth + 1) - 1
        if self.feature is None:
            self.feature = np.full((self.trees, nodes), -1, dtype=np.int64)
            self.threshold = np.zeros((self.trees, nodes))
            self.value = np.zeros((self.trees, nodes))

    def route(self, x: np.ndarray, levels: int | None = None) -> np.ndarray:
        """Node reached by every row in every tree after ``levels`` steps: (rows, trees)."""
        n = len(x)
        node = np.zeros((n, self.trees), dtype=np.int64)
        t = np.arange(self.trees)[None, :]
        for _ in range(self.depth if levels is None else levels):
            f = self.feature[t, node]
            leaf = f < 0
            xv = np.take_along_axis(x, np.maximum(f, 0), axis=1)
            go_left = xv <= self.threshold[t, node]
            child = np.where(go_left, 2 * node + 1, 2 * node + 2)
            node = np.where(leaf, node, child)
        return node

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Leaf values (rows, trees)."""
        node = self.route(x)
        return self.value[np.arange(self.trees)[None, :], node]


def quantile_edges(df: DataFrame, cols: list[str], bins: int = 255) -> list[np.ndarray]:
    """Split candidates per feature: distinct approximate quantiles (at most ``bins``)."""
    probs = [i / (bins + 1) for i in range(1, bins + 1)]
    qs = df.approxQuantile(cols, probs, 1.0 / (4 * bins))
    return [np.unique(np.asarray(q, dtype=np.float64)) for q in qs]


def _rows(batches, x_col: str, y_col: str, dim: int):
    for b in batches:
        if b.num_rows == 0:
            continue
        yield arrow_matrix(b, x_col, dim), b.column(y_col).to_numpy(zero_copy_only=False).astype(np.float64), b


def grow(df: DataFrame, x_col: str, y_col: str, dim: int, depth: int, trees: int = 1, mode: str = "best",
         edges: list[np.ndarray] | None = None, weight_fn=None, target_fn=None, seed: int = 0,
         min_split: int = 2) -> Forest:
    """Grow ``trees`` regression trees of at most ``depth`` levels.

    ``weight_fn(x, y) -> w`` and ``target_fn(x, y) -> r`` run inside tasks (for
    boosting weights and residuals); they must be picklable closures over
    small state.
    """
    if depth > 20:
        raise ValueError("heap-ordered trees are limited to depth 20")
    sc = df.sparkSession.sparkContext
    forest = Forest(trees, depth)
    rng = np.random.default_rng(seed)
    nodes_total = forest.feature.shape[1]
    nbins = max((len(e) for e in (edges or [])), default=0) + 1
    for level in range(depth + 1):
        first, last = 2 ** level - 1, 2 ** (level + 1) - 1
        width = last - first
        bc = sc.broadcast((forest, edges))
        # Totals per (tree, node): weight, weight*y, weight*y^2, count.
        totals_size = trees * width * 4

        def node_ids(x, f):
            return f.route(x, level)

        if mode == "random":
            def span(batches, bc=bc):
                f, _ = bc.value
                lo = np.full((trees, width, dim), np.inf)
                hi = np.full((trees, width, dim), -np.inf)
                for x, _, _ in _rows(batches, x_col, y_col, dim):
                    nd = node_ids(x, f) - first
                    for t in range(trees):
                        ok = (nd[:, t] >= 0) & (nd[:, t] < width)
                        if ok.any():
                            np.minimum.at(lo[t], nd[ok, t], x[ok])
                            np.maximum.at(hi[t], nd[ok, t], x[ok])
                keys = np.arange(lo.size, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(lo.ravel()), pa.array(hi.ravel())],
                                                 names=["k", "lo", "hi"])
            t = (df.select(x_col, y_col).mapInArrow(span, MINMAX_SCHEMA)
                 .groupBy("k").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).toArrow())
            lo = np.full(trees * width * dim, np.inf)
            hi = np.full(trees * width * dim, -np.inf)
            k = t.column("k").to_numpy()
            lo[k] = t.column("lo").to_numpy()
            hi[k] = t.column("hi").to_numpy()
            lo, hi = lo.reshape(trees, width, dim), hi.reshape(trees, width, dim)
            draws = lo + rng.random(lo.shape) * np.where(np.isfinite(hi - lo), hi - lo, 0.0)
            cand = np.where(np.isfinite(draws), draws, 0.0)
        else:
            cand = None
        bc2 = sc.broadcast(cand)

        def hist(batches, bc=bc, bc2=bc2):
            f, ed = bc.value
            thr = bc2.value
            tot = np.zeros((trees, width, 4))
            if mode == "random":
                left = np.zeros((trees, width, dim, 3))
            else:
                left = np.zeros((trees, width, dim, nbins, 3))
            for x, y, _ in _rows(batches, x_col, y_col, dim):
                w = weight_fn(x, y) if weight_fn is not None else np.ones(len(y))
                r = target_fn(x, y) if target_fn is not None else y
                nd = node_ids(x, f) - first
                stats = np.stack([w, w * r, w * r * r], axis=1)
                for t in range(trees):
                    ok = (nd[:, t] >= 0) & (nd[:, t] < width)
                    if not ok.any():
                        continue
                    idx = nd[ok, t]
                    np.add.at(tot[t, :, :3], idx, stats[ok])
                    np.add.at(tot[t, :, 3], idx, 1.0)
                    for j in range(dim):
                        if mode == "random":
                            go = x[ok, j] <= thr[t, idx, j]
                            np.add.at(left[t, :, j], idx[go], stats[ok][go])
                        else:
                            b = np.searchsorted(ed[j], x[ok, j], side="left")
                            np.add.at(left[t, :, j], (idx, b), stats[ok])
            yield _emit(np.concatenate([tot.ravel(), left.ravel()]), {-1: 0.0})

        left_size = trees * width * dim * (3 if mode == "random" else nbins * 3)
        vec, _ = _sum_cells(df.select(x_col, y_col).mapInArrow(hist, SUM_SCHEMA), totals_size + left_size)
        bc.unpersist()
        bc2.unpersist()
        tot = vec[:totals_size].reshape(trees, width, 4)
        if mode == "random":
            left = vec[totals_size:].reshape(trees, width, dim, 1, 3)
        else:
            left = np.cumsum(vec[totals_size:].reshape(trees, width, dim, nbins, 3), axis=3)
        for t in range(trees):
            for i in range(width):
                node = first + i
                wsum, wy, wyy, cnt = tot[t, i]
                if cnt <= 0:
                    continue
                forest.value[t, node] = wy / wsum if wsum > 0 else 0.0
                if level == depth or cnt < min_split or wsum <= 0:
                    continue
                sse = wyy - wy * wy / wsum
                if sse <= 1e-12 * max(abs(wyy), 1.0):
                    continue
                lw, lwy, lwyy = left[t, i, :, :, 0], left[t, i, :, :, 1], left[t, i, :, :, 2]
                rw, rwy = wsum - lw, wy - lwy
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where((lw > 0) & (rw > 0), lwy * lwy / lw + rwy * rwy / rw - wy * wy / wsum, -np.inf)
                if mode != "random":
                    gain[:, -1] = -np.inf                   # the last bin leaves nothing on the right
                j, b = np.unravel_index(np.argmax(gain), gain.shape)
                if not np.isfinite(gain[j, b]) or gain[j, b] <= 0:
                    continue
                forest.feature[t, node] = j
                forest.threshold[t, node] = cand[t, i, j] if mode == "random" else edges[j][b]
                # Children's values follow from this node's split sums.
                forest.value[t, 2 * node + 1] = lwy[j, b] / lw[j, b]
                forest.value[t, 2 * node + 2] = rwy[j, b] / rw[j, b]
        if not (forest.feature[:, first:last] >= 0).any() or level + 1 == depth:
            break
    forest.feature[:, 2 ** depth - 1:][forest.feature[:, 2 ** depth - 1:] >= 0] = -1
    assert nodes_total == forest.feature.shape[1]
    return forest
