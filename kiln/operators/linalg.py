"""Distributed linear algebra over fixed-width array columns.

Rows stay on the executors. Each task folds its rows into fixed-size partial
results with NumPy on Arrow batches (``mapInArrow``): a count, a sum vector and
a cross-product matrix. Partials are emitted as ``(i, j, value)`` cells and
added up by a hash aggregate, so the reduction itself is a Spark shuffle and
only d x d (or d x l) numbers ever reach the driver, whatever the row count.

* :func:`gram_cells`      - exact X^T X as a table of cells.
* :func:`moments`         - (n, mean, scatter) for covariance and PCA.
* :func:`pca_from_moments` - eigen-decomposition of the covariance (d x d on the driver).
* :func:`randomized_pca`  - Halko-style range finder: passes over the data with a
  broadcast d x l basis; the d x d covariance is never formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("v", T.DoubleType()),
])


#: Rows that are turned into numbers at a time, which bounds the memory of a task.
PART_ROWS = 1024


def parts(batches: Iterable[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows; empty ones are left out."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def stored_matrix(batch: pa.RecordBatch, col: str, dim: int) -> np.ndarray:
    """The vectors of an Arrow batch as an (rows, dim) matrix of the type in which they are stored.

    They are lists of ``dim`` numbers or binary values with one byte a number.
    """
    arr = batch.column(col)
    if len(arr) == 0:
        return np.zeros((0, dim))
    if pa.types.is_binary(arr.type):
        ends = np.frombuffer(arr.buffers()[1], np.int32)[arr.offset:arr.offset + len(arr) + 1]
        return np.frombuffer(arr.buffers()[2], np.uint8)[ends[0]:ends[-1]].reshape(-1, dim)
    return arr.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def arrow_matrix(batch: pa.RecordBatch, col: str, dim: int) -> np.ndarray:
    """The vectors of an Arrow batch as an (rows, dim) float64 matrix."""
    return stored_matrix(batch, col, dim).astype(np.float64)


def _cells(mat: np.ndarray, row_offset: int = 0) -> pa.RecordBatch:
    r, c = mat.shape
    i = np.repeat(np.arange(r, dtype=np.int32) + row_offset, c)
    j = np.tile(np.arange(c, dtype=np.int32), r)
    return pa.RecordBatch.from_arrays(
        [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(mat.ravel(), pa.float64())],
        names=["i", "j", "v"])


def _moment_partials(col: str, dim: int, scale: float, center: np.ndarray | None,
                     basis: np.ndarray | None):
    """Per-task partial sums. Cells: (-1,-1)=count, (-1,j)=sum_j, (i,j)=cross products.

    With ``basis`` (d x l), cross products are X_c^T (X_c basis) instead of X^T X.
    """
    def fn(batches):
        n = 0
        s = np.zeros(dim)
        g = np.zeros((dim, dim if basis is None else basis.shape[1]))
        for b in parts(batches):
            x = arrow_matrix(b, col, dim)
            if scale != 1.0:
                x = x * scale
            if center is not None:
                x = x - center
            n += x.shape[0]
            s += x.sum(axis=0)
            g += x.T @ (x if basis is None else x @ basis)
        if n == 0:
            return
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1], pa.int32()), pa.array([-1], pa.int32()), pa.array([float(n)])],
            names=["i", "j", "v"])
        yield _cells(s.reshape(1, -1), row_offset=-1)
        yield _cells(g)
    return fn


def moment_cells(df: DataFrame, col: str, dim: int, scale: float = 1.0,
                 center: np.ndarray | None = None, basis: np.ndarray | None = None) -> DataFrame:
    """Summed moment cells over all rows (one hash aggregate of per-task partials)."""
    parts = df.select(col).mapInArrow(_moment_partials(col, dim, scale, center, basis), CELL_SCHEMA)
    return parts.groupBy("i", "j").agg(F.sum("v").alias("v"))


def gram_cells(df: DataFrame, col: str, dim: int) -> DataFrame:
    """Exact X^T X of an integer array column as (i, j, value bigint), all d*d cells.

    Partial products are float64 sums of integers, exact while below 2^53.
    """
    cells = moment_cells(df, col, dim).filter(F.col("i") >= 0)
    return cells.select("i", "j", F.round("v").cast("long").alias("value"))


def collect_cells(cells: DataFrame, rows: int, cols: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Assemble summed cells on the driver (at most (rows + 1) x cols numbers, via Arrow)."""
    t = cells.toArrow()
    i = t.column("i").to_numpy()
    j = t.column("j").to_numpy()
    v = t.column("v").to_numpy()
    n, s, g = 0.0, np.zeros(rows), np.zeros((rows, cols))
    count = (i == -1) & (j == -1)
    if count.any():
        n = float(v[count][0])
    sums = (i == -1) & (j >= 0)
    s[j[sums]] = v[sums]
    body = i >= 0
    g[i[body], j[body]] = v[body]
    return n, s, g


def project_rows(df: DataFrame, col: str, dim: int, center: np.ndarray, basis: np.ndarray,
                 keep: list[str], out: str) -> DataFrame:
    """(x - center) @ basis for every row, per Arrow batch; other columns ``keep`` pass through."""
    schema = T.StructType([f for f in df.schema.fields if f.name in keep]
                          + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    center = np.asarray(center, dtype=np.float64)
    basis = np.asarray(basis, dtype=np.float64)
    width = basis.shape[1]

    def fn(batches):
        for b in parts(batches):
            y = (arrow_matrix(b, col, dim) - center) @ basis
            values = pa.array(y.ravel(), pa.float64())
            offsets = pa.array(np.arange(0, (y.shape[0] + 1) * width, width, dtype=np.int32))
            arrays = [b.column(k) for k in keep] + [pa.ListArray.from_arrays(offsets, values)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [out])
    return df.select(*dict.fromkeys([*keep, col])).mapInArrow(fn, schema)


def moments(df: DataFrame, col: str, dim: int, scale: float = 1.0) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, scatter about the mean) of the array column; d x d reaches the driver."""
    n, s, g = collect_cells(moment_cells(df, col, dim, scale), dim, dim)
    if n == 0:
        return 0, np.zeros(dim), np.zeros((dim, dim))
    mean = s / n
    scatter = g - n * np.outer(mean, mean)
    return int(n), mean, scatter


def merge_moments(a: tuple[int, np.ndarray, np.ndarray],
                  b: tuple[int, np.ndarray, np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    """Combine (n, mean, scatter) of two disjoint row sets (parallel-axis rule)."""
    na, ma, sa = a
    nb, mb, sb = b
    if na == 0:
        return b
    if nb == 0:
        return a
    n = na + nb
    delta = mb - ma
    mean = ma + delta * nb / n
    scatter = sa + sb + np.outer(delta, delta) * na * nb / n
    return n, mean, scatter


def sign_fix(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest absolute value (first on ties) is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        idx = int(np.argmax(np.abs(out[:, c])))
        if out[idx, c] < 0:
            out[:, c] = -out[:, c]
    return out


def pca_from_moments(n: int, scatter: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(eigenvalues, variance ratios, loadings d x k) of the covariance scatter / (n - 1)."""
    if n < 2:
        raise ValueError("principal components need at least two rows")
    cov = scatter / (n - 1)
    cov = (cov + cov.T) / 2
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], sign_fix(vecs[:, order])
    total = float(np.trace(cov))
    ratio = vals / total if total > 0 else np.zeros_like(vals)
    return vals, ratio, vecs


def components_frame(spark, vals: np.ndarray, ratio: np.ndarray, vecs: np.ndarray) -> DataFrame:
    """One row per component: component, explained_variance, ratio, loadings."""
    rows = [(int(c), float(vals[c]), float(ratio[c]), [float(x) for x in vecs[:, c]])
            for c in range(len(vals))]
    schema = T.StructType([
        T.StructField("component", T.IntegerType()),
        T.StructField("explained_variance", T.DoubleType()),
        T.StructField("explained_variance_ratio", T.DoubleType()),
        T.StructField("loadings", T.ArrayType(T.DoubleType())),
    ])
    return spark.createDataFrame(rows, schema)


def _first_and_second(df: DataFrame, col: str, dim: int) -> tuple[int, np.ndarray, float]:
    """(n, mean, total variance) from per-position sums and sums of squares."""
    sq = F.aggregate(col, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double"))
    pos = df.select(F.posexplode(col).alias("p", "v"))
    stats = (pos.groupBy("p").agg(F.sum(F.col("v").cast("double")).alias("s"),
                                  F.count(F.lit(1)).alias("c")).collect())
    n = df.count()
    s = np.zeros(dim)
    for r in stats:
        s[r["p"]] = r["s"]
    total_sq = df.agg(F.sum(sq)).collect()[0][0] or 0.0
    mean = s / max(n, 1)
    trace = (total_sq - n * float(mean @ mean)) / max(n - 1, 1)
    return n, mean, trace


def randomized_pca(df: DataFrame, col: str, dim: int, k: int, seed: int = 0,
                   oversample: int = 10, power_iterations: int = 4
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Approximate leading components (Halko, Martinsson and Tropp 2011).

    Each pass computes X_c^T (X_c Q) for a broadcast d x l basis Q; the driver
    only orthonormalises d x l matrices and solves an l x l eigenproblem.
    """
    n, mean, trace = _first_and_second(df, col, dim)
    if n < 2:
        raise ValueError("principal components need at least two rows")
    rng = np.random.default_rng(seed)
    l = min(dim, k + oversample)
    q, _ = np.linalg.qr(rng.standard_normal((dim, l)))
    cached = df.select(col).persist()
    try:
        for _ in range(power_iterations + 1):
            _, _, z = collect_cells(moment_cells(cached, col, dim, center=mean, basis=q)
                                     .filter(F.col("i") >= 0), dim, l)
            q, _ = np.linalg.qr(z)
        _, _, z = collect_cells(moment_cells(cached, col, dim, center=mean, basis=q)
                                 .filter(F.col("i") >= 0), dim, l)
    finally:
        cached.unpersist()
    small = q.T @ z / (n - 1)
    small = (small + small.T) / 2
    vals, vecs = np.linalg.eigh(small)
    order = np.argsort(vals)[::-1][:k]
    vals, loadings = vals[order], sign_fix(q @ vecs[:, order])
    # Re-orthonormalise against rounding; columns stay in eigenvalue order.
    loadings, r = np.linalg.qr(loadings)
    loadings = sign_fix(loadings * np.sign(np.diag(r)))
    ratio = vals / trace if trace > 0 else np.zeros_like(vals)
    return vals, ratio, loadings
