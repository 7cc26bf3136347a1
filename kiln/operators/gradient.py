"""Distributed training loops for small dense networks and linear models.

Two loops, both with rows staying on the executors:

* :func:`local_sgd` - one Spark job per epoch. The training rows are split into
  a given number of shards; each shard task starts from the broadcast weights,
  streams its own rows through mini-batch steps (SGD or Adam), and emits its final
  weights scaled by its row count. The shards are added up in two levels and the
  driver divides by the total: model averaging (Zinkevich et al. 2010). Every
  row is used once per epoch and the loss is the stated one.
* :func:`full_batch_gradients` - one Spark job per step: each task sums the
  gradient of the loss over its rows, the aggregate adds the partial sums.

Only parameter-sized arrays travel between the driver and executors; their
size depends on the network, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.dense import (Optimizer, Perceptron, cross_entropy_rows, flatten, list_column, softmax,
                                  unflatten)
from kiln.operators.linalg import arrow_matrix, parts, stored_matrix

SUM_SCHEMA = "vector array<double>, keys array<long>, metrics array<double>"
#: Tasks that add up the partial sums of all others before the driver does.
ADDERS = 8
#: Shards that train side by side between two averages, whatever the number of rows. More
#: of them train faster but take fewer steps an epoch; use about one per core of the cluster.
SHARDS = 8


def shard(df: DataFrame, id_col: str, shards: int = SHARDS) -> DataFrame:
    """Hash-partition rows into ``shards`` shards; persisted for reuse."""
    return df.repartition(shards, F.xxhash64(id_col)).persist(StorageLevel.MEMORY_AND_DISK)


def _emit(vec: np.ndarray, scalars: dict[int, float]) -> pa.RecordBatch:
    """A task's partial sums as one row: a vector and numbered metrics."""
    return pa.RecordBatch.from_arrays(
        [pa.array([vec], pa.list_(pa.float64())), pa.array([list(scalars)], pa.list_(pa.int64())),
         pa.array([list(scalars.values())], pa.list_(pa.float64()))], ["vector", "keys", "metrics"])


def _add(batches) -> tuple[np.ndarray | None, dict[int, float]]:
    vec, scalars = None, {}
    for b in batches:
        for i in range(b.num_rows):
            part = b.column(0)[i].values.to_numpy()
            vec = part.copy() if vec is None else vec + part
            for k, v in zip(b.column(1)[i].as_py(), b.column(2)[i].as_py()):
                scalars[k] = scalars.get(k, 0.0) + v
    return vec, scalars


def _sum_cells(partial: DataFrame, size: int) -> tuple[np.ndarray, dict[int, float]]:
    """Add up the rows that tasks emitted: a few tasks get a piece of the vectors each, so the driver gets every sum once."""
    step = max(1, -(-size // ADDERS))
    cuts = F.array(*[F.slice("vector", 1 + k * step, step) for k in range(ADDERS)])
    pieces = partial.select("keys", "metrics", F.posexplode(cuts).alias("piece", "vector")).select(
        "piece", "vector", *[F.when(F.col("piece") == 0, F.col(c)).otherwise(F.slice(c, 1, 0)).alias(c) for c in ("keys", "metrics")])

    def add(batches):
        sums: dict[int, tuple] = {}
        for b in batches:
            for i, piece in enumerate(b.column("piece").to_pylist()):
                vec, scalars = _add([b.select(["vector", "keys", "metrics"]).slice(i, 1)])
                if piece in sums:
                    sums[piece][0][:] += vec
                    for k, v in scalars.items():
                        sums[piece][1][k] = sums[piece][1].get(k, 0.0) + v
                else:
                    sums[piece] = vec, scalars
        for piece, (vec, scalars) in sums.items():
            row = _emit(vec, scalars)
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), *row.columns], ["piece", *row.schema.names])

    total, scalars = np.zeros(size), {}
    for b in pieces.repartition(ADDERS, "piece").mapInArrow(add, "piece int, " + SUM_SCHEMA).toArrow().to_batches():
        for i, piece in enumerate(b.column("piece").to_pylist()):
            vec, found = _add([b.select(["vector", "keys", "metrics"]).slice(i, 1)])
            total[piece * step:piece * step + len(vec)] = vec
            scalars |= found
    return total, scalars


def local_sgd(shards: DataFrame, x_col: str, y_col: str, dim: int, params: list[np.ndarray],
              optimizer: Optimizer, epochs: int, batch: int, seed: int, network=Perceptron(),
              scale: float = 1.0, on_epoch: Callable[[int, list[np.ndarray], dict], None] | None = None
              ) -> list[np.ndarray]:
    """Train a softmax classifier ``network`` by per-shard mini-batch steps and averaging.

    The optimizer's moments are averaged like the parameters.
    """
    spark = shards.sparkSession
    sc = spark.sparkContext
    state = optimizer.init_state(params)
    moments = [name for name in ("m", "v") if name in state]
    for epoch in range(epochs):
        bc = sc.broadcast((params, state))

        def run(batches, bc=bc, epoch=epoch):
            from pyspark import TaskContext
            p, st = bc.value
            rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
            n = loss = correct = 0.0
            for b in batches:
                x = stored_matrix(b, x_col, dim)
                y = b.column(y_col).to_numpy(zero_copy_only=False).astype(np.int64)
                order = rng.permutation(len(x))
                for s in range(0, len(x), batch):
                    idx = order[s:s + batch]
                    out, acts = network.forward(p, x[idx].astype(np.float64) * scale)
                    loss += float(cross_entropy_rows(out, y[idx]).sum())
                    correct += float((out.argmax(axis=1) == y[idx]).sum())
                    g = softmax(out)
                    g[np.arange(len(idx)), y[idx]] -= 1.0
                    p, st = optimizer.step(p, network.backward(p, acts, g / len(idx)), st)
                n += len(x)
            if not n:
                return
            yield _emit(flatten(sum((st[name] for name in moments), p)) * n, {-1: n, -2: loss, -3: correct, -4: st["t"] * n})

        size = sum(a.size for a in params) * (1 + len(moments))
        vec, sc_ = _sum_cells(shards.mapInArrow(run, SUM_SCHEMA), size)
        bc.unpersist()
        n = sc_.get(-1, 0.0)
        if n == 0:
            raise ValueError("no training rows")
        avg = vec / n
        count = sum(a.size for a in params)
        params = unflatten(avg[:count], params)
        state = {"t": int(round(sc_[-4] / n))} | {
            name: unflatten(avg[i * count:(i + 1) * count], params) for i, name in enumerate(moments, 1)}
        if on_epoch is not None:
            on_epoch(epoch, params, {"train_loss": sc_[-2] / n, "train_accuracy": sc_[-3] / n})
    return params


def score(df: DataFrame, x_col: str, dim: int, params: list[np.ndarray], keep: list[str],
          network=Perceptron(), scale: float = 1.0) -> DataFrame:
    """Logits, arg max (first on ties) and its softmax probability for every row."""
    fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(fields + [
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ])
    sc = df.sparkSession.sparkContext
    bc = sc.broadcast(params)

    def run(batches):
        for b in parts(batches):
            x = arrow_matrix(b, x_col, dim) * scale
            out, _ = network.forward(bc.value, x)
            prob = softmax(out)
            pred = out.argmax(axis=1)
            cols = [b.column(k) for k in keep] + [
                list_column(out), pa.array(pred.astype(np.int32)),
                pa.array(prob[np.arange(len(pred)), pred])]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["logits", "predicted", "probability"])

    return df.select(*keep, x_col).mapInArrow(run, schema)


def evaluate(scored: DataFrame, label: str) -> dict[str, float]:
    """Row-weighted mean cross-entropy and accuracy of scored rows (one aggregate)."""
    z = F.col("logits")
    m = F.array_max(z)
    lse = m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    ce = lse - F.element_at(z, F.col(label) + 1)
    row = scored.agg(F.avg(ce).alias("loss"),
                     F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("accuracy"),
                     F.count(F.lit(1)).alias("n")).collect()[0]
    return {"loss": row["loss"], "accuracy": row["accuracy"], "n": row["n"]}


def full_batch_gradients(df: DataFrame, x_col: str, y_col: str, dim: int,
                         params: list[np.ndarray], grad_fn) -> tuple[list[np.ndarray], float, float]:
    """Sum over all rows of ``grad_fn(params, x, y) -> (grads, loss_sum)``; returns (grads, loss, n)."""
    sc = df.sparkSession.sparkContext
    bc = sc.broadcast(params)

    def run(batches):
        total, n, loss = np.zeros(size), 0, 0.0
        for b in batches:
            if b.num_rows:
                grads, part = grad_fn(bc.value, arrow_matrix(b, x_col, dim),
                                      b.column(y_col).to_numpy(zero_copy_only=False).astype(np.float64))
                total, n, loss = total + flatten(grads), n + b.num_rows, loss + float(part)
        yield _emit(total, {-1: float(n), -2: loss})

    size = sum(a.size for a in params)
    vec, scalars = _sum_cells(df.select(x_col, y_col).mapInArrow(run, SUM_SCHEMA), size)
    bc.unpersist()
    return unflatten(vec, params), scalars.get(-2, 0.0), scalars.get(-1, 0.0)


# ---------------------------------------------------------------- saving weights

WEIGHT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("rows", T.IntegerType()),
    T.StructField("cols", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def save_weights(spark, params: list[np.ndarray], path: str) -> None:
    """Write parameters as a table: one row per array, values row-major."""
    rows = []
    for i, p in enumerate(params):
        shape = p.shape if p.ndim == 2 else (1, p.shape[0])
        rows.append((i, int(shape[0]), int(shape[1]) if p.ndim == 2 else -1,
                     [float(v) for v in p.ravel()]))
    spark.createDataFrame(rows, WEIGHT_SCHEMA).write.mode("errorifexists").parquet(path)


def load_weights(spark, path: str) -> list[np.ndarray]:
    out = []
    for r in sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"]):
        v = np.array(r["values"], dtype=np.float64)
        out.append(v if r["cols"] == -1 else v.reshape(r["rows"], r["cols"]))
    return out
