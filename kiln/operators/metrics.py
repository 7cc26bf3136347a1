"""Evaluation metrics as aggregates over DataFrames.

Classification scores come from a confusion table (one aggregate). Agreement
between two labellings works on the contingency cells, so its cost depends on
the number of label pairs, not on the number of rows; the expected mutual
information sums a hypergeometric series per cell with log-factorials written
as column expressions. The silhouette needs every pairwise distance; it runs as
blocked pairs of row groups whose tasks reduce distances to per-cluster sums.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.blocks import BLOCK_ROWS, Block, map_block_pairs, squared_distances
from kiln.operators.ranking import global_rank

# ---------------------------------------------------------------- classification


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, correct, accuracy (null when n is 0)."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.coalesce(F.sum((F.col(label) == F.col(pred)).cast("long")), F.lit(0)).alias("correct")) \
        .select("n", "correct", F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"))


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Counts for every (label, predicted) pair over the union of classes, zeros included.

    The classes are a small set; the complete grid comes from pivoting the
    observed counts on the predicted class, filling zeros and unpivoting.
    """
    spark = df.sparkSession
    classes = sorted({r[0] for r in df.select(F.col(label).alias("c")).union(df.select(F.col(pred).alias("c")))
                      .distinct().collect() if r[0] is not None})
    counts = df.groupBy(label, pred).agg(F.count(F.lit(1)).alias("count"))
    grid_rows = [(a,) for a in classes]
    base = spark.createDataFrame(grid_rows, T.StructType([T.StructField(label, T.IntegerType())]))
    wide = counts.groupBy(label).pivot(pred, classes).agg(F.sum("count"))
    full = base.join(wide, label, "left").fillna(0)
    value_cols = [str(c) for c in classes]
    long = full.unpivot([label], value_cols, pred, "count")
    return long.select(F.col(label).cast("int"), F.col(pred).cast("int"), F.col("count").cast("long"))


def classification_report(confusion: DataFrame, label: str = "label", pred: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted means (0 when undefined)."""
    tp = confusion.filter(F.col(label) == F.col(pred)).select(F.col(label).alias("c"), F.col("count").alias("tp"))
    actual = confusion.groupBy(F.col(label).alias("c")).agg(F.sum("count").alias("support"))
    predicted = confusion.groupBy(F.col(pred).alias("c")).agg(F.sum("count").alias("pred_n"))
    per = actual.join(predicted, "c", "full").join(tp, "c", "left").fillna(0)

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    per = per.select(F.col("c"), ratio(F.col("tp"), F.col("pred_n")).alias("precision"),
                     ratio(F.col("tp"), F.col("support")).alias("recall"), F.col("support").cast("long"))
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
    rows = per.select(F.col("c").cast("string").alias("class"), "precision", "recall", "f1", "support")
    total = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.cast("long").alias("support"))
    weighted = per.agg(F.lit("weighted avg").alias("class"),
                       ratio(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
                       ratio(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
                       ratio(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
                       total.cast("long").alias("support"))
    return rows.unionByName(macro).unionByName(weighted)


def regression_errors(df: DataFrame, actual: str, pred: str) -> DataFrame:
    """n, mean squared error, mean fourth-power error, summed squared error."""
    e = F.col(actual) - F.col(pred)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"),
                  F.avg(F.pow(e, 4)).alias("mean_fourth"),
                  F.when(F.count(F.lit(1)) > 0, F.sum(e * e)).alias("sse"))


def r2(df: DataFrame, actual: str, pred: str) -> float | None:
    row = df.agg(F.sum((F.col(actual) - F.col(pred)) ** 2).alias("rss"),
                 F.var_pop(actual).alias("v"), F.count(F.lit(1)).alias("n")).collect()[0]
    if not row["n"] or not row["v"]:
        return None
    return 1.0 - row["rss"] / (row["v"] * row["n"])


# ---------------------------------------------------------------- agreement of labellings

# ln(k!) for k = 0..9; larger k use the Stirling series below.
_LN_FACT_SMALL = [math.lgamma(k + 1) for k in range(10)]


def log_factorial(k: Column) -> Column:
    """ln(k!) as a column expression: a table for k < 10, Stirling's series beyond."""
    kd = k.cast("double")
    stirling = (kd * F.log(kd) - kd + 0.5 * F.log(2 * math.pi * kd) + 1 / (12 * kd)
                - 1 / (360 * F.pow(kd, 3)) + 1 / (1260 * F.pow(kd, 5)) - 1 / (1680 * F.pow(kd, 7)))
    table = F.array(*[F.lit(v) for v in _LN_FACT_SMALL])
    return F.when(k < 10, F.element_at(table, (k + 1).cast("int"))).otherwise(stirling)


def _comb2(c: Column) -> Column:
    return c.cast("double") * (c.cast("double") - 1) / 2


def agreement_scores(cells: DataFrame, a: str, b: str, count: str = "count") -> DataFrame:
    """Adjusted Rand, normalised and adjusted mutual information, Fowlkes-Mallows.

    ``cells`` holds the contingency counts n_ij per (a, b); zero cells may be
    present or absent. All sums run over cells and marginals.
    """
    nz = cells.filter(F.col(count) > 0).select(F.col(a).alias("a"), F.col(b).alias("b"),
                                               F.col(count).cast("long").alias("nij"))
    rows = nz.groupBy("a").agg(F.sum("nij").alias("ai"))
    cols = nz.groupBy("b").agg(F.sum("nij").alias("bj"))
    n = nz.agg(F.sum("nij")).collect()[0][0] or 0
    if n == 0:
        return cells.sparkSession.createDataFrame([(None, None, None, None)],
                                                  "ari double, nmi double, ami double, fm double")
    t = nz.agg(F.sum(_comb2(F.col("nij")))).collect()[0][0]
    ra = rows.agg(F.sum(_comb2(F.col("ai"))), F.sum(-F.col("ai") / n * F.log(F.col("ai") / n)),
                  F.count(F.lit(1))).collect()[0]
    cb = cols.agg(F.sum(_comb2(F.col("bj"))), F.sum(-F.col("bj") / n * F.log(F.col("bj") / n)),
                  F.count(F.lit(1))).collect()[0]
    sa, ha, ka = float(ra[0]), float(ra[1]), ra[2]
    sb, hb, kb = float(cb[0]), float(cb[1]), cb[2]
    pairs = n * (n - 1) / 2
    x = sa * sb / pairs if pairs else 0.0
    den = (sa + sb) / 2 - x
    ari = 1.0 if den == 0 else (t - x) / den
    fm = 0.0 if sa == 0 or sb == 0 else t / math.sqrt(sa * sb)
    joined = nz.join(rows, "a").join(cols, "b")
    mi = joined.agg(F.sum(F.col("nij") / n * F.log(F.col("nij") * n / (F.col("ai") * F.col("bj"))))).collect()[0][0]
    mi = max(float(mi or 0.0), 0.0)
    mean_h = (ha + hb) / 2
    if ka == kb == 1 or (ha == 0 and hb == 0):
        nmi = ami = 1.0
    else:
        nmi = mi / mean_h if mean_h > 0 else 0.0
        emi = expected_mutual_information(rows, cols, n)
        den = mean_h - emi
        ami = (mi - emi) / den if den != 0 else 0.0
    return cells.sparkSession.createDataFrame([(float(ari), float(nmi), float(ami), float(fm))],
                                              "ari double, nmi double, ami double, fm double")


def expected_mutual_information(rows: DataFrame, cols: DataFrame, n: int) -> float:
    """E[MI] under the hypergeometric model (Vinh, Epps and Bailey 2010).

    The column marginals are one number per column class, so they travel as a
    literal array; each row marginal is paired with them by ``explode``, its
    admissible cell values are generated with ``sequence``, and the terms are
    summed in one aggregate.
    """
    col_sizes = [int(r[0]) for r in cols.select("bj").collect()]
    pairs = rows.select("ai", F.explode(F.array(*[F.lit(v).cast("long") for v in col_sizes])).alias("bj"))
    lo = F.greatest(F.lit(1).cast("long"), F.col("ai") + F.col("bj") - F.lit(n))
    hi = F.least(F.col("ai"), F.col("bj"))
    terms = pairs.filter(lo <= hi).select("ai", "bj", F.explode(F.sequence(lo, hi)).alias("nij"))
    N = F.lit(n).cast("long")
    ai, bj, nij = F.col("ai"), F.col("bj"), F.col("nij")
    log_p = (log_factorial(ai) + log_factorial(bj) + log_factorial(N - ai) + log_factorial(N - bj)
             - log_factorial(N) - log_factorial(nij) - log_factorial(ai - nij) - log_factorial(bj - nij)
             - log_factorial(N - ai - bj + nij))
    term = nij.cast("double") / n * F.log(N.cast("double") * nij / (ai * bj)) * F.exp(log_p)
    return float(terms.agg(F.sum(term)).collect()[0][0] or 0.0)


# ---------------------------------------------------------------- silhouette

class _ClusterSums:
    """Sums of distances from every row of a block to the rows of each cluster added so far."""

    def __init__(self, points: Block):
        self.points, self.sums, self.counts = points, {}, {}

    def add(self, others: Block) -> None:
        apart = np.sqrt(squared_distances(self.points["vec"], others["vec"]))
        apart[self.points["id"][:, None] == others["id"][None, :]] = 0.0
        clusters, place = np.unique(others["cluster"], return_inverse=True)
        sums = apart @ (place[:, None] == np.arange(len(clusters))).astype(np.float64)
        for cluster, total, count in zip(clusters.tolist(), sums.T, np.bincount(place).tolist()):
            self.sums[cluster] = self.sums.get(cluster, 0.0) + total
            self.counts[cluster] = self.counts.get(cluster, 0) + count

    def result(self) -> pa.RecordBatch:
        ids, size = self.points["id"], len(self.points["id"])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.tile(ids, len(self.sums))), pa.array(np.repeat(list(self.sums), size).astype(np.int32)),
             pa.array(np.concatenate(list(self.sums.values()))), pa.array(np.repeat(list(self.counts.values()), size))],
            ["id", "cluster", "dist_sum", "cnt"])


def silhouette(df: DataFrame, id_col: str, vec: str, cluster: str, dim: int,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean silhouette with plain Euclidean distances; points of a singleton cluster score 0.

    Rows are packed into blocks; the distances of every two blocks are reduced to
    sums per point and cluster where they arise.
    """
    base = df.select(F.col(id_col).cast("long").alias("id"), F.col(vec).alias("vec"),
                     F.col(cluster).cast("int").alias("cluster"))
    sums = (map_block_pairs(base, base, ["id", "cluster"], {"vec": dim}, _ClusterSums,
                            "id long, cluster int, dist_sum double, cnt long", block_rows)
            .groupBy("id", "cluster").agg(F.sum("dist_sum").alias("s"), F.sum("cnt").alias("c")))
    own = base.select("id", F.col("cluster").alias("own"))
    j = sums.join(own, "id")
    per = j.groupBy("id").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("c"))).alias("own_n"),
        F.max(F.when(F.col("cluster") == F.col("own"), F.try_divide(F.col("s"), F.col("c") - 1))).alias("a"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("s") / F.col("c"))).alias("b"))
    s = (F.when((F.col("own_n") <= 1) | F.col("b").isNull(), F.lit(0.0))
         .otherwise(F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest(F.col("a"), F.col("b"))), F.lit(0.0))))
    return per.agg(F.count(F.lit(1)).alias("points"), F.avg(s).alias("silhouette"))


# ---------------------------------------------------------------- quantiles


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """The q-quantile with linear interpolation between order statistics.

    Values are ranked with the distributed global rank; only the two order
    statistics around q * (n - 1) are brought to the driver.
    """
    vals = df.select(F.col(col).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    ranked = global_rank(vals, ["__v"], name="__r")
    n = vals.count()
    if n == 0:
        return None
    h = q * (n - 1)
    lo, hi = int(math.floor(h)), int(math.ceil(h))
    got = {r["__r"]: r["__v"] for r in ranked.filter(F.col("__r").isin(lo, hi)).collect()}
    return got[lo] + (h - lo) * (got[hi] - got[lo])
