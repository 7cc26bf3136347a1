"""Models of contract terms: regressions of monthly payment, outlier scores, status sets.

Points are contracts with both RentedSpace and MonthlyPayments present. Jobs
that hold out data use the seeded 20% split of ``kiln.operators.ranking``
(exact size, independent of partitioning). Closed-form fits (least squares,
ridge) need one aggregate pass; iterative fits run as Spark jobs per epoch or
per tree level; only model-sized numbers reach the driver.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import forests, gradient, linear, metrics, proximal, ranking, trees
from kiln.operators.estimators import PolynomialModel, PolynomialRegression, cross_validate, r2_by_fold
from kiln.operators.linalg import arrow_matrix
from kiln.plans.garment_models import fourier_features, fourier_weights
from kiln.plans.histories import contract_status_multi_hot
from kiln.session import job_dir
from kiln.sources.tables import read_table
from kiln.sources.writers import write_version

log = logging.getLogger(__name__)

HOLDOUT_SEED = 42
HOLDOUT_FRACTION = 0.2

_POINTS_SQL = ("(SELECT ID_Contracts, CAST(RentedSpace AS DOUBLE) AS x, CAST(MonthlyPayments AS DOUBLE) AS y, "
               "RenterType FROM contracts WHERE RentedSpace IS NOT NULL AND MonthlyPayments IS NOT NULL)")


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "contracts")
            .filter(F.col("RentedSpace").isNotNull() & F.col("MonthlyPayments").isNotNull())
            .select("ID_Contracts", F.col("RentedSpace").cast("double").alias("x"),
                    F.col("MonthlyPayments").cast("double").alias("y"), "RenterType",
                    "StartDate", "EndDate"))


def with_holdout(df: DataFrame, id_col: str = "ID_Contracts") -> DataFrame:
    split = ranking.seeded_split(df.select(id_col), id_col, HOLDOUT_FRACTION, HOLDOUT_SEED)
    return df.join(split, id_col).withColumn("holdout", F.col("subset") == "validation").drop("subset")


# ---------------------------------------------------------------- closed forms

LINEAR_REGRESSION_PAYMENTS_SQL = f"""
SELECT COUNT(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM {_POINTS_SQL}
"""


def linear_regression_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of payment on space with n and R^2 (one aggregate)."""
    p = points(spark, base_dir)
    return p.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                 F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r2"))


def polynomial_fit(df: DataFrame, t: F.Column, y: F.Column, degree: int) -> np.ndarray:
    """Least-squares polynomial coefficients from the moments sum t^k and sum y t^k (one pass)."""
    aggs = [F.sum(F.pow(t, k)).alias(f"s{k}") for k in range(2 * degree + 1)]
    aggs += [F.sum(y * F.pow(t, k)).alias(f"r{k}") for k in range(degree + 1)]
    m = df.agg(*aggs).collect()[0]
    a = np.array([[m[f"s{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=np.float64)
    r = np.array([m[f"r{i}"] for i in range(degree + 1)], dtype=np.float64)
    return np.linalg.lstsq(a, r, rcond=None)[0]


def polynomial_regression_payments(spark: SparkSession, base_dir: str, degree: int = 3) -> DataFrame:
    """Cubic least squares of payment on t = space / 1000; one row per power."""
    p = points(spark, base_dir)
    coef = polynomial_fit(p, F.col("x") / 1000.0, F.col("y"), degree)
    return spark.createDataFrame([(k, float(c)) for k, c in enumerate(coef)], "power int, coefficient double")


POLYNOMIAL_FEATURES_CONTRACTS_SQL = f"""
SELECT ID_Contracts, [1.0, x, y, x * x, x * y, y * y] AS features FROM {_POINTS_SQL}
"""


def polynomial_features(cols: list[F.Column], degree: int = 2) -> F.Column:
    """Bias, then all monomials by degree in lexicographic order: [1, a, b, a^2, ab, b^2] for two inputs."""
    import itertools
    terms = [F.lit(1.0)]
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(cols)), d):
            term = cols[combo[0]]
            for c in combo[1:]:
                term = term * cols[c]
            terms.append(term)
    return F.array(*terms)


def polynomial_features_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    p = points(spark, base_dir)
    return p.select("ID_Contracts", polynomial_features([F.col("x"), F.col("y")]).alias("features"))


MINMAX_SCALE_CONTRACT_TERMS_SQL = f"""
WITH p AS {_POINTS_SQL}, m AS (SELECT MIN(x) AS x0, MAX(x) AS x1, MIN(y) AS y0, MAX(y) AS y1 FROM p)
SELECT ID_Contracts, CASE WHEN x1 = x0 THEN 0.0 ELSE (x - x0) / (x1 - x0) END AS space_scaled,
       CASE WHEN y1 = y0 THEN 0.0 ELSE (y - y0) / (y1 - y0) END AS payment_scaled FROM p, m
"""


def minmax_scale_contract_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space and payment scaled to [0, 1]; a constant column scales to 0."""
    p = points(spark, base_dir)
    m = p.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).collect()[0]

    def scaled(c, lo, hi):
        return F.lit(0.0) if hi == lo else (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    return p.select("ID_Contracts", scaled("x", m["x0"], m["x1"]).alias("space_scaled"),
                    scaled("y", m["y0"], m["y1"]).alias("payment_scaled"))


# ---------------------------------------------------------------- standardised linear regressions

def _standardised(spark: SparkSession, base_dir: str):
    p = with_holdout(points(spark, base_dir))
    st = p.agg(F.avg("x").alias("mx"), F.stddev_pop("x").alias("sx"), F.avg("y").alias("my"),
               F.stddev_pop("y").alias("sy")).collect()[0]
    sx, sy = (st["sx"] or 1.0), (st["sy"] or 1.0)
    z = p.select("ID_Contracts", "y", "holdout", F.array(((F.col("x") - st["mx"]) / sx)).alias("zx"),
                 ((F.col("y") - st["my"]) / sy).alias("zy"))
    return z, st["my"], sy


def _regression_output(z: DataFrame, w: float, b: float, my: float, sy: float, job: str) -> DataFrame:
    pred = (F.element_at("zx", 1) * w + b) * sy + my
    out = z.select("ID_Contracts", F.col("y").alias("actual"), pred.alias("predicted"), "holdout")
    r2 = metrics.r2(out.filter("holdout"), "actual", "predicted")
    log.info("%s: holdout R^2 %s", job, r2)
    return out


def _fit_sgd_line(z: DataFrame, spec: linear.LinearSpec, epochs: int, seed: int, tol: float):
    rows = gradient.shard(z.filter(~F.col("holdout")), "ID_Contracts")
    try:
        return linear.fit_linear(rows, "zx", "zy", 1, spec, epochs, seed, None, 1.0, tol, log)
    finally:
        rows.unpersist()


def sgd_regressor_payments(spark: SparkSession, base_dir: str, epochs: int = 1000) -> DataFrame:
    """Huber loss, elastic net (alpha 1e-4, L1 ratio 0.15), averaged SGD on standardised terms.

    The Huber threshold is 1.35 standardised units, the usual choice that keeps
    95% efficiency on Gaussian noise while bounding the pull of outliers.
    """
    z, my, sy = _standardised(spark, base_dir)
    alpha, ratio = 1e-4, 0.15
    spec = linear.LinearSpec("huber", 1, l2=alpha * (1 - ratio), l1=alpha * ratio, epsilon=1.35, eta0=0.01,
                             schedule="invscaling", average=True, batch=16)
    fit = _fit_sgd_line(z, spec, epochs, 31, 1e-3)
    return _regression_output(z, float(fit["w"][0, 0]), float(fit["b"][0]), my, sy, "sgd_regressor_payments")


def svr_payments(spark: SparkSession, base_dir: str, c: float = 1.0, epsilon: float = 0.1,
                 epochs: int = 1000) -> DataFrame:
    """Linear SVR: 0.5 w^2 + C * sum max(0, |y - f| - epsilon) on standardised terms."""
    z, my, sy = _standardised(spark, base_dir)
    n = z.filter(~F.col("holdout")).count()
    spec = linear.LinearSpec("epsilon", 1, l2=1.0 / (c * n), epsilon=epsilon, eta0=0.05, schedule="invscaling",
                             average=True, batch=16)
    fit = _fit_sgd_line(z, spec, epochs, 32, 1e-4)
    return _regression_output(z, float(fit["w"][0, 0]), float(fit["b"][0]), my, sy, "svr_payments")


def nu_svr_payments(spark: SparkSession, base_dir: str, c: float = 1.0, nu: float = 0.1) -> DataFrame:
    """Linear nu-SVR: at most a share ``nu`` of the points lies outside the tube, whose width is learned."""
    z, my, sy = _standardised(spark, base_dir)
    rows = z.filter(~F.col("holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = proximal.fit_proximal(rows, "zx", "zy", 1, "nu_svr", l2=1.0 / (c * max(1, rows.count())), nu=nu, tol=1e-2)
    finally:
        rows.unpersist()
    log.info("nu_svr_payments: tube width %.6f, converged %s", float(fit["extra"][0]), fit["converged"])
    return _regression_output(z, float(fit["w"][0, 0]), float(fit["b"][0]), my, sy, "nu_svr_payments")


def linear_svr_payments(spark: SparkSession, base_dir: str, c: float = 1.0) -> DataFrame:
    """Squared epsilon-insensitive loss with epsilon 0, i.e. ridge: solved exactly from five sums."""
    z, my, sy = _standardised(spark, base_dir)
    x = F.element_at("zx", 1)
    m = z.filter(~F.col("holdout")).agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"),
                                        F.sum(x * x).alias("sxx"), F.sum("zy").alias("sy"),
                                        F.sum(x * F.col("zy")).alias("sxy")).collect()[0]
    # d/dw: w + 2C sum x (wx + b - y) = 0 ; d/db: sum (wx + b - y) = 0
    a = np.array([[1 + 2 * c * m["sxx"], 2 * c * m["sx"]], [m["sx"], m["n"]]], dtype=np.float64)
    r = np.array([2 * c * m["sxy"], m["sy"]], dtype=np.float64)
    w, b = np.linalg.solve(a, r)
    return _regression_output(z, float(w), float(b), my, sy, "linear_svr_payments")


# ---------------------------------------------------------------- tree regressions

def _tree_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree-model points with their holdout flag, cached in partitions sized by rows.

    Tree growers read these points once per level (and boosting once per
    round), so the cache is split by row count rather than by the session's
    shuffle setting.
    """
    p = points(spark, base_dir).filter(F.col("EndDate").isNotNull() & (F.col("EndDate") >= F.col("StartDate")))
    p = p.withColumn("f", F.array(F.col("x"), F.datediff("EndDate", "StartDate").cast("double")))
    p = with_holdout(p.select("ID_Contracts", "f", "y"))
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(p.count() / 100000))
    return p.repartition(parts, "ID_Contracts").persist(StorageLevel.MEMORY_AND_DISK)


def _tree_output(df: DataFrame, pred: F.Column, job: str) -> DataFrame:
    out = df.select("ID_Contracts", F.col("y").alias("actual"), pred.alias("predicted"), "holdout")
    held = out.filter("holdout")
    log.info("%s: holdout R^2 %s", job, metrics.r2(held, "actual", "predicted"))
    return out


def tree_regressor_payments(spark: SparkSession, base_dir: str, max_depth: int = 30) -> DataFrame:
    """One squared-error regression tree (MLlib) on space and contract length."""
    p = _tree_points(spark, base_dir).withColumn("features", array_to_vector("f"))
    model = DecisionTreeRegressor(featuresCol="features", labelCol="y", maxDepth=max_depth, maxBins=256,
                                  seed=7).fit(p.filter(~F.col("holdout")))
    return _tree_output(model.transform(p), F.col("prediction"), "tree_regressor_payments")


def forest_regressor_payments(spark: SparkSession, base_dir: str, trees_: int = 100, max_depth: int = 10) -> DataFrame:
    """100 bootstrap trees of depth at most 10, every feature at every split (MLlib)."""
    p = _tree_points(spark, base_dir).withColumn("features", array_to_vector("f"))
    model = RandomForestRegressor(featuresCol="features", labelCol="y", numTrees=trees_, maxDepth=max_depth,
                                  featureSubsetStrategy="all", bootstrap=True, maxBins=256, seed=8) \
        .fit(p.filter(~F.col("holdout")))
    return _tree_output(model.transform(p), F.col("prediction"), "forest_regressor_payments")


def _forest_scores(df: DataFrame, forest: trees.Forest, combine, out: str = "predicted") -> DataFrame:
    bc = df.sparkSession.sparkContext.broadcast(forest)
    schema = T.StructType([T.StructField("ID_Contracts", T.LongType()), T.StructField(out, T.DoubleType())])

    def run(batches):
        for bt in batches:
            if bt.num_rows:
                x = arrow_matrix(bt, "f", 2)
                yield pa.RecordBatch.from_arrays([bt.column("ID_Contracts"), pa.array(combine(bc.value.predict(x)))],
                                                 names=["ID_Contracts", out])
    return df.select("ID_Contracts", "f").mapInArrow(run, schema)


def extra_trees_regressor_payments(spark: SparkSession, base_dir: str, n_trees: int = 100, max_depth: int = 10,
                                   seed: int = 9) -> DataFrame:
    """Extremely randomised trees: no bootstrap, one uniform threshold per feature per node."""
    p = _tree_points(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fit_rows = p.filter(~F.col("holdout"))
    forest = trees.grow(fit_rows, "f", "y", 2, max_depth, trees=n_trees, mode="random", seed=seed)
    pred = _forest_scores(p, forest, lambda v: v.mean(axis=1))
    return _tree_output(p.join(pred, "ID_Contracts"), F.col("predicted"), "extra_trees_regressor_payments")


def gbt_regressor_payments(spark: SparkSession, base_dir: str, rounds: int = 80, rate: float = 0.1) -> DataFrame:
    """Start from the mean, then add rate times a depth-1 tree fitted to the residuals, 80 times."""
    p = _tree_points(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fit_rows = p.filter(~F.col("holdout"))
    edges = trees.quantile_edges(fit_rows.select(F.element_at("f", 1).alias("a"), F.element_at("f", 2).alias("b")),
                                 ["a", "b"])
    base = fit_rows.agg(F.avg("y")).collect()[0][0]
    stumps: list[trees.Forest] = []
    for _ in range(rounds):
        frozen = list(stumps)

        def residual(x, y, frozen=frozen):
            f = np.full(len(y), base)
            for s in frozen:
                f += rate * s.predict(x)[:, 0]
            return y - f
        stumps.append(trees.grow(fit_rows, "f", "y", 2, 1, edges=edges, target_fn=residual))
    pred = _forest_scores(p, _Sum(base, rate, stumps), lambda v: v[:, 0])
    out = _tree_output(p.join(pred, "ID_Contracts"), F.col("predicted"), "gbt_regressor_payments")
    mse = out.filter("holdout").agg(F.avg((F.col("actual") - F.col("predicted")) ** 2)).collect()[0][0]
    log.info("gbt_regressor_payments: holdout mean squared error %s", mse)
    return out


class _Sum:
    """An additive model of stumps, usable where a forest's ``predict`` is expected."""

    def __init__(self, base, rate, parts):
        self.base, self.rate, self.parts = base, rate, parts

    def predict(self, x):
        f = np.full(len(x), self.base)
        for s in self.parts:
            f += self.rate * s.predict(x)[:, 0]
        return f[:, None]


class _WeightedMedian:
    """AdaBoost.R2 prediction: weighted median of the rounds with weights log(1 / beta)."""

    def __init__(self, parts, weights):
        self.parts, self.weights = parts, np.asarray(weights)

    def predict(self, x):
        preds = np.stack([p.predict(x)[:, 0] for p in self.parts], axis=1)
        order = np.argsort(preds, axis=1)
        w = self.weights[order]
        cum = np.cumsum(w, axis=1)
        idx = (cum >= 0.5 * cum[:, -1:]).argmax(axis=1)
        return np.take_along_axis(preds, order[np.arange(len(x)), idx][:, None], axis=1)


def adaboost_regressor_payments(spark: SparkSession, base_dir: str, rounds: int = 100, depth: int = 3) -> DataFrame:
    """AdaBoost.R2 (Drucker 1997) with linear loss: weighted depth-3 trees, weighted-median prediction.

    Each round grows one tree on the current weights (one job per level) and
    one job gathers the largest absolute error and the weighted loss.
    """
    p = _tree_points(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fit_rows = p.filter(~F.col("holdout"))
    edges = trees.quantile_edges(fit_rows.select(F.element_at("f", 1).alias("a"), F.element_at("f", 2).alias("b")),
                                 ["a", "b"])
    parts, betas, scales, top = [], [], [], 0.0
    schema = T.StructType([T.StructField("m", T.DoubleType()), T.StructField("wl", T.DoubleType()),
                           T.StructField("w", T.DoubleType()), T.StructField("top", T.DoubleType())])
    for _ in range(rounds):
        state = (list(parts), list(betas), list(scales))

        def log_weight(x, y, state=state):
            ps, bs, ds = state
            logw = np.zeros(len(y))
            for tree, beta, d in zip(ps, bs, ds):
                loss = np.abs(y - tree.predict(x)[:, 0]) / d if d > 0 else np.zeros(len(y))
                logw += (1 - loss) * math.log(beta)
            return logw

        def weight(x, y, log_weight=log_weight, top=top):
            return np.exp(log_weight(x, y) - top)  # the largest of the round before, over all rows
        tree = trees.grow(fit_rows, "f", "y", 2, depth, edges=edges, weight_fn=weight)

        def errors(batches, tree=tree, log_weight=log_weight, top=top):
            m = wl = ws = 0.0
            highest = -np.inf
            for bt in batches:
                if bt.num_rows:
                    x = arrow_matrix(bt, "f", 2)
                    y = bt.column("y").to_numpy(zero_copy_only=False)
                    e = np.abs(y - tree.predict(x)[:, 0])
                    logw = log_weight(x, y)
                    w, highest = np.exp(logw - top), max(highest, float(logw.max()))
                    m, wl, ws = max(m, float(e.max())), wl + float((w * e).sum()), ws + float(w.sum())
            yield pa.RecordBatch.from_arrays([pa.array([m]), pa.array([wl]), pa.array([ws]), pa.array([highest])],
                                             names=["m", "wl", "w", "top"])
        r = fit_rows.select("f", "y").mapInArrow(errors, schema).agg(F.max("m"), F.sum("wl"), F.sum("w"), F.max("top")).collect()[0]
        top = r[3] if r[3] is not None and r[3] > -np.inf else top
        d, wl, ws = r[0] or 0.0, r[1] or 0.0, r[2] or 1.0
        avg_loss = (wl / d) / ws if d > 0 else 0.0
        if avg_loss >= 0.5 and parts:
            break
        beta = max(avg_loss, 1e-12) / (1 - avg_loss) if avg_loss < 1 else 1.0
        parts.append(tree)
        betas.append(beta)
        scales.append(d)
        if avg_loss <= 0:
            break
    model = _WeightedMedian(parts, [math.log(1 / b) for b in betas])
    pred = _forest_scores(p, model, lambda v: v[:, 0])
    return _tree_output(p.join(pred, "ID_Contracts"), F.col("predicted"), "adaboost_regressor_payments")


# ---------------------------------------------------------------- covariance and outliers

COVARIANCE_AXES_BY_RENTER_TYPE_SQL = f"""
WITH g AS (SELECT RenterType, COUNT(*) AS n, AVG(x) AS mean_x, AVG(y) AS mean_y, var_pop(x) AS a,
                  covar_pop(x, y) AS b, var_pop(y) AS c FROM {_POINTS_SQL} GROUP BY 1),
     e1 AS (SELECT *, (a + c) / 2 + sqrt(((a - c) / 2) ** 2 + b * b) AS l1 FROM g),
     e AS (SELECT *, CASE WHEN l1 <= 0 THEN 0.0 ELSE (a * c - b * b) / l1 END AS l2r FROM e1)
SELECT RenterType, n, mean_x, mean_y, 2 * sqrt(greatest(l1, 0)) AS major_length,
       CASE WHEN l2r <= 1e-9 * l1 THEN 0.0 ELSE 2 * sqrt(l2r) END AS minor_length,
       CASE WHEN b = 0 AND a = c THEN 0.0
            WHEN degrees(0.5 * atan2(2 * b, a - c)) <= -90 THEN degrees(0.5 * atan2(2 * b, a - c)) + 180
            ELSE degrees(0.5 * atan2(2 * b, a - c)) END AS angle
FROM e
"""


def covariance_axes(df: DataFrame, by: str, x: str, y: str, scale: float = 2.0) -> DataFrame:
    """Per group: centre and principal axes of the population covariance (closed-form 2 x 2)."""
    g = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
                           F.var_pop(x).alias("a"), F.covar_pop(x, y).alias("b"), F.var_pop(y).alias("c"))
    half = (F.col("a") - F.col("c")) / 2
    root = F.sqrt(half * half + F.col("b") * F.col("b"))
    l1 = (F.col("a") + F.col("c")) / 2 + root
    # The smaller eigenvalue as det / l1 (no cancellation); relative noise below 1e-9 is zero.
    l2r = F.when(l1 <= 0, F.lit(0.0)).otherwise((F.col("a") * F.col("c") - F.col("b") * F.col("b")) / l1)
    l2 = F.when(l2r <= 1e-9 * l1, F.lit(0.0)).otherwise(l2r)
    ang = F.degrees(0.5 * F.atan2(2 * F.col("b"), F.col("a") - F.col("c")))
    angle = (F.when((F.col("b") == 0) & (F.col("a") == F.col("c")), F.lit(0.0))
             .when(ang <= -90, ang + 180).otherwise(ang))
    return g.select(by, "n", "mean_x", "mean_y", (scale * F.sqrt(F.greatest(l1, F.lit(0.0)))).alias("major_length"),
                    (scale * F.sqrt(F.greatest(l2, F.lit(0.0)))).alias("minor_length"), angle.alias("angle"))


def covariance_axes_by_renter_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return covariance_axes(points(spark, base_dir), "RenterType", "x", "y")


def _mahalanobis(df: DataFrame, centre: np.ndarray, cov: np.ndarray) -> F.Column:
    inv = np.linalg.pinv(cov)
    dx, dy = F.col("x") - float(centre[0]), F.col("y") - float(centre[1])
    return dx * dx * float(inv[0, 0]) + 2 * dx * dy * float(inv[0, 1]) + dy * dy * float(inv[1, 1])


def _moments2(df: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    r = df.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
               F.var_pop("x").alias("a"), F.covar_pop("x", "y").alias("b"), F.var_pop("y").alias("c")).collect()[0]
    return np.array([r["mx"], r["my"]]), np.array([[r["a"], r["b"]], [r["b"], r["c"]]]), r["n"]


def elliptic_envelope(df: DataFrame, contamination: float = 0.1, steps: int = 30) -> DataFrame:
    """Robust (minimum covariance determinant) ellipse by concentration steps; -1 outside.

    Starting from the classical estimate, each step keeps the h = (n + 3) / 2
    points with the smallest Mahalanobis distance (an exact distributed
    quantile) and re-estimates centre and covariance from them (Rousseeuw and
    Van Driessen 1999); the determinant never increases. score = threshold -
    squared distance, the threshold being the (1 - contamination) quantile.
    """
    data = df.select("ID_Contracts", "x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    centre, cov, n = _moments2(data)
    h = (n + 2 + 1) // 2
    last = None
    for _ in range(steps):
        d = data.withColumn("__d", _mahalanobis(data, centre, cov))
        # A concentration step only needs about the h closest points: one approximate quantile job.
        cut = d.agg(F.percentile_approx("__d", (h - 1) / max(n - 1, 1), 100000)).collect()[0][0]
        centre, cov, _ = _moments2(d.filter(F.col("__d") <= F.lit(cut)))
        det = float(np.linalg.det(cov))
        if last is not None and abs(last - det) <= 1e-12 * max(abs(last), 1e-300):
            break
        last = det
    d = data.withColumn("__d", _mahalanobis(data, centre, cov))
    threshold = metrics.exact_quantile(d, "__d", 1 - contamination)
    score = F.lit(threshold) - F.col("__d")
    return d.select("ID_Contracts", score.alias("score"), F.when(score < 0, -1).otherwise(1).alias("label"))


def contract_terms_elliptic_envelope(spark: SparkSession, base_dir: str, contamination: float = 0.1) -> DataFrame:
    return elliptic_envelope(points(spark, base_dir), contamination)


def _c(size: float) -> float:
    """Average unsuccessful search length in a binary search tree of ``size`` points."""
    if size <= 1:
        return 0.0
    return 2 * (math.log(size - 1) + 0.5772156649015329) - 2 * (size - 1) / size


TREE_SCHEMA = T.StructType([T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
                            T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
                            T.StructField("size", T.LongType())])


def _isolation_tree(max_depth: int, seed: int):
    import pandas as pd

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = np.stack([pdf["x"].to_numpy(), pdf["y"].to_numpy()], axis=1)
        rng = np.random.default_rng([seed, t])
        rows = []

        def split(idx, node, depth):
            if depth >= max_depth or len(idx) <= 1 or np.all(x[idx] == x[idx][0]):
                rows.append((t, node, -1, 0.0, len(idx)))
                return
            spans = np.ptp(x[idx], axis=0)
            j = int(rng.choice(np.nonzero(spans > 0)[0]))
            lo, hi = x[idx, j].min(), x[idx, j].max()
            thr = float(rng.uniform(lo, hi))
            rows.append((t, node, j, thr, len(idx)))
            split(idx[x[idx, j] < thr], 2 * node + 1, depth + 1)
            split(idx[x[idx, j] >= thr], 2 * node + 2, depth + 1)
        split(np.arange(len(x)), 0, 0)
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "size"])
    return build


def isolation_forest(df: DataFrame, n_trees: int = 10, sample: int = 256, seed: int = 0) -> DataFrame:
    """Isolation forest (Liu, Ting and Zhou 2008): score = 0.5 - 2^(-E[h] / c(psi)).

    Each tree takes the ``sample`` points with the smallest seeded hash for that
    tree (a bounded group), is built in its own task by ``applyInPandas``, and
    the small forest is broadcast to score every point.
    """
    spark = df.sparkSession
    n = df.count()
    psi = min(sample, n)
    depth = int(math.ceil(math.log2(max(psi, 2))))
    per_tree = df.select("ID_Contracts", "x", "y").withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    per_tree = per_tree.withColumn("__u", ranking.seeded_uniform(seed, F.concat_ws(":", "tree", "ID_Contracts")))
    picked = ranking.global_rank(per_tree, ["__u", "ID_Contracts"], within=["tree"], name="__r") \
        .filter(F.col("__r") < psi)
    nodes = picked.groupBy("tree").applyInPandas(_isolation_tree(depth, seed), TREE_SCHEMA).collect()
    size = 2 ** (depth + 1) - 1
    feat = np.full((n_trees, size), -1)
    thr = np.zeros((n_trees, size))
    cnt = np.zeros((n_trees, size))
    for r in nodes:
        feat[r["tree"], r["node"]], thr[r["tree"], r["node"]], cnt[r["tree"], r["node"]] = \
            r["feature"], r["threshold"], r["size"]
    c_psi = _c(psi)
    bc = spark.sparkContext.broadcast((feat, thr, cnt))
    schema = T.StructType([T.StructField("ID_Contracts", T.LongType()), T.StructField("score", T.DoubleType())])

    def run(batches):
        f_, t_, c_ = bc.value
        for bt in batches:
            if bt.num_rows == 0:
                continue
            x = np.stack([bt.column("x").to_numpy(zero_copy_only=False),
                          bt.column("y").to_numpy(zero_copy_only=False)], axis=1)
            h = np.zeros(len(x))
            for tr in range(f_.shape[0]):
                node = np.zeros(len(x), dtype=np.int64)
                depth_ = np.zeros(len(x))
                active = f_[tr, node] >= 0
                while active.any():
                    j = f_[tr, node]
                    go_left = x[np.arange(len(x)), np.maximum(j, 0)] < t_[tr, node]
                    node = np.where(active, np.where(go_left, 2 * node + 1, 2 * node + 2), node)
                    depth_ += active
                    active = f_[tr, node] >= 0
                leaf = np.array([_c(s) for s in c_[tr, node]])
                h += depth_ + leaf
            e = h / f_.shape[0]
            yield pa.RecordBatch.from_arrays([bt.column("ID_Contracts"),
                                              pa.array(0.5 - np.power(2.0, -e / c_psi if c_psi else 0.0))],
                                             names=["ID_Contracts", "score"])
    scored = df.select("ID_Contracts", "x", "y").mapInArrow(run, schema)
    return scored.select("ID_Contracts", "score", F.when(F.col("score") < 0, -1).otherwise(1).alias("label"))


def contract_isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return isolation_forest(points(spark, base_dir))


def one_class_svm_contracts(spark: SparkSession, base_dir: str, gamma: float = 0.1, nu: float = 0.1,
                            features: int = 100, seed: int = 12) -> DataFrame:
    """One-class SVM with a Gaussian kernel (random Fourier features) on standardised terms.

    Minimises 0.5 |w|^2 - rho + mean(max(0, rho - w.z)) / nu; score = w.z - rho,
    label -1 where the score is negative.
    """
    p = points(spark, base_dir)
    st = p.agg(F.avg("x"), F.stddev_pop("x"), F.avg("y"), F.stddev_pop("y")).collect()[0]
    z = p.select("ID_Contracts", F.array((F.col("x") - st[0]) / (st[1] or 1.0),
                                         (F.col("y") - st[2]) / (st[3] or 1.0)).alias("v"),
                 F.lit(0).alias("t"))
    w, b = fourier_weights(2, features, gamma, seed)
    feats = fourier_features(z, "v", 2, w, b, ["ID_Contracts", "t"])
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = proximal.fit_proximal(feats, "features", "t", features, "one_class", l2=1.0, nu=nu, tol=1e-2)
    finally:
        feats.unpersist()
    scored = linear.decision_scores(feats, "features", features, fit["w"], np.zeros(1), ["ID_Contracts"])
    # For given weights the objective is lowest where a share nu of the points lies below rho.
    rho = metrics.exact_quantile(scored.select(F.element_at("scores", 1).alias("s")), "s", nu) or 0.0
    score = F.element_at("scores", 1) - F.lit(rho)
    return scored.select("ID_Contracts", score.alias("score"), F.when(score < 0, -1).otherwise(1).alias("label"))


# ---------------------------------------------------------------- status sets

def multilabel_contract_statuses(spark: SparkSession, base_dir: str, epochs: int = 20, seed: int = 14) -> DataFrame:
    """Predict every status a contract passes through from its terms: one logistic model per status.

    Targets are the status indicators of the status history; features are the
    standardised space, payment and length and renter-type indicators. Fitted on
    the seeded 80% and reported for every contract with its holdout flag.
    """
    hot = contract_status_multi_hot(spark, base_dir)
    classes = hot.select("classes").limit(1).collect()
    classes = classes[0][0] if classes else []
    c = read_table(spark, base_dir, "contracts")
    length = F.datediff("EndDate", "StartDate").cast("double")
    stats = c.agg(*[F.avg(e).alias(f"m{i}") for i, e in enumerate([F.col("RentedSpace"), F.col("MonthlyPayments"), length])],
                  *[F.stddev_pop(e).alias(f"s{i}") for i, e in enumerate([F.col("RentedSpace"), F.col("MonthlyPayments"), length])]).collect()[0]

    def z(e, i):
        return F.coalesce((e.cast("double") - stats[f"m{i}"]) / (stats[f"s{i}"] or 1.0), F.lit(0.0))
    feats = c.select("ID_Contracts", F.array(z(F.col("RentedSpace"), 0), z(F.col("MonthlyPayments"), 1), z(length, 2),
                                             (F.col("RenterType") == "Individual").cast("double"),
                                             (F.col("RenterType") == "Legal").cast("double")).alias("x"))
    labels = hot.select(F.col("ID_Contract_Contracts").alias("ID_Contracts"), "indicators")
    data = with_holdout(feats.join(labels, "ID_Contracts"))
    k = len(classes)
    fit_rows = data.filter(~F.col("holdout")).withColumn("y", F.transform("indicators", lambda v: v.cast("double")))
    shards = gradient.shard(fit_rows, "ID_Contracts")
    spec = linear.LinearSpec("log", max(k, 1), l2=1e-4, eta0=0.1, schedule="invscaling", average=True)
    try:
        fit = _fit_multi(shards, spec, epochs, seed, k)
    finally:
        shards.unpersist()
    scored = linear.decision_scores(data, "x", 5, fit["w"], fit["b"], ["ID_Contracts", "indicators", "holdout"])
    return scored.select("ID_Contracts", F.array(*[F.lit(s) for s in classes]).cast("array<string>").alias("classes"),
                         "indicators", F.transform("scores", lambda s: (s > 0).cast("int")).alias("predicted"),
                         "holdout")


def _fit_multi(shards: DataFrame, spec: linear.LinearSpec, epochs: int, seed: int, k: int) -> dict:
    """Multi-output logistic fit: targets are 0/1 indicator arrays mapped to -1/+1."""
    mapped = shards.withColumn("yy", F.transform("y", lambda v: v * 2 - 1))
    return linear.fit_linear(mapped, "x", "yy", 5, spec, epochs, seed, None, 1.0, 1e-4, log) if k else \
        {"w": np.zeros((5, 1)), "b": np.zeros(1)}


# ---------------------------------------------------------------- choosing and saving models

def select_payment_model(spark: SparkSession, base_dir: str, degrees: tuple[int, ...] = (1, 2, 3), folds: int = 10,
                         out_root: str | None = None) -> DataFrame:
    """Choose the polynomial degree that predicts payments best, refit it on all contracts and predict each.

    Ten contiguous folds in order of contract ids are predicted by models of the others. The
    degree with the greatest mean R^2 wins, the smallest on ties. The scores and the refitted
    model are saved; predictions come from the reloaded model.
    """
    root = out_root or job_dir(spark, "select_payment_model")
    rows = ranking.kfold(points(spark, base_dir), ["ID_Contracts"], folds).select("ID_Contracts", "fold", "x", "y").persist()
    estimator = PolynomialRegression(unit=1000.0)
    scored = {d: cross_validate(estimator.copy({estimator.degree: d}), rows, folds) for d in degrees}
    scores = [(d, r["fold"], r["r2"]) for d, held_out in scored.items() for r in r2_by_fold(held_out, "y", "prediction").collect()]
    write_version(spark.createDataFrame(scores, "degree int, fold int, r2 double"), f"{root}/scores")
    means = {d: np.mean([r2 for degree, _, r2 in scores if degree == d and r2 is not None] or [0.0]) for d in degrees}
    best = max(degrees, key=lambda d: (means[d], -d))
    log.info("select_payment_model: mean R^2 by degree %s, chosen %d", means, best)

    estimator.copy({estimator.degree: best}).fit(rows).write().save(f"{root}/model")
    model = PolynomialModel.load(f"{root}/model")
    held_out = scored[best].withColumnRenamed("prediction", "held_out")
    result = model.transform(held_out).select(
        "ID_Contracts", "fold", F.col("y").alias("actual"), F.lit(best).alias("degree"), "held_out", F.col("prediction").alias("predicted"))
    path = write_version(result, f"{root}/predictions")
    rows.unpersist()
    return spark.read.parquet(path)


FOREST_FEATURES = ["RentedSpace", "LengthDays"]


def export_payment_forest(spark: SparkSession, base_dir: str, n_trees: int = 100, max_depth: int = 10, seed: int = 9,
                          out_root: str | None = None) -> DataFrame:
    """Extremely randomised trees for payments over all contracts, saved as a table with a row per node.

    The forest is read back from the table, and has to predict every contract as before.
    """
    root = out_root or job_dir(spark, "export_payment_forest")
    rows = _tree_points(spark, base_dir)
    forest = trees.grow(rows, "f", "y", 2, max_depth, trees=n_trees, mode="random", seed=seed)
    counts = forests.count_rows(rows, "f", "y", forest, 2)
    path = write_version(forests.to_nodes(spark, forest, counts, FOREST_FEATURES), f"{root}/nodes")
    nodes = spark.read.parquet(path)
    again = forests.from_nodes(nodes, FOREST_FEATURES)
    before, after = (_forest_scores(rows, f, lambda v: v.mean(axis=1), name) for f, name in ((forest, "before"), (again, "after")))
    both = rows.join(before, "ID_Contracts").join(after, "ID_Contracts")
    changed = both.filter(F.col("before") != F.col("after")).count()
    log.info("export_payment_forest: R^2 %s", metrics.r2(both, "y", "after"))
    rows.unpersist()
    if changed:
        raise AssertionError(f"the saved forest predicts {changed} contracts differently")
    return nodes
