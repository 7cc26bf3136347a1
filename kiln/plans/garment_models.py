"""Image classifiers and clustering over the garment images.

Every model fits on the valid training images and scores the valid test
images; x is pixels / 255 unless a job says raw pixels. Hinge and logistic models
take stochastic steps (``kiln.operators.linear``); boosted stumps and k-means use MLlib, trees and
forests ``kiln.operators.gini_trees``; sparse and nu-SVMs follow the
gradient over all rows (``kiln.operators.proximal``); naive Bayes and AdaBoost are
written as aggregates so that they follow the stated formulas exactly.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import extra_trees, gini_trees, gradient, linalg, linear, newton, proximal, ranking
from kiln.operators.dense import list_column
from kiln.operators.estimators import GaussianNaiveBayes
from kiln.operators.gradient import SUM_SCHEMA, _emit, _sum_cells
from kiln.operators.linalg import arrow_matrix
from kiln.plans.garment import _VALID_TEST_SQL, _VALID_TRAIN_SQL
from kiln.session import job_dir
from kiln.sources.images import CLASS_NAMES, CLASSES, FOOTWEAR, PIXELS, label_name, packed_train_test, train_test, well_formed
from kiln.sources.tables import read_table
from kiln.sources.writers import write_version

log = logging.getLogger(__name__)

LABELS = list(range(CLASSES))
SCALE = 1 / 255.0
#: Most images of a partition that MLlib keeps as vectors.
VECTOR_ROWS = 50_000


def _data(spark: SparkSession, base_dir: str):
    train, test = train_test(spark, base_dir)
    return train.select("image_id", "label", "pixels"), test.select("image_id", "label", "pixels")


def _vectors(images: DataFrame, scale: float = 1.0) -> DataFrame:
    """Packed images with their pixels times ``scale`` as vectors for MLlib.

    MLlib keeps eight bytes a pixel, so partitions are sized by rows.
    """
    def unpack(batches):
        for batch in linalg.parts(batches):
            x = arrow_matrix(batch, "pixels", PIXELS) * scale
            yield pa.RecordBatch.from_arrays([batch.column("image_id"), batch.column("label"), list_column(x)], ["image_id", "label", "x"])

    tasks = max(images.sparkSession.sparkContext.defaultParallelism, math.ceil(images.count() / VECTOR_ROWS))
    rows = images.select("image_id", "label", "pixels").repartition(tasks).mapInArrow(unpack, "image_id long, label int, x array<double>")
    return rows.select("image_id", "label", array_to_vector("x").alias("features"))


def _predict_ovr(test: DataFrame, fit: dict, x_col: str, dim: int, scale: float, features: linear.Features | None = None) -> DataFrame:
    scored = linear.decision_scores(test, x_col, dim, fit["w"], fit["b"], ["image_id", "label"], scale, features=features)
    return scored.select("image_id", "label", linear.argmax_class("scores", LABELS).cast("int").alias("predicted"),
                         "scores")


def _one_vs_rest(train: DataFrame, x_col: str, dim: int, spec: linear.LinearSpec, seed: int, shards: int,
                 tol: float = 1e-3, scale: float = SCALE, passes: int = 1000) -> dict:
    """One linear model per class; ends when the loss stops falling by ``tol``, at the latest after ``passes``."""
    rows = gradient.shard(train, "image_id", shards)
    try:
        fit = linear.fit_linear(rows, x_col, "label", dim, spec, passes, seed, LABELS, scale, tol, log)
    finally:
        rows.unpersist()
    log.info("%s loss: %d passes, converged %s", spec.loss, fit["epochs"], fit["converged"])
    return fit


def sgd_classifier_garment(spark: SparkSession, base_dir: str, shards: int = gradient.SHARDS) -> DataFrame:
    """One-vs-rest hinge loss with an elastic-net penalty (alpha 1e-4, L1 ratio 0.15), averaged SGD."""
    alpha, ratio = 1e-4, 0.15
    train, test = _data(spark, base_dir)
    spec = linear.LinearSpec("hinge", CLASSES, l2=alpha * (1 - ratio), l1=alpha * ratio, eta0=0.05, average=True)
    fit = _one_vs_rest(train, "pixels", PIXELS, spec, 21, shards)
    return _predict_ovr(test, fit, "pixels", PIXELS, SCALE).select("image_id", "label", "predicted", "scores")


def _margins_report(spark, train: DataFrame, fit: dict, job: str, tol: float = 1e-3) -> DataFrame:
    """Support rows per class (functional margin <= 1) and whether the fit converged."""
    scored = linear.decision_scores(train, "pixels", PIXELS, fit["w"], fit["b"], ["label"], SCALE)
    rows = []
    for c in LABELS:
        y = F.when(F.col("label") == c, 1.0).otherwise(-1.0)
        rows.append(F.sum((y * F.element_at("scores", c + 1) <= 1 + tol).cast("long")).alias(str(c)))
    counts = scored.agg(*rows).collect()[0]
    report = spark.createDataFrame([(c, int(counts[str(c)] or 0), bool(fit["converged"]), int(fit["epochs"]))
                                    for c in LABELS], "class int, support_rows bigint, converged boolean, epochs int")
    write_version(report, f"{job_dir(spark, job)}/fit_report")
    log.info("%s: support rows %s, converged %s", job, [r for r in counts], fit["converged"])
    return report


def linear_svc_garment(spark: SparkSession, base_dir: str, c: float = 1.0, shards: int = gradient.SHARDS) -> DataFrame:
    """Soft-margin linear SVM, C = 1, one-vs-rest; support rows and convergence are reported."""
    train, test = _data(spark, base_dir)
    spec = linear.LinearSpec("hinge", CLASSES, l2=1.0 / (c * max(1, train.count())), eta0=0.05, average=True)
    fit = _one_vs_rest(train, "pixels", PIXELS, spec, 22, shards)
    _margins_report(spark, train, fit, "linear_svc_garment")
    return _predict_ovr(test, fit, "pixels", PIXELS, SCALE).select("image_id", "label", "predicted")


def pair_votes(scores: str, pairs: list[tuple[int, int]], classes: list[int]) -> F.Column:
    """Class that wins most of the pairwise decisions; the first on ties."""
    def votes(c: int) -> F.Column:
        won = [F.element_at(scores, i + 1) > 0 if c == a else F.element_at(scores, i + 1) < 0
               for i, (a, b) in enumerate(pairs) if c in (a, b)]
        return sum((w.cast("int") for w in won), F.lit(0))
    counts = F.array(*[votes(c) for c in classes])
    return F.element_at(F.array(*[F.lit(c) for c in classes]), F.array_position(counts, F.array_max(counts)).cast("int"))


def nu_svc_garment(spark: SparkSession, base_dir: str, nu: float = 0.7, max_steps: int = 100) -> DataFrame:
    """Linear nu-SVM (nu = 0.7) for each pair of classes; the class with most votes wins.

    One class against all others would allow no nu above twice its share of the rows.
    The log says whether ``max_steps`` passes over the rows were enough to converge.
    """
    train, test = packed_train_test(spark, base_dir)
    pairs = [(a, b) for a in LABELS for b in LABELS if a < b]
    train = gradient.shard(train, "image_id")
    try:
        fit = proximal.fit_proximal(train, "pixels", "label", PIXELS, "nu_svc", l2=1.0, nu=nu, pairs=pairs, scale=SCALE,
                                    tol=1e-2, rounding=1.0, max_steps=max_steps)
    finally:
        train.unpersist()
    log.info("nu-SVM: %d steps, converged %s", fit["steps"], fit["converged"])
    scored = linear.decision_scores(test, "pixels", PIXELS, fit["w"], fit["b"], ["image_id", "label"], SCALE)
    return scored.select("image_id", "label", pair_votes("scores", pairs, LABELS).cast("int").alias("predicted"))


def sparse_linear_svc_garment(spark: SparkSession, base_dir: str, c: float = 1.0, tol: float = 1e-3) -> DataFrame:
    """L1-penalised squared hinge, one-vs-rest, C = 1; non-zero weights per class are reported."""
    train, test = packed_train_test(spark, base_dir)
    train = gradient.shard(train, "image_id")
    try:
        fit = newton.fit_sparse_margins(train, "pixels", "label", PIXELS, LABELS, 1.0 / (c * max(1, train.count())), SCALE, tol)
    finally:
        train.unpersist()
    if not fit["converged"]:
        raise RuntimeError(f"the sparse linear SVM has not converged after {fit['rounds']} rounds")
    nonzero = (fit["w"] != 0).sum(axis=0)
    report = spark.createDataFrame([(c_, int(nonzero[c_])) for c_ in LABELS], "class int, nonzero_weights bigint")
    write_version(report, f"{job_dir(spark, 'sparse_linear_svc_garment')}/nonzero_weights")
    log.info("sparse linear SVM: %d rounds, non-zero weights per class %s", fit["rounds"], nonzero.tolist())
    return _predict_ovr(test, fit, "pixels", PIXELS, SCALE).select("image_id", "label", "predicted")


def one_vs_rest_garment(spark: SparkSession, base_dir: str, shards: int = gradient.SHARDS) -> DataFrame:
    """One logistic model per class against the rest; the highest score wins."""
    train, test = _data(spark, base_dir)
    spec = linear.LinearSpec("log", CLASSES, l2=1e-5, eta0=0.1, average=True)
    fit = _one_vs_rest(train, "pixels", PIXELS, spec, 25, shards)
    return _predict_ovr(test, fit, "pixels", PIXELS, SCALE).select("image_id", "label", "predicted")


# ---------------------------------------------------------------- random Fourier features

def fourier_weights(dim: int, features: int, gamma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """W ~ N(0, 2 gamma), b ~ U(0, 2 pi) for the map sqrt(2/m) cos(xW + b) (Rahimi and Recht 2007)."""
    rng = np.random.default_rng(seed)
    return rng.normal(0.0, math.sqrt(2 * gamma), (dim, features)), rng.uniform(0, 2 * math.pi, features)


class FourierMap:
    """The map sqrt(2/m) cos(xW + b) of the rows of a matrix."""

    def __init__(self, w: np.ndarray, b: np.ndarray):
        self.w, self.b = w, b

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.w
        z += self.b
        np.cos(z, out=z)
        z *= math.sqrt(2.0 / self.w.shape[1])
        return z


def fourier_features(df: DataFrame, x_col: str, dim: int, w: np.ndarray, b: np.ndarray, keep: list[str],
                     scale: float = 1.0, out: str = "features") -> DataFrame:
    fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    bc = df.sparkSession.sparkContext.broadcast(FourierMap(w, b))

    def run(batches):
        for bt in linalg.parts(batches):
            z = bc.value(arrow_matrix(bt, x_col, dim) * scale)
            yield pa.RecordBatch.from_arrays([bt.column(k) for k in keep] + [list_column(z)], names=keep + [out])
    return df.select(*keep, x_col).mapInArrow(run, schema)


def rbf_feature_map(spark: SparkSession, base_dir: str, gamma: float = 1.0, features: int = 100,
                    seed: int = 0) -> DataFrame:
    """100 random cosine features per image approximating exp(-gamma |x - y|^2), x = pixels / 255."""
    images = well_formed(read_table(spark, base_dir, "garment_images")).select("image_id", "pixels")
    w, b = fourier_weights(PIXELS, features, gamma, seed)
    return fourier_features(images, "pixels", PIXELS, w, b, ["image_id"], SCALE)


def pixel_variance(images: DataFrame) -> tuple[int, float]:
    """Number of images and the population variance of all their scaled pixels."""
    def add(batches):
        sums = np.zeros(3)
        for batch in linalg.parts(batches):
            x = arrow_matrix(batch, "pixels", PIXELS)
            sums += len(x), x.sum(), (x * x).sum()
        yield _emit(sums, {})

    (n, total, squares), _ = _sum_cells(images.select("pixels").mapInArrow(add, SUM_SCHEMA), 3)
    values = max(1.0, n * PIXELS)
    return int(n), (squares / values - (total / values) ** 2) * SCALE ** 2


def rbf_svc_garment(spark: SparkSession, base_dir: str, features: int = 1500, c: float = 1.0,
                    seed: int = 3, shards: int = gradient.SHARDS) -> DataFrame:
    """Gaussian-kernel SVM through random Fourier features; gamma = 1 / (784 * Var x).

    The features take fifteen times the memory of an image, so they are computed as they are needed.
    """
    train, test = packed_train_test(spark, base_dir)
    train = gradient.shard(train, "image_id", shards)
    try:
        n, v = pixel_variance(train)
        gamma = 1.0 / (PIXELS * v) if v else 1.0
        cosines = FourierMap(*fourier_weights(PIXELS, features, gamma, seed))
        spec = linear.LinearSpec("hinge", CLASSES, l2=1.0 / (c * max(1, n)), eta0=0.2, average=True)
        fit = linear.fit_linear(train, "pixels", "label", PIXELS, spec, 1000, seed, LABELS, SCALE, 1e-3, log,
                                features=cosines, outputs=features)
    finally:
        train.unpersist()
    log.info("%s loss: %d passes, converged %s", spec.loss, fit["epochs"], fit["converged"])
    return _predict_ovr(test, fit, "pixels", PIXELS, SCALE, cosines).select("image_id", "label", "predicted")


# ---------------------------------------------------------------- Gaussian naive Bayes

GAUSSIAN_NAIVE_BAYES_GARMENT_SQL = f"""
WITH tr AS {_VALID_TRAIN_SQL}, te AS {_VALID_TEST_SQL},
     u AS (SELECT label, unnest(range(784)) AS pos, CAST(unnest(pixels) AS DOUBLE) AS x FROM tr),
     eps AS (SELECT 1e-9 * MAX(v) AS e FROM (SELECT pos, var_pop(x) AS v FROM u GROUP BY 1)),
     st AS (SELECT label, pos, avg(x) AS mu, var_pop(x) + (SELECT e FROM eps) AS var FROM u GROUP BY 1, 2),
     pr AS (SELECT label, ln(COUNT(*) / (SELECT COUNT(*) FROM tr)) AS lp FROM tr GROUP BY 1),
     q AS (SELECT image_id, unnest(range(784)) AS pos, CAST(unnest(pixels) AS DOUBLE) AS x FROM te),
     ll AS (SELECT q.image_id, st.label, SUM(-0.5 * ln(2 * pi() * st.var) - (q.x - st.mu) ** 2 / (2 * st.var)) AS l
            FROM q JOIN st ON st.pos = q.pos GROUP BY 1, 2),
     sc AS (SELECT ll.image_id, ll.label, ll.l + pr.lp AS s FROM ll JOIN pr USING (label)),
     best AS (SELECT image_id, label, row_number() OVER (PARTITION BY image_id ORDER BY s DESC, label) AS o FROM sc)
SELECT te.image_id, te.label, CAST(best.label AS INTEGER) AS predicted
FROM te JOIN best ON best.image_id = te.image_id AND best.o = 1
"""


def gaussian_naive_bayes_garment(spark: SparkSession, base_dir: str, smoothing: float = 1e-9) -> DataFrame:
    """Class priors and per-class pixel means and population variances; highest log posterior wins.

    Every variance is increased by ``smoothing`` times the largest pixel variance.
    """
    train, test = _data(spark, base_dir)
    bayes = GaussianNaiveBayes(CLASSES, PIXELS, smoothing, "pixels", "label", "predicted")
    return bayes.fit(train).transform(test).select("image_id", "label", "predicted")


# ---------------------------------------------------------------- k-means

def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each image, the first on ties, and its squared distance."""
    d = (x * x).sum(1)[:, None] + (centres * centres).sum(1)[None, :] - 2 * x @ centres.T
    return d.argmin(axis=1).astype(np.int32), d.min(axis=1)


def _assign(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """``image_id``, ``label``, ``cluster`` and ``distance`` of every image."""
    bc = df.sparkSession.sparkContext.broadcast(centres)

    def run(batches):
        for bt in batches:
            if bt.num_rows:
                cluster, distance = _nearest(arrow_matrix(bt, "pixels", PIXELS) * SCALE, bc.value)
                yield pa.RecordBatch.from_arrays([bt.column("image_id"), bt.column("label"), pa.array(cluster),
                                                  pa.array(distance)], ["image_id", "label", "cluster", "distance"])
    return df.select("image_id", "label", "pixels").mapInArrow(
        run, "image_id long, label int, cluster int, distance double")


def _move_centres(df: DataFrame, before: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums and sizes of the clusters, and how many images left the one they had ``before``: one pass."""
    bc = df.sparkSession.sparkContext.broadcast((before, centres))
    k = len(centres)

    def run(batches):
        sums, moved = np.zeros((k, PIXELS + 1)), 0
        for bt in linalg.parts(batches):
            x = arrow_matrix(bt, "pixels", PIXELS) * SCALE
            cluster = _nearest(x, bc.value[1])[0]
            moved += int((cluster != _nearest(x, bc.value[0])[0]).sum())
            member = (cluster[:, None] == np.arange(k)).astype(np.float64)
            sums += member.T @ np.hstack([x, np.ones((len(x), 1))])
        yield _emit(sums.ravel(), {-1: float(moved)})
    vec, scalars = _sum_cells(df.select("pixels").mapInArrow(run, SUM_SCHEMA), k * (PIXELS + 1))
    bc.unpersist()
    sums = vec.reshape(k, PIXELS + 1)
    return sums[:, :PIXELS], sums[:, PIXELS], int(scalars.get(-1, 0))


def garment_kmeans_label_accuracy(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 1,
                                  max_rounds: int = 1000) -> DataFrame:
    """k-means on training images, started by MLlib and refined to a fixed point, clusters named by majority label.

    MLlib picks the first centres and moves them once; it keeps eight bytes a pixel. Then assignment and mean updates are repeated until no image
    changes cluster, so every image sits in its nearest centre's cluster and
    every centre is the mean of its members. An empty cluster starts again from the
    image farthest from its centre. Images that still move after ``max_rounds``
    passes are an error. The label accuracy is logged and the centres are saved.
    """
    train, _ = packed_train_test(spark, base_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, maxIter=1, featuresCol="features").fit(_vectors(train, SCALE))
    centres = np.array([np.asarray(c) for c in model.clusterCenters()])
    before, settled = np.zeros_like(centres), False
    for _ in range(max_rounds):
        sums, counts, moved = _move_centres(train, before, centres)
        settled = moved == 0 and (counts > 0).all()
        if settled:
            break
        before, centres = centres, np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        empty = np.flatnonzero(counts == 0)
        if len(empty):
            far = _assign(train, before).orderBy(F.desc("distance"), "image_id").limit(len(empty)).select("image_id")
            for c, row in zip(empty, train.join(F.broadcast(far), "image_id").select("pixels").collect()):
                centres[c] = np.frombuffer(row["pixels"], np.uint8) * SCALE
    if not settled:
        raise RuntimeError(f"k-means: images still move after {max_rounds} passes")
    assigned = _assign(train, centres).persist(StorageLevel.MEMORY_AND_DISK)
    votes = assigned.groupBy("cluster", "label").count()
    w = Window.partitionBy("cluster").orderBy(F.desc("count"), F.asc("label"))
    names = votes.withColumn("o", F.row_number().over(w)).filter(F.col("o") == 1) \
        .select("cluster", F.col("label").alias("mapped_label"))
    out = assigned.join(F.broadcast(names), "cluster").select("image_id", "label", "cluster", "mapped_label")
    root = job_dir(spark, "garment_kmeans")
    spark.createDataFrame([(i, [float(v) for v in centres[i]]) for i in range(k)],
                          "cluster int, centre array<double>").write.parquet(f"{root}/centres")
    path = write_version(out, f"{root}/assignments")
    result = spark.read.parquet(path)
    acc = result.agg(F.avg((F.col("mapped_label") == F.col("label")).cast("double"))).collect()[0][0]
    log.info("k-means label accuracy %.4f", acc or 0.0)
    train.unpersist()
    assigned.unpersist()
    return result


# ---------------------------------------------------------------- trees and boosting

def tree_classifier_garment(spark: SparkSession, base_dir: str, max_depth: int = 30) -> DataFrame:
    """One Gini decision tree on class names; probabilities ordered by class name."""
    train, test = packed_train_test(spark, base_dir)
    known = sorted((r["label"] for r in train.select("label").distinct().collect()), key=lambda c: CLASS_NAMES[c])
    rows = train.withColumn("fold", F.lit(0)).unionByName(test.withColumn("fold", F.lit(1)))
    scored = gini_trees.class_shares(rows, [1], CLASSES, PIXELS, PIXELS, max_depth)
    scored = scored.withColumn("probabilities", F.array(*[F.get("shares", F.lit(c)) for c in known]))
    best = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    return scored.select("image_id", label_name(F.col("label")).alias("label_name"),
                         F.element_at(F.array(*[F.lit(CLASS_NAMES[c]) for c in known]), best).alias("predicted_name"), "probabilities")


def forest_cross_validation(spark: SparkSession, base_dir: str, folds: int = 5, trees: int = 10,
                            max_depth: int = 30, seed: int = 0) -> DataFrame:
    """Stratified k-fold accuracy of a random forest; fold -1 holds the mean accuracy."""
    assigned = ranking.stratified_kfold(packed_train_test(spark, base_dir)[0], "image_id", "label", folds, seed)
    rows = []
    for f in range(folds):  # one after the other, as every image is sent to each tree of a fold
        scored = gini_trees.class_shares(assigned, [f] * trees, CLASSES, PIXELS, math.isqrt(PIXELS), max_depth, seed + f, bootstrap=True)
        right = F.array_position("shares", F.array_max("shares")) - 1 == F.col("label")
        r = scored.agg(F.count("*").alias("n"), F.avg(right.cast("double")).alias("a")).first()
        rows.append((f, int(r["n"]), float(r["a"])))
    rows.append((-1, int(sum(r[1] for r in rows)), float(np.mean([r[2] for r in rows]))))
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")


def extra_trees_cross_validation(spark: SparkSession, base_dir: str, folds: int = 10, trees: int = 150,
                                 seed: int = 0) -> DataFrame:
    """Accuracy of fully grown, extremely randomised trees on each of ten contiguous folds; fold -1 has the mean."""
    train = ranking.kfold(_data(spark, base_dir)[0], ["image_id"], folds)
    data = train.persist(StorageLevel.MEMORY_AND_DISK)
    scored = extra_trees.cross_validated_classes(data, folds, trees, CLASSES, seed)
    by_fold = scored.groupBy("fold").agg(F.count("*").alias("rows"), F.avg((F.col("predicted") == F.col("label")).cast("double"))
                                         .alias("accuracy"))
    path = write_version(by_fold, f"{job_dir(spark, 'extra_trees_cross_validation')}/folds")
    data.unpersist()
    result = spark.read.parquet(path)
    mean = result.agg(F.lit(-1).alias("fold"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.avg("accuracy").alias("accuracy"))
    return result.unionByName(mean)


def gbt_footwear_classifier(spark: SparkSession, base_dir: str, rounds: int = 50, rate: float = 1.0) -> DataFrame:
    """Gradient-boosted stumps (MLlib, log loss) deciding footwear (labels 5, 7, 9) from raw pixels."""
    train, test = packed_train_test(spark, base_dir)
    foot = F.when(F.col("label").isin(*FOOTWEAR), 1).otherwise(0)
    train = _vectors(train).withColumn("footwear", foot).withColumn("y", F.col("footwear").cast("double"))
    test = _vectors(test).withColumn("footwear", foot)
    model = GBTClassifier(featuresCol="features", labelCol="y", maxIter=rounds, stepSize=rate, maxDepth=1,
                          lossType="logistic", seed=5).fit(train)
    out = model.transform(test)
    return out.select("image_id", "footwear", F.col("prediction").cast("int").alias("predicted"),
                      F.element_at(vector_to_array("probability"), 2).alias("probability"))


def _stump_predict(x: np.ndarray, stumps: list[tuple]) -> np.ndarray:
    """Votes (rows x classes) of alpha-weighted stumps (feature, threshold, left, right, alpha)."""
    votes = np.zeros((len(x), CLASSES))
    for j, thr, left, right, alpha in stumps:
        pred = np.where(x[:, j] <= thr, left, right)
        votes[np.arange(len(x)), pred] += alpha
    return votes


#: Pixels whose histograms are sent and added up together.
PIXEL_GROUP = 49


def _weigh_values(batches, stumps: list[tuple], bins: int):
    """Weight of a task's images by class, pixel and value after ``stumps``, one row for each group of pixels."""
    h = np.zeros((CLASSES, PIXELS * bins))
    place = np.arange(PIXELS) * bins
    for batch in linalg.parts(batches, 8 * linalg.PART_ROWS):
        x = linalg.stored_matrix(batch, "pixels", PIXELS)
        y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        # Log-weights rescaled by the sum of all alphas (their upper bound)
        # so the products never overflow; the floor keeps totals positive.
        logw = np.full(len(y), -sum(st[4] for st in stumps))
        for j, thr, left, right, alpha in stumps:
            logw += alpha * (np.where(x[:, j] <= thr, left, right) != y)
        w = np.exp(np.maximum(logw, -700.0))
        for c in range(CLASSES):
            own = y == c
            if own.any():
                cells = (place + x[own] // (256 // bins)).ravel()
                h[c] += np.bincount(cells, np.repeat(w[own], PIXELS), PIXELS * bins)
    for first in range(0, PIXELS, PIXEL_GROUP):
        part = h[:, first * bins:(first + PIXEL_GROUP) * bins].ravel()
        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([part.tobytes()])], ["first", "weights"])


def _best_stumps(batches, bins: int):
    """Add up the weights of each group of pixels; its stump that gets most of them right."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, first in enumerate(batch.column("first").to_pylist()):
            part = np.frombuffer(batch.column("weights")[i].as_py())
            sums[first] = sums[first] + part if first in sums else part
    for first, flat in sums.items():
        h = flat.reshape(CLASSES, -1, bins)
        left = np.cumsum(h, axis=2)                      # rows with bin <= t
        right = h.sum(axis=2, keepdims=True) - left
        kept = left.max(axis=0) + right.max(axis=0)
        kept[:, -1] = -np.inf                            # a split must leave rows on the right
        j, t = np.unravel_index(np.argmax(kept), kept.shape)
        yield pa.RecordBatch.from_pylist([{"pixel": first + int(j), "bin": int(t), "kept": float(kept[j, t]), "total": float(h[:, 0].sum()),
                                           "left": int(left[:, j, t].argmax()), "right": int(right[:, j, t].argmax())}])


def adaboost_classifier_garment(spark: SparkSession, base_dir: str, rounds: int = 100, bins: int = 256) -> DataFrame:
    """SAMME boosting of decision stumps for 100 rounds on raw pixels.

    Each round is one Spark job: every task weights its rows by the stumps so
    far and adds them into a (class, pixel, value bin) histogram. Groups of pixels
    are then added up side by side, and only the best stump of each reaches the
    driver, which takes the one with the least weighted error.
    alpha = ln((1 - e) / e) + ln(K - 1).
    """
    train, test = packed_train_test(spark, base_dir)
    sc = spark.sparkContext
    # A histogram has two million numbers, so there are as many tasks as can run at once, not more.
    train = gradient.shard(train, "image_id", sc.defaultParallelism)
    stumps: list[tuple] = []

    def score(batches):
        for bt in linalg.parts(batches):
            v = _stump_predict(linalg.stored_matrix(bt, "pixels", PIXELS), stumps)
            yield pa.RecordBatch.from_arrays([bt.column("image_id"), bt.column("label"),
                                              pa.array(v.argmax(axis=1).astype(np.int32))],
                                             names=["image_id", "label", "predicted"])
    try:
        for _ in range(rounds):
            sums = train.select("pixels", "label").mapInArrow(lambda b: _weigh_values(b, stumps, bins), "first long, weights binary")
            found = sums.repartition(gradient.ADDERS, "first").mapInArrow(
                lambda b: _best_stumps(b, bins), "pixel long, bin long, kept double, total double, left long, right long").collect()
            best = min(found, key=lambda r: (-r["kept"], r["pixel"]))
            e = max(1 - best["kept"] / best["total"], 1e-12) if best["total"] else 1.0
            if e >= 1 - 1.0 / CLASSES:
                break
            alpha = math.log((1 - e) / e) + math.log(CLASSES - 1)
            stumps.append((best["pixel"], float((best["bin"] + 1) * (256 // bins) - 1), best["left"], best["right"], alpha))
        schema = "image_id long, label int, predicted int"
        train_acc = train.mapInArrow(score, schema).agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    finally:
        train.unpersist()
    log.info("AdaBoost: %d stumps, training accuracy %.4f", len(stumps), train_acc or 0.0)
    return test.mapInArrow(score, schema)


# ---------------------------------------------------------------- kernel PCA

def kernel_pca_garment(spark: SparkSession, base_dir: str, components: int = 10, landmarks: int = 300,
                       seed: int = 17) -> DataFrame:
    """Kernel PCA with the sigmoid kernel tanh(x.y / 784 + 1), approximated through landmarks.

    Landmarks are a seeded sample of training images (Nystroem method, Williams
    and Seeger 2001). Every image is mapped to K(x, L) U diag(lambda)^-1/2
    (negative eigenvalues dropped), then ordinary PCA of those features gives
    the components; the output holds each image's coordinates.
    """
    train, _ = _data(spark, base_dir)
    images = well_formed(read_table(spark, base_dir, "garment_images")).select("image_id", "split", "pixels")
    u = train.withColumn("__u", ranking.seeded_uniform(seed, "image_id"))
    picked = ranking.global_rank(u, ["__u", "image_id"], name="__r").filter(F.col("__r") < landmarks)
    lm = np.stack([np.asarray(r["pixels"], dtype=np.float64) * SCALE
                   for r in picked.select("pixels").collect()])   # at most ``landmarks`` rows
    kmm = np.tanh(lm @ lm.T / PIXELS + 1)
    vals, vecs = np.linalg.eigh((kmm + kmm.T) / 2)
    keep = vals > 1e-10
    proj = vecs[:, keep] / np.sqrt(vals[keep])
    bc = spark.sparkContext.broadcast((lm, proj))
    width = proj.shape[1]
    schema = T.StructType([T.StructField("image_id", T.LongType()), T.StructField("split", T.StringType()),
                           T.StructField("z", T.ArrayType(T.DoubleType()))])

    def nystroem(batches):
        for bt in batches:
            if bt.num_rows:
                l_, p_ = bc.value
                z = np.tanh(arrow_matrix(bt, "pixels", PIXELS) * SCALE @ l_.T / PIXELS + 1) @ p_
                yield pa.RecordBatch.from_arrays([bt.column("image_id"), bt.column("split"), list_column(z)],
                                                 names=["image_id", "split", "z"])
    mapped = images.mapInArrow(nystroem, schema).persist(StorageLevel.MEMORY_AND_DISK)
    n, mean, scatter = linalg.moments(mapped.filter(F.col("split") == "train"), "z", width)
    _, _, comps = linalg.pca_from_moments(n, scatter, components)
    out = linalg.project_rows(mapped, "z", width, mean, comps, ["image_id", "split"], "coordinates")
    return out
