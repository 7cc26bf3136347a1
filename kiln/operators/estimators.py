"""Models as ``pyspark.ml`` estimators: parameters, pipelines, refitting, saving and loading.

The estimators here are fitted from sums over rows. One pass sums each fold by itself, and
the model without a fold comes from the total less that fold's sums, so cross-validation
reads the rows once however many folds there are. ``cross_validate`` also takes any other
estimator and fits it fold by fold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.gradient import SUM_SCHEMA, _emit, _sum_cells
from kiln.operators.linalg import arrow_matrix

FOLD = "fold"


class _Stored(HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Settings in parameters, which ``pyspark.ml`` saves and loads by itself."""

    def _with(self, **values):
        return self._set(**{k: v for k, v in values.items() if v is not None})


class _FromSums(Estimator):
    """An estimator whose fit needs only sums over rows."""

    def fold_sums(self, rows: DataFrame, folds: int) -> np.ndarray:
        """One row of sums for each of the folds in column ``fold``."""
        raise NotImplementedError

    def from_sums(self, sums: np.ndarray) -> Model:
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> Model:
        return self.from_sums(self.fold_sums(dataset.withColumn(FOLD, F.lit(0)), 1)[0])

    def fit_folds(self, rows: DataFrame, folds: int) -> list[Model]:
        """For each fold the model of all other folds, from one pass over the rows."""
        sums = self.fold_sums(rows, folds)
        return [self.from_sums(sums.sum(axis=0) - part) for part in sums]


class _PolynomialParams(_Stored, HasInputCol):
    degree = Param(Params._dummy(), "degree", "highest power", TypeConverters.toInt)
    unit = Param(Params._dummy(), "unit", "inputs are divided by this", TypeConverters.toFloat)


class PolynomialRegression(_FromSums, _PolynomialParams):
    """Least-squares polynomial of one column; rows with nulls take no part.

    ``unit`` should bring inputs near 1, which keeps their powers apart.
    """

    def __init__(self, degree: int = 1, unit: float = 1.0, inputCol: str = "x", labelCol: str = "y", predictionCol: str = "prediction"):
        super().__init__()
        self._with(degree=degree, unit=unit, inputCol=inputCol, labelCol=labelCol, predictionCol=predictionCol)

    def fold_sums(self, rows: DataFrame, folds: int) -> np.ndarray:
        degree = self.getOrDefault(self.degree)
        t, y = F.col(self.getInputCol()) / self.getOrDefault(self.unit), F.col(self.getLabelCol()).cast("double")
        powers = [F.sum(F.pow(t, F.lit(k))) for k in range(2 * degree + 1)] + [F.sum(y * F.pow(t, F.lit(k))) for k in range(degree + 1)]
        out = np.zeros((folds, len(powers)))
        for fold, sums in rows.filter(t.isNotNull() & y.isNotNull()).groupBy(FOLD).agg(F.array(*powers)).collect():
            out[fold] = sums
        return out

    def from_sums(self, sums: np.ndarray) -> PolynomialModel:
        size = self.getOrDefault(self.degree) + 1
        products = sums[np.add.outer(np.arange(size), np.arange(size))]
        scale = 1 / np.sqrt(np.maximum(np.diag(products), 1e-300))  # columns of equal length
        weights = scale * np.linalg.lstsq(products * np.outer(scale, scale), sums[2 * size - 1:] * scale, rcond=None)[0]
        return self._copyValues(PolynomialModel(weights.tolist()))


class PolynomialModel(Model, _PolynomialParams):
    coefficients = Param(Params._dummy(), "coefficients", "weight of each power, from 0 on", TypeConverters.toListFloat)

    def __init__(self, coefficients: list[float] | None = None):
        super().__init__()
        self._with(coefficients=coefficients)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        t = F.col(self.getInputCol()) / self.getOrDefault(self.unit)
        value = F.lit(0.0)
        for weight in reversed(self.getOrDefault(self.coefficients)):
            value = value * t + F.lit(weight)
        return dataset.withColumn(self.getPredictionCol(), value)


class _BayesParams(_Stored, HasFeaturesCol):
    classes = Param(Params._dummy(), "classes", "labels run from 0 to this, exclusive", TypeConverters.toInt)
    width = Param(Params._dummy(), "width", "number of features", TypeConverters.toInt)
    smoothing = Param(Params._dummy(), "smoothing", "share of the greatest variance added to all", TypeConverters.toFloat)


class GaussianNaiveBayes(_FromSums, _BayesParams):
    """Gaussian naive Bayes over an array column of ``width`` numbers."""

    def __init__(self, classes: int = 2, width: int = 1, smoothing: float = 1e-9, featuresCol: str = "features",
                 labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self._with(classes=classes, width=width, smoothing=smoothing, featuresCol=featuresCol, labelCol=labelCol,
                   predictionCol=predictionCol)

    def fold_sums(self, rows: DataFrame, folds: int) -> np.ndarray:
        width, classes = self.getOrDefault(self.width), self.getOrDefault(self.classes)
        shape = (folds, classes, 1 + 2 * width)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                x = arrow_matrix(batch, "x", width)
                place = batch.column("fold").to_numpy().astype(np.int64) * classes + batch.column("y").to_numpy()
                for p in np.unique(place):
                    part = x[place == p]
                    sums.reshape(-1, shape[2])[p] += np.concatenate([[len(part)], part.sum(axis=0), (part * part).sum(axis=0)])
            yield _emit(sums.ravel(), {-1: 0.0})

        chosen = rows.select(F.col(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("int").alias("y"), F.col(FOLD).alias("fold"))
        total, _ = _sum_cells(chosen.filter("x IS NOT NULL AND y IS NOT NULL").mapInArrow(add, SUM_SCHEMA), int(np.prod(shape)))
        return total.reshape(folds, -1)

    def from_sums(self, sums: np.ndarray) -> GaussianNaiveBayesModel:
        width = self.getOrDefault(self.width)
        sums = sums.reshape(-1, 1 + 2 * width)
        n, total = np.maximum(sums[:, :1], 1), sums.sum(axis=0)
        means = sums[:, 1:1 + width] / n
        overall = total[1 + width:] / max(total[0], 1) - (total[1:1 + width] / max(total[0], 1)) ** 2
        variances = np.maximum(sums[:, 1 + width:] / n - means ** 2, 0) + self.getOrDefault(self.smoothing) * overall.max()
        priors = sums[:, 0] / max(total[0], 1)
        return self._copyValues(GaussianNaiveBayesModel(priors.tolist(), means.ravel().tolist(), variances.ravel().tolist()))


class GaussianNaiveBayesModel(Model, _BayesParams):
    priors = Param(Params._dummy(), "priors", "share of each class", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "mean of each feature, class by class", TypeConverters.toListFloat)
    variances = Param(Params._dummy(), "variances", "variance of each feature, class by class", TypeConverters.toListFloat)

    def __init__(self, priors: list[float] | None = None, means: list[float] | None = None, variances: list[float] | None = None):
        super().__init__()
        self._with(priors=priors, means=means, variances=variances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        width = self.getOrDefault(self.width)
        priors, means, variances = (np.array(self.getOrDefault(p)) for p in (self.priors, self.means, self.variances))
        means, variances = means.reshape(-1, width), np.maximum(variances.reshape(-1, width), 1e-300)

        @F.arrow_udf("int")
        def classify(features: pa.Array) -> pa.Array:
            x = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            with np.errstate(divide="ignore"):
                score = np.log(priors) - 0.5 * np.log(variances).sum(axis=1)
            score = score - 0.5 * (x * x @ (1 / variances).T - 2 * x @ (means / variances).T + (means ** 2 / variances).sum(axis=1))
            return pa.array(score.argmax(axis=1).astype(np.int32))

        return dataset.withColumn(self.getPredictionCol(), classify(self.getFeaturesCol()))


def cross_validate(estimator: Estimator, rows: DataFrame, folds: int) -> DataFrame:
    """``rows`` with the prediction of the model fitted to all folds but the row's own.

    Column ``fold`` holds 0 to ``folds`` - 1. Estimators fitted from sums read the rows once for all
    models, others once for each fold.
    """
    if isinstance(estimator, _FromSums):
        models = estimator.fit_folds(rows, folds)
    else:
        models = [estimator.fit(rows.filter(F.col(FOLD) != fold)) for fold in range(folds)]
    held_out = [model.transform(rows.filter(F.col(FOLD) == fold)) for fold, model in enumerate(models)]
    out = held_out[0]
    for part in held_out[1:]:
        out = out.unionByName(part)
    return out


def r2_by_fold(predicted: DataFrame, label: str, prediction: str) -> DataFrame:
    """Coefficient of determination of each fold against the fold's own mean; null where all labels are equal."""
    y, p = F.col(label).cast("double"), F.col(prediction)
    spread = F.var_pop(y) * F.count(y)
    return predicted.groupBy(FOLD).agg(F.when(F.min(y) < F.max(y), 1 - F.sum((y - p) * (y - p)) / spread).alias("r2"))
