"""Binary logistic regression.

A fit minimises mean log-loss plus ``reg / 2 * sum((w_j * s_j)^2)`` with
``s_j`` the sample standard deviation of feature j; the intercept is not
penalised.  ``fit_to_optimum`` takes Newton steps, each of them one pass over the
rows that sums the loss's first and second derivatives.  Fits with a fixed
number of iterations, as the settings report needs them, go through
``pyspark.ml``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .matrices import summed

# Settings reported for a fitted model, in this order.
REPORTED_PARAMS = (
    "maxIter", "regParam", "threshold", "probabilityCol", "elasticNetParam", "fitIntercept",
    "standardization", "tol", "featuresCol", "labelCol", "predictionCol", "rawPredictionCol", "weightCol",
)


def estimator(max_iter: int = 10, reg: float = 0.01, **overrides) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, **overrides)


@dataclass(frozen=True)
class LogisticFit:
    """The optimum, and the number of passes over the rows that it took."""

    intercept: float
    coefficients: np.ndarray
    passes: int


def _derivatives(rows: np.ndarray, labels: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Second derivatives of the summed log-loss with the first ones as the last column, and a line with the loss itself."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    odds = rows @ at
    chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
    table = np.zeros((len(at) + 1, len(at) + 1))
    table[:-1, :-1] = (rows * (chance * (1 - chance))[:, None]).T @ rows
    table[:-1, -1] = rows.T @ (chance - labels)
    table[-1, 0] = (np.logaddexp(0, odds) - labels * odds).sum()
    return table


def fit_to_optimum(train: DataFrame, reg: float, max_passes: int = 100, tolerance: float = 1e-9) -> LogisticFit:
    """The optimum for ``train`` (label, features: an array), which the caller should persist.

    A step that doesn't lower the loss is halved.  The fit ends when no
    derivative by a standardised weight exceeds ``tolerance``; one that
    doesn't get there in ``max_passes`` passes is an error.  If all labels are alike, the
    weights are 0 and the intercept is infinite.
    """
    columns = ["features", "label"]
    first = train.select("features").first()
    if first is None:
        raise ValueError("there are no rows to learn from")
    size = len(first[0])
    count, positive, *total = summed(train, columns, lambda x, y: np.concatenate([[len(y), y.sum()], x.sum(axis=0)])[None], (1, size + 2))[0]
    if positive in (0, count):
        return LogisticFit(np.inf if positive else -np.inf, np.zeros(size), 1)
    mean = np.array(total) / count
    spread = np.sqrt(summed(train, columns, lambda x, _: ((x - mean) ** 2).sum(axis=0)[None], (1, size))[0] / (count - 1))
    used = spread > 1e-12 * np.maximum(1, np.abs(mean))
    penalty = np.diag([0.0, *np.full(used.sum(), reg)])
    at, step, best = np.zeros(used.sum() + 1), np.zeros(used.sum() + 1), np.inf
    at[0] = np.log(positive / (count - positive))
    for passes in range(3, max_passes + 1):
        new = at + step
        table = summed(train, columns, lambda x, y: _derivatives((x[:, used] - mean[used]) / spread[used], y, new), (len(at) + 1, len(at) + 1)) / count
        loss = table[-1, 0] + new @ penalty @ new / 2
        if loss > best + 1e-12 * abs(best):
            step = step / 2
            continue
        at, best = new, loss
        gradient = table[:-1, -1] + penalty @ at
        if np.abs(gradient).max() <= tolerance:
            weights = np.zeros(size)
            weights[used] = at[1:] / spread[used]
            return LogisticFit(float(at[0] - weights @ mean), weights, passes)
        step = -np.linalg.lstsq(table[:-1, :-1] + penalty, gradient)[0]
    raise RuntimeError(f"the regression has not settled after {max_passes} passes; allow more")


def refit(train: DataFrame, base: LogisticRegression, *overrides: dict) -> LogisticRegressionModel:
    """Fit ``base`` with override maps merged left to right (the last value wins).

    ``base`` itself is not modified; ``fit`` applies the merged map to a copy.
    """
    merged = {}
    for o in overrides:
        merged.update({base.getParam(k) if isinstance(k, str) else k: v for k, v in o.items()})
    return base.fit(train, merged)


def coefficient_rows(spark: SparkSession, model: LogisticFit, names: list[str]) -> DataFrame:
    """``(term, coefficient)``: ``intercept`` then one row per feature name."""
    coefs = model.coefficients.tolist()
    rows = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]
    schema = T.StructType([T.StructField("term", T.StringType(), False), T.StructField("coefficient", T.DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def _param_text(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return format(value, "f").rstrip("0").rstrip(".") if value != int(value) else str(int(value))
    return str(value)


def param_rows(models: list[tuple[int, LogisticRegressionModel]]) -> list[tuple[int, str, str]]:
    """``(model, param, value)`` text rows of each model's effective settings."""
    rows = []
    for model_no, m in models:
        pm = m.extractParamMap()
        by_name = {p.name: v for p, v in pm.items()}
        for name in REPORTED_PARAMS:
            rows.append((model_no, name, _param_text(by_name.get(name, ""))))
    return rows


def score_with_coefficients(df: DataFrame, features_col: str, intercept: float, weights: Sequence[float], threshold: float) -> DataFrame:
    """Adds ``probability`` = sigmoid(b + w.x) and ``prediction`` (1.0 when above ``threshold``)."""
    z = F.lit(float(intercept))
    for i, w in enumerate(weights):
        z = z + F.lit(float(w)) * F.get(F.col(features_col), i)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return df.withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") > F.lit(float(threshold)), 1.0).otherwise(0.0)
    )
