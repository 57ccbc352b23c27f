"""Jobs over labelled feature vectors (``feature_rows``): normalisation and
logistic regression fits, refits with overridden settings, and scoring."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import l1_normalize, linf_normalize
from ..operators import classification
from ..sources.tables import read_table

TERMS = ["w0", "w1", "w2"]

# Settings of the first model and the overrides applied, in order, for the second.
FIRST_MODEL = {"maxIter": 10, "regParam": 0.01}
REFIT_OVERRIDES = (
    {"maxIter": 20},
    {"maxIter": 30, "regParam": 0.1, "threshold": 0.55, "probabilityCol": "myProbability"},
)

# Coefficients used to score the test split without fitting.
GIVEN_INTERCEPT = 1.5
GIVEN_WEIGHTS = [-1.6, 0.9, -0.3]
GIVEN_THRESHOLD = 0.55


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feature_rows")


def training_rows(df: DataFrame) -> DataFrame:
    return df.where((F.col("split") == "train") & F.col("label").isNotNull()).select("label", "features")


def feature_rows_l1(spark: SparkSession, base: str) -> DataFrame:
    return _rows(spark, base).select("row_id", l1_normalize("features").alias("normalized"))


def feature_rows_linf(spark: SparkSession, base: str) -> DataFrame:
    return _rows(spark, base).select("row_id", linf_normalize("features").alias("normalized"))


def _fit_optimum(spark: SparkSession, base: str, reg: float) -> DataFrame:
    train = training_rows(_rows(spark, base)).persist()
    try:
        model = classification.fit_to_optimum(train, reg)
        return classification.coefficient_rows(spark, model, TERMS)
    finally:
        train.unpersist()


def feature_logreg_fit(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the first model (regularisation 0.01), fitted to convergence."""
    return _fit_optimum(spark, base, FIRST_MODEL["regParam"])


def _refit_settings() -> dict:
    merged = dict(FIRST_MODEL)
    for o in REFIT_OVERRIDES:
        merged.update(o)
    return merged


def feature_logreg_refit(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients under the merged overrides (regularisation 0.1), fitted to convergence."""
    return _fit_optimum(spark, base, _refit_settings()["regParam"])


def feature_logreg_params(spark: SparkSession, base: str) -> DataFrame:
    """Effective settings of the first fit and of the refit with overrides merged in order."""
    train = training_rows(_rows(spark, base)).select("label", array_to_vector("features").alias("features")).persist()
    try:
        first = classification.estimator(FIRST_MODEL["maxIter"], FIRST_MODEL["regParam"])
        m1 = first.fit(train)
        m2 = classification.refit(train, first, *REFIT_OVERRIDES)
        rows = classification.param_rows([(1, m1), (2, m2)])
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model int, param string, value string")


def feature_logreg_predict(spark: SparkSession, base: str) -> DataFrame:
    """Test rows scored with fixed coefficients: probability and a 0/1 prediction."""
    test = _rows(spark, base).where(F.col("split") == "test")
    scored = classification.score_with_coefficients(test, "features", GIVEN_INTERCEPT, GIVEN_WEIGHTS, GIVEN_THRESHOLD)
    return scored.select("row_id", "label", "probability", "prediction")


def feature_logreg_holdout_scores(spark: SparkSession, base: str) -> DataFrame:
    """Fit the refit model to convergence on the training split, then score every test row."""
    rows = _rows(spark, base)
    settings = _refit_settings()
    train = training_rows(rows).persist()
    try:
        model = classification.fit_to_optimum(train, settings["regParam"])
    finally:
        train.unpersist()
    scored = classification.score_with_coefficients(rows.where(F.col("split") == "test"), "features", model.intercept, model.coefficients, settings["threshold"])
    return scored.select("row_id", "label", F.col("probability").alias(settings["probabilityCol"]), "prediction")
