"""Helpers for fitting MLlib linear models and applying them as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit

MAX_ITERATIONS = 2_000


def require_converged(iterations: int) -> None:
    """Raise if an MLlib fit stopped at :data:`MAX_ITERATIONS` instead of converging."""
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit did not settle within {MAX_ITERATIONS} iterations")


def constant_prediction(
    train_df: DataFrame, label: Column, prior: float
) -> float | None:
    """What to predict if there is nothing to learn: ``prior``, or the only label. Else ``None``."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label is None:
        return float(prior)
    return float(min_label) if min_label == max_label else None


def _linear_score(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
) -> Column:
    vector = array_to_vector(array(*feature_cols).cast("array<double>"))
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.alias("label"))
    )
    require_converged(model.summary.totalIterations)
    terms = [
        f"{weight:.17e} * {name}"
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return expr(" + ".join([f"{model.intercept:.17e}", *terms]))


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Column:
    """Fit a logistic regression on a boolean label and return the probability expression."""
    label = col(label_col).cast("double")
    constant = constant_prediction(train_df, label, prior=0.5)
    if constant is not None:
        return lit(constant)
    estimator = LogisticRegression(regParam=penalty, maxIter=MAX_ITERATIONS, tol=1e-4)
    return 1 / (1 + exp(-_linear_score(estimator, train_df, feature_cols, label)))


def fit_ridge_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    prior: float,
) -> Column:
    """Fit a ridge regression on a numeric label and return the prediction expression."""
    label = col(label_col).cast("double")
    constant = constant_prediction(train_df, label, prior)
    if constant is not None:
        return lit(constant)
    estimator = LinearRegression(regParam=penalty, solver="normal")
    return _linear_score(estimator, train_df, feature_cols, label)
