"""Imputation of a day's missing rating, steps or sleep from its observed measures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from daybook.models.moments import co_moments, null_space, is_singular, scatter_matrix
from daybook.operators.wearables import daily_measures
from daybook.protocol import DAILY_MEASURES, DAY_KEY
from daybook.session import materialize
from daybook.sources.study import Source, read_study

_MAX_STEPS = 100_000
_TOLERANCE = 1e-11
# Boolean masks for every missingness pattern with at least one observed measure.
_OBSERVED_MASKS = [
    np.array(mask) for mask in product((True, False), repeat=len(DAILY_MEASURES))
][:-1]


@dataclass(frozen=True)
class _MissingnessPattern:
    """Count, mean and scatter matrix of days with the same observed measures (0 where missing)."""

    known: np.ndarray
    n: int
    mean: np.ndarray
    scatter: np.ndarray


@dataclass(frozen=True)
class _MultivariateNormal:
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def pooled(cls, patterns: list[_MissingnessPattern]) -> _MultivariateNormal:
        n = sum(p.n for p in patterns)
        origin = patterns[0].mean
        mean = origin + sum(p.n * (p.mean - origin) for p in patterns) / n
        scatter = sum(
            p.scatter + p.n * np.outer(p.mean - mean, p.mean - mean) for p in patterns
        )
        return cls(mean, scatter / n)

    def slopes(self, observed: np.ndarray) -> np.ndarray:
        """Return the coefficient matrix for regressing all measures on the observed ones."""
        coefs = np.zeros_like(self.covariance)
        observed_cov = self.covariance[np.ix_(observed, observed)]
        coefs[:, observed] = np.linalg.solve(observed_cov, self.covariance[observed]).T
        return coefs

    def completed(self, pattern: _MissingnessPattern) -> _MissingnessPattern:
        """Return the pattern's expected complete-data mean and scatter matrix (the E-step)."""
        coefs = self.slopes(pattern.known)
        conditional_cov = self.covariance - coefs @ self.covariance
        return _MissingnessPattern(
            pattern.known,
            pattern.n,
            self.mean + coefs @ (pattern.mean - self.mean),
            coefs @ pattern.scatter @ coefs.T + pattern.n * conditional_cov,
        )


def _has_unique_maximum(patterns: list[_MissingnessPattern]) -> bool:
    """Check that all pairs of measures are jointly observed and no observed set is collinear."""
    for mask in _OBSERVED_MASKS:
        matching = [pattern for pattern in patterns if pattern.known[mask].all()]
        if matching:
            basis = null_space(
                _MultivariateNormal.pooled(matching).covariance[np.ix_(mask, mask)]
            )
            if (np.abs(basis) > 1e-6).any(axis=1).all():
                return False
        elif mask.sum() <= 2:
            return False
    return True


def _fit_em(patterns: list[_MissingnessPattern]) -> _MultivariateNormal | None:
    """Fit the distribution by expectation-maximisation on per-pattern sufficient statistics."""
    if not _has_unique_maximum(patterns):
        return None
    indices = range(len(DAILY_MEASURES))
    marginals = [
        _MultivariateNormal.pooled([p for p in patterns if p.known[i]]) for i in indices
    ]
    model = _MultivariateNormal(
        np.array([marginal.mean[i] for i, marginal in enumerate(marginals)]),
        np.diag([marginal.covariance[i, i] for i, marginal in enumerate(marginals)]),
    )
    std = np.sqrt(np.diag(model.covariance))
    for _ in range(_MAX_STEPS):
        previous, model = model, _MultivariateNormal.pooled(
            [model.completed(pattern) for pattern in patterns]
        )
        if is_singular(model.covariance):
            return None
        mean_delta = np.abs(model.mean - previous.mean) / std
        covariance_delta = np.abs(model.covariance - previous.covariance) / np.outer(
            std, std
        )
        if max(mean_delta.max(), covariance_delta.max()) < _TOLERANCE:
            return model
    raise RuntimeError(f"the distribution did not settle within {_MAX_STEPS} steps")


def _conditional_mean(
    model: _MultivariateNormal, observed: np.ndarray, index: int
) -> Column:
    coefs = model.slopes(observed)[index]
    terms = [f"{coefs[i]:.17e} * {DAILY_MEASURES[i]}" for i in np.flatnonzero(observed)]
    return expr(" + ".join([f"{model.mean[index] - coefs @ model.mean:.17e}", *terms]))


def missing_measure_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Impute each missing daily value with its conditional mean under a trivariate normal model.

    One distribution is fitted to all days, including incomplete ones, from a single aggregation.
    Imputed values are null if the model is not identified.
    """
    days = materialize(daily_measures(read_study(spark, source)))
    bitmask_sql = " + ".join(
        f"nvl2({name}, {1 << i}, 0)" for i, name in enumerate(DAILY_MEASURES)
    )
    days = days.withColumn("pattern", expr(bitmask_sql))
    bits = 1 << np.arange(len(DAILY_MEASURES))
    pattern_stats = days.groupBy("pattern").agg(
        count("*").alias("n"),
        *(avg(name).alias(name) for name in DAILY_MEASURES),
        *co_moments(DAILY_MEASURES),
    )
    model = _fit_em(
        [
            _MissingnessPattern(
                known=(row.pattern & bits) > 0,
                n=row.n,
                mean=np.array([row[name] or 0.0 for name in DAILY_MEASURES]),
                scatter=scatter_matrix(row, DAILY_MEASURES),
            )
            for row in pattern_stats.collect()
        ]
    )

    def impute_measure(index: int, measure: str) -> Column:
        estimates = [
            when(
                col("pattern") == int(mask @ bits),
                _conditional_mean(model, mask, index),
            )
            for mask in _OBSERVED_MASKS
            if model and not mask[index]
        ]
        return struct(
            lit(measure).alias("measure"),
            col(measure).isNull().alias("missing"),
            coalesce(*estimates, lit(None).cast("double")).alias("imputed"),
        )

    imputations = array(
        *(impute_measure(i, measure) for i, measure in enumerate(DAILY_MEASURES))
    )
    return (
        days.select(
            *DAY_KEY, bit_count("pattern").alias("n_observed"), inline(imputations)
        )
        .filter("missing")
        .select(*DAY_KEY, "measure", "n_observed", "imputed")
    )
