"""Regression models for day ratings and bootstrap confidence intervals for the phase effect."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    percentile,
    rint,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from daybook.analytics.outcomes import phase_change
from daybook.functions.dates import is_weekend
from daybook.functions.numbers import clamp
from daybook.models.moments import co_moments, is_singular, moment_names, scatter_matrix
from daybook.operators.phases import (
    PHASE_NUMBER,
    filter_to_phase_windows,
    get_valid_phase_windows,
)
from daybook.operators.skew import repartition_across_cores
from daybook.operators.surveys import day_ratings
from daybook.operators.wearables import get_daily_max_readings
from daybook.protocol import DAILY_MEASURES, DAY_KEY
from daybook.session import materialize
from daybook.sources.study import Source, read_study
from daybook.sources.tables import create_small_table

# Round changes to multiples of this power of two so that sums are exact and order-independent.
_QUANTIZATION_STEP = 2.0**-20


def within_person_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress the day rating on steps (per 1,000), hours of sleep and a weekend indicator.

    Participant fixed effects are absorbed by centring each variable on the participant's mean.
    The estimates are null if the model is not identified.
    """
    study = read_study(spark, source)
    terms = ["steps", "sleep", "weekend"]
    columns = [*terms, "rating"]
    stats = (
        day_ratings(study.responses)
        .join(get_daily_max_readings(study.readings).hint("merge"), DAY_KEY)
        .dropna()
        .withColumns(
            {"steps": col("steps") / 1000, "weekend": is_weekend("date").cast("int")}
        )
        .groupBy("pId")
        .agg(count("*").alias("n_days"), *co_moments(columns))
        .agg(
            count("*").alias("n_participants"),
            *(F.sum(name).alias(name) for name in ["n_days", *moment_names(columns)]),
        )
        .first()
    )
    n_days = stats.n_days or 0
    scatter = scatter_matrix(stats, columns)
    xtx = scatter[:-1, :-1]
    xty = scatter[:-1, -1]
    yty = scatter[-1, -1]
    dof = n_days - stats.n_participants - len(terms)
    coefs = std_errors = [None] * len(terms)
    if dof > 0 and not is_singular(xtx):
        beta = np.linalg.solve(xtx, xty)
        mse = max(yty - beta @ xty, 0) / dof
        coefs, std_errors = (
            beta.tolist(),
            np.sqrt(mse * np.diag(np.linalg.inv(xtx))).tolist(),
        )
    return create_small_table(
        spark,
        [
            (*estimate, n_days, stats.n_participants)
            for estimate in zip(terms, coefs, std_errors)
        ],
        "term string, coefficient double, std_error double, n_days bigint, n_participants bigint",
    )


_MODEL_COLUMNS = ("one", "phase2", "rating")


@dataclass(frozen=True)
class _RandomInterceptModel:
    """Sufficient statistics for the likelihood, with participants grouped by number of days."""

    days_each: np.ndarray
    participants: np.ndarray
    between: np.ndarray
    within: np.ndarray

    @classmethod
    def from_groups(cls, groups: list[Row]) -> _RandomInterceptModel:
        return cls(
            days_each=np.array([group.n_days for group in groups]),
            participants=np.array([group.n_participants for group in groups]),
            between=np.array(
                [scatter_matrix(group.between, _MODEL_COLUMNS) for group in groups]
            ),
            within=sum(
                scatter_matrix(group.within, _MODEL_COLUMNS) for group in groups
            ),
        )

    def is_identified(self) -> bool:
        """Check that both phases occur and within-participant residual variance is nonzero."""
        ss_phase = self.within[1, 1]
        ss_cross = self.within[1, 2]
        ss_rating = self.within[2, 2]
        ss_residual = ss_rating - (ss_cross**2 / ss_phase if ss_phase else 0)
        return ss_residual > 1e-10 * ss_rating and not is_singular(
            self._moments(0)[:2, :2]
        )

    def fit(self) -> list[float]:
        """Maximise the profile likelihood over the variance ratio by iterative grid refinement."""
        ratios = np.concatenate([[0], np.logspace(-8, 12, 201)])
        for _ in range(8):
            best_idx = int(np.argmin([self._profile(ratio)[0] for ratio in ratios]))
            ratio, bracket = (
                ratios[best_idx],
                ratios[max(best_idx - 1, 0) : best_idx + 2],
            )
            ratios = np.linspace(bracket[0], bracket[-1], 21)
        return self._profile(ratio)[1]

    def _moments(self, ratio: float) -> np.ndarray:
        weights = self.days_each / (1 + self.days_each * ratio)
        return self.within + np.tensordot(weights, self.between, 1)

    def _profile(self, ratio: float) -> tuple[float, list[float]]:
        moments = self._moments(ratio)
        n_days = self.days_each @ self.participants
        fixed_effects = np.linalg.solve(moments[:2, :2], moments[:2, 2])
        sigma2 = (moments[2, 2] - fixed_effects @ moments[:2, 2]) / n_days
        deviance = n_days * np.log(sigma2) + self.participants @ np.log1p(
            self.days_each * ratio
        )
        return deviance, [*fixed_effects.tolist(), float(ratio * sigma2), float(sigma2)]


def phase_mixed_model(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the phase 2 effect on day ratings, with a random intercept per participant.

    The model is fitted by full maximum likelihood to the rated days that fall in exactly one
    phase. The estimates are null if the likelihood has no unique maximum.
    """
    study = read_study(spark, source)
    rated_days = (
        filter_to_phase_windows(
            day_ratings(study.responses), get_valid_phase_windows(study.phases)
        )
        .groupBy(*DAY_KEY, "rating")
        .agg(count("*").alias("one"), expr(f"max({PHASE_NUMBER} - 1) AS phase2"))
        .filter("one = 1")
    )
    participant_stats = rated_days.groupBy("pId").agg(
        count("*").alias("n_days"),
        *(avg(name).alias(name) for name in _MODEL_COLUMNS),
        *co_moments(_MODEL_COLUMNS),
    )
    pairs = combinations_with_replacement(_MODEL_COLUMNS, 2)
    # Safe to collect: one row per distinct day count, which is bounded by the date range.
    groups = (
        participant_stats.groupBy("n_days")
        .agg(
            count("*").alias("n_participants"),
            struct(*(expr(f"sum({a} * {b}) AS {a}_by_{b}") for a, b in pairs)).alias(
                "between"
            ),
            struct(*(F.sum(m).alias(m) for m in moment_names(_MODEL_COLUMNS))).alias(
                "within"
            ),
        )
        .collect()
    )
    model = _RandomInterceptModel.from_groups(groups)
    estimates = model.fit() if groups and model.is_identified() else [None] * 4
    return create_small_table(
        spark,
        [
            (
                *estimates,
                int(model.days_each @ model.participants),
                int(model.participants.sum()),
            )
        ],
        "intercept double, phase2_effect double, participant_variance double,"
        " residual_variance double, n_days bigint, n_participants bigint",
    )


def _poisson_weight(hash_col: str) -> Column:
    """Map a uniform 32-bit hash to a Poisson(1) bootstrap weight using the inverse CDF."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    when_clauses = " ".join(
        f"WHEN {hash_col} < {int(cumulative_prob * 2**32) - 2**31} THEN {k}"
        for k, cumulative_prob in enumerate(cdf)
    )
    return expr(f"CASE {when_clauses} ELSE 12 END")


def phase_effect_bootstrap(
    spark: SparkSession, source: Source, resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the cohort's mean change in each measure.

    Uses a Poisson bootstrap with weights derived from a hash of the participant and resample
    number, so resamples are aggregated in place and are deterministic across reruns and task
    retries.
    """
    changes = materialize(
        phase_change(spark, source).select("pId", "measure", "change")
    )
    quantized = rint(col("change") / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    resample_means = (
        repartition_across_cores(changes, "pId")
        .groupBy("pId")
        .agg(
            *(
                F.max(when(col("measure") == m, quantized)).alias(m)
                for m in DAILY_MEASURES
            )
        )
        .withColumn("participant", xxhash64("pId", lit(seed)))
        .withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("draw", shiftright(xxhash64("participant", "resample"), 32))
        .withColumn("weight", _poisson_weight("draw"))
        .groupBy("resample")
        .agg(
            *(
                expr(f"try_divide(sum(weight * {m}), sum(nvl2({m}, weight, 0))) AS {m}")
                for m in DAILY_MEASURES
            )
        )
    )
    intervals = (
        resample_means.unpivot([], list(DAILY_MEASURES), "measure", "mean")
        .groupBy("measure")
        .agg(percentile("mean", [0.025, 0.975]).alias("ends"))
    )
    observed = changes.groupBy("measure").agg(
        count("*").alias("n_participants"),
        avg("change").alias("mean_change"),
        F.min("change").alias("lowest"),
        F.max("change").alias("highest"),
    )
    ci_low, ci_high = (
        clamp(col("ends")[i], col("lowest"), col("highest")) for i in (0, 1)
    )
    return observed.join(intervals, "measure").select(
        "measure",
        "n_participants",
        "mean_change",
        ci_low.alias("ci_low"),
        ci_high.alias("ci_high"),
    )
