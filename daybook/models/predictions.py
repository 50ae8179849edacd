"""Models trained on data before a cutoff date and scored on data from that date onwards.

To avoid leakage, each feature uses only the data available at prediction time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    last,
    lit,
    log,
)

from daybook.functions.dates import is_weekend
from daybook.functions.numbers import clamp
from daybook.functions.ratings import rating_or_null
from daybook.models.linear import fit_logistic_regression, fit_ridge_regression
from daybook.operators.activities import plan_outcomes
from daybook.operators.phases import get_valid_phase_windows
from daybook.operators.surveys import filter_survey_kind, drop_null_day_keys
from daybook.operators.wearables import daily_measures, get_valid_wear_days
from daybook.protocol import (
    DAY_KEY,
    EVENING,
    MAX_RATING,
    MID_RATING,
    MIN_RATING,
    PHASE_1,
)
from daybook.session import materialize
from daybook.sources.study import Source, read_study

# Readings are scaled to (-1, 1) with a softsign function so outliers can't dominate a forecast.
# These typical values map to 0.5.
_TYPICAL_VALUES = {"steps": 10_000, "sleep": 8}


def _prior_days_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def dropout_risk(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 6, 1),
    horizon_days: int = 35,
) -> DataFrame:
    """Predict each participant's probability of dropout by the horizon from their first 14 days."""
    study = read_study(spark, source)
    start_dates = get_valid_phase_windows(study.phases, [PHASE_1]).select(
        "pId", "startDate"
    )
    survey_days = (
        drop_null_day_keys(study.responses)
        .groupBy(DAY_KEY)
        .agg(
            lit(True).alias("answered"),
            F.max(rating_or_null("goodnessScore")).alias("rating"),
        )
    )
    days = survey_days.unionByName(
        get_valid_wear_days(study.readings), allowMissingColumns=True
    )
    features = {
        "answered_week_1": "count_if(answered AND day BETWEEN 0 AND 6)",
        "answered_week_2": "count_if(answered AND day BETWEEN 7 AND 13)",
        "answered_lately": "count_if(answered AND day BETWEEN 11 AND 13)",
        "last_answer": "max(if(answered AND day BETWEEN 0 AND 13, day, -1))",
        "rated_days": "count(rating) FILTER (WHERE day BETWEEN 0 AND 13)",
        "mean_rating": f"nvl(avg(rating) FILTER (WHERE day BETWEEN 0 AND 13), {MID_RATING})",
        "worn_days": "count(n_worn) FILTER (WHERE day BETWEEN 0 AND 13)",
    }
    is_retained = col("answered") & (col("day") >= horizon_days)
    dataset = materialize(
        start_dates.join(days.hint("merge"), "pId", "left")
        .withColumn("day", datediff("date", "startDate"))
        .groupBy("pId", "startDate")
        .agg(
            (count_if(is_retained) == 0).alias("dropped"),
            *(expr(sql).alias(name) for name, sql in features.items()),
        )
    )
    is_train = col("startDate") < cutoff
    risk = fit_logistic_regression(
        dataset.filter(is_train), list(features), "dropped", penalty=0.05
    )
    return dataset.filter(~is_train).select("pId", "dropped", risk.alias("risk"))


def _historical_log_odds(
    completed: Column | str, planned: Column | str, *keys: str
) -> Column:
    """Return the log odds of plan completion on prior days, smoothed towards 0 for small counts."""
    window = _prior_days_window(*keys)
    successes, trials = (
        coalesce(F.sum(n).over(window), lit(0)) for n in (completed, planned)
    )
    return log((successes + 2) / (trials - successes + 2))


def plan_completion_model(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 8, 1)
) -> DataFrame:
    """Predict the probability that each activity planned in the morning is completed by evening.

    Features include the completion history per participant, activity and participant-activity pair.
    """
    study = read_study(spark, source)
    reported_days = (
        filter_survey_kind(study.responses, [EVENING]).select(DAY_KEY).distinct()
    )
    plans = materialize(
        plan_outcomes(study, reported_days).filter("planned").drop("planned")
    )

    def build_history(key: str, output_col: str) -> DataFrame:
        days = plans.groupBy(key, "date").agg(
            count_if("completed").alias("n_kept"), count("*").alias("n_plans")
        )
        return days.withColumn(
            output_col, _historical_log_odds("n_kept", "n_plans", key)
        ).drop("n_kept")

    pair_log_odds = _historical_log_odds(
        col("completed").cast("int"), lit(1), "pId", "activityId"
    )
    dataset = materialize(
        plans.withColumns(
            {"own_record": pair_log_odds, "weekend": is_weekend("date").cast("int")}
        )
        .join(build_history("pId", "participant_record"), DAY_KEY)
        .join(
            build_history("activityId", "activity_record").drop("n_plans"),
            ["activityId", "date"],
        )
    )
    features = [
        "own_record",
        "participant_record",
        "activity_record",
        "n_plans",
        "weekend",
    ]
    is_train = col("date") < cutoff
    probability = fit_logistic_regression(
        dataset.filter(is_train), features, "completed", penalty=1e-3
    )
    return dataset.filter(~is_train).select(
        *DAY_KEY, "activityId", "completed", probability.alias("probability")
    )


def goodness_forecast(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 8, 1)
) -> DataFrame:
    """Forecast each day's rating from the participant's prior ratings and readings."""
    window = _prior_days_window("pId")
    mean_rating = avg("rating").over(window)
    features = {
        "previous_rating": last("rating", ignorenulls=True).over(window),
        "usual_rating": mean_rating,
        "settled_rating": (F.sum("rating").over(window) + 2 * MID_RATING)
        / (count("rating").over(window) + 2),
        "recent_rating": coalesce(
            avg("rating").over(window.rowsBetween(-7, -1)), mean_rating
        ),
        "weekend": is_weekend("date").cast("int"),
        "after_weekend": is_weekend(date_sub("date", 1)).cast("int"),
    }
    for measure, typical_value in _TYPICAL_VALUES.items():
        scaled = col(measure) / (F.abs(measure) + typical_value)
        deviation = last(scaled, ignorenulls=True).over(window) - avg(scaled).over(
            window
        )
        features[f"unusual_{measure}"] = coalesce(deviation, lit(0.0))
    dataset = materialize(
        daily_measures(read_study(spark, source))
        .withColumns(features)
        .dropna(subset=["rating", "previous_rating"])
        .select(*DAY_KEY, "rating", *features)
    )
    is_train = col("date") < cutoff
    forecast = fit_ridge_regression(
        dataset.filter(is_train), list(features), "rating", 0.01, prior=MID_RATING
    )
    return dataset.filter(~is_train).select(
        *DAY_KEY,
        "rating",
        "previous_rating",
        clamp(forecast, MIN_RATING, MAX_RATING).alias("forecast"),
    )
