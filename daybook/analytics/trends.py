"""Per-participant time series analyses.

The input has one row per participant and date, so every window partition is bounded by the
number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from daybook.functions.dates import day_abbrev
from daybook.operators.runs import aggregate_runs, assign_run_ids
from daybook.operators.surveys import day_ratings
from daybook.operators.wearables import daily_measures
from daybook.protocol import DAILY_MEASURES, DAY_KEY, WEARABLE_MEASURES
from daybook.sources.study import Source, read_study

# Correlations below this magnitude are treated as floating-point error.
_CORRELATION_EPSILON = 1e-9


def calendar_window(start: int, end: int) -> WindowSpec:
    """Return a per-participant range window from ``start`` to ``end`` days after the row's date."""
    return Window.partitionBy("pId").orderBy(unix_date("date")).rangeBetween(start, end)


def weekday_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each participant's mean rating, steps and sleep by day of the week."""
    return (
        daily_measures(read_study(spark, source))
        .groupBy("pId", day_abbrev("date").alias("day"))
        .agg(
            count("*").alias("n_days"),
            *(avg(measure).alias(f"mean_{measure}") for measure in DAILY_MEASURES),
        )
    )


def rolling_week_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute trailing 7-day averages of rating, steps and sleep, without filling missing days."""
    current_week = calendar_window(-6, 0)
    previous_week = calendar_window(-13, -7)
    return daily_measures(read_study(spark, source)).select(
        *DAY_KEY,
        count("rating").over(current_week).cast("int").alias("n_rated"),
        *(
            avg(measure).over(current_week).alias(f"{measure}_7d")
            for measure in DAILY_MEASURES
        ),
        avg("rating").over(previous_week).alias("previous_rating_7d"),
    )


def _lagged_correlation(measure: str, lag_days: int) -> Column:
    """Aggregate the pair count and Pearson's r for a measure and the rating ``lag_days`` later."""
    value = col(measure)
    rating = col(f"rating_{lag_days}")
    x = when(rating.isNotNull(), value)
    y = when(value.isNotNull(), rating)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return struct(
        lit(measure).alias("measure"),
        lit(lag_days).alias("lag_days"),
        count(x).alias("n_pairs"),
        when(has_variance, r).alias("correlation"),
    )


def wearable_goodness_correlation(
    spark: SparkSession,
    source: Source,
    lags: tuple[int, ...] = (0, 1),
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate each participant's steps and sleep with their day rating at each lag, in days."""
    lead_ratings = {
        f"rating_{lag}": F.max("rating").over(calendar_window(lag, lag)) for lag in lags
    }
    correlations = [
        _lagged_correlation(measure, lag)
        for measure in WEARABLE_MEASURES
        for lag in lags
    ]
    r = col("correlation")
    return (
        daily_measures(read_study(spark, source))
        .withColumns(lead_ratings)
        .groupBy("pId")
        .agg(array(*correlations).alias("results"))
        .select("pId", inline("results"))
        .filter(col("n_pairs") >= min_pairs)
        .withColumn(
            "correlation", when(F.abs(r) < _CORRELATION_EPSILON, 0.0).otherwise(r)
        )
    )


def low_goodness_spells(
    spark: SparkSession, source: Source, low_rating: int = 3, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` low-rated days and the next date above ``low_rating``."""
    is_low = f"rating <= {low_rating:d}"
    lookahead_window = Window.partitionBy("pId").orderBy(desc("date"))
    rated_days = day_ratings(read_study(spark, source).responses).withColumn(
        "next_better", F.min(when(~expr(is_low), col("date"))).over(lookahead_window)
    )
    runs = aggregate_runs(
        assign_run_ids(rated_days, ["pId"], is_low),
        ["pId"],
        avg("rating").alias("mean_rating"),
        F.min("next_better").alias("recovery_date"),
    )
    return runs.filter(col("n_days") >= min_days)
