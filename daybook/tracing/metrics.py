"""Summary metrics and their underlying aggregates, including participants not on the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics.engagement import completion_streaks
from daybook.functions.formulas import named_exprs
from daybook.operators.surveys import join_on_day
from daybook.plans.diaries import build_activity_lists, build_diary_days
from daybook.plans.summaries import (
    compute_activity_metrics,
    compute_diary_metrics,
    aggregate_phase1_activities,
    build_summaries,
    unpivot_metrics,
    with_streaks,
)
from daybook.protocol import PARTICIPANT_PHASE_KEY, PHASE_2, PHASES, WEARABLE_MEASURES
from daybook.sources.study import Source, Study, read_study


def _select_diary_metrics(study: Study, *exprs: str) -> DataFrame:
    metrics = compute_diary_metrics(with_streaks(build_diary_days(study, PHASES)))
    return metrics.selectExpr(*PARTICIPANT_PHASE_KEY, *exprs)


def survey_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each diary's rows: in total, with a morning survey and with an evening survey."""
    study = read_study(spark, source)
    return _select_diary_metrics(
        study, "n_surveys", "n_morning_surveys", "n_evening_surveys"
    )


def goodness_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sum, count and rounded mean of each diary's goodness ratings."""
    total_expr = "bigint(goodness_total) AS goodness_total"
    return _select_diary_metrics(
        read_study(spark, source), total_expr, "goodness_count", "avg_goodness"
    )


def wear_day_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each diary's rows, in total and with valid device wear."""
    return _select_diary_metrics(
        read_study(spark, source), "n_surveys AS n_rows", "days_with_fitbit"
    )


def wear_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each diary's rounded mean steps and sleep, with the number of values averaged."""
    count_exprs = (
        f"nvl({measure}_count, 0) AS {measure}_count" for measure in WEARABLE_MEASURES
    )
    return _select_diary_metrics(
        read_study(spark, source), *count_exprs, "average_steps", "average_sleep"
    )


def longest_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the longest streak of complete days for each participant and phase that has one."""
    agg_exprs = named_exprs(longest_streak_days="bigint(max(n_days))")
    return (
        completion_streaks(spark, source).groupBy(PARTICIPANT_PHASE_KEY).agg(*agg_exprs)
    )


def activity_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total and distinct activities that each participant logged in phase 1."""
    metrics = compute_activity_metrics(
        aggregate_phase1_activities(read_study(spark, source))
    )
    return metrics.select("pId", "n_activities", "n_distinct_activities")


def activity_score_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sum, count and rounded mean of each participant's phase 1 activity ratings."""
    metrics = compute_activity_metrics(
        aggregate_phase1_activities(read_study(spark, source))
    )
    return metrics.select("pId", "score_total", "score_count", "avg_activity_score")


def activity_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the planned and completed activities in each phase 2 diary."""
    study = read_study(spark, source)
    days = join_on_day(
        with_streaks(build_diary_days(study, [PHASE_2])),
        build_activity_lists(study, [PHASE_2]),
    )
    totals = compute_diary_metrics(days).select(
        "pId", "n_planned_activities", "n_completed_activities"
    )
    return totals.fillna(0)


def metric_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return all 18 summary metrics for each roster participant, one unformatted value per row."""
    metrics = unpivot_metrics(
        build_summaries(read_study(spark, source), PHASES), PHASES
    )
    return metrics.select("pId", "phase", "variable", "value")
