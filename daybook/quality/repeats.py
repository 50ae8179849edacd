"""Measure the effect of duplicate rows and unanswered ratings on report metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.formulas import named_exprs
from daybook.operators.surveys import day_ratings, join_on_day
from daybook.plans.diaries import build_diary_days
from daybook.plans.summaries import diary_total_exprs
from daybook.protocol import DAILY, PHASE_1, PHASE_DAY_KEY, PHASES
from daybook.sources.study import Source, read_study


def diary_repeat_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days where duplicate surveys or readings fan out diary rows, with the factors."""
    return (
        build_diary_days(read_study(spark, source), PHASES)
        .filter("n_rows > 1")
        .selectExpr(
            *PHASE_DAY_KEY, "survey_factor", "wearable_factor", "n_rows AS n_diary_rows"
        )
    )


def phase1_rating_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each participant's reported phase 1 mean to the mean of one valid rating per day."""
    study = read_study(spark, source)
    days_df = join_on_day(
        build_diary_days(study, [PHASE_1]), day_ratings(study.responses, [DAILY])
    )
    sum_expr, count_expr = diary_total_exprs("goodness").values()
    aggs = named_exprs(
        n_rows="sum(n_rows)",
        n_days="count(*)",
        n_unanswered="sum(n_unanswered * wearable_factor)",
        reported_mean=f"try_divide(double({sum_expr}), {count_expr})",
        clean_mean="avg(rating)",
    )
    return (
        days_df.groupBy("pId")
        .agg(*aggs)
        .selectExpr("*", "reported_mean - clean_mean AS bias")
    )
