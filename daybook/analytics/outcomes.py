"""Cohort-level study outcomes: changes in ratings, steps and sleep between phases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from daybook.functions.formulas import named_exprs
from daybook.functions.numbers import MAX_MAGNITUDE, FIXED_POINT_SCALE, fixed_point_sql
from daybook.operators.phases import filter_to_phase_windows, get_valid_phase_windows
from daybook.operators.ranking import histogram, value_at_rank
from daybook.operators.skew import (
    COPY_COUNT_COL,
    adaptive_skew_join,
    deduplicate_with_counts,
)
from daybook.operators.surveys import get_expected_surveys, filter_survey_kind
from daybook.operators.wearables import daily_measures, unpivot_measures
from daybook.plans.summaries import build_summaries, unpivot_metrics
from daybook.protocol import (
    DAILY_MEASURES,
    EVENING_KINDS,
    MAX_RATING,
    PARTICIPANT_PHASE_KEY,
    PHASE_DAY_KEY,
    PHASES,
    UNANSWERED,
)
from daybook.session import materialize
from daybook.sources.study import Source, Study, read_study

# Relative tolerance below which differences between changes are treated as floating-point error.
_EQUALITY_TOLERANCE = 1e-12


def _phase_measures(study: Study) -> DataFrame:
    return filter_to_phase_windows(
        daily_measures(study), get_valid_phase_windows(study.phases)
    )


def phase_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each participant's mean rating, steps and sleep per phase, and the difference.

    Means use exact fixed-point sums, so equal means have a change of exactly 0. A mean falls back
    to floating point only when its readings exceed the fixed-point range.
    """
    values = unpivot_measures(
        _phase_measures(read_study(spark, source)), PARTICIPANT_PHASE_KEY
    )
    agg_exprs, mean_exprs = {}, {}
    for n, phase_id in enumerate(PHASES, start=1):
        value = f"if(phaseId = '{phase_id}', value, NULL)"
        fixed_point_mean = (
            f"try_divide(try_sum({fixed_point_sql(value)}), count({value}))"
        )
        agg_exprs |= {
            f"n_phase{n}": f"count({value})",
            f"units{n}": f"if(max(abs({value})) < {MAX_MAGNITUDE:e}, {fixed_point_mean}, NULL)",
            f"rough{n}": f"avg({value})",
        }
        mean_exprs[f"mean_phase{n}"] = (
            f"nvl(double(units{n}) / {FIXED_POINT_SCALE}, rough{n})"
        )
    change = f"nvl(double(try_subtract(units2, units1)) / {FIXED_POINT_SCALE}, rough2 - rough1)"
    return (
        values.groupBy("pId", "measure")
        .agg(*named_exprs(**agg_exprs))
        .filter("n_phase1 > 0 AND n_phase2 > 0")
        .select(
            "pId",
            "measure",
            "n_phase1",
            "n_phase2",
            *named_exprs(**mean_exprs, change=change),
        )
    )


def phase_effect_test(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the paired t statistic and effect size of each measure's change between phases."""
    has_variance = (
        F.max("change") - F.min("change") > F.max(F.abs("change")) * _EQUALITY_TOLERANCE
    )
    effect_size = when(has_variance, try_divide(avg("change"), stddev_samp("change")))
    return (
        phase_change(spark, source)
        .groupBy("measure")
        .agg(
            count("*").alias("n_participants"),
            count_if(col("change") > 0).alias("n_increased"),
            avg("change").alias("mean_change"),
            stddev_samp("change").alias("sd_change"),
            effect_size.alias("effect_size"),
        )
        .withColumn("t_statistic", col("effect_size") * sqrt("n_participants"))
    )


def study_week_trajectory(spark: SparkSession, source: Source) -> DataFrame:
    """Average the cohort's rating, steps and sleep by week since each participant's phase start."""
    week = expr("int(datediff(date, startDate) div 7 + 1) AS week")
    weekly_means = (
        _phase_measures(read_study(spark, source))
        .groupBy(*PARTICIPANT_PHASE_KEY, week)
        .agg(*(avg(measure).alias(measure) for measure in DAILY_MEASURES))
    )
    return (
        unpivot_measures(weekly_means, ["phaseId", "week"])
        .groupBy("phaseId", "week", "measure")
        .agg(
            count("*").alias("n_participants"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("sd_value"),
        )
    )


def goodness_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each phase's day rating distribution over twelve categories, including unanswered."""
    study = read_study(spark, source)
    evening_surveys = get_expected_surveys(
        filter_survey_kind(study.responses, EVENING_KINDS)
    )
    scores = deduplicate_with_counts(
        evening_surveys.select(*PHASE_DAY_KEY, col("goodnessScore").alias("score"))
    )
    counts = (
        filter_to_phase_windows(scores, get_valid_phase_windows(study.phases))
        .filter(col("score").between(UNANSWERED, MAX_RATING))
        .groupBy("phaseId", "score")
        .agg(
            F.sum(COPY_COUNT_COL).alias("n_responses"),
            count_distinct("pId").alias("n_participants"),
        )
    )
    categories = spark.range(UNANSWERED, MAX_RATING + 1, numPartitions=1).select(
        explode(lit(list(PHASES))).alias("phaseId"),
        col("id").cast("int").alias("score"),
    )
    phase_total = F.sum("n_responses").over(Window.partitionBy("phaseId"))
    return (
        categories.join(counts, ["phaseId", "score"], "left")
        .fillna(0)
        .withColumn("share", try_divide("n_responses", phase_total))
    )


def cohort_metric_standing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mid-rank percentile (0 to 1) of each participant's summary metrics in the roster.

    The metrics are counts and rounded means with few distinct values, so ranks are computed from
    a histogram.
    """
    group_keys = ["phase", "variable"]
    metrics = unpivot_metrics(
        build_summaries(read_study(spark, source), PHASES), PHASES
    )
    values = materialize(
        metrics.select("pId", *group_keys, "value").filter("value IS NOT NULL")
    )
    lower_median, upper_median = (
        value_at_rank("value", expr(rank)).over(Window.partitionBy(group_keys))
        for rank in ("(n_total + 1) div 2", "n_total div 2 + 1")
    )
    percentile_ranks = histogram(values, group_keys, "value").select(
        *group_keys,
        "value",
        col("n_total").alias("n_peers"),
        ((lower_median + upper_median) / 2).alias("cohort_median"),
        expr("(n_below + n_equal / 2) / n_total AS standing"),
    )
    return adaptive_skew_join(values, percentile_ranks, [*group_keys, "value"]).select(
        "pId", *percentile_ranks.columns
    )
