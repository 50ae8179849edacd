"""The nine headline metrics of each phase, and the activities selected for phase 2.

The metrics cover a participant's diary rows, including duplicates. They are computed from one row
per day, weighted by the day's diary row count, so the duplicates are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, expr, when

from daybook.functions.formulas import named_exprs
from daybook.functions.lists import null_if_empty, dedupe_case_insensitive, sorted_names
from daybook.functions.numbers import FIXED_POINT_SCALE, format_metric, rounded_mean
from daybook.operators.activities import (
    BUNDLED_IDS,
    detail_bundles,
    phase_preferences,
    resolve_activity_names,
    clean_catalog,
    explode_bundles,
)
from daybook.operators.phases import (
    PHASE_NUMBER,
    cross_join_phases,
    filter_to_phase_windows,
    get_valid_phase_windows,
    get_duplicate_phases,
)
from daybook.operators.runs import aggregate_runs, assign_run_ids
from daybook.operators.skew import (
    COPY_COUNT_COL,
    outer_join_cardinality,
    repartition_for_reuse,
)
from daybook.operators.surveys import (
    get_in_phase_survey_days,
    join_details_to_surveys,
    join_surveys_to_days,
    aggregate_survey_days,
    get_survey_keys,
)
from daybook.plans.diaries import (
    PHASE_2_SEPARATOR,
    build_activity_lists_from_bundles,
    build_diary_days,
)
from daybook.plans.failures import listing_failures
from daybook.protocol import (
    DAY_KEY,
    PARTICIPANT_PHASE_KEY,
    PHASE_1,
    PHASE_2,
    PHASE_DAY_KEY,
    UNANSWERED,
    WEARABLE_MEASURES,
    to_phase_ids,
)
from daybook.sources.study import Source, Study, read_study

# Each phase's metrics in report order, with their value box captions.
METRICS = {
    PHASE_1: {
        "n_surveys": "Surveys completed",
        "longest_streak_days": "Longest survey completion streak",
        "avg_goodness": "Average goodness rating",
        "n_activities": "Total activities logged",
        "n_distinct_activities": "Unique activities logged",
        "avg_activity_score": "Average activity rating",
        "days_with_fitbit": "Days with valid Fitbit data",
        "average_steps": "Average step count",
        "average_sleep": "Average hours of sleep",
    },
    PHASE_2: {
        "n_morning_surveys": "Morning surveys completed",
        "n_evening_surveys": "Evening surveys completed",
        "longest_streak_days": "Longest survey completion streak",
        "avg_goodness": "Average goodness rating",
        "n_planned_activities": "Total activities planned",
        "n_completed_activities": "Total activities completed",
        "days_with_fitbit": "Days with valid Fitbit data",
        "average_steps": "Average step count",
        "average_sleep": "Average hours of sleep",
    },
}

# Metrics that default to 0 instead of null for a participant without data.
_COUNT_METRICS = (
    "n_surveys",
    "n_morning_surveys",
    "n_evening_surveys",
    "n_activities",
    "n_distinct_activities",
    "n_planned_activities",
    "n_completed_activities",
    "days_with_fitbit",
)

# Inputs to the activity metrics: sums over details, weighted by their survey's ``copies``.
ACTIVITY_AGGREGATES = {
    "n_ticks": f"sum(if(activityId IS NOT NULL, {COPY_COUNT_COL}, 0))",
    "score_count": f"sum(if(score != {UNANSWERED}, {COPY_COUNT_COL}, 0))",
    "score_total": f"sum(nullif(score, {UNANSWERED}) * {COPY_COUNT_COL})",
}

# Below this limit, a sum of readings fits in a decimal along with its 18 fixed-point digits.
_MAX_TOTAL = 1e19
_SOURCE_ROW_COUNT_COLUMNS = {
    "goodness": "n_evenings",
    "steps": "steps_rows",
    "sleep": "sleep_rows",
}


def diary_total_exprs(measure: str) -> dict[str, str]:
    """Return SQL aggregates over diary days for a measure's weighted ``total`` and ``count``.

    Each of a day's k source rows appears in ``n_rows / k`` diary rows. The total is an integer,
    so summation order can't affect how the mean is rounded.
    """
    weight = f"(n_rows div greatest({_SOURCE_ROW_COUNT_COLUMNS[measure]}, 1))"
    total = f"try_multiply(CAST({measure}_total AS DECIMAL(38, 0)), {weight})"
    agg_exprs = {
        f"{measure}_total": f"try_sum({total})",
        f"{measure}_count": f"sum({measure}_count * {weight})",
    }
    if measure in WEARABLE_MEASURES:
        agg_exprs[f"{measure}_size"] = f"sum({measure}_size * {weight})"
    return agg_exprs


def _rounded_mean(measure: str) -> Column:
    """Return a reading's exact mean, rounded half to even, or null if its total overflows."""
    count = f"(CAST({measure}_count AS DECIMAL(19, 0)) * {FIXED_POINT_SCALE})"
    mean = rounded_mean(f"{measure}_total", count, 0, "to_even")
    return when(col(f"{measure}_size") < _MAX_TOTAL, mean)


def with_streaks(days: DataFrame) -> DataFrame:
    """Assign run ids to consecutive complete days within each participant and phase."""
    return assign_run_ids(days, PARTICIPANT_PHASE_KEY, "complete")


def compute_diary_metrics(days: DataFrame) -> DataFrame:
    """Compute diary metrics per participant and phase from the output of :func:`with_streaks`.

    Planned and completed activities are counted only if ``days`` includes the activity lists.
    """
    agg_exprs = {
        "n_surveys": "sum(n_rows)",
        "n_morning_surveys": "sum(if(n_mornings > 0, n_rows, 0))",
        "n_evening_surveys": "sum(if(n_evenings > 0, n_rows, 0))",
        "days_with_fitbit": "sum(if(n_worn > 0, n_rows, 0))",
    }
    if "n_planned" in days.columns:
        agg_exprs["n_planned_activities"] = "sum(n_planned * n_rows)"
        agg_exprs["n_completed_activities"] = "sum(n_completed * n_rows)"
    for measure in _SOURCE_ROW_COUNT_COLUMNS:
        agg_exprs |= diary_total_exprs(measure)
    rollup_exprs = {name: f"try_sum({name})" for name in agg_exprs}
    return (
        aggregate_runs(days, PARTICIPANT_PHASE_KEY, *named_exprs(**agg_exprs))
        .groupBy(PARTICIPANT_PHASE_KEY)
        .agg(*named_exprs(longest_streak_days="bigint(max(n_days))", **rollup_exprs))
        .withColumns(
            {
                "avg_goodness": rounded_mean(
                    "goodness_total", "goodness_count", 1, "to_even"
                ),
                "average_steps": _rounded_mean("steps"),
                "average_sleep": _rounded_mean("sleep"),
            }
        )
    )


def compute_activity_metrics(activity_totals: DataFrame) -> DataFrame:
    """Roll up per-activity ``ACTIVITY_AGGREGATES`` into metrics per participant and phase."""
    agg_exprs = named_exprs(
        n_activities="sum(n_ticks)",
        n_distinct_activities="count(activityId)",
        score_count="sum(score_count)",
        score_total="sum(score_total)",
    )
    mean = rounded_mean("score_total", "score_count", 1, "away_from_zero")
    metrics = activity_totals.groupBy(PARTICIPANT_PHASE_KEY).agg(*agg_exprs)
    return metrics.withColumn("avg_activity_score", mean)


def aggregate_phase1_activities(
    study: Study, bundles: DataFrame | None = None
) -> DataFrame:
    """Compute ``ACTIVITY_AGGREGATES`` per participant and activity over phase 1 survey days.

    A detail counts once for each pair of a matching response and a daily survey on the same date.
    The catalogues are not used. Pass ``bundles`` if the details are already joined to surveys.
    """
    days = get_in_phase_survey_days(study, [PHASE_1])
    if bundles is None:
        details = join_details_to_surveys(
            study.details, join_surveys_to_days(get_survey_keys(study.responses), days)
        )
    else:
        details = explode_bundles(bundles.join(days.hint("merge"), DAY_KEY))
    return (
        details.withColumn(
            COPY_COUNT_COL, outer_join_cardinality(COPY_COUNT_COL, "n_evenings")
        )
        .groupBy(*PARTICIPANT_PHASE_KEY, "activityId")
        .agg(*named_exprs(**ACTIVITY_AGGREGATES))
    )


def _compute_bundled_activity_metrics(study: Study, bundles: DataFrame) -> DataFrame:
    """Compute phase 1 activity metrics from bundles partitioned by day, with one shuffle of days.

    Equivalent to rolling up :func:`aggregate_phase1_activities`. Each day is pre-aggregated to one
    row of totals and distinct activity ids, then repartitioned by participant and phase. The ids
    are exploded for counting, and the totals are taken from an extra row with a null id.
    """
    survey_days = aggregate_survey_days(study.responses, [PHASE_1])
    days = (
        explode_bundles(bundles.join(survey_days.hint("merge"), DAY_KEY))
        .withColumn(
            COPY_COUNT_COL, outer_join_cardinality(COPY_COUNT_COL, "n_evenings")
        )
        .groupBy(PHASE_DAY_KEY)
        .agg(
            *named_exprs(
                activityId="to_json(collect_set(activityId))", **ACTIVITY_AGGREGATES
            )
        )
        .repartition(*PARTICIPANT_PHASE_KEY)
    )
    agg_exprs = {
        name: f"sum({name}) FILTER (WHERE activityId IS NULL)"
        for name in ACTIVITY_AGGREGATES
    }
    return compute_activity_metrics(
        filter_to_phase_windows(days, get_valid_phase_windows(study.phases, [PHASE_1]))
        .withColumn("activityId", expr(f"explode(array_append({BUNDLED_IDS}, NULL))"))
        .groupBy(*PARTICIPANT_PHASE_KEY, "activityId")
        .agg(*named_exprs(**agg_exprs))
    )


def compute_phase_metrics(
    study: Study,
    phase_ids: Sequence[str],
    bundles: DataFrame,
    partition_keys: Sequence[str],
) -> list[DataFrame]:
    """Compute diary and activity metrics for the given phases from a study and its bundles."""
    activity_lists = (
        [build_activity_lists_from_bundles(study, bundles, PHASE_2, partition_keys)]
        if PHASE_2 in phase_ids
        else []
    )
    metric_dfs = [
        compute_diary_metrics(
            with_streaks(build_diary_days(study, phase_ids, *activity_lists))
        )
    ]
    if PHASE_1 in phase_ids and partition_keys == DAY_KEY:
        metric_dfs.append(_compute_bundled_activity_metrics(study, bundles))
    elif PHASE_1 in phase_ids:
        metric_dfs.append(
            compute_activity_metrics(aggregate_phase1_activities(study, bundles))
        )
    return metric_dfs


def with_metrics(df: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left join metrics on participant and phase, filling missing counts with 0."""
    for metric_df in metric_dfs:
        df = df.join(metric_df, PARTICIPANT_PHASE_KEY, "left")
    return df.fillna(0, [name for name in df.columns if name in _COUNT_METRICS])


def get_roster_phases(study: Study, phase_ids: Sequence[str]) -> DataFrame:
    """Return each roster participant's phases, excluding those with duplicate phase records."""
    duplicate_phases = get_duplicate_phases(study.phases, phase_ids)
    roster_phases = cross_join_phases(study.roster, phase_ids).distinct()
    return roster_phases.join(duplicate_phases, PARTICIPANT_PHASE_KEY, "left_anti")


def build_summaries(study: Study, phase_ids: Sequence[str]) -> DataFrame:
    """Build the phases' headline metrics for every roster participant, even those without data."""
    bundles = repartition_for_reuse(detail_bundles(study, phase_ids), DAY_KEY)
    metric_dfs = compute_phase_metrics(study, phase_ids, bundles, DAY_KEY)
    return with_metrics(get_roster_phases(study, phase_ids), *metric_dfs)


def unpivot_metrics(summary: DataFrame, phase_ids: Sequence[str]) -> DataFrame:
    """Unpivot each summary row into nine metric rows, each with a position and caption."""

    def build_when_clause(phase_id: str) -> str:
        metric_structs = (
            f"struct({position} AS position, '{name}' AS variable,"
            f" double({name}) AS value, '{caption}' AS description)"
            for position, (name, caption) in enumerate(
                METRICS[phase_id].items(), start=1
            )
        )
        return f"WHEN '{phase_id}' THEN array({', '.join(metric_structs)})"

    unpivot_expr = (
        f"inline(CASE phaseId {' '.join(map(build_when_clause, phase_ids))} END)"
    )
    return summary.selectExpr("pId", f"{PHASE_NUMBER} AS phase", unpivot_expr)


def format_metrics(summary: DataFrame, phase_ids: Sequence[str]) -> DataFrame:
    """Apply :func:`unpivot_metrics` and format the values for display."""
    return unpivot_metrics(summary, phase_ids).withColumn(
        "value", format_metric("value")
    )


def get_selected_activity_names(study: Study) -> DataFrame:
    """Return each participant's sorted phase 2 activity ``names``, or null if none has a name."""
    return (
        resolve_activity_names(
            phase_preferences(study.preferences), clean_catalog(study)
        )
        .groupBy("pId")
        .agg(collect_set("name").alias("names"))
        .withColumn("names", null_if_empty("names"))
        .withColumn("names", sorted_names("names"))
        .withColumn("names", dedupe_case_insensitive("names"))
    )


def _build_phase_summary(study: Study, phase_id: str, output: str | None) -> DataFrame:
    with listing_failures(study.phases, [phase_id], output):
        return build_summaries(study, [phase_id]).select("pId", *METRICS[phase_id])


def phase1_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the nine phase 1 headline metrics for every roster participant."""
    return _build_phase_summary(read_study(spark, source), PHASE_1, output)


def phase2_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the nine phase 2 headline metrics for every roster participant."""
    return _build_phase_summary(read_study(spark, source), PHASE_2, output)


def phase1_activity_stats(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute each roster participant's phase 1 activity counts and average activity rating."""
    study = read_study(spark, source)
    with listing_failures(study.phases, [PHASE_1], output):
        metrics = compute_activity_metrics(aggregate_phase1_activities(study)).drop(
            "score_count", "score_total"
        )
        return with_metrics(get_roster_phases(study, [PHASE_1]), metrics).drop(
            "phaseId"
        )


def selected_activities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each roster participant's phase 2 focus activities as a comma-separated string."""
    study = read_study(spark, source)
    return (
        study.roster.distinct()
        .join(get_selected_activity_names(study), "pId", "left")
        .select("pId", array_join("names", PHASE_2_SEPARATOR).alias("activity_list"))
    )


def value_boxes(
    spark: SparkSession, source: Source, phases: Iterable[int] = (1, 2)
) -> DataFrame:
    """Build every report's value boxes, each with a position, caption and formatted value."""
    phase_ids = to_phase_ids(phases)
    return format_metrics(
        build_summaries(read_study(spark, source), phase_ids), phase_ids
    )
