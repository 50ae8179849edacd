"""Activity completion, enjoyment and plan adherence metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
)

from daybook.functions.formulas import named_exprs
from daybook.functions.text import normalized_name
from daybook.operators.activities import (
    activity_scores,
    completed_activities,
    phase_preferences,
    plan_outcomes,
    resolve_activity_names,
    union_catalogs,
    checked_activities,
)
from daybook.operators.phases import (
    IS_PHASE_1,
    filter_to_phase_windows,
    get_valid_phase_windows,
)
from daybook.operators.ranking import with_rank
from daybook.operators.skew import adaptive_skew_join, deduplicate_with_counts
from daybook.operators.surveys import (
    get_in_phase_survey_days,
    join_details_to_surveys,
    day_ratings,
    get_expected_surveys,
    filter_survey_kind,
    join_surveys_to_days,
    get_survey_keys,
)
from daybook.protocol import (
    DAILY,
    DAY_KEY,
    EVENING_KINDS,
    PHASE_1,
    PHASE_2,
    PHASE_DAY_KEY,
)
from daybook.session import materialize
from daybook.sources.study import Source, read_study

PARTICIPANT_ACTIVITY_KEYS = ["pId", "activityId"]


def plan_follow_through(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the same-day completion rate of morning plans per participant and activity.

    Only phase 2 days with both surveys are included, since both are needed to determine whether
    a planned activity was completed.
    """
    study = read_study(spark, source)
    complete_days = (
        get_in_phase_survey_days(study, [PHASE_2]).filter("complete").select(DAY_KEY)
    )
    return (
        plan_outcomes(study, complete_days)
        .groupBy(PARTICIPANT_ACTIVITY_KEYS)
        .agg(
            expr("count_if(planned) AS n_planned"),
            expr("count_if(planned AND completed) AS n_kept"),
            expr("count_if(completed AND NOT planned) AS n_unplanned"),
        )
        .withColumn("follow_through", try_divide("n_kept", "n_planned"))
    )


def focus_activity_uptake(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the daily completion rate of each participant's chosen activities between phases."""
    study = read_study(spark, source)
    preferences = phase_preferences(study.preferences)
    survey_days = (
        get_in_phase_survey_days(study).filter("n_evenings > 0").select(PHASE_DAY_KEY)
    )
    evening_surveys = get_expected_surveys(
        filter_survey_kind(study.responses, EVENING_KINDS)
    )
    surveys = filter_to_phase_windows(
        deduplicate_with_counts(evening_surveys.select("surveyId", *PHASE_DAY_KEY)),
        get_valid_phase_windows(study.phases),
    )
    completions = join_details_to_surveys(checked_activities(study.details), surveys)

    def count_days_by_phase(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        is_phase_1 = expr(IS_PHASE_1)
        return df.groupBy(keys).agg(
            count_if(is_phase_1).alias(f"{prefix}1"),
            count_if(~is_phase_1).alias(f"{prefix}2"),
        )

    activity_days = completions.select(*PHASE_DAY_KEY, "activityId").distinct()
    return (
        preferences.join(
            count_days_by_phase(activity_days, PARTICIPANT_ACTIVITY_KEYS, "n_done"),
            PARTICIPANT_ACTIVITY_KEYS,
            "left",
        )
        .join(count_days_by_phase(survey_days, ["pId"], "n_days"), "pId", "left")
        .fillna(0)
        .selectExpr(
            *PARTICIPANT_ACTIVITY_KEYS,
            "n_days1",
            "n_done1",
            "n_days2",
            "n_done2",
            "try_divide(n_done2, n_days2) - try_divide(n_done1, n_days1) AS rate_change",
        )
    )


def activity_goodness_lift(
    spark: SparkSession, source: Source, min_days: int = 3
) -> DataFrame:
    """Compare each participant's mean phase 1 day rating with and without each activity.

    Totals for days without an activity are derived by subtracting from the participant's overall
    totals, which avoids enumerating those days.
    """
    study = read_study(spark, source)
    rated_days = filter_to_phase_windows(
        day_ratings(study.responses), get_valid_phase_windows(study.phases, [PHASE_1])
    )
    surveys = join_surveys_to_days(
        get_survey_keys(filter_survey_kind(study.responses, EVENING_KINDS)), rated_days
    )
    activity_totals = (
        join_details_to_surveys(checked_activities(study.details), surveys)
        .select(*DAY_KEY, "activityId", "rating")
        .distinct()
        .groupBy(PARTICIPANT_ACTIVITY_KEYS)
        .agg(count("*").alias("n_with"), F.sum("rating").alias("total_with"))
    )
    overall_totals = rated_days.groupBy("pId").agg(
        count("*").alias("n_days"), F.sum("rating").alias("total")
    )
    return (
        adaptive_skew_join(activity_totals, overall_totals, ["pId"])
        .withColumn("n_without", col("n_days") - col("n_with"))
        .filter((col("n_with") >= min_days) & (col("n_without") >= min_days))
        .selectExpr(
            *PARTICIPANT_ACTIVITY_KEYS,
            "n_with",
            "n_without",
            "total_with / n_with AS mean_with",
            "try_divide(total - total_with, n_without) AS mean_without",
        )
        .withColumn("lift", col("mean_with") - col("mean_without"))
    )


def top_enjoyed_activities(
    spark: SparkSession, source: Source, top_n: int = 5
) -> DataFrame:
    """Return each participant's top-rated phase 1 activities, flagging those chosen for phase 2."""
    study = read_study(spark, source)
    surveys = get_survey_keys(filter_survey_kind(study.responses, [DAILY]))
    phase_1_surveys = filter_to_phase_windows(
        surveys, get_valid_phase_windows(study.phases, [PHASE_1])
    )
    rank_window = Window.partitionBy("pId").orderBy(
        desc("mean_score"), desc("n_ratings"), "activityId"
    )
    preferences = phase_preferences(study.preferences).withColumn("chosen", lit(True))
    return (
        activity_scores(study.details, phase_1_surveys)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .join(preferences, PARTICIPANT_ACTIVITY_KEYS, "left")
        .fillna({"chosen": False})
        .select("pId", "rank", "activityId", "n_ratings", "mean_score", "chosen")
    )


def activity_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Rank activities by distinct participant count, merging ids with the same normalized name."""
    study = read_study(spark, source)
    catalog = (
        union_catalogs(study)
        .groupBy("activityId")
        .agg(
            F.min("source").alias("source"),
            F.min(normalized_name("name")).alias("name"),
        )
    )
    # Pack dates into 64-day bitmaps to reduce the row count before name lookup and aggregation.
    day_bitmaps = (
        completed_activities(study)
        .groupBy(
            *PARTICIPANT_ACTIVITY_KEYS, expr("shiftright(unix_date(date), 6) AS span")
        )
        .agg(expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days"))
    )
    named_bitmaps = materialize(
        resolve_activity_names(day_bitmaps, catalog).filter("name IS NOT NULL")
    )
    usage_counts = (
        named_bitmaps.groupBy("name", "pId", "span")
        .agg(expr("bit_count(bit_or(days)) AS n_days"))
        .groupBy("name")
        .agg(*named_exprs(n_participants="count(DISTINCT pId)", n_days="sum(n_days)"))
    )
    id_counts = named_bitmaps.groupBy("name").agg(
        count_distinct("activityId").alias("n_ids")
    )
    return with_rank(
        materialize(id_counts.join(usage_counts, "name")), "n_participants", "name"
    )
