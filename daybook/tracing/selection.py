"""Tracing queries that show how raw rows are filtered and joined by day for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from daybook.functions.lists import null_if_empty
from daybook.functions.ratings import sentinel_to_null
from daybook.operators.activities import (
    phase_preferences,
    resolve_activity_names,
    clean_catalog,
)
from daybook.operators.participants import select_participants
from daybook.operators.phases import IS_PHASE_DAY, get_valid_phase_windows
from daybook.operators.skew import broadcast_or_salted_join
from daybook.operators.surveys import (
    get_in_phase_survey_days,
    join_details_to_surveys,
    filter_detail_kind,
    filter_survey_kind,
    is_completed,
    is_planned,
    get_survey_keys,
)
from daybook.operators.wearables import get_valid_wear_days
from daybook.plans.diaries import (
    PHASE_1_SEPARATOR,
    PHASE_2_SEPARATOR,
    build_activity_lists,
    build_diary_days,
    presence_flag,
)
from daybook.protocol import (
    DAY_KEY,
    PHASE_1,
    PHASE_2,
    PHASE_DAY_KEY,
    PHASES,
    SURVEY_KINDS,
)
from daybook.sources.profiles import table_profile
from daybook.sources.study import Source, read_study


def study_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size of each study table, read with its declared schema."""
    return table_profile(read_study(spark, source))


def roster_surveys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the responses of participants on the report roster."""
    study = read_study(spark, source)
    return select_participants(study.responses, study.roster)


def protocol_surveys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the responses for the three survey kinds in the study protocol."""
    return filter_survey_kind(read_study(spark, source).responses, SURVEY_KINDS)


def role_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return the detail rows whose survey ID marks them as planned or completed."""
    details = filter_detail_kind(read_study(spark, source).details)
    return details.withColumns(
        {"is_planned": is_planned(), "is_completed": is_completed()}
    )


def counted_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each detail row with the score used in averages, which is null if unanswered."""
    return read_study(spark, source).details.withColumn(
        "counted_score", sentinel_to_null("score")
    )


def detail_days(spark: SparkSession, source: Source) -> DataFrame:
    """Left join detail rows to the days for their survey ID, with the response count for each."""
    study = read_study(spark, source)
    return join_details_to_surveys(
        study.details, get_survey_keys(study.responses), "left"
    )


def phase_choices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the activities that participants chose for each phase."""
    preferences = read_study(spark, source).preferences
    phase1_df, phase2_df = (
        phase_preferences(preferences, phase_id).withColumn("phaseId", lit(phase_id))
        for phase_id in PHASES
    )
    return phase1_df.union(phase2_df)


def named_preferences(spark: SparkSession, source: Source) -> DataFrame:
    """Join each preference to every catalog name for its activity."""
    study = read_study(spark, source)
    return resolve_activity_names(study.preferences, clean_catalog(study)).drop(
        "name_no"
    )


def phase_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the device readings within a phase window, one row per matching phase."""
    study = read_study(spark, source)
    return broadcast_or_salted_join(
        study.readings, get_valid_phase_windows(study.phases), ["pId"]
    ).filter(IS_PHASE_DAY)


def worn_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid wear days, each with its count of qualifying heart rate readings."""
    return get_valid_wear_days(read_study(spark, source).readings)


def answered_day_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the morning and evening survey counts for each diary day in both phases."""
    return get_in_phase_survey_days(read_study(spark, source)).select(
        *PHASE_DAY_KEY, "n_mornings", "n_evenings"
    )


def diary_day_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of readings of each type joined to each diary day in both phases."""
    days = build_diary_days(read_study(spark, source), PHASES)
    return days.select(*PHASE_DAY_KEY, "n_worn", "steps_rows", "sleep_rows")


def diary_day_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each phase 2 day has a morning survey, an evening survey and valid wear."""
    count_col_by_flag = {
        "has_morning": "n_mornings",
        "has_evening": "n_evenings",
        "has_fitbit": "n_worn",
    }
    return build_diary_days(read_study(spark, source), [PHASE_2]).select(
        *DAY_KEY,
        *(
            presence_flag(count_col).alias(flag)
            for flag, count_col in count_col_by_flag.items()
        ),
    )


def logged_activities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the activity list of each phase 1 day with detail rows, even without a daily survey."""
    logged_text = array_join(null_if_empty("logged"), PHASE_1_SEPARATOR)
    return build_activity_lists(read_study(spark, source), [PHASE_1]).select(
        *DAY_KEY, logged_text.alias("logged")
    )


def planned_and_completed_activities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each phase 2 day's distinct planned and completed activity names, with counts."""
    text_cols = (
        array_join(null_if_empty(role), PHASE_2_SEPARATOR).alias(role)
        for role in ("planned", "completed")
    )
    activity_lists = build_activity_lists(read_study(spark, source), [PHASE_2])
    return activity_lists.select(*DAY_KEY, *text_cols, "n_planned", "n_completed")
