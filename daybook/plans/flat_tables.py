"""Denormalized, cohort-wide tables that analysts query directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from daybook.functions.dates import day_name
from daybook.functions.ratings import sentinel_to_null
from daybook.functions.text import apply_replacements, sentence_case
from daybook.operators.activities import (
    completed_activities,
    load_replacement_rules,
    resolve_activity_names,
    clean_catalog,
)
from daybook.operators.phases import (
    IS_PHASE_DAY,
    filter_to_phase_windows,
    phase_calendar,
    phase_day,
    get_valid_phase_windows,
)
from daybook.operators.skew import (
    COPY_COUNT_COL,
    outer_join_cardinality,
    broadcast_or_salted_join,
    expand_duplicates,
    deduplicate_with_counts,
)
from daybook.operators.surveys import (
    EXPECTED_PHASE,
    join_details_to_surveys,
    day_ratings,
    filter_survey_kind,
    is_completed,
    is_planned,
    join_on_day,
    get_survey_keys,
)
from daybook.operators.wearables import (
    get_daily_max_readings,
    get_valid_wear_days,
    build_wearable_product,
)
from daybook.protocol import DAY_KEY, PARTICIPANT_PHASE_KEY, PHASE_DAY_KEY, SURVEY_KINDS
from daybook.session import resolve_output_folder
from daybook.sources.study import Source, read_study
from daybook.sources.tables import replace_table


def survey_phase_assignment(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each survey its phase and phase day. Reports exclude those with a null phase day."""
    study = read_study(spark, source)
    surveys = filter_survey_kind(study.responses, SURVEY_KINDS).withColumn(
        "phaseId", expr(EXPECTED_PHASE)
    )
    return broadcast_or_salted_join(
        surveys, get_valid_phase_windows(study.phases), PARTICIPANT_PHASE_KEY, "left"
    ).select(
        "surveyId",
        "pId",
        "sId",
        "date",
        "phaseId",
        when(expr(IS_PHASE_DAY), phase_day()).alias("phase_day"),
        day_name("date").alias("day_of_week"),
        sentinel_to_null("goodnessScore").alias("goodness"),
        sentence_case("note").alias("note"),
    )


def activity_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of both catalogues, with cleaned names and corrected display names."""
    study = read_study(spark, source)
    display_name = apply_replacements(col("name"), load_replacement_rules(study))
    return clean_catalog(study).withColumn("display_name", display_name)


def activity_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return every logged activity with its participant, date, name, status flags and rating.

    Every detail row is kept: an unmatched survey or activity gives nulls. Duplicates on any side
    of the joins fan out.
    """
    study = read_study(spark, source)
    surveys = deduplicate_with_counts(study.responses.select("surveyId", *DAY_KEY))
    dated_details = join_details_to_surveys(study.details, surveys, "left")
    log_df = resolve_activity_names(
        dated_details, clean_catalog(study), read_twice=True
    ).select(
        "surveyId",
        "activityId",
        *DAY_KEY,
        "name",
        is_planned().alias("is_planned"),
        is_completed().alias("is_completed"),
        sentinel_to_null("score").alias("score"),
        outer_join_cardinality(COPY_COUNT_COL, "name_copies").alias(COPY_COUNT_COL),
    )
    return expand_duplicates(log_df, ["surveyId", "activityId"])


def wearable_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return steps and sleep for every valid wear day in a phase, with or without a survey.

    Duplicate readings fan out, as they do in the diaries.
    """
    study = read_study(spark, source)
    with build_wearable_product(study.readings).prepared() as expand_days:
        readings = expand_days(
            filter_to_phase_windows(
                get_valid_wear_days(study.readings),
                get_valid_phase_windows(study.phases),
            )
        )
    return readings.selectExpr(
        *PHASE_DAY_KEY, "steps.value AS steps", "sleep.value AS sleep"
    )


def participant_day_panel(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a gap-free table of ratings, activities and readings per participant and phase day.

    Inputs are deduplicated, so each day has one row and one value per measure.
    """
    study = read_study(spark, source)
    panel = (
        join_on_day(
            phase_calendar(get_valid_phase_windows(study.phases)),
            deduplicate_with_counts(
                get_survey_keys(study.responses).select(DAY_KEY), "n_surveys"
            ),
            day_ratings(study.responses),
            deduplicate_with_counts(
                completed_activities(study).distinct().select(DAY_KEY), "n_activities"
            ),
            get_daily_max_readings(study.readings).withColumn("worn", lit(True)),
        )
        .fillna({"n_surveys": 0, "n_activities": 0, "worn": False})
        .withColumn("phase_day", phase_day())
        .select(
            *PHASE_DAY_KEY,
            "phase_day",
            "n_surveys",
            "rating",
            "n_activities",
            "worn",
            "steps",
            "sleep",
        )
    )
    return replace_table(panel, resolve_output_folder(spark, output))
