"""Tracing queries that show how raw values are formatted in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.dates import day_abbrev, day_name
from daybook.functions.numbers import format_metric, format_whole
from daybook.functions.text import sentence_case
from daybook.operators.activities import load_replacement_rules
from daybook.operators.phases import phase_calendar, get_valid_phase_windows
from daybook.operators.skew import deduplicate_with_counts
from daybook.operators.surveys import get_in_phase_survey_days
from daybook.plans.diaries import build_activity_lists, build_diary_days
from daybook.plans.diary_tables import (
    ACTIVITY_COLUMNS,
    COLORED_MEASURES,
    DISPLAY_LABELS,
    with_day_number,
    phase2_diary_table,
    with_activity_cells,
    with_heat_ranges,
)
from daybook.plans.flat_tables import activity_catalog
from daybook.protocol import (
    DAY_KEY,
    PARTICIPANT_PHASE_KEY,
    PHASE_1,
    PHASE_2,
    PHASE_DAY_KEY,
    PHASES,
    WEARABLE_MEASURES,
)
from daybook.sources.study import Source, Study, read_study
from daybook.tracing.metrics import metric_values


def tidied_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw note with its sentence-cased display text."""
    responses = read_study(spark, source).responses
    return responses.select("surveyId", "note", sentence_case("note").alias("shown"))


def corrected_activity_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the activity names changed by spelling corrections, with their catalog row counts."""
    corrected_df = activity_catalog(spark, source).filter("name != display_name")
    return deduplicate_with_counts(
        corrected_df.select("name", "display_name"), "n_rows"
    )


def survey_weekdays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the day of the week for each response's survey date."""
    responses = read_study(spark, source).responses
    return responses.select("surveyId", "date", day_name("date").alias("day_of_week"))


def calendar_weekdays(spark: SparkSession, source: Source) -> DataFrame:
    """Return every date in each phase with the abbreviated weekday used in report tables."""
    calendar = phase_calendar(get_valid_phase_windows(read_study(spark, source).phases))
    return calendar.select(*PHASE_DAY_KEY, day_abbrev("date").alias("day"))


def ordered_diary_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the diary days of both phases, numbered and sorted in report order."""
    days = with_day_number(get_in_phase_survey_days(read_study(spark, source)))
    return days.select(*PHASE_DAY_KEY, "day_no").orderBy(PHASE_DAY_KEY)


def _build_activity_cells(study: Study, phase_id: str) -> DataFrame:
    return with_activity_cells(
        build_activity_lists(study, [phase_id]), load_replacement_rules(study)
    )


def logged_activity_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each phase 1 day's activities, split across the table's three activity columns."""
    return _build_activity_cells(read_study(spark, source), PHASE_1).select(
        *DAY_KEY, *ACTIVITY_COLUMNS
    )


def activity_bullets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each phase 2 day's planned and completed activities as bulleted lists."""
    cells = _build_activity_cells(read_study(spark, source), PHASE_2)
    return cells.select(*DAY_KEY, "planned_activities", "completed_activities")


def headed_diary_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the phase 2 table with display labels as column names, for spreadsheet export."""
    table = phase2_diary_table(spark, source).drop("day_no")
    return table.withColumnsRenamed(DISPLAY_LABELS[PHASE_2])


def shown_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each step and sleep reading with its display value, formatted as a whole number."""
    readings = read_study(spark, source).readings
    return readings.filter(col("fitbitDataType").isin(*WEARABLE_MEASURES)).select(
        *DAY_KEY, "fitbitDataType", "value", format_whole("value").alias("shown")
    )


def shown_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct summary metric value with its occurrence count and display text."""
    value_counts = deduplicate_with_counts(
        metric_values(spark, source).select("value"), "n_boxes"
    )
    return value_counts.withColumn("shown", format_metric("value"))


def heat_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lower and upper bounds of the heatmap color scales in each diary."""
    bound_cols = (
        f"{measure}_{bound}"
        for measure in COLORED_MEASURES
        for bound in ("low", "high")
    )
    days = with_heat_ranges(build_diary_days(read_study(spark, source), PHASES))
    return days.select(*PARTICIPANT_PHASE_KEY, *bound_cols).distinct()
