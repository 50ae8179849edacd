"""Running totals, kept in Spark's state store and upserted into a table as they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from daybook.functions.dates import days_late
from daybook.functions.formulas import named_exprs
from daybook.functions.ratings import rating_or_null
from daybook.operators.activities import clean_catalog
from daybook.operators.phases import (
    IS_PHASE_1,
    filter_to_phase_windows,
    get_valid_phase_windows,
)
from daybook.operators.runs import aggregate_runs, assign_run_ids
from daybook.operators.surveys import (
    IS_MORNING,
    get_expected_surveys,
    filter_survey_kind,
    is_completed,
    is_planned,
)
from daybook.protocol import PARTICIPANT_PHASE_KEY, SURVEY_KINDS, UNANSWERED
from daybook.session import resolve_output_folder
from daybook.sources.study import read_study
from daybook.streaming.runner import Pace, upsert_stream_aggregates, read_stream


def stream_daily_monitor(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain counts of surveys, unanswered ratings and late arrivals per date and survey kind."""
    responses = read_stream(spark, source, "survey_responses", pace).filter(
        "date IS NOT NULL"
    )
    totals = (
        filter_survey_kind(responses, SURVEY_KINDS)
        .groupBy("date", "sId")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("goodnessScore") == UNANSWERED).alias("n_unanswered"),
            count_if(days_late() > 0).alias("n_late"),
            avg(rating_or_null("goodnessScore")).alias("mean_goodness"),
        )
    )
    return upsert_stream_aggregates(
        totals, ["date", "sId"], resolve_output_folder(spark, output), pace
    )


def stream_activity_totals(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each activity's planned and completed counts and mean score, with its name.

    Names are joined after aggregation, so a hot key reaches the join as a single row.
    """
    totals = (
        read_stream(spark, source, "survey_response_details", pace)
        .filter("activityId IS NOT NULL")
        .groupBy("activityId")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_planned()).alias("n_planned"),
            count_if(is_completed()).alias("n_completed"),
            avg(rating_or_null("score")).alias("mean_score"),
        )
    )
    catalog = clean_catalog(read_study(spark, source))
    activity_names = catalog.groupBy("activityId").agg(F.min("name").alias("name"))

    def join_names(batch_df: DataFrame) -> DataFrame:
        joined_df = batch_df.join(activity_names, "activityId", "left")
        return joined_df.select("activityId", "name", *batch_df.columns[1:])

    return upsert_stream_aggregates(
        totals, ["activityId"], resolve_output_folder(spark, output), pace, join_names
    )


def stream_streak_tracker(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest and longest streak of complete days per participant and phase.

    The state is the set of response dates, so its size is bounded by the number of calendar days.
    Streaks are recomputed from it on each update, so a late survey that fills a gap merges the
    adjacent streaks.
    """
    date_set_exprs = named_exprs(
        mornings=f"collect_set(date) FILTER (WHERE {IS_MORNING})",
        evenings=f"collect_set(date) FILTER (WHERE NOT {IS_MORNING})",
    )
    surveys = get_expected_surveys(read_stream(spark, source, "survey_responses", pace))
    response_dates = surveys.groupBy(PARTICIPANT_PHASE_KEY).agg(*date_set_exprs)
    phase_windows = get_valid_phase_windows(read_study(spark, source).phases)

    def compute_streaks(batch_df: DataFrame) -> DataFrame:
        complete_dates_sql = (
            f"if({IS_PHASE_1}, evenings, array_intersect(mornings, evenings))"
        )
        days = batch_df.selectExpr(
            *PARTICIPANT_PHASE_KEY, f"explode({complete_dates_sql}) AS date"
        )
        days_with_run_ids = assign_run_ids(
            filter_to_phase_windows(days, phase_windows), PARTICIPANT_PHASE_KEY, "true"
        )
        streak_exprs = named_exprs(
            n_complete_days="int(sum(n_days))",
            last_date="max(end_date)",
            latest_streak_days="max_by(n_days, end_date)",
            longest_streak_days="max(n_days)",
        )
        return (
            aggregate_runs(days_with_run_ids, PARTICIPANT_PHASE_KEY)
            .groupBy(PARTICIPANT_PHASE_KEY)
            .agg(*streak_exprs)
        )

    return upsert_stream_aggregates(
        response_dates,
        PARTICIPANT_PHASE_KEY,
        resolve_output_folder(spark, output),
        pace,
        compute_streaks,
    )
