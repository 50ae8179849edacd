"""Streams that merge out-of-order records into one stored row per participant and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from daybook.functions.ratings import timestamped_rating
from daybook.operators.surveys import filter_survey_kind, drop_null_day_keys
from daybook.operators.wearables import get_tracked_readings
from daybook.protocol import DAY_KEY, EVENING, MORNING, WEARABLE_MEASURES
from daybook.session import resolve_output_folder
from daybook.streaming.runner import Pace, merge_daily_facts, read_stream


def stream_morning_evening_match(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Match each day's morning survey with its evening survey, flagging days that have only one."""
    responses = drop_null_day_keys(read_stream(spark, source, "survey_responses", pace))
    is_morning = col("sId") == MORNING
    received_at = col("receivedAt")
    facts = filter_survey_kind(responses, [MORNING, EVENING]).select(
        *DAY_KEY,
        when(is_morning, received_at).alias("morning_received"),
        when(~is_morning, received_at).alias("evening_received"),
        when(~is_morning, timestamped_rating()).alias("rating"),
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(DAY_KEY).agg(
            F.min("morning_received").alias("morning_received"),
            F.min("evening_received").alias("evening_received"),
            F.max("rating").alias("rating"),
        )

    status = (
        when(col("evening_received").isNull(), "morning_only")
        .when(col("morning_received").isNull(), "evening_only")
        .otherwise("both")
    )
    return merge_daily_facts(
        facts, aggregate_by_day, resolve_output_folder(spark, output), pace
    ).select(
        *DAY_KEY,
        "morning_received",
        "evening_received",
        status.alias("status"),
        col("rating.goodnessScore").alias("goodness"),
    )


def stream_wearable_days(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Merge incoming device readings and return steps and sleep for each valid wear day.

    Days without confirmed wear are also stored, so their values are included once a heart rate
    reading arrives.
    """
    facts = get_tracked_readings(
        read_stream(spark, source, "fitbit_data", pace)
    ).selectExpr(*DAY_KEY, *WEARABLE_MEASURES, "receivedAt AS last_received", "worn")

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        max_exprs = (
            F.max(name).alias(name) for name in df.columns if name not in DAY_KEY
        )
        return df.groupBy(DAY_KEY).agg(*max_exprs)

    return (
        merge_daily_facts(
            facts, aggregate_by_day, resolve_output_folder(spark, output), pace
        )
        .filter("worn")
        .drop("worn")
    )
