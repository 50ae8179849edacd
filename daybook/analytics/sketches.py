"""Approximate aggregations using mergeable sketches whose size is independent of cohort size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from daybook.analytics.engagement import ALL
from daybook.functions.dates import month_label
from daybook.operators.activities import completed_activities
from daybook.operators.wearables import get_daily_max_readings, unpivot_measures
from daybook.protocol import WEARABLE_MEASURES
from daybook.sources.study import Source, read_study

PERCENTILES = (5, 25, 50, 75, 95)
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def approx_activity_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct participant count for each activity, per month and overall.

    The overall estimate merges the monthly sketches, so completed activities are scanned only once.
    """
    monthly_sketches = (
        completed_activities(read_study(spark, source))
        .groupBy("activityId", trunc("date", "month").alias("first_day"))
        .agg(hll_sketch_agg(xxhash64("pId"), _HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        monthly_sketches.withColumn(
            "month", explode(array(month_label("first_day"), lit(ALL)))
        )
        .groupBy("activityId", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_participants"))
    )


def approx_wearable_quantiles(
    spark: SparkSession, source: Source, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate cohort percentiles of daily steps and sleep, per month and overall."""
    daily_readings = get_daily_max_readings(
        read_study(spark, source).readings
    ).withColumn("month", explode(array(month_label("date"), lit(ALL))))
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        unpivot_measures(daily_readings, ["month"], WEARABLE_MEASURES)
        .groupBy("measure", "month")
        .agg(
            count("*").alias("n_days"),
            lit(list(percentiles)).alias("percent"),
            percentile_approx("value", probabilities, _PERCENTILE_ACCURACY).alias(
                "value"
            ),
        )
        .select("measure", "month", "n_days", inline(arrays_zip("percent", "value")))
        .select("measure", "month", "percent", "n_days", "value")
    )
