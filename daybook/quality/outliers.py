"""Detect wearable outliers that would distort a participant's averages and heatmap colours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from daybook.operators.wearables import get_daily_max_readings, unpivot_measures
from daybook.protocol import DAY_KEY, WEARABLE_MEASURES
from daybook.sources.study import Source, read_study


def _median(array_col: str) -> Column:
    return expr(
        f"({array_col}[(size({array_col}) - 1) div 2] + {array_col}[size({array_col}) div 2]) / 2"
    )


def wearable_outliers(
    spark: SparkSession, source: Source, min_days: int = 7, max_deviations: float = 5
) -> DataFrame:
    """Find outliers in each participant's daily steps and sleep by median absolute deviation.

    A series has one value per date, so the collected array is bounded by the number of days.
    """
    daily_df = get_daily_max_readings(read_study(spark, source).readings)

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - col("median"))

    series_df = (
        unpivot_measures(daily_df, DAY_KEY, WEARABLE_MEASURES)
        .groupBy("pId", "measure")
        .agg(collect_list(struct("date", "value")).alias("days"))
        .filter(size("days") >= min_days)
        .withColumn("ordered", sort_array("days.value"))
        .withColumn("median", _median("ordered"))
        .withColumn("distances", sort_array(transform("ordered", abs_deviation)))
        .withColumn("mad", _median("distances"))
    )
    threshold = when(col("mad") > 0, col("mad") * max_deviations)
    outliers = F.filter("days", lambda day: abs_deviation(day["value"]) > threshold)
    return series_df.select("pId", "measure", inline(outliers), "median", "mad")
