"""Lag statistics for late-arriving data, used to decide how long to wait before sending reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc, when

from daybook.functions.dates import days_late
from daybook.operators.ranking import histogram, value_at_rank
from daybook.sources.study import Source, read_study

# Devices sync the next morning, so a lag of one day is on time.
ON_TIME_DAYS = 1


def _lag_percentile(percentile: int) -> Column:
    return value_at_rank("lag", expr(f"(n_total * {percentile} + 99) div 100"))


def arrival_lag_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of survey and reading arrival lag in days, per source and month."""
    study = read_study(spark, source)
    surveys, readings = (
        study.table(table_name)
        .filter("date IS NOT NULL")
        .select(
            lit(table_name).alias("source"),
            trunc("date", "month").alias("month"),
            days_late().alias("lag"),
        )
        for table_name in ("survey_responses", "fitbit_data")
    )
    late_count = when(col("lag") > ON_TIME_DAYS, col("n_equal")).otherwise(0)
    return (
        histogram(surveys.union(readings), ["source", "month"], "lag")
        .groupBy("source", "month")
        .agg(
            F.sum("n_equal").alias("n_rows"),
            F.sum(late_count).alias("n_late"),
            _lag_percentile(50).alias("median_lag"),
            _lag_percentile(95).alias("p95_lag"),
            _lag_percentile(99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
