"""Wearable readings. Steps and sleep count only on days when a heart rate confirms device wear."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.formulas import sql_literals, named_exprs
from daybook.functions.numbers import MAX_MAGNITUDE, fixed_point_sql
from daybook.operators.products import DayProduct
from daybook.operators.skew import deduplicate_with_counts
from daybook.operators.surveys import day_ratings, drop_null_day_keys
from daybook.protocol import DAILY_MEASURES, DAY_KEY, HEART_RATE, WEARABLE_MEASURES
from daybook.sources.study import Study

INDICATES_WEAR = f"(fitbitDataType = '{HEART_RATE}' AND value > 0)"


def get_tracked_readings(readings: DataFrame) -> DataFrame:
    """Return heart rate, step and sleep readings with non-null day keys, adding per-measure columns."""
    tracked = drop_null_day_keys(readings).filter(
        f"fitbitDataType IN ({sql_literals([HEART_RATE, *WEARABLE_MEASURES])})"
    )
    measure_exprs = (
        f"if(fitbitDataType = '{name}', value, NULL) AS {name}"
        for name in WEARABLE_MEASURES
    )
    return tracked.selectExpr("*", f"{INDICATES_WEAR} AS worn", *measure_exprs)


def aggregate_daily_readings(readings: DataFrame) -> DataFrame:
    """Aggregate readings by participant and day in a single pass, including non-wear days.

    ``n_worn`` counts the readings that indicate wear. Steps and sleep each get a row count (``rows``)
    and the ``count``, fixed-point ``total``, ``min`` and ``max`` of their values. ``size`` is the sum
    of absolute values, or infinity if any value is out of range. Spark prunes unused aggregates.
    """
    agg_exprs = {"n_worn": "count_if(worn)"}
    for name in WEARABLE_MEASURES:
        agg_exprs |= {
            f"{name}_rows": f"count_if(fitbitDataType = '{name}')",
            f"{name}_count": f"count({name})",
            f"{name}_total": f"try_sum({fixed_point_sql(name)})",
            f"{name}_size": f"sum(if(abs({name}) >= {MAX_MAGNITUDE:e}, double('inf'), abs({name})))",
            f"{name}_min": f"min({name})",
            f"{name}_max": f"max({name})",
        }
    return (
        get_tracked_readings(readings).groupBy(DAY_KEY).agg(*named_exprs(**agg_exprs))
    )


def get_valid_wear_days(readings: DataFrame) -> DataFrame:
    """Return the days on which the device was worn, with the number of readings indicating wear."""
    return deduplicate_with_counts(
        drop_null_day_keys(readings).filter(INDICATES_WEAR).select(DAY_KEY), "n_worn"
    )


def build_wearable_product(readings: DataFrame) -> DayProduct:
    """Build the per-day product of ``heartrate`` wear readings and, on wear days, steps and sleep.

    Each cell has a ``value``, plus a null ``note`` so that its schema matches the survey cells.
    """
    is_included = (
        f"{INDICATES_WEAR} OR fitbitDataType IN ({sql_literals(WEARABLE_MEASURES)})"
    )
    cell_expr = "struct(value, string(NULL) AS note) AS cell"
    cells = (
        drop_null_day_keys(readings)
        .filter(is_included)
        .selectExpr(*DAY_KEY, "fitbitDataType AS part", cell_expr)
    )
    dependencies = dict.fromkeys(WEARABLE_MEASURES, HEART_RATE)
    return DayProduct(cells, (HEART_RATE, *WEARABLE_MEASURES), dependencies)


def get_daily_max_readings(readings: DataFrame) -> DataFrame:
    """Return the maximum ``steps`` and ``sleep`` per wear day, since readings are running totals."""
    max_exprs = (f"{name}_max AS {name}" for name in WEARABLE_MEASURES)
    return (
        aggregate_daily_readings(readings)
        .filter("n_worn > 0")
        .selectExpr(*DAY_KEY, *max_exprs)
    )


def daily_measures(study: Study) -> DataFrame:
    """Return one row per participant and day with any of ``rating``, ``steps`` or ``sleep``."""
    days = day_ratings(study.responses).join(
        get_daily_max_readings(study.readings), DAY_KEY, "full"
    )
    return days.dropna(how="all", subset=list(DAILY_MEASURES))


def unpivot_measures(
    days: DataFrame, keys: list[str], measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Unpivot measure columns into ``measure`` and ``value`` rows, dropping null values."""
    return days.unpivot(keys, list(measures), "measure", "value").filter(
        "value IS NOT NULL"
    )
