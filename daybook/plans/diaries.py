"""Daily diaries for both phases.

A diary has one row for every combination of a day's surveys and device readings, so duplicate
input rows fan out. It is built in two steps: *days* hold the day-level values, and are then
expanded into *entries*. Notes and readings are shuffled once, by day, so a participant with a
large share of them is spread across partitions by date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, struct

from daybook.functions.dates import day_name
from daybook.functions.lists import null_if_empty
from daybook.functions.text import sentence_case
from daybook.operators.activities import (
    ACTIVITY_LIST_COLUMNS,
    phase_details_from_bundles,
    daily_activity_lists,
    phase_details,
    resolve_activity_names,
    clean_catalog,
)
from daybook.operators.phases import filter_to_phase_windows, get_valid_phase_windows
from daybook.operators.products import DayProduct
from daybook.operators.skew import COPY_COUNT_COL, outer_join_cardinality, can_broadcast
from daybook.operators.surveys import (
    IS_MORNING,
    get_in_phase_survey_days,
    get_expected_surveys,
    join_on_day,
    aggregate_survey_days,
)
from daybook.operators.wearables import aggregate_daily_readings, build_wearable_product
from daybook.plans.failures import listing_failures
from daybook.protocol import DAY_KEY, PHASE_1, PHASE_2
from daybook.sources.study import Source, Study, read_study

# Delimiters between the names in a diary's activity list.
PHASE_1_SEPARATOR = ",  "
PHASE_2_SEPARATOR = ", "


def build_diary_days(
    study: Study, phase_ids: Sequence[str], *daily_dfs: DataFrame
) -> DataFrame:
    """Return one row per diary day, with survey and reading totals and the row count ``n_rows``.

    Any ``daily_dfs`` (one row per day) are joined while the data is still partitioned by day.
    """
    wear_days = aggregate_daily_readings(study.readings).filter("n_worn > 0")
    days = join_on_day(
        aggregate_survey_days(study.responses, phase_ids), wear_days, *daily_dfs
    ).withColumns(
        {
            "survey_factor": outer_join_cardinality("n_mornings", "n_evenings"),
            "wearable_factor": outer_join_cardinality(
                "n_worn", "steps_rows", "sleep_rows"
            ),
        }
    )
    return filter_to_phase_windows(
        days, get_valid_phase_windows(study.phases, phase_ids)
    ).selectExpr("*", "survey_factor * wearable_factor AS n_rows")


def build_activity_lists(
    study: Study, phase_ids: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``logged``, ``planned`` and ``completed`` names per phase day, plus ``extra_aggs``."""
    details = phase_details(study, phase_ids)
    catalog = clean_catalog(study)
    return daily_activity_lists(resolve_activity_names(details, catalog), *extra_aggs)


def build_activity_lists_from_bundles(
    study: Study, bundles: DataFrame, phase_id: str, partition_keys: Sequence[str]
) -> DataFrame:
    """Like :func:`build_activity_lists` for one phase, from bundles, reusing their partitioning."""
    details = phase_details_from_bundles(bundles, phase_id)
    catalog = clean_catalog(study)
    if phase_id == PHASE_2 and partition_keys == DAY_KEY and not can_broadcast(catalog):
        # Phase 2 lists hold distinct activities, so deduplicate before the catalogue join shuffles.
        max_aggs = (
            F.max(name).alias(name) for name in (*ACTIVITY_LIST_COLUMNS, COPY_COUNT_COL)
        )
        details = details.groupBy(*DAY_KEY, "activityId").agg(*max_aggs)
    return daily_activity_lists(
        resolve_activity_names(details, catalog, lying_by=partition_keys)
    )


def build_diary_product(study: Study, phase_ids: Sequence[str]) -> DayProduct:
    """Build the per-day Cartesian product of surveys and readings that forms the diary rows."""
    surveys = get_expected_surveys(study.responses, phase_ids).select(
        *DAY_KEY,
        expr(f"if({IS_MORNING}, 'morning', 'evening') AS part"),
        struct(expr("double(goodness) AS value"), sentence_case("note").alias("note")),
    )
    readings = build_wearable_product(study.readings)
    parts = (*readings.parts, "morning", "evening")
    return replace(readings, cells=readings.cells.union(surveys), parts=parts)


@contextmanager
def diary_entries(
    study: Study, phase_id: str, may_be_crowded: bool = True
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that expands a phase's diary days into diary rows, including duplicates.

    Each row gets its notes, rating and readings, plus 1/null flags as in :func:`presence_flag`.
    """
    product = build_diary_product(study, [phase_id])
    with product.prepared(may_be_crowded) as expand_days:
        yield lambda days: expand_days(days).selectExpr(
            f"* EXCEPT ({', '.join(product.parts)})",
            "int(evening.value) AS goodness",
            "morning.note AS morning_plan",
            "evening.note AS evening_note",
            "steps.value AS steps",
            "sleep.value AS sleep",
            "nvl2(morning, 1, NULL) AS has_morning",
            "nvl2(evening, 1, NULL) AS has_evening",
            "nvl2(heartrate, 1, NULL) AS has_fitbit",
        )


def presence_flag(count_col: str) -> Column:
    """Return 1 if ``count_col`` is positive, otherwise null (never 0)."""
    return expr(f"if({count_col} > 0, 1, NULL)")


def _build_phase_entries(study: Study, phase_id: str, output: str | None) -> DataFrame:
    phase_ids = [phase_id]
    with listing_failures(study.phases, phase_ids, output), diary_entries(
        study, phase_id
    ) as expand_days:
        return expand_days(
            join_on_day(
                get_in_phase_survey_days(study, phase_ids),
                build_activity_lists(study, phase_ids),
            )
        )


def phase1_diary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build each participant's phase 1 diary: day rating, activities, note, steps and sleep."""
    return _build_phase_entries(read_study(spark, source), PHASE_1, output).select(
        "pId",
        day_name("date").alias("day_of_week"),
        "date",
        "goodness",
        array_join(null_if_empty("logged"), PHASE_1_SEPARATOR).alias(
            "completed_activities"
        ),
        col("evening_note").alias("note"),
        "steps",
        "sleep",
        "has_fitbit",
    )


def phase2_diary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build each participant's phase 2 diary: plan, evening report, activities, steps and sleep."""
    return _build_phase_entries(read_study(spark, source), PHASE_2, output).select(
        "pId",
        day_name("date").alias("day_of_week"),
        "date",
        "goodness",
        array_join(null_if_empty("planned"), PHASE_2_SEPARATOR).alias(
            "planned_activities"
        ),
        array_join(null_if_empty("completed"), PHASE_2_SEPARATOR).alias(
            "completed_activities"
        ),
        "morning_plan",
        "evening_note",
        "steps",
        "sleep",
        "has_morning",
        "has_evening",
        expr("bigint(n_planned) AS n_planned_activities"),
        expr("bigint(n_completed) AS n_completed_activities"),
        "has_fitbit",
    )
