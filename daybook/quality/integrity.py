"""Counts of orphaned foreign keys, duplicate keys and out-of-range values in the study tables.

Tables that share a key are unioned and counted per key instead of joined. Partial aggregation
then reduces hot keys before the shuffle, and one shuffle serves every check on that key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from daybook.functions.ratings import is_invalid_score
from daybook.operators.activities import union_catalogs
from daybook.protocol import SLEEP
from daybook.sources.study import Source, read_study

HOURS_PER_DAY = 24


def _count_rows_per_key(**key_dfs: DataFrame) -> DataFrame:
    """Count rows per ``key``, with one count column for each single-column input DataFrame."""
    unioned_df = reduce(
        DataFrame.union,
        (
            df.toDF("key").withColumn("side", lit(i))
            for i, df in enumerate(key_dfs.values())
        ),
    )
    counts = (
        count_if(col("side") == i).alias(table) for i, table in enumerate(key_dfs)
    )
    return unioned_df.groupBy("key").agg(*counts)


def _foreign_key_check(table: str, referenced_table: str) -> tuple[Column, Column]:
    return col(table), col("key").isNull() | (col(referenced_table) == 0)


def _duplicate_key_check(table: str) -> tuple[Column, Column]:
    return col(table), col("key").isNotNull() & (col(table) > 1)


def _aggregate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one result row per check. Each check is a (row weight, failure condition) pair."""
    results = (
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum(weight), lit(0)).alias("n_rows"),
            coalesce(F.sum(when(is_invalid, weight)), lit(0)).alias("n_bad"),
        )
        for name, (weight, is_invalid) in checks.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def study_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Run ten integrity checks and return the number of checked and failed rows for each.

    Null ids never match: they fail foreign key checks and don't count as duplicates.
    """
    study = read_study(spark, source)
    reading_key = expr(
        "CASE WHEN pId IS NOT NULL AND date IS NOT NULL AND fitbitDataType IS NOT NULL"
        " THEN struct(pId, date, fitbitDataType) END"
    )
    is_out_of_range = expr(
        f"value < 0 OR (fitbitDataType = '{SLEEP}' AND value > {HOURS_PER_DAY})"
    )
    results = [
        _aggregate_checks(
            _count_rows_per_key(
                details=study.details.select("surveyId"),
                responses=study.responses.select("surveyId"),
            ),
            detail_without_survey=_foreign_key_check("details", "responses"),
            survey_repeated_id=_duplicate_key_check("responses"),
        ),
        _aggregate_checks(
            _count_rows_per_key(
                details=study.details.select("activityId"),
                preferences=study.preferences.select("activityId"),
                catalog=union_catalogs(study).select("activityId"),
            ),
            detail_unknown_activity=_foreign_key_check("details", "catalog"),
            preference_unknown_activity=_foreign_key_check("preferences", "catalog"),
            catalog_repeated_id=_duplicate_key_check("catalog"),
        ),
        _aggregate_checks(
            _count_rows_per_key(
                responses=study.responses.select("pId"),
                phases=study.phases.select("pId"),
            ),
            survey_unknown_participant=_foreign_key_check("responses", "phases"),
        ),
        _aggregate_checks(
            _count_rows_per_key(
                preferences=study.preferences.select("participantPhaseId"),
                phases=study.phases.select(concat("pId", lit("_"), "phaseId")),
            ),
            preference_unknown_phase=_foreign_key_check("preferences", "phases"),
        ),
        _aggregate_checks(
            _count_rows_per_key(readings=study.readings.select(reading_key)),
            reading_repeated=_duplicate_key_check("readings"),
        ),
        _aggregate_checks(
            study.details, detail_bad_score=(lit(1), is_invalid_score("score"))
        ),
        _aggregate_checks(study.readings, reading_impossible=(lit(1), is_out_of_range)),
    ]
    return reduce(DataFrame.union, results)
