"""An extract of the study tables, filtered to the participants who receive a report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from daybook.operators.participants import study_of
from daybook.operators.phases import cross_join_phases
from daybook.operators.skew import adaptive_skew_join
from daybook.protocol import PHASES
from daybook.session import resolve_output_folder
from daybook.sources.editions import Editions
from daybook.sources.schemas import STUDY_TABLES
from daybook.sources.study import Source, Study, read_study, write_tables


def _semi_join_on_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to the single-column ``keys_df``, preserving the column order."""
    matched_df = adaptive_skew_join(
        df, keys_df.distinct().hint("merge"), keys_df.columns, "left_semi"
    )
    return matched_df.select(df.columns)


def _count_input_and_kept_rows(study: Study, extract: Study) -> DataFrame:
    tagged_dfs = (
        tables.table(name).select(
            lit(name).alias("table_name"), lit(is_extract).alias("kept")
        )
        for name in STUDY_TABLES
        for tables, is_extract in ((study, False), (extract, True))
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table_name")
        .agg(expr("count_if(NOT kept) AS n_input"), expr("count_if(kept) AS n_kept"))
    )


def roster_study_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write roster participants' rows and the rows they reference; return row counts per table."""
    study = read_study(spark, source)
    roster_study = study_of(study, study.roster)
    phase_keys = cross_join_phases(study.roster, PHASES).selectExpr(
        "pId || '_' || phaseId AS participantPhaseId"
    )
    roster_study = roster_study.replace(
        survey_response_details=_semi_join_on_keys(
            study.details, roster_study.responses.select("surveyId")
        ),
        user_activity_preferences=_semi_join_on_keys(study.preferences, phase_keys),
    )
    with Editions(spark, resolve_output_folder(spark, output)).create() as snapshot:
        write_tables(
            spark, roster_study, snapshot, STUDY_TABLES.keys() - {"user_activities"}
        )
        # Read the written details back to avoid joining the largest table a second time.
        extract = read_study(spark, snapshot)
        referenced_ids = extract.details.select("activityId").union(
            extract.preferences.select("activityId")
        )
        roster_study = roster_study.replace(
            user_activities=_semi_join_on_keys(study.user_activities, referenced_ids)
        )
        write_tables(spark, roster_study, snapshot, ["user_activities"])
    table_names = spark.range(1).select(
        explode(lit(list(STUDY_TABLES))).alias("table_name")
    )
    return table_names.join(
        _count_input_and_kept_rows(study, extract), "table_name", "left"
    ).fillna(0)
