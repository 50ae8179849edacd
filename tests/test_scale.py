"""Test scalability: data skew, heavily duplicated rows, query plans and session settings."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from daybook.analytics.activities import activity_popularity
from daybook.analytics.names import custom_activity_matches
from daybook.analytics.outcomes import phase_change
from daybook.analytics.together import activity_pairs
from daybook.operators.activities import (
    MAX_BROADCAST_NAMES,
    resolve_activity_names,
    clean_catalog,
)
from daybook.plain_sql import load_statement
from daybook.plans.diaries import phase1_diary, phase2_diary
from daybook.plans.diary_tables import diary_heat_colors, phase2_diary_table
from daybook.plans.flat_tables import activity_log, survey_phase_assignment
from daybook.plans.summaries import phase1_summary, value_boxes
from daybook.quality.arrivals import arrival_lag_profile
from daybook.session import LOCAL_DIR_ENV_VAR, materialize, get_shared_folder
from daybook.sources.study import read_study
from daybook.tracing.selection import roster_surveys
from tests.helpers import assert_matches_sql, get_final_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def replicate_first_row(df: DataFrame, n: int) -> DataFrame:
    """Return a DataFrame containing ``n`` copies of the first row of ``df``."""
    row = df.first()
    columns = [
        lit(row[field.name]).cast(field.dataType).alias(field.name)
        for field in df.schema
    ]
    return df.sparkSession.range(n).select(columns)


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_summary_aggregates_duplicates_without_join_explosion(spark, hand_worked):
    study, n = read_study(spark, hand_worked), 20_000
    heart_rate, steps = (
        replicate_first_row(study.readings.filter(f"value = {v}"), n)
        for v in (70, 10_000)
    )
    skewed_study = study.replace(
        survey_responses=replicate_first_row(study.responses, n),
        fitbit_data=heart_rate.union(steps),
    )
    summary = phase1_summary(spark, skewed_study).filter("pId = '101'").first()
    assert summary[1:] == (n**3, 1, 8.0, 2 * n**2, 2, 6.5, n**3, 10_000, None)


def test_duplicate_rows_are_spread_across_partitions(spark, hand_worked, configure):
    configure(NO_COALESCING)
    study = read_study(spark, hand_worked)
    duplicates_df = replicate_first_row(
        study.readings.filter("fitbitDataType = 'sleep'"), 300_000
    )
    diary = phase1_diary(
        spark, study.replace(fitbit_data=study.readings.union(duplicates_df))
    )
    assert diary.count() == 300_004
    assert max_partition_fraction(diary) < 0.25


@pytest.mark.parametrize("job", [survey_phase_assignment, roster_surveys])
def test_skewed_participant_is_spread_across_partitions(
    spark, small_cohort, configure, job
):
    configure(NO_BROADCAST | NO_COALESCING)
    study = read_study(spark, small_cohort)
    duplicates_df = replicate_first_row(
        study.responses.filter("sId = 'DAILY' AND pId = '101'"), 20_000
    )
    responses = materialize(study.responses.union(duplicates_df))
    assert (
        max_partition_fraction(job(spark, study.replace(survey_responses=responses)))
        < 0.3
    )


def test_single_day_join_fanout_is_spread_across_partitions(spark, hand_worked):
    study = read_study(spark, hand_worked)
    skewed_df = spark.range(2_000).selectExpr(
        "'101'",
        "DATE'2024-01-01'",
        "explode(array('steps', 'sleep'))",
        "id + 0.5D",
        "NULL",
    )
    diary = phase1_diary(
        spark, study.replace(fitbit_data=study.readings.union(skewed_df))
    )
    assert diary.count() == 2_001**2 + 3 and max_partition_fraction(diary) < 0.2


def test_large_catalog_join_scans_details_once_without_skew(
    spark, small_cohort, configure
):
    configure(
        NO_BROADCAST | NO_COALESCING | {"spark.sql.maxMetadataStringLength": "1000"}
    )
    study = read_study(spark, small_cohort)
    plan = phase2_diary(spark, study)._jdf.queryExecution().executedPlan().toString()
    tables = ("survey_response_details", "fitbit_data", "survey_responses")
    assert [len(re.findall(f"FileScan.*{table}", plan)) for table in tables] == [
        1,
        1,
        3,
    ]
    assert len(re.findall(r"Join \[surveyId", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 17
    skewed_df = study.details.withColumn("activityId", lit("act_001"))
    assert (
        max_partition_fraction(resolve_activity_names(skewed_df, clean_catalog(study)))
        < 0.25
    )


@pytest.mark.parametrize("shared_limit", [MAX_BROADCAST_NAMES, 0])
@pytest.mark.parametrize("job", [activity_log, activity_popularity])
def test_results_match_when_catalog_is_too_large_to_broadcast(
    spark, awkward, configure, monkeypatch, job, shared_limit
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(
        "daybook.operators.activities.MAX_BROADCAST_NAMES", shared_limit
    )
    assert_matches_sql(job(spark, awkward), awkward, load_statement(job.__name__))


@pytest.mark.parametrize(
    "job",
    [
        phase2_diary_table,
        diary_heat_colors,
        value_boxes,
        custom_activity_matches,
        activity_pairs,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_cohort, configure, job
):
    configure(NO_BROADCAST)
    plan = get_final_plan(job(spark, small_cohort))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)


@pytest.mark.parametrize("job", [arrival_lag_profile, phase_change])
def test_results_do_not_depend_on_session_settings(spark, awkward, configure, job):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_matches_sql(job(spark, awkward), awkward, load_statement(job.__name__))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse(monkeypatch):
    monkeypatch.delenv(LOCAL_DIR_ENV_VAR, raising=False)
    context = Mock(master="local", getCheckpointDir=lambda: None)
    get_shared_folder(
        SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": "store"})
    )
    context.setCheckpointDir.assert_called_once_with("store/daybook")
