"""Check shuffle, write and per-task data volumes. All participant data is synthetic."""

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, struct

from daybook.analytics.together import activity_pairs, activity_routines
from daybook.operators.activities import detail_bundles, explode_bundles
from daybook.operators.skew import expand_duplicates
from daybook.plans.diaries import build_diary_product
from daybook.plans.flat_tables import activity_log
from daybook.plans.summaries import value_boxes
from daybook.privacy import release
from daybook.protocol import PHASES
from daybook.session import materialize
from daybook.sources import tables
from daybook.sources.delimited import export_study, load_exports
from daybook.sources.schemas import STUDY_TABLES
from daybook.sources.study import read_study
from daybook.sources.tables import KeyedTable
from daybook.tracing.formatting import shown_metrics
from daybook.tracing.metrics import metric_values
from tests.helpers import (
    at,
    day,
    get_final_plan,
    make_study,
    reading,
    collect_sorted_rows,
    survey,
)


def spy_on_dataframes(monkeypatch, target, name: str) -> list[DataFrame]:
    """Patch ``target.<name>`` and return a list that records the DataFrame passed to each call."""
    captured_dfs, original = [], getattr(target, name)

    def spy(df: DataFrame, *args):
        captured_dfs.append(df)
        return original(df, *args)

    monkeypatch.setattr(target, name, spy)
    return captured_dfs


def collect_shuffle_metrics(
    df: DataFrame, unit: str = "Records"
) -> list[tuple[list[str], int]]:
    """Run a query and return each shuffle's columns and its ``Records`` or ``Bytes`` written."""

    def walk_plan(node) -> Iterator[tuple[list[str], int]]:
        if node.nodeName() == "Exchange":
            size = node.metrics().apply(f"shuffle{unit}Written").value()
            yield list(node.schema().fieldNames()), size
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def make_high_volume_study(study_dir) -> str:
    """Create 2,000 detail rows: 20 participants log the same 20 shared activities on five days."""
    ids = [str(number) for number in range(20)]
    responses = [
        survey(p, "DAILY", day_number, 5) for p in ids for day_number in range(1, 6)
    ]
    return make_study(
        study_dir,
        report_roster=[(p,) for p in ids],
        user_study_phases=[(p, "PHASE_1", day(1), day(6)) for p in ids],
        activities=[(f"a{n}", f"walk {n}") for n in range(20)],
        user_activities=[("u1", "knit")],
        survey_responses=responses,
        survey_response_details=[
            (row[0], f"a{n}", 5) for row in responses for n in range(20)
        ],
        consent_withdrawals=[(1, "7", at(9))],
    )


def test_expand_duplicates_shuffles_only_skewed_rows(spark):
    df = expand_duplicates(
        spark.range(500).selectExpr("id", "if(id = 0, 2500, 2L) AS copies"), ["id"]
    )
    assert [n_rows for _, n_rows in collect_shuffle_metrics(df)] == [3]
    assert Counter(row.id for row in df.collect()) == dict.fromkeys(range(500), 2) | {
        0: 2_500
    }


def test_long_itemsets_are_mined_without_rdds(spark, tmp_path):
    baskets = ["abcdef"] * 3 + ["abcx", "abcy", "defx", "ax", "ax", "z"]
    responses = [survey("p", "DAILY", day_number) for day_number in range(len(baskets))]
    details = [
        (row[0], item, 5) for row, basket in zip(responses, baskets) for item in basket
    ]
    source = make_study(
        tmp_path, survey_responses=responses, survey_response_details=details
    )
    itemset_counts = Counter(
        items for b in baskets for n in range(2, 7) for items in combinations(b, n)
    )
    expected = [
        ("|".join(items), len(items), n, n / 9)
        for items, n in itemset_counts.items()
        if n >= 3
    ]
    routines_df = activity_routines(spark, source, min_days=3)
    assert sorted(collect_sorted_rows(routines_df)) == sorted(expected)
    assert "ExistingRDD" not in get_final_plan(routines_df)


def test_activity_log_shuffles_details_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    log_df = activity_log(spark, make_high_volume_study(tmp_path))
    assert [
        n_rows for _, n_rows in collect_shuffle_metrics(log_df) if n_rows > 1_000
    ] == [2_000]


def test_compressed_exports_round_trip(spark, awkward, tmp_path):
    study = read_study(spark, awkward)
    export_dir = tmp_path / "csv"
    output = f"{tmp_path}/out"
    export_study(spark, study, str(export_dir), compression="gzip")
    assert {file.suffix for file in export_dir.glob("*/part-*")} == {".gz"}
    load_exports(spark, str(export_dir), output)
    for table in STUDY_TABLES:
        assert collect_sorted_rows(
            read_study(spark, output).table(table)
        ) == collect_sorted_rows(study.table(table))


def test_observations_are_shuffled_without_pseudonyms(spark, tmp_path, monkeypatch):
    written_dfs = spy_on_dataframes(monkeypatch, release, "replace_table")
    assert (
        release.pseudonymous_study_release(
            spark, make_high_volume_study(tmp_path)
        ).count()
        == 19 * 105
    )
    assert [
        n_rows
        for columns, n_rows in collect_shuffle_metrics(written_dfs[-1])
        if "subject" in columns
    ] == [19]


def test_per_participant_pairs_are_counted_without_shuffle(spark, tmp_path):
    pairs_df = activity_pairs(spark, make_high_volume_study(tmp_path))
    assert (
        max(
            n_rows
            for columns, n_rows in collect_shuffle_metrics(pairs_df)
            if "pId" in columns
        )
        == 100
    )
    assert [row[2:] for row in collect_sorted_rows(pairs_df)] == [
        (100, 20, 1.0, 5.0)
    ] * 190


def test_summaries_aggregate_participant_days_once(spark, hand_worked):
    shuffle_columns = [
        set(columns)
        for columns, _ in collect_shuffle_metrics(value_boxes(spark, hand_worked))
    ]
    assert not any("run" in columns for columns in shuffle_columns)
    assert any({"complete", "n_planned"} <= columns for columns in shuffle_columns)


def test_reads_versions_partitioned_with_different_hash_function(spark, tmp_path):
    df = spark.range(16).selectExpr("string(id) AS pId", "1 AS version")
    KeyedTable(spark, str(tmp_path), df.schema, ["pId"], rows_per_part=1).upsert(df)
    table = KeyedTable(
        spark, str(tmp_path), df.schema, ["pId"], rows_per_part=1, hashing="hash"
    )
    table.upsert(df.filter("pId < '3'").withColumn("version", lit(2)))
    keys_df = df.filter("pId IN ('2', '3', '4')").select("pId")
    assert collect_sorted_rows(table.read(near=keys_df).join(keys_df, "pId")) == [
        ("2", 2),
        ("3", 1),
        ("4", 1),
    ]


@pytest.mark.parametrize("job", [value_boxes, metric_values, shown_metrics])
def test_both_summaries_reuse_one_details_join(spark, hand_worked, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_columns = [
        set(columns) for columns, _ in collect_shuffle_metrics(job(spark, hand_worked))
    ]
    assert sum("surveyId" in columns for columns in shuffle_columns) == 2
    assert sum("score" in columns for columns in shuffle_columns) == 2


def test_bundles_shuffle_fewer_bytes_than_arrays(spark, tmp_path):
    rng = Random(0)
    responses = [survey("p", "DAILY", day_number) for day_number in range(1_000)]
    details = [
        (row[0], f"act_{n:03d}", rng.choice([None, n % 11]))
        for row in responses
        for n in rng.sample(range(100), rng.randint(1, 10))
    ]
    source = make_study(
        tmp_path, survey_responses=responses, survey_response_details=details
    )
    bundles_df = detail_bundles(read_study(spark, source), PHASES)
    survey_columns = bundles_df.drop("activityId", "score").columns
    detail_struct = struct("activityId", "score")
    grouped_df = (
        explode_bundles(bundles_df)
        .groupBy(survey_columns)
        .agg(collect_list(detail_struct).alias("ticks"))
    )
    arrays_df = grouped_df.select(*survey_columns, "ticks.activityId", "ticks.score")
    (_, bundle_bytes), (_, array_bytes) = (
        collect_shuffle_metrics(
            materialize(df.coalesce(1)).repartition(8, "date"), "Bytes"
        )[0]
        for df in (bundles_df, arrays_df)
    )
    assert bundle_bytes < 0.95 * array_bytes


def test_bundles_preserve_edge_case_ids_and_scores(spark, tmp_path):
    # These edge-case IDs are synthetic.
    ids = [
        None,
        "",
        "null",
        'a","b',
        "[1]",
        "\\",
        " 007 ",
        "\x00\n",
        "é🙂",
        "1e3",
        "1e3",
    ]
    activity_scores = list(
        zip(ids, [None, -1, 2**31 - 1, -(2**31), 0, None, 1, 2, 3, 4, 4])
    )
    response = survey("p", "DAILY", 1)
    details = [(response[0], *activity_score) for activity_score in activity_scores]
    source = make_study(
        tmp_path, survey_responses=[response], survey_response_details=details
    )
    exploded_df = explode_bundles(detail_bundles(read_study(spark, source), PHASES))
    assert Counter(
        collect_sorted_rows(exploded_df.select("activityId", "score"))
    ) == Counter(activity_scores)


def test_skewed_days_are_detected_without_shuffling_all_days(
    spark, tmp_path, monkeypatch
):
    metrics = ("heartrate", "steps", "sleep")
    readings = [
        reading(p, n, metric, 1.0)
        for p in "abcde"
        for n in range(400)
        for metric in metrics
    ]
    for participant, day_number, n_readings in (
        ("a", 7, 2_000),
        ("b", 7, 1_999),
        ("c", -30_000, 2_001),
    ):
        readings += [reading(participant, day_number, "steps", 2.0)] * n_readings
    readings.append(reading("c", -30_000, "heartrate", 1.0))
    product = build_diary_product(
        read_study(spark, make_study(tmp_path, fitbit_data=readings)), PHASES
    )
    with monkeypatch.context() as patch:
        collected_dfs = spy_on_dataframes(patch, type(product.cells), "collect")
        skewed_days_df = product.crowded_days().select("pId", "date", "steps_size")
    assert collect_sorted_rows(skewed_days_df) == [
        ("a", day(7), 2_001),
        ("c", day(-30_000), 2_001),
    ]
    assert (
        sum(n_rows for df in collected_dfs for _, n_rows in collect_shuffle_metrics(df))
        < 200
    )
