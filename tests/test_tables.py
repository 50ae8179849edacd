"""Stored tables stay consistent across interrupted writes, reruns and out-of-order batches."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from daybook.sources.merges import CurrentReadings, CurrentSurveys
from daybook.sources.study import read_study
from daybook.sources.tables import DELETED, KeyedTable, create_small_table
from tests.helpers import at, sort_rows, make_study, reading, collect_sorted_rows
from tests.studies import make_edge_case_tables

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"])


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, table):
    assert table.read().collect() == []
    table.upsert(create_small_table(spark, [("a", 1), ("a", 2), ("b", 3)], SCHEMA))
    for value in range(4, 15):
        table.upsert(create_small_table(spark, [("a", value)], SCHEMA))
    table.upsert(create_small_table(spark, [], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 14), ("b", 3)]


def test_interrupted_write_is_not_visible_to_readers(spark, table):
    table.upsert(create_small_table(spark, [("a", 1)], SCHEMA))
    with pytest.raises(KeyboardInterrupt), table.editions.create() as version_path:
        create_small_table(spark, [("a", 2)], SCHEMA).write.parquet(
            f"{version_path}/part=0"
        )
        raise KeyboardInterrupt
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(create_small_table(spark, [("b", 3)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]


def test_compaction_preserves_rows_and_supersedes_older_versions(spark, table):
    for rows in ([("a", 1), ("b", 2)], [("a", 3)]):
        table.upsert(create_small_table(spark, rows, SCHEMA))
    table.compact(beyond_editions=2)
    assert table.superseded() == []
    table.compact()
    table.upsert(create_small_table(spark, [("c", 4)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2), ("c", 4)]
    assert [Path(path).name for path in table.superseded()] == [
        "edition=1",
        "edition=2",
    ]


def test_compacting_small_batches_bounds_version_count_without_rewriting_base(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], rows_per_part=10
    )
    table.upsert(create_small_table(spark, [(str(n), 0) for n in range(80)], SCHEMA))
    table.upsert(
        create_small_table(spark, [("0", None, True)], f"{SCHEMA}, {DELETED} boolean")
    )
    for value in range(1, 5):
        batch_df = create_small_table(spark, [("7", value)], SCHEMA)
        table.merge(
            batch_df, lambda df: df.groupBy("key").agg(F.max("value").alias("value"))
        )
        table.compact(beyond_editions=3)
        assert len(table.editions.complete()) - len(table.superseded()) <= 3
    assert (
        sum("edition=1/" in file for file in table.read(near=batch_df).inputFiles())
        == 1
    )
    assert dict(table.read().collect()) == {str(n): 4 * (n == 7) for n in range(1, 80)}


def merge_out_of_order(target, df: DataFrame) -> None:
    for batch_id in (2, 0, 2, 1, 0):
        target.merge(
            df.filter(pmod(F.hash(*df.columns), lit(3)) == batch_id), f"n{batch_id}"
        )


def test_survey_merge_keeps_entire_latest_row_per_key(spark, awkward, tmp_path):
    target = CurrentSurveys(spark, str(tmp_path))
    merge_out_of_order(target, read_study(spark, awkward).responses)

    rows = make_edge_case_tables()["survey_responses"]
    ranked = sorted(
        rows, key=lambda r: [(r[i] is not None, r[i]) for i in (6, 4, 5, 1, 2, 3)]
    )
    latest_by_id = {row[0]: row for row in ranked if row[0] is not None}
    assert collect_sorted_rows(target.table.read()) == sort_rows(latest_by_id.values())
    assert collect_sorted_rows(target.set_aside.read()) == sort_rows(
        row for row in rows if row[0] is None
    )


def test_reading_merge_keeps_latest_value_and_first_received_time(
    spark, awkward, tmp_path
):
    target = CurrentReadings(spark, str(tmp_path))
    merge_out_of_order(target, read_study(spark, awkward).readings)

    rows = make_edge_case_tables()["fitbit_data"]
    syncs_by_key = defaultdict(list)
    for *key, value, received_at in (row for row in rows if None not in row):
        syncs_by_key[tuple(key)].append((received_at, value))
    expected = [
        (*key, max(syncs)[1], min(syncs)[0], max(syncs)[0])
        for key, syncs in syncs_by_key.items()
    ]
    assert collect_sorted_rows(target.table.read()) == sort_rows(expected)
    assert collect_sorted_rows(target.set_aside.read()) == sort_rows(
        row for row in rows if None in row
    )


def test_reading_merge_writes_only_affected_month_partitions(spark, tmp_path):
    rows = [reading("p", n, "steps", 900) for n in (1, 40)] + [
        reading("p", 40, "steps", 5, at(99))
    ]
    readings_df = read_study(spark, make_study(tmp_path, fitbit_data=rows)).readings
    target = CurrentReadings(spark, str(tmp_path))
    target.merge(readings_df.filter("value = 900"), "first")
    target.merge(readings_df.filter("value = 5"), "second")
    partitions = sorted(
        "/".join(path.parts[-2:]) for path in tmp_path.glob("readings/*/part=*")
    )
    assert partitions == [
        "edition=1/part=202401",
        "edition=1/part=202402",
        "edition=2/part=202402",
    ]
    assert [row[3] for row in collect_sorted_rows(target.table.read())] == [900, 5]
