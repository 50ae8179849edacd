"""Test study ingestion from Parquet and CSV, including round trips and validation."""

import uuid
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from daybook.quality.validation import ACCEPTED, QUARANTINED, survey_validation
from daybook.sources.delimited import export_study, load_exports
from daybook.sources.schemas import STUDY_TABLES, SourceError
from daybook.sources.study import Study, read_study
from tests.helpers import at, make_study, collect_sorted_rows, survey, write_rows
from tests.studies import make_edge_case_tables


def assert_same_tables(actual: Study, expected: Study) -> None:
    for table in STUDY_TABLES:
        assert actual.table(table).dtypes == expected.table(table).dtypes
        assert collect_sorted_rows(actual.table(table)) == collect_sorted_rows(
            expected.table(table)
        )


def test_missing_parquet_table_raises_only_on_access(spark, tmp_path):
    write_rows(tmp_path / "activities.parquet", "activities", [("a1", "walk")])
    study = read_study(spark, str(tmp_path))
    assert study.activities.count() == 1
    with pytest.raises(SourceError, match="fitbit_data"):
        study.readings.count()


def drop_column(source: str, table: str, column: str) -> None:
    path = f"{source}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)


def test_missing_parquet_column_raises_descriptive_error(spark, tmp_path):
    source = make_study(
        tmp_path / "with space", survey_responses=[survey("p", "DAILY", 1)]
    )
    drop_column(source, "survey_responses", "sId")
    with pytest.raises(SourceError, match="survey_responses has no column sId"):
        read_study(spark, source, stamp=at(1)).responses.count()


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_export_round_trip_is_lossless(spark, awkward, tmp_path, delimiter):
    study = read_study(spark, awkward)
    export_study(spark, study, f"{tmp_path}/csv", delimiter)
    profile = load_exports(spark, f"{tmp_path}/csv", f"{tmp_path}/loaded", delimiter)
    assert_same_tables(read_study(spark, f"{tmp_path}/loaded"), study)
    for table, *counts in profile.collect():
        rows = make_edge_case_tables()[table]
        cells = [cell for row in rows for cell in row]
        n_chars = sum(len(cell) for cell in cells if isinstance(cell, str))
        assert counts == [
            len(rows),
            len(set(rows)),
            cells.count(None),
            cells.count(""),
            n_chars,
        ]


def test_export_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ["", "a", " ", '"', ",", "\\", "\n", "\r", "\t", "#", "\ufeff", "\0"]
    texts = {None} | {a + b + c for a in chars for b in chars for c in chars}
    rows = [pair for text in texts for pair in ((text, "x"), ("x", text), (text, text))]
    study = read_study(spark, make_study(tmp_path, activities=rows))
    export_study(spark, study, f"{tmp_path}/csv")
    load_exports(spark, f"{tmp_path}/csv", f"{tmp_path}/loaded")
    assert_same_tables(read_study(spark, f"{tmp_path}/loaded"), study)


def write_exports(export_dir: Path, **contents: str) -> str:
    for table, schema in STUDY_TABLES.items():
        (export_dir / f"{table}.csv").write_text(
            contents.get(table, ",".join(schema.names) + "\n")
        )
    return str(export_dir)


def test_malformed_records_are_quarantined(spark, tmp_path):
    # The malformed records are synthetic test data.
    details_csv = "score,extra,surveyId,activityId\n5,x,007,a1\nmany,x,s2,a1\n3,x\n1,x,s4,a1,surplus\n"
    load_exports(
        spark,
        write_exports(tmp_path, survey_response_details=details_csv),
        f"{tmp_path}/out",
    )
    assert read_study(spark, f"{tmp_path}/out").details.collect() == [("007", "a1", 5)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/edition=1/rejected/*.parquet")
    raw_records = {row.unparsed_record.strip() for row in rejected_df.collect()}
    assert raw_records == {"many,x,s2,a1", "3,x", "1,x,s4,a1,surplus"}


def test_loads_exports_with_crlf_line_endings(spark, tmp_path):
    activities_csv = (
        'activityId,name\r\na1,walk\r\na2,"one\r\ntwo\rthree\n"\r\na3,\r\na4,""\r\n'
    )
    load_exports(
        spark, write_exports(tmp_path, activities=activities_csv), f"{tmp_path}/out"
    )
    loaded = dict(read_study(spark, f"{tmp_path}/out").activities.collect())
    assert loaded == {"a1": "walk", "a2": "one\r\ntwo\rthree\n", "a3": None, "a4": ""}


def test_missing_export_or_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(SourceError, match="no export of table survey_responses"):
        load_exports(spark, str(tmp_path))
    with pytest.raises(SourceError, match="activities has no column name"):
        load_exports(spark, write_exports(tmp_path, activities="activityId\na1\n"))


def test_validation_writes_each_row_exactly_once(spark, awkward, tmp_path):
    rejected_df = survey_validation(spark, awkward, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/edition=1/verdict={verdict}").drop("reason")
        for verdict in (ACCEPTED, QUARANTINED)
    )
    assert quarantined_df.count() == rejected_df.count()
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df)
    ) == collect_sorted_rows(read_study(spark, awkward).responses)
