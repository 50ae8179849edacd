"""Streams give the batch result whatever the arrival order, batch borders and restarts."""

import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from daybook.plain_sql import load_statement
from daybook.session import in_background
from daybook.sources.editions import Editions
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import AppendTable
from daybook.streaming.days import stream_morning_evening_match, stream_wearable_days
from daybook.streaming.landing import stream_survey_landing
from daybook.streaming.runner import Pace
from daybook.streaming.totals import (
    stream_activity_totals,
    stream_daily_monitor,
    stream_streak_tracker,
)
from tests.helpers import (
    assert_matches_sql,
    day,
    sort_rows,
    collect_sorted_rows,
    survey,
    write_rows,
)
from tests.studies import make_edge_case_tables

STREAMS = {
    stream_survey_landing: "survey_responses",
    stream_daily_monitor: "survey_responses",
    stream_streak_tracker: "survey_responses",
    stream_morning_evening_match: "survey_responses",
    stream_wearable_days: "fitbit_data",
    stream_activity_totals: "survey_response_details",
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1, batches_per_compaction=2)


def crash_after_writing(monkeypatch) -> None:
    """Fail a batch after its first write is complete, so that Spark will hand it over again."""
    create = Editions.create

    @contextmanager
    def create_and_crash(self, label=None):
        with create(self, label) as edition:
            yield edition
        raise RuntimeError("lost")

    monkeypatch.setattr(Editions, "create", create_and_crash)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_survives_a_crash_after_a_write(
    spark, awkward, tmp_path, monkeypatch, job
):
    table = STREAMS[job]
    tables = make_edge_case_tables()
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    for name in tables.keys() - {table}:
        write_rows(source / f"{name}.parquet", name, tables[name])

    def arrive(part: int) -> None:
        write_rows(
            source / f"{table}.parquet" / f"{part}.parquet",
            table,
            tables[table][part::3],
        )

    arrive(0)
    job(spark, str(source), output, ONE_FILE_PER_BATCH)
    arrive(1)
    arrive(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        crash_after_writing(patch)
        job(spark, str(source), output, ONE_FILE_PER_BATCH)

    result = job(spark, str(source), output, ONE_FILE_PER_BATCH)
    assert_matches_sql(result, awkward, load_statement(job.__name__))
    if job is stream_survey_landing:
        quarantine = AppendTable(spark, f"{output}/quarantine", SCHEMAS[table]).read()
        assert collect_sorted_rows(quarantine) == sort_rows(
            row for row in tables[table] if None in row[:4]
        )


def test_an_old_resent_row_leaves_other_days_unread(spark, tmp_path):
    rows = [survey("p", "DAILY", number) for number in (1, 50, 99)]
    arrivals = tmp_path / "survey_responses.parquet"
    write_rows(arrivals / "first", "survey_responses", rows[:2])
    stream_survey_landing(spark, str(tmp_path), f"{tmp_path}/out")
    # The damage to the day in between is made up for the test.
    max(tmp_path.glob("out/landed/*/*/*.parquet")).write_bytes(b"unreadable")
    write_rows(arrivals / "second", "survey_responses", rows[::2])
    stream_survey_landing(spark, str(tmp_path), f"{tmp_path}/out")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/landed/edition=2").drop("part")
        )
        == rows[2:]
    )


def test_a_late_survey_joins_the_runs_around_it(spark, tmp_path):
    phases = [("p", "PHASE_1", day(1), day(20))]
    write_rows(tmp_path / "user_study_phases.parquet", "user_study_phases", phases)
    results = []
    for name, numbers in (("first", [1, 2, 4, 5, 6, 9]), ("late", [3])):
        rows = [survey("p", "DAILY", number) for number in numbers]
        write_rows(
            tmp_path / "survey_responses.parquet" / name, "survey_responses", rows
        )
        results += stream_streak_tracker(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    assert results == [
        ("p", "PHASE_1", 6, day(9), 1, 3),
        ("p", "PHASE_1", 7, day(9), 1, 6),
    ]


def test_a_stream_with_an_interval_takes_in_new_files_until_it_is_stopped(
    spark, tmp_path
):
    def arrive(number: int) -> None:
        folder = tmp_path / "survey_responses.parquet"
        write_rows(
            folder / "_draft", "survey_responses", [survey("p", "DAILY", number)]
        )
        (folder / "_draft").rename(folder / f"{number}.parquet")

    arrive(1)
    pace = Pace(interval="100 milliseconds")
    with in_background(
        spark, stream_daily_monitor, spark, str(tmp_path), None, pace
    ) as running:
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            arrive(2)
            while (
                query.isActive
                and sum(bool(b.numInputRows) for b in query.recentProgress) < 2
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert [row[0] for row in collect_sorted_rows(running.result())] == [day(1), day(2)]
