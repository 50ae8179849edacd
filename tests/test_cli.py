"""End-to-end CLI tests, from raw exports to HTML reports."""

import json
from itertools import product
from pathlib import Path

import pytest

from daybook.cli import main
from daybook.registry import jobs
from daybook.sources.merges import CurrentReadings, CurrentSurveys
from daybook.sources.study import read_study
from daybook.sources.tables import read_table
from tests.helpers import at, sort_rows, make_study, collect_sorted_rows
from tests.studies import HANDCRAFTED_TABLES

pytestmark = pytest.mark.usefixtures("spark")


def test_publishes_and_fetches_reports_for_roster_file(hand_worked, tmp_path, capsys):
    (tmp_path / "roster.txt").write_text("007\n\n0101\n")
    output_args = ["--output", str(tmp_path)]
    roster_args = ["--roster", f"{tmp_path}/roster.txt"]
    assert (
        main(["reports", "--source", hand_worked, *roster_args, "--html", *output_args])
        == 0
    )
    assert "published 2 reports" in capsys.readouterr().out
    html_files = sorted(path.name for path in tmp_path.rglob("*.html"))
    assert html_files == ["final_report_007.html", "final_report_0101.html"]

    assert main(["fetch", "007", *output_args]) == 0
    assert json.loads(capsys.readouterr().out)["title"] == "Final study report for 007"
    assert main(["fetch", "101", *output_args]) == 1


def test_failed_single_report_exits_with_error(awkward, tmp_path, capsys):
    assert (
        main(["report", "twice 1", "--source", awkward, "--output", str(tmp_path)]) == 1
    )
    assert "'twice 1'" in capsys.readouterr().err


def test_resumed_store_can_be_refreshed_and_compacted(hand_worked, tmp_path, capsys):
    source_args = ["--source", hand_worked]
    output_args = ["--output", str(tmp_path)]
    html_args = ["--html", "--title", "Dear %s", "--file-name", "for_%s.html", "--date"]
    batch_args = ["--batch-size", "1", "--max-batches", "1"]
    assert (
        main(
            [
                "resume",
                *source_args,
                *output_args,
                *batch_args,
                *html_args,
                "2024-07-01",
            ]
        )
        == 0
    )
    assert main(["fetch", "101", *output_args]) == 1
    assert main(["refresh", *source_args, *output_args, *html_args, "2025-03-01"]) == 0
    for participant, report_date in (("007", "2024-07-01"), ("101", "2025-03-01")):
        (html_file,) = tmp_path.rglob(f"for_{participant}.html")
        assert (
            f"<h1>Dear {participant}</h1>" in html_file.read_text()
            and report_date in html_file.read_text()
        )
    capsys.readouterr()
    assert main(["compact", *output_args]) == 0
    obsolete_partitions = [
        Path(line).parts[-2:] for line in capsys.readouterr().out.splitlines()
    ]
    assert obsolete_partitions == list(
        product(("reports", "failed_participants"), ("edition=1", "edition=2"))
    )
    assert (
        main(["fetch", "007", *output_args])
        == main(["fetch", "101", *output_args])
        == 0
    )


def test_erase_removes_withdrawn_participant_from_captured_snapshot(
    spark, hand_worked, tmp_path, capsys
):
    study_dir = make_study(tmp_path / "study", consent_withdrawals=[(1, "101", at(30))])
    path_args = ["--source", study_dir, "--output", f"{tmp_path}/out"]
    assert (
        main(
            [
                "capture",
                "--files",
                hand_worked,
                "--at",
                "2024-02-01",
                "--output",
                study_dir,
            ]
        )
        == 0
    )
    assert main(["snapshot", *path_args]) == 0
    capsys.readouterr()
    assert main(["erase", *path_args]) == 0
    assert capsys.readouterr().out == f"file:{tmp_path}/out/study/edition=1\n"
    (remaining_row,) = read_study(spark, f"{tmp_path}/out/study").responses.collect()
    assert (remaining_row.pId, str(remaining_row.receivedAt)) == (
        "007",
        "2024-02-01 00:00:00",
    )


def test_merges_batch_into_current_tables(spark, hand_worked, tmp_path):
    assert (
        main(["merge", "2024-01", "--source", hand_worked, "--output", str(tmp_path)])
        == 0
    )
    surveys_df = CurrentSurveys(spark, str(tmp_path)).table.read()
    assert collect_sorted_rows(surveys_df) == sort_rows(
        HANDCRAFTED_TABLES["survey_responses"]
    )
    readings_df = CurrentReadings(spark, str(tmp_path)).table.read()
    assert readings_df.count() == len(HANDCRAFTED_TABLES["fitbit_data"])


def test_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(jobs())
    assert all(line.endswith(".") for line in lines)
