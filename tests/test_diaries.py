"""Test diaries and summary metrics against hand-computed results."""

import pytest

from daybook.plans.diaries import phase1_diary, phase2_diary
from daybook.plans.diary_tables import phase1_diary_table, phase2_diary_table
from daybook.plans.summaries import (
    phase1_summary,
    phase2_summary,
    selected_activities,
    value_boxes,
)
from daybook.sources.tables import read_table
from tests.helpers import day, make_study, reading, collect_sorted_rows, survey

PHASE_DATES = [("p", "PHASE_1", day(1), day(8)), ("p", "PHASE_2", day(8), day(15))]


def make_single_participant_study(study_dir, **tables) -> str:
    return make_study(
        study_dir, user_study_phases=PHASE_DATES, report_roster=[("p",)], **tables
    )


def test_phase1_diary_excludes_end_date_and_readings_without_heart_rate(
    spark, hand_worked
):
    assert phase1_diary(spark, hand_worked).orderBy("date").collect() == [
        ("101", "Monday", day(1), 8, "Garden Work,  Walk", "Felt OK", 10000.0, 6.0, 1),
        ("101", "Tuesday", day(2), -1, "Walk,  Walk", None, None, None, None),
        ("101", "Wednesday", day(3), 9, "Ride Atv", "", 2001.0, 7.0, 1),
        ("101", "Friday", day(5), 9, "Walk", "Fine", None, None, None),
    ]


def test_phase2_diary_distinguishes_missing_details_from_unknown_activities(
    spark, hand_worked
):
    diary = phase2_diary(spark, hand_worked).orderBy("date").collect()
    assert [row[2:8] for row in diary] == [
        (day(8), 7, "Errands (bank, post), Walk", "Walk", "Go outside", "Done"),
        (day(9), None, None, None, None, None),
        (day(10), None, None, None, "Rest", None),
        (day(11), 4, None, "Garden Work", None, None),
    ]
    assert [row[8:] for row in diary] == [
        (4000.0, None, 1, 1, 2, 1, 1),
        (None, None, 1, 1, None, None, None),
        (None, None, 1, None, 0, None, None),
        (None, None, None, 1, None, 1, None),
    ]


def test_only_activity_score_rounds_half_up(spark, hand_worked):
    assert collect_sorted_rows(phase1_summary(spark, hand_worked)) == [
        ("007", 0, None, None, 0, 0, None, 0, None, None),
        ("101", 4, 3, 6.2, 7, 4, 6.3, 2, 6000, 6),
    ]


def test_phase2_streak_requires_both_surveys(spark, hand_worked):
    assert collect_sorted_rows(phase2_summary(spark, hand_worked)) == [
        ("007", 0, 0, None, None, 0, 0, 0, None, None),
        ("101", 3, 3, 2, 5.5, 2, 2, 1, 4000, None),
    ]


def test_selected_activities_are_distinct_and_skip_replacements(spark, hand_worked):
    actual = collect_sorted_rows(selected_activities(spark, hand_worked))
    assert actual == [("007", None), ("101", "Garden Work, Walk")]


def test_value_boxes_for_single_phase(spark, hand_worked):
    boxes_df = (
        value_boxes(spark, hand_worked, phases=[2])
        .filter("pId = '101'")
        .orderBy("position")
    )
    assert (
        " ".join(box.value for box in boxes_df.collect()) == "3 3 2 5.5 2 2 1 4,000 N/A"
    )


@pytest.mark.parametrize("phases", [[3], [0, 1], ["1"], []])
def test_value_boxes_reject_invalid_phases(spark, hand_worked, phases):
    with pytest.raises(ValueError, match="a phase is 1 or 2"):
        value_boxes(spark, hand_worked, phases)


def test_diary_tables_have_column_labels_and_apply_replacements_to_bullets(
    spark, hand_worked
):
    phase1_df = phase1_diary_table(spark, hand_worked)
    phase2_df = phase2_diary_table(spark, hand_worked)
    column_labels = "|".join(field.metadata["label"] for field in phase1_df.schema[2:])
    assert column_labels == "Day|Date|Goodness|Completed activities|||Note|Steps|Sleep"
    assert phase1_df.filter("day_no = 1").first()[5:] == (
        ("-&nbsp;Gardening", "-&nbsp;Walk", "", "Felt OK", "10,000", "6")
    )
    planned = phase2_df.filter("day_no = 1").first().planned_activities
    assert planned == "-&nbsp;Errands (bank, post)<br>-&nbsp;Walk"


def test_duplicate_surveys_and_readings_fan_out_in_joins(spark, tmp_path):
    source = make_single_participant_study(
        tmp_path,
        survey_responses=[survey("p", "MORNING", 9)] * 2
        + [survey("p", "EVENING", 9, score) for score in (2, 5)],
        fitbit_data=[reading("p", 9, "heartrate", 60)]
        + [reading("p", 9, "steps", steps) for steps in (100, 100, 400)],
    )
    assert phase2_diary(spark, source).count() == 12
    assert phase2_summary(spark, source).collect() == [
        ("p", 12, 12, 1, 3.5, 0, 0, 12, 200, None)
    ]


def test_means_are_rounded_without_floating_point_error(spark, tmp_path):
    hours = [5.9, 7.9, 5.7]
    source = make_single_participant_study(
        tmp_path,
        survey_responses=[survey("p", "DAILY", n) for n in (1, 2, 3)],
        fitbit_data=[reading("p", n, "heartrate", 60) for n in (1, 2, 3)]
        + [reading("p", n, "sleep", value) for n, value in enumerate(hours, start=1)],
    )
    assert phase1_summary(spark, source).first().average_sleep == 6
