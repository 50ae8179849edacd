"""Test ties and boundary conditions against hand-computed results. All data is synthetic."""

import pytest

from daybook.analytics.engagement import (
    missed_survey_gaps,
    retention_curve,
    study_funnel,
)
from daybook.analytics.outcomes import cohort_metric_standing, phase_effect_test
from daybook.plans.diary_tables import phase1_diary_table
from daybook.plans.summaries import phase1_summary
from daybook.quality.arrivals import arrival_lag_profile
from daybook.quality.outliers import wearable_outliers
from tests.helpers import at, day, make_study, reading, collect_sorted_rows, survey


def worn(participant, metric, values, first_day=1):
    """Build a ``metric`` reading and a heart rate reading for each value, on consecutive days."""
    return [
        reading(participant, day_number, *measurement)
        for day_number, value in enumerate(values, first_day)
        for measurement in ((metric, value), ("heartrate", 60))
    ]


def test_means_are_exact_and_overflow_nulls_only_the_affected_mean(spark, tmp_path):
    sleep_hours = {
        "a": [437 / 60, 443 / 60, 470 / 60],
        "b": [6.5000004],
        "c": [7.4999996],
    }
    sleep_hours |= {
        "d": [6.1, 6.9],
        "e": [-2.5],
        "f": [7.0, 3.4e38],
        "g": [9e13, 9e13 + 1],
    }
    source = make_study(
        tmp_path,
        report_roster=[(p,) for p in sleep_hours],
        user_study_phases=[(p, "PHASE_1", day(1), day(9)) for p in sleep_hours],
        survey_responses=[
            survey(p, "DAILY", day_number)
            for p in sleep_hours
            for day_number in (1, 2, 3)
        ],
        fitbit_data=[
            row for p, hours in sleep_hours.items() for row in worn(p, "sleep", hours)
        ],
    )
    means = dict(phase1_summary(spark, source).select("pId", "average_sleep").collect())
    assert means == {
        "a": 8,
        "b": 7,
        "c": 7,
        "d": 6,
        "e": -2,
        "f": None,
        "g": 9 * 10**13,
    }


def test_constant_sleep_has_no_phase_effect(spark, tmp_path):
    phase1_ends = dict(zip("abcde", (3, 7, 11, 19, 23)))
    phases = [(p, "PHASE_1", day(1), day(n)) for p, n in phase1_ends.items()]
    phases += [(p, "PHASE_2", day(n), day(60)) for p, n in phase1_ends.items()]
    readings = [row for p in phase1_ends for row in worn(p, "sleep", [7.1] * 50)]
    source = make_study(tmp_path, user_study_phases=phases, fitbit_data=readings)
    assert collect_sorted_rows(phase_effect_test(spark, source)) == [
        ("sleep", 5, 0, 0.0, 0.0, None, None)
    ]


def test_column_with_single_empty_activity_name_is_blank(spark, tmp_path):
    activities_by_day = {1: ["blank", "walk"], 2: ["blank", "blank", "blank", "walk"]}
    source = make_study(
        tmp_path,
        user_study_phases=[("p", "PHASE_1", day(1), day(9))],
        activities=[("blank", " "), ("walk", "walk")],
        survey_responses=[
            survey("p", "DAILY", day_number) for day_number in activities_by_day
        ],
        survey_response_details=[
            (f"p_DAILY_{n}", activity, 5)
            for n in activities_by_day
            for activity in activities_by_day[n]
        ],
    )
    assert [
        row[5:8] for row in collect_sorted_rows(phase1_diary_table(spark, source))
    ] == [
        ("", "-&nbsp;Walk", ""),
        ("-&nbsp;<br>-&nbsp;", "", "-&nbsp;Walk"),
    ]


def test_seven_inactive_days_count_as_dropout_and_gaps_stop_at_phase_end(
    spark, tmp_path
):
    responses = [
        ("b", "DAILY", 3),
        ("b", "DAILY", 3),
        ("c", "DAILY", 4),
        ("d", "DAILY", 1),
    ]
    responses += [("d", "DAILY", 10), ("a", "EVENING", 5), ("a", "DAILY", 11)]
    source = make_study(
        tmp_path,
        user_study_phases=[(p, "PHASE_1", day(1), day(11)) for p in "abcd"],
        survey_responses=[survey(*response) for response in responses],
    )
    assert [row[1:] for row in sorted(retention_curve(spark, source).collect())] == [
        (0, 4, 1, 0, pytest.approx(0.75)),
        (3, 3, 1, 0, pytest.approx(0.5)),
        (4, 2, 0, 1, pytest.approx(0.5)),
        (10, 1, 0, 1, pytest.approx(0.5)),
    ]
    assert sorted(missed_survey_gaps(spark, source).drop("phaseId").collect()) == [
        ("a", day(1), day(10), 10, False),
        ("b", day(1), day(2), 2, True),
        ("b", day(4), day(10), 7, False),
        ("c", day(1), day(3), 3, True),
        ("c", day(5), day(10), 6, False),
        ("d", day(2), day(9), 8, True),
    ]


def test_each_funnel_step_requires_all_previous_steps(spark, tmp_path):
    last_response_days = {
        "finishes": 53,
        "fades": 52,
        "late": 60,
        "no choice": 59,
        "no start": 59,
    }
    phases = [(p, "PHASE_1", day(31), day(40)) for p in last_response_days]
    phases += [(p, "PHASE_2", day(40), day(60)) for p in last_response_days]
    responses = [survey(p, "DAILY", 39) for p in last_response_days if p != "no start"]
    source = make_study(
        tmp_path,
        user_study_phases=[*phases, ("february", "PHASE_1", day(32), day(40))],
        survey_responses=responses
        + [survey(p, "MORNING", n) for p, n in last_response_days.items()],
        user_activity_preferences=[
            (f"{p}_PHASE_2", None if p == "no choice" else "a1")
            for p in last_response_days
        ],
    )
    monthly_counts = collect_sorted_rows(study_funnel(spark, source))
    assert monthly_counts == [(day(1), 5, 4, 3, 2, 1), (day(32), 1, 0, 0, 0, 0)]


def test_tied_metrics_have_same_percentile_rank(spark, tmp_path):
    n_surveys = {"a": 0, "b": 1, "c": 2, "d": 2}
    source = make_study(
        tmp_path,
        report_roster=[(p,) for p in n_surveys],
        user_study_phases=[(p, "PHASE_1", day(0), day(9)) for p in n_surveys],
        survey_responses=[
            survey(p, "DAILY", i) for p, n in n_surveys.items() for i in range(n)
        ],
    )
    ranks_df = cohort_metric_standing(spark, source).filter("variable = 'n_surveys'")
    assert collect_sorted_rows(ranks_df.drop("phase", "variable")) == [
        ("a", 0, 4, 1.5, 0.125),
        ("b", 1, 4, 1.5, 0.375),
        ("c", 2, 4, 1.5, 0.75),
        ("d", 2, 4, 1.5, 0.75),
    ]


def test_lag_percentiles_at_exact_rank_boundaries(spark, tmp_path):
    lags = [-1] * 10 + [1] * 8 + [2, 400]
    responses = [survey(None, "DAILY", 5, received=at(5 + lag, 23)) for lag in lags]
    profile_df = arrival_lag_profile(
        spark, make_study(tmp_path, survey_responses=responses)
    )
    assert collect_sorted_rows(profile_df) == [
        ("survey_responses", day(1), 20, 2, -1, 2, 400, 400)
    ]


def test_outliers_strictly_exceed_five_median_absolute_deviations(spark, tmp_path):
    steps = {
        "flagged": [50, 90, 100, 100, 100, 110, 151],
        "six days": [90, 100, 100, 110, 110, 9_000],
        "no spread": [100] * 6 + [9_000],
    }
    readings = [row for p, values in steps.items() for row in worn(p, "steps", values)]
    outliers_df = wearable_outliers(spark, make_study(tmp_path, fitbit_data=readings))
    assert collect_sorted_rows(outliers_df) == [
        ("flagged", "steps", day(7), 151, 100, 10)
    ]
