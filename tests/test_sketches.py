"""Test that approximate aggregations stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from daybook.analytics.sketches import approx_activity_reach, approx_wearable_quantiles
from tests.helpers import expected, make_study, collect_sorted_rows, survey


def with_all_months(df: pd.DataFrame) -> pd.DataFrame:
    months = df["date"].map(lambda value: f"{value:%Y-%m}")
    return pd.concat([df.assign(month=months), df.assign(month="ALL")])


@pytest.mark.parametrize("study", ["awkward", "cohort"])
def test_reach_is_close_to_exact_distinct_count(spark, request, study):
    source = request.getfixturevalue(study)
    activities = with_all_months(expected(source, "day_activities"))
    exact_counts = activities.groupby(["activityId", "month"]).pId.nunique().to_dict()
    approx_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_activity_reach(spark, source))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_reach_stays_accurate_at_high_cardinality(spark, tmp_path):
    responses = [survey(str(p), "DAILY", p % 60) for p in range(1, 40_000)]
    details = [(row[0], "walk", 5) for row in responses]
    source = make_study(
        tmp_path, survey_responses=responses, survey_response_details=details
    )
    overall = approx_activity_reach(spark, source).where("month = 'ALL'").first()
    assert overall.n_participants == pytest.approx(len(responses), rel=0.03)


@pytest.mark.parametrize("study", ["awkward", "cohort"])
def test_quantile_rank_error_is_within_one_percentile(spark, request, study):
    source = request.getfixturevalue(study)
    values = with_all_months(
        expected(source, "daily_values").query("measure != 'rating'")
    )
    groups = dict(list(values.groupby(["measure", "month"]).value))
    result = collect_sorted_rows(approx_wearable_quantiles(spark, source))
    assert {row[:3] for row in result} == {
        (*key, p) for key in groups for p in (5, 25, 50, 75, 95)
    }
    for measure, month, percentile, n_days, value in result:
        group_values = groups[measure, month].to_numpy()
        assert n_days == len(group_values) and value in group_values
        assert 100 * np.mean(group_values < value) <= percentile + 1
        assert 100 * np.mean(group_values <= value) >= percentile - 1
