"""Test fitted models against brute-force references and predictions against held-out data."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from daybook.models.effects import (
    phase_effect_bootstrap,
    phase_mixed_model,
    within_person_regression,
)
from daybook.models.imputation import missing_measure_imputation
from daybook.models.notes import note_rating_model
from daybook.models.peers import participant_segments, similar_participants
from daybook.models.predictions import (
    dropout_risk,
    goodness_forecast,
    plan_completion_model,
)
from daybook.models.recommendations import activity_recommendations
from daybook.models.tastes import adjusted_activity_ratings
from daybook.models.topics import note_topics
from daybook.operators.phases import get_valid_phase_windows
from daybook.operators.surveys import is_planned
from daybook.plain_sql import load_statement
from daybook.protocol import PHASE_1
from daybook.sources.study import read_study
from tests.helpers import (
    assert_matches_sql,
    day,
    expected,
    sort_rows,
    make_study,
    reading,
    collect_sorted_rows,
    run_sql,
    survey,
)

CUTOFF = date(2024, 8, 1)


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual, dtype=float) - predicted) ** 2)))


def worn(participant, day_number, steps=None, sleep=None):
    values = {"heartrate": 60, "steps": steps, "sleep": sleep}
    return [
        reading(participant, day_number, measure, value)
        for measure, value in values.items()
    ]


@pytest.mark.parametrize("study", ["awkward", "small_cohort"])
def test_regression_matches_ols_with_participant_dummies(spark, request, study):
    source = request.getfixturevalue(study)
    days = expected(source, "daily_measures").dropna()
    is_weekend = [d.weekday() >= 5 for d in days["date"]]
    design = np.column_stack(
        [days.steps / 1000, days.sleep, is_weekend, pd.get_dummies(days.pId)]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design, days.rating)
    variances = (
        rss / (len(days) - design.shape[1]) * np.diag(np.linalg.inv(design.T @ design))
    )

    result = within_person_regression(spark, source).toPandas()
    assert list(result.term) == ["steps", "sleep", "weekend"]
    assert list(result.coefficient) == pytest.approx(coefficients[:3], rel=1e-7)
    assert list(result.std_error) == pytest.approx(np.sqrt(variances[:3]), rel=1e-7)
    assert set(zip(result.n_days, result.n_participants)) == {
        (len(days), days.pId.nunique())
    }


def test_regression_is_null_when_sleep_and_steps_are_collinear(spark, tmp_path):
    source = make_study(
        tmp_path,
        survey_responses=[survey("p", "DAILY", n, n * n % 11) for n in range(20)],
        fitbit_data=[
            row for n in range(20) for row in worn("p", n, 700 * n, 4 + n / 10)
        ],
    )
    assert {
        row[1:] for row in collect_sorted_rows(within_person_regression(spark, source))
    } == {(None, None, 20, 1)}


@pytest.mark.parametrize("study", ["awkward", "small_cohort"])
def test_mixed_model_maximizes_full_likelihood(spark, request, study):
    source = request.getfixturevalue(study)
    days = expected(source, "day_ratings").merge(expected(source, "phase_calendar"))
    days = days.drop_duplicates(["pId", "date"], keep=False)

    def compute_deviance(intercept, effect, between_var, within_var):
        total = 0.0
        for _, group in days.groupby("pId"):
            covariance = between_var + within_var * np.eye(len(group))
            error = group.rating - intercept - effect * (group.phaseId == "PHASE_2")
            total += np.linalg.slogdet(covariance)[1] + error @ np.linalg.solve(
                covariance, error
            )
        return total

    *estimates, n_days, n_participants = phase_mixed_model(spark, source).first()
    assert (n_days, n_participants) == (len(days), days.pId.nunique())
    for direction in np.vstack([np.eye(4), -np.eye(4)]):
        perturbed = estimates + direction * np.maximum(np.abs(estimates), 0.01) * 1e-3
        assert perturbed[2] < 0 or compute_deviance(*perturbed) > compute_deviance(
            *estimates
        )


@pytest.mark.parametrize(
    "ratings",
    [
        pytest.param(
            [("a", 1, 3), ("a", 2, 5), ("b", 1, 4), ("b", 2, 9)], id="one phase"
        ),
        pytest.param([("a", 1, 3), ("b", 11, 5), ("c", 2, 4)], id="one day each"),
        pytest.param(
            [("a", 1, 3), ("a", 11, 5), ("b", 1, 4), ("b", 11, 6)], id="no noise"
        ),
    ],
)
def test_mixed_model_is_null_without_unique_maximum(spark, tmp_path, ratings):
    source = make_study(
        tmp_path,
        survey_responses=[survey(p, "DAILY", n, score) for p, n, score in ratings],
        user_study_phases=[
            (p, f"PHASE_{n}", day(10 * n - 10), day(10 * n))
            for p in "abc"
            for n in (1, 2)
        ],
    )
    assert phase_mixed_model(spark, source).first()[:5] == (
        None,
        None,
        None,
        None,
        len(ratings),
    )


@pytest.mark.parametrize("study", ["awkward", "small_cohort"])
def test_imputation_matches_row_level_expectation_maximization(spark, request, study):
    source = request.getfixturevalue(study)
    days = expected(source, "daily_measures").set_index(["pId", "date"]).astype(float)
    missing = days.isna().to_numpy()
    imputed = days.fillna(days.mean()).to_numpy()
    mean = imputed.mean(axis=0)
    cov = np.diag(imputed.var(axis=0))
    for _ in range(500):
        cov_correction = np.zeros((3, 3))
        for mask in np.unique(missing, axis=0):
            rows = (missing == mask).all(axis=1)
            slopes = np.linalg.solve(cov[~mask][:, ~mask], cov[~mask][:, mask])
            imputed[np.ix_(rows, mask)] = (
                mean[mask] + (imputed[rows][:, ~mask] - mean[~mask]) @ slopes
            )
            conditional_cov = cov[mask][:, mask] - cov[mask][:, ~mask] @ slopes
            cov_correction[np.ix_(mask, mask)] += rows.mean() * conditional_cov
        mean = imputed.mean(axis=0)
        cov = np.cov(imputed.T, bias=True) + cov_correction

    result = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(missing_measure_imputation(spark, source))
    }
    assert result == {
        (*days.index[i], days.columns[j]): (
            3 - missing[i].sum(),
            pytest.approx(imputed[i, j]),
        )
        for i, j in np.argwhere(missing)
    }


@pytest.mark.parametrize(
    "sleep",
    [
        pytest.param(lambda n: 7, id="constant"),
        pytest.param(lambda n: n / 4, id="follows from steps"),
        pytest.param(lambda n: None, id="never measured"),
    ],
)
def test_imputation_is_null_when_fit_is_degenerate(spark, tmp_path, sleep):
    source = make_study(
        tmp_path,
        survey_responses=[survey("p", "DAILY", n, n * n % 11) for n in range(25)],
        fitbit_data=[
            row for n in range(5, 30) for row in worn("p", n, 100 * n, sleep(n))
        ],
    )
    assert {
        row.imputed for row in missing_measure_imputation(spark, source).collect()
    } == {None}


@pytest.mark.parametrize("study", ["awkward", "cohort"])
def test_adjusted_ratings_match_ridge_regression(spark, request, study):
    source = request.getfixturevalue(study)
    scores = expected(source, "activity_scores")
    activity_dummies = pd.get_dummies(scores.activityId)
    design = np.column_stack([activity_dummies, pd.get_dummies(scores.pId)]).astype(
        float
    )
    mean = scores.mean_score.mean()
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    offsets = np.linalg.solve(normal_matrix, design.T @ (scores.mean_score - mean))

    result = adjusted_activity_ratings(spark, source).orderBy("activityId").toPandas()
    scores_by_activity = scores.groupby("activityId").mean_score
    assert list(result.activityId) == list(activity_dummies.columns)
    assert list(result.n_participants) == list(scores_by_activity.size())
    assert list(result.raw_rating) == pytest.approx(list(scores_by_activity.mean()))
    assert list(result.adjusted_rating) == pytest.approx(
        mean + offsets[: len(result)], rel=1e-3
    )


def test_bootstrap_is_deterministic_and_close_to_normal_interval(
    spark, cohort, configure
):
    changes = expected(cohort, "phase_change").groupby("measure").change
    result = collect_sorted_rows(phase_effect_bootstrap(spark, cohort))
    assert len(result) == 3
    for measure, n, mean, ci_low, ci_high in result:
        group = changes.get_group(measure)
        assert (n, mean) == (len(group), pytest.approx(group.mean()))
        normal_ci = [mean - 1.96 * group.sem(), mean + 1.96 * group.sem()]
        assert [ci_low, ci_high] == pytest.approx(normal_ci, abs=0.5 * group.sem())

    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    rerun_result = collect_sorted_rows(phase_effect_bootstrap(spark, cohort))
    assert [row[3:] for row in rerun_result] == [row[3:] for row in result]


def test_bootstrap_interval_collapses_to_mean_for_single_participant(
    spark, hand_worked
):
    for row in phase_effect_bootstrap(spark, hand_worked).collect():
        assert row.ci_low == row.ci_high == row.mean_change


@pytest.mark.parametrize(
    ("study", "block_size", "share_of_best"),
    [("awkward", 512, 1.0), ("cohort", 16, 0.9)],
)
def test_peers_have_exact_jaccard_similarity_and_are_near_optimal(
    spark, request, study, block_size, share_of_best
):
    source = request.getfixturevalue(study)
    sets = (
        expected(source, "shared_activity_sets")
        .set_index("pId")
        .activities.map(set)
        .to_dict()
    )
    similarity = defaultdict(dict)
    for a, b in combinations(sets, 2):
        similarity[a][b] = similarity[b][a] = len(sets[a] & sets[b]) / len(
            sets[a] | sets[b]
        )

    result = similar_participants(spark, source, block_size=block_size).toPandas()
    assert set(result.pId) == set(sets)
    for participant, peers in result.sort_values("rank").groupby("pId"):
        scores = similarity[participant]
        assert list(peers["rank"]) == [1, 2, 3, 4, 5]
        assert list(peers.similarity) == [scores[peer] for peer in peers.peer_id]
        assert list(peers.peer_id) == sorted(
            set(peers.peer_id), key=lambda p: (-scores[p], p)
        )
    optimal_total = sum(
        sum(sorted(scores.values())[-5:]) for scores in similarity.values()
    )
    assert result.similarity.sum() >= share_of_best * optimal_total - 1e-9


def test_participants_with_identical_activity_sets_all_get_five_peers(spark, tmp_path):
    responses = [survey(str(p), "DAILY", 1) for p in range(100)]
    source = make_study(
        tmp_path,
        survey_responses=responses,
        survey_response_details=[(row[0], "a", 5) for row in responses],
        activities=[("a", "walk")],
    )
    result = similar_participants(spark, source, block_size=8).toPandas()
    assert list(result.groupby("pId").peer_id.nunique()) == [5] * 100


def test_single_participant_has_no_peers(spark, hand_worked):
    assert similar_participants(spark, hand_worked).count() == 0


def test_segments_converge_with_low_inertia(spark, cohort):
    result = (
        participant_segments(spark, cohort).toPandas().set_index("pId").sort_index()
    )
    means = (
        expected(cohort, "daily_measures")
        .drop(columns="date")
        .groupby("pId")
        .mean()
        .dropna()
    )
    assert result.drop(columns="segment").to_numpy() == pytest.approx(means.to_numpy())

    points = (means - means.mean()) / means.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) == result.segment) >= 0.98
    assert distances.min(axis=1).sum() <= 0.35 * points.size


@pytest.mark.parametrize("n_points", [1, 3, 5, 6])
def test_no_segment_is_empty_with_few_distinct_points(spark, tmp_path, n_points):
    ratings = [*range(n_points), *[0] * 30]
    source = make_study(
        tmp_path,
        survey_responses=[
            survey(str(p), "DAILY", 1, rating) for p, rating in enumerate(ratings)
        ],
        fitbit_data=[
            row for p in range(len(ratings)) for row in worn(str(p), 1, 5000, 7.1)
        ],
    )
    segments = {row.segment for row in participant_segments(spark, source).collect()}
    assert segments == set(range(min(n_points, 5)))


@pytest.mark.parametrize("study", ["awkward", "hand_worked", "cohort"])
def test_recommendations_are_unrated_ranked_and_beat_participant_mean(
    spark, request, study
):
    source = request.getfixturevalue(study)
    catalog_ids = set(
        run_sql(source, "FROM activities")["activityId"].drop_null().to_pylist()
    )
    scores = expected(source, "activity_scores")
    scores = scores[scores.activityId.isin(catalog_ids)].sort_values("activityId")
    result = activity_recommendations(spark, source).toPandas().sort_values("rank")
    assert result.predicted.between(0, 10).all()

    holdout_results = []
    for participant, rated in scores.groupby("pId"):
        rows = result[result.pId == participant]
        holdout = rows[rows["rank"] == 0]
        recommended = rows[rows["rank"] > 0]
        unrated = catalog_ids - set(rated.activityId)
        assert list(recommended["rank"]) == list(range(1, min(5, len(unrated)) + 1))
        assert (
            set(recommended.activityId) <= unrated and recommended.actual.isna().all()
        )
        sort_keys = list(zip(-recommended.predicted, recommended.activityId))
        assert sort_keys == sorted(set(sort_keys))
        assert len(holdout) == (len(rated) >= 5)
        for row in holdout.itertuples():
            middle = rated.iloc[math.ceil(len(rated) / 2) - 1]
            assert (row.activityId, row.actual) == (
                middle.activityId,
                middle.mean_score,
            )
            holdout_results.append(
                (row.actual, row.predicted, rated.mean_score.drop(middle.name).mean())
            )
    if study == "cohort":
        actual, predicted, participant_mean = np.array(holdout_results).T
        assert rmse(actual, predicted) <= 0.85 * rmse(actual, participant_mean)


def test_dropout_risk_meets_minimum_auc_on_test_set(spark, cohort):
    result = dropout_risk(spark, cohort).toPandas()
    cases = expected(cohort, "dropout_cases")
    test_set = cases[cases.startDate >= date(2024, 6, 1)]
    assert sorted(zip(result.pId, result.dropped)) == sorted(
        zip(test_set.pId, test_set.dropped)
    )
    assert result.risk.between(0, 1).all()
    dropped, retained = (
        result.risk[result.dropped == label].to_numpy() for label in (True, False)
    )
    assert np.mean(dropped[:, None] > retained) >= 0.7


def test_plan_model_beats_completion_rate_baseline(spark, cohort):
    result = plan_completion_model(spark, cohort).toPandas()
    cases = expected(cohort, "plan_cases")
    is_train = cases["date"] < CUTOFF
    assert sort_rows(result.drop(columns="probability").values) == sort_rows(
        cases[~is_train].values
    )
    assert result.probability.between(0, 1).all()
    baseline = rmse(result.completed, cases.completed[is_train].mean())
    assert rmse(result.completed, result.probability) ** 2 <= 0.96 * baseline**2


def test_forecast_beats_previous_rating_baseline(spark, cohort):
    result = goodness_forecast(spark, cohort).toPandas()
    days = expected(cohort, "day_ratings").sort_values("date")
    days = days.assign(previous_rating=days.groupby("pId").rating.shift()).dropna()
    test_set = days[days["date"] >= CUTOFF].astype({"previous_rating": int})
    assert sort_rows(result.drop(columns="forecast").values) == sort_rows(
        test_set.values
    )
    assert result.forecast.between(0, 10).all()
    baseline = rmse(result.rating, result.previous_rating)
    assert rmse(result.rating, result.forecast) <= 0.92 * baseline


@pytest.mark.parametrize(
    "cutoff", [day(-1), day(3)], ids=["nothing to learn", "little to learn"]
)
@pytest.mark.parametrize(
    ("job", "cases", "dated_by", "highest"),
    [
        (dropout_risk, "dropout_cases", "startDate", 1),
        (plan_completion_model, "plan_cases", "date", 1),
        (note_rating_model, "evening_notes", "date", 10),
    ],
)
def test_every_edge_case_gets_a_prediction(
    spark, awkward, cutoff, job, cases, dated_by, highest
):
    result = job(spark, awkward, cutoff=cutoff)
    *input_cols, prediction_col = result.columns
    sql = f"SELECT {', '.join(input_cols)} FROM ({load_statement(cases)}) WHERE {dated_by} >= '{cutoff}'"
    assert_matches_sql(result.select(input_cols), awkward, sql)
    assert all(0 <= row[prediction_col] <= highest for row in result.collect())


def test_dropout_risk_ignores_data_after_first_two_weeks(spark, cohort):
    study = read_study(spark, cohort)
    test_windows = get_valid_phase_windows(study.phases, [PHASE_1]).where(
        "startDate >= '2024-06-01'"
    )

    def truncate_to_two_weeks(df: DataFrame) -> DataFrame:
        filtered_df = df.join(test_windows, "pId", "left").where(
            "nvl(datediff(date, startDate), 0) < 14"
        )
        return filtered_df.select(df.columns)

    truncated = study.replace(
        survey_responses=truncate_to_two_weeks(study.responses),
        fitbit_data=truncate_to_two_weeks(study.readings),
    )
    baseline, result = (
        dict(dropout_risk(spark, s).drop("dropped").collect())
        for s in (study, truncated)
    )
    assert result == pytest.approx(baseline)


def test_predictions_do_not_leak_future_data(spark, awkward):
    study, today = read_study(spark, awkward), day(20)
    is_future = col("date") >= today
    evening_survey_ids = study.responses.where(is_future & ~is_planned()).select(
        "surveyId"
    )
    altered_study = study.replace(
        survey_responses=study.responses.withColumn(
            "goodnessScore",
            expr(f"if(date >= '{today}', 10 - goodnessScore, goodnessScore)"),
        ),
        survey_response_details=study.details.join(
            evening_survey_ids, "surveyId", "left_anti"
        ),
        fitbit_data=study.readings.where(~is_future),
    )
    for job, label_col in (
        (goodness_forecast, "rating"),
        (plan_completion_model, "completed"),
    ):
        baseline, result = (
            collect_sorted_rows(
                job(spark, source, cutoff=today)
                .where(col("date") == today)
                .drop(label_col)
            )
            for source in (study, altered_study)
        )
        assert baseline and [row[:-1] for row in baseline] == [
            row[:-1] for row in result
        ]
        assert [row[-1] for row in baseline] == pytest.approx(
            [row[-1] for row in result]
        )


def test_note_model_beats_mean_baseline_and_depends_only_on_text(spark, cohort):
    result = note_rating_model(spark, cohort).toPandas()
    notes = expected(cohort, "evening_notes")
    is_train = notes["date"] < CUTOFF
    assert len(result) == (~is_train).sum() and result.predicted.between(0, 10).all()
    rated = result.dropna(subset="goodness")
    baseline = rmse(rated.goodness, notes.goodness[is_train].mean())
    assert rmse(rated.goodness, rated.predicted) <= 0.87 * baseline

    unedited = notes.dropna(subset="surveyId").drop_duplicates("surveyId", keep=False)
    texts = result.merge(unedited[["surveyId", "note"]])
    assert (
        texts.groupby(texts.note.str.strip(" ").str.lower()).predicted.nunique().max()
        == 1
    )


def test_topic_model_recovers_two_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)
    topics = [
        ["garden", "seeds", "soil", "weeds"],
        ["piano", "scales", "chords", "songs"],
    ]
    source = make_study(
        tmp_path,
        user_study_phases=[(str(p), "PHASE_1", day(1), day(31)) for p in range(10)],
        survey_responses=[
            survey(
                str(p),
                "DAILY",
                day_number,
                5,
                "The " + " and ".join(rng.sample(topics[p % 2], 3)),
            )
            for p in range(10)
            for day_number in range(1, 35)
        ],
    )
    result = note_topics(spark, source, n_topics=2).toPandas()
    assert set(result.n_notes) == {30}
    assert list(result.groupby("pId").share.sum()) == pytest.approx([1] * 10)
    for participant, topic_shares in result.sort_values("share").groupby("pId"):
        dominant_topic = topic_shares.iloc[-1]
        assert dominant_topic.share > 0.75
        assert set(dominant_topic.top_words.split()[:4]) == set(
            topics[int(participant) % 2]
        )


def test_topic_model_keeps_notes_with_only_rare_words(spark, tmp_path):
    long_note = " ".join(map("".join, product("bcdfgh", repeat=6)))
    notes = [
        ("a", long_note),
        ("a", long_note),
        ("b", "zyx"),
        ("c", "123"),
        ("c", "zzz"),
    ]
    source = make_study(
        tmp_path,
        user_study_phases=[(p, "PHASE_1", day(0), day(9)) for p in "abc"],
        survey_responses=[survey(p, "DAILY", 1, 5, note) for p, note in notes],
    )
    result = (
        note_topics(spark, source, n_topics=2).groupBy("pId", "n_notes").sum("share")
    )
    assert collect_sorted_rows(result) == [
        (p, n, pytest.approx(1)) for p, n in (("a", 2), ("b", 1), ("c", 2))
    ]


def test_forecast_does_not_treat_very_high_step_counts_as_missing(spark, small_cohort):
    study = read_study(spark, small_cohort)

    def get_forecasts(steps_expr: str) -> list[float]:
        value = expr(f"if(fitbitDataType = 'steps', {steps_expr}, value)")
        altered_study = study.replace(
            fitbit_data=study.readings.withColumn("value", value)
        )
        return [
            row[-1]
            for row in collect_sorted_rows(goodness_forecast(spark, altered_study))
        ]

    assert get_forecasts("abs(value) + 50000") != pytest.approx(get_forecasts("NULL"))


def test_recommendations_are_personalized_for_rarely_rated_activities(spark, tmp_path):
    ratings = [(p, f"common{a}", 5) for p in range(12) for a in range(510)]
    for p in range(10):
        ratings += [
            (p, f"rare{a}", 10 * ((p + a) % 2)) for a in range(10 * (p < 2), 90)
        ]
    source = make_study(
        tmp_path,
        activities={(activity, None) for _, activity, _ in ratings},
        survey_responses=[survey(str(p), "DAILY", 1) for p in range(12)],
        survey_response_details=[(f"{p}_DAILY_1", *rating) for p, *rating in ratings],
    )
    recommended = activity_recommendations(spark, source).where(
        "rank > 0 AND pId IN ('0', '1')"
    )
    expected_rows = [(str(1 - a % 2), f"rare{a}") for a in range(10)]
    assert collect_sorted_rows(recommended.select("pId", "activityId")) == sort_rows(
        expected_rows
    )


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (dropout_risk, "linear.MAX_ITERATIONS"),
        (missing_measure_imputation, "imputation._MAX_STEPS"),
        (note_topics, "topics.MAX_PASSES"),
    ],
)
def test_fit_raises_when_not_converged(spark, small_cohort, monkeypatch, job, limit):
    monkeypatch.setattr(f"daybook.models.{limit}", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        job(spark, small_cohort)
