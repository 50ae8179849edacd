"""Filters, daily aggregates and joins for survey responses and their activity details."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame

from daybook.functions.formulas import named_exprs
from daybook.functions.ratings import is_valid_rating, latest_rating
from daybook.functions.text import contains_interior
from daybook.operators.phases import (
    IS_PHASE_1,
    cross_join_phases,
    filter_to_phase_windows,
    get_valid_phase_windows,
)
from daybook.operators.skew import adaptive_skew_join, deduplicate_with_counts
from daybook.protocol import (
    DAILY,
    DAY_KEY,
    EXPECTED_SURVEY_KINDS,
    EVENING,
    EVENING_KINDS,
    MORNING,
    PHASE_1,
    PHASE_2,
    PHASE_DAY_KEY,
    PHASES,
    UNANSWERED,
)
from daybook.sources.study import Study

IS_MORNING = f"(sId = '{MORNING}')"
# The phase in which a response's survey kind is expected.
EXPECTED_PHASE = f"if(sId = '{DAILY}', '{PHASE_1}', '{PHASE_2}')"

_SURVEY_AGGREGATES = {
    "n_mornings": f"count_if({IS_MORNING})",
    "n_evenings": f"count_if(NOT {IS_MORNING})",
    "n_unanswered": f"count_if(goodness = {UNANSWERED})",
    "goodness_count": "count(goodness)",
    "goodness_total": "sum(goodness)",
}


def drop_null_day_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null participant id or date."""
    return df.filter("pId IS NOT NULL AND date IS NOT NULL")


def filter_survey_kind(responses: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Keep responses of the given kinds. Matching is case-sensitive: ``daily`` is not ``DAILY``."""
    return responses.filter(responses["sId"].isin(*kinds))


def get_expected_surveys(
    responses: DataFrame, phase_ids: Sequence[str] = PHASES
) -> DataFrame:
    """Return responses of the kinds expected in the phases, adding ``phaseId`` and ``goodness``.

    ``goodness`` is the day rating as shown in the diary. Phase 1 keeps the sentinel value for an
    unanswered rating and even includes it in averages; phase 2 replaces it with null. Morning
    surveys have no day rating.
    """
    kinds = [kind for phase_id in phase_ids for kind in EXPECTED_SURVEY_KINDS[phase_id]]
    is_rating_shown = (
        f"sId = '{DAILY}' OR (sId = '{EVENING}' AND goodnessScore != {UNANSWERED})"
    )
    return filter_survey_kind(drop_null_day_keys(responses), kinds).selectExpr(
        "*",
        f"{EXPECTED_PHASE} AS phaseId",
        f"if({is_rating_shown}, goodnessScore, NULL) AS goodness",
    )


def aggregate_survey_days(
    responses: DataFrame, phase_ids: Sequence[str] = PHASES
) -> DataFrame:
    """Aggregate expected surveys by participant, phase and date, without filtering on phase dates.

    The single daily survey in phase 1 counts as an evening survey. A day is ``complete`` when it has
    every survey expected in its phase.
    """
    # Aggregate each phase into its own columns so the shuffle is by day, like the other daily tables.
    per_phase_aggs, unpivot_exprs = {}, {}
    for name, agg_expr in _SURVEY_AGGREGATES.items():
        per_phase_aggs |= {
            f"{name}_{p}": f"{agg_expr} FILTER (WHERE phaseId = '{p}')"
            for p in phase_ids
        }
        cases = " ".join(f"WHEN '{p}' THEN {name}_{p}" for p in phase_ids)
        unpivot_exprs[name] = f"CASE phaseId {cases} END"
    days = (
        get_expected_surveys(responses, phase_ids)
        .groupBy(DAY_KEY)
        .agg(*named_exprs(**per_phase_aggs))
    )
    return (
        cross_join_phases(days, phase_ids)
        .select(*PHASE_DAY_KEY, *named_exprs(**unpivot_exprs))
        .filter("n_mornings + n_evenings > 0")
        .selectExpr(
            "*", f"n_evenings > 0 AND ({IS_PHASE_1} OR n_mornings > 0) AS complete"
        )
    )


def get_in_phase_survey_days(
    study: Study, phase_ids: Sequence[str] = PHASES
) -> DataFrame:
    """Return the :func:`aggregate_survey_days` rows within their phase, with the phase's dates."""
    windows = get_valid_phase_windows(study.phases, phase_ids)
    return filter_to_phase_windows(
        aggregate_survey_days(study.responses, phase_ids), windows
    )


def day_ratings(
    responses: DataFrame, kinds: Sequence[str] = EVENING_KINDS
) -> DataFrame:
    """Return the latest valid ``rating`` received for each participant and rated day."""
    rated_responses = filter_survey_kind(drop_null_day_keys(responses), kinds).filter(
        is_valid_rating("goodnessScore")
    )
    return rated_responses.groupBy(DAY_KEY).agg(latest_rating().alias("rating"))


def is_planned() -> Column:
    """Return whether a survey's activities are planned, based on ``surveyId`` rather than ``sId``."""
    return contains_interior("surveyId", MORNING)


def is_completed() -> Column:
    """Return whether a survey's activities were reported as completed in a phase 2 evening survey."""
    return contains_interior("surveyId", EVENING)


def filter_detail_kind(
    df: DataFrame, kinds: Sequence[str] = (MORNING, EVENING)
) -> DataFrame:
    """Keep rows whose ``surveyId`` marks them as planned (morning) or completed (evening)."""
    return df.filter(
        reduce(or_, (contains_interior("surveyId", kind) for kind in kinds))
    )


def get_survey_keys(responses: DataFrame) -> DataFrame:
    """Return each distinct ``surveyId``, participant and date, with its row count in ``copies``."""
    return deduplicate_with_counts(
        drop_null_day_keys(responses)
        .filter("surveyId IS NOT NULL")
        .select("surveyId", *DAY_KEY)
    )


def join_surveys_to_days(surveys: DataFrame, days: DataFrame) -> DataFrame:
    """Inner join surveys to ``days``, which must be unique by day key."""
    return adaptive_skew_join(surveys, days.hint("merge"), DAY_KEY)


def join_details_to_surveys(
    details: DataFrame, surveys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join activity details to their surveys on ``surveyId``.

    Both sides grow with the study, but compress so well that Spark would underestimate their size
    and broadcast one. A sort-merge join can spill to disk, and AQE splits a skewed survey id.
    """
    return details.join(surveys.hint("merge"), "surveyId", how)


def join_on_day(spine: DataFrame, *daily_dfs: DataFrame) -> DataFrame:
    """Left join each DataFrame to ``spine`` on the day key. All joins share one partitioning."""
    for daily_df in daily_dfs:
        spine = spine.join(daily_df.hint("merge"), DAY_KEY, "left")
    return spine
