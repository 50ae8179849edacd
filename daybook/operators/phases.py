"""Per-participant phase date ranges and the filters based on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff

from daybook.functions.formulas import sql_literals, named_exprs
from daybook.operators.skew import adaptive_skew_join
from daybook.protocol import PARTICIPANT_PHASE_KEY, PHASE_1, PHASES

IS_PHASE_1 = f"(phaseId = '{PHASE_1}')"
PHASE_NUMBER = f"if({IS_PHASE_1}, 1, 2)"
# ``endDate`` is exclusive: it is the first day after the phase.
IS_PHASE_DAY = "(startDate <= date AND date < endDate)"


def cross_join_phases(df: DataFrame, phase_ids: Sequence[str]) -> DataFrame:
    """Repeat every row for each ``phaseId``."""
    return df.selectExpr("*", f"explode(array({sql_literals(phase_ids)})) AS phaseId")


def phase_schedule(phases: DataFrame, phase_ids: Sequence[str] = PHASES) -> DataFrame:
    """Return one row per participant and phase, with its dates and source row count."""
    return (
        phases.filter(f"pId IS NOT NULL AND phaseId IN ({sql_literals(phase_ids)})")
        .groupBy(PARTICIPANT_PHASE_KEY)
        .agg(
            *named_exprs(
                n_rows="count(*)", startDate="min(startDate)", endDate="min(endDate)"
            )
        )
    )


def get_valid_phase_windows(
    phases: DataFrame, phase_ids: Sequence[str] = PHASES
) -> DataFrame:
    """Return the phases that are listed exactly once, have both dates, and end after they start."""
    schedule = phase_schedule(phases, phase_ids)
    return schedule.filter("n_rows = 1 AND startDate < endDate").drop("n_rows")


def get_duplicate_phases(
    phases: DataFrame, phase_ids: Sequence[str] = PHASES
) -> DataFrame:
    """Return phases listed more than once. Their dates are ambiguous, so they can't be reported."""
    return (
        phase_schedule(phases, phase_ids)
        .filter("n_rows > 1")
        .drop("startDate", "endDate")
    )


def phase_day(date_col: str = "date") -> Column:
    """Return the day number within the phase, where ``startDate`` is day 1."""
    return datediff(date_col, "startDate") + 1


def phase_length() -> Column:
    """Return the number of days in the phase."""
    return datediff("endDate", "startDate")


def filter_to_phase_windows(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep rows dated within one of their participant's phases, adding that phase and its dates.

    If ``df`` has a ``phaseId`` column, each row is matched against that phase only. Otherwise a row
    appears once for each phase that contains its date.
    """
    join_keys = PARTICIPANT_PHASE_KEY if "phaseId" in df.columns else ["pId"]
    return adaptive_skew_join(df, windows, join_keys).filter(IS_PHASE_DAY)


def phase_calendar(windows: DataFrame) -> DataFrame:
    """Explode each phase window into one row per day."""
    return windows.selectExpr(
        "*", "explode(sequence(startDate, date_sub(endDate, 1))) AS date"
    )
