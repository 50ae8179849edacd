"""Study protocol constants: phases, survey kinds, rating scale and device measurements.

In phase 1 a participant answers one survey each evening. They then choose focus activities, and
in phase 2 they plan each morning and report each evening.
"""

from __future__ import annotations

from collections.abc import Iterable

PHASE_1 = "PHASE_1"
PHASE_2 = "PHASE_2"
PHASES = (PHASE_1, PHASE_2)

DAILY = "DAILY"
MORNING = "MORNING"
EVENING = "EVENING"
SURVEY_KINDS = (DAILY, MORNING, EVENING)
EXPECTED_SURVEY_KINDS = {PHASE_1: (DAILY,), PHASE_2: (MORNING, EVENING)}
# End-of-day survey kinds, which record the day's rating and completed activities.
EVENING_KINDS = (DAILY, EVENING)

MIN_RATING = 0
MAX_RATING = 10
MID_RATING = 5
UNANSWERED = -1

HEART_RATE = "heartrate"
STEPS = "steps"
SLEEP = "sleep"
WEARABLE_MEASURES = (STEPS, SLEEP)
DAILY_MEASURES = ("rating", STEPS, SLEEP)

# Grouping and join keys for each table grain.
PARTICIPANT_KEY = ["pId"]
DAY_KEY = ["pId", "date"]
PARTICIPANT_PHASE_KEY = ["pId", "phaseId"]
PHASE_DAY_KEY = ["pId", "phaseId", "date"]


def to_phase_ids(phase_numbers: Iterable[int]) -> tuple[str, ...]:
    """Convert phase numbers to the phase ids used in the tables."""
    requested = set(phase_numbers)
    if not requested or not requested <= {1, 2}:
        raise ValueError(f"a phase is 1 or 2, got {sorted(requested, key=str)}")
    return tuple(PHASES[number - 1] for number in sorted(requested))
