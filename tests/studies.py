"""Small study datasets for tests. All participants, notes and readings are synthetic."""

from __future__ import annotations

import random

from tests.helpers import at, day, reading, survey

# One participant with hand-computed expected results, and one whose phase has no end date.
HANDCRAFTED_TABLES = {
    "report_roster": [("101",), ("007",)],
    "user_study_phases": [
        ("101", "PHASE_1", day(1), day(8)),
        ("101", "PHASE_2", day(8), day(15)),
        ("007", "PHASE_1", day(1), None),
    ],
    "activities": [
        ("a1", "walk"),
        ("a2", "Garden Work"),
        ("a3", "errands (bank, post)"),
    ],
    "user_activities": [("u1", " ride Atv ")],
    "activity_replacements": [(2, "n work", "ning"), (1, "Work", "work")],
    "survey_responses": [
        survey("101", "DAILY", 1, 8, "  felt OK "),
        survey("101", "DAILY", 2, -1),
        survey("101", "DAILY", 3, 9, ""),
        survey("101", "DAILY", 5, 9, "fine"),
        survey("101", "DAILY", 8, 5, "too late"),
        survey("101", "MORNING", 8, None, "go outside"),
        survey("101", "EVENING", 8, 7, "done"),
        survey("101", "MORNING", 9),
        survey("101", "EVENING", 9, -1),
        survey("101", "MORNING", 10, None, "rest"),
        survey("101", "EVENING", 11, 4),
        survey("007", "DAILY", 1, 6),
    ],
    "survey_response_details": [
        ("101_DAILY_1", "a1", 6),
        ("101_DAILY_1", "a2", 7),
        ("101_DAILY_2", "a1", 6),
        ("101_DAILY_2", "a1", -1),
        ("101_DAILY_3", "u1", 6),
        ("101_DAILY_5", "a1", -1),
        ("101_DAILY_5", "zz", -1),
        ("101_DAILY_8", "a1", 10),
        ("101_MORNING_8", "a1", -1),
        ("101_MORNING_8", "a1", -1),
        ("101_MORNING_8", "a3", -1),
        ("101_EVENING_8", "a1", 8),
        ("101_MORNING_10", "zz", -1),
        ("101_EVENING_11", "a2", 5),
    ],
    "fitbit_data": [
        reading("101", 1, "heartrate", 70),
        reading("101", 1, "steps", 10000),
        reading("101", 1, "sleep", 6),
        reading("101", 2, "heartrate", 0),
        reading("101", 2, "steps", 500),
        reading("101", 3, "heartrate", 65),
        reading("101", 3, "steps", 2001),
        reading("101", 3, "sleep", 7),
        reading("101", 4, "heartrate", 72),
        reading("101", 4, "steps", 9999),
        reading("101", 8, "heartrate", 60),
        reading("101", 8, "steps", 4000),
    ],
    "user_activity_preferences": [
        ("101_PHASE_2", "a1"),
        ("101_PHASE_2", "a1"),
        ("101_PHASE_2", "a2"),
        ("101_PHASE_2", "zz"),
        ("101_PHASE_1", "u1"),
    ],
}

EDGE_CASE_IDS = [
    "101",
    "0103",
    "103",
    "a_b\"c'",
    "../site b/1",
    "süd=7%",
    "",
    "x_PHASE_2",
    "é" * 120,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "NULL",
    "  felt OK ",
    'said "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    "\ttab",
    "one\ntwo\r\nthree\r",
    "#<script>alert(1)</script> & more",
    "élan 今日は 🙂",
    "long " * 5_000,
]
EDGE_CASE_NAMES = [
    "walk",
    "Walk",
    " WALK ",
    "walks",
    "talks",
    "tea, jam",
    "élan",
    "<b>big</b>",
    "",
    None,
]
WITHDRAWN_IDS = ["0103", "0103", "süd=7%", "twice 1", " 103", "unknown", None]
EDGE_CASE_RULES = [(3, "$1k", "[a+]"), (1, "al", "$1"), (7, "Tea,", ""), (9, ".", "?")]


def _make_schedules(rng: random.Random, participants: list[str]) -> list[tuple]:
    phases = []
    for participant in participants:
        phase1_end = rng.randint(10, 14)
        phases += [
            (participant, "PHASE_1", day(rng.randint(1, 3)), day(phase1_end)),
            (
                participant,
                "PHASE_2",
                day(phase1_end + rng.randint(-3, 1)),
                day(rng.randint(24, 40)),
            ),
        ]
    return phases + [
        ("twice 1", "PHASE_1", day(1), day(9)),
        ("twice 2", "PHASE_2", day(9), None),
        ("open", "PHASE_1", day(1), None),
        ("backwards", "PHASE_1", day(9), day(2)),
        ("silent", "PHASE_2", day(2), day(20)),
        ("101", "ONBOARDING", day(0), day(1)),
        (None, "PHASE_1", day(1), day(9)),
    ]


def _inject_duplicates_and_nulls(
    rng: random.Random, rows: list[tuple], n_nullable: int
) -> list[tuple]:
    """Add duplicates, copies with one null and a row with all nullable fields null, then shuffle."""
    extra_rows = [(None,) * n_nullable + rows[0][n_nullable:]]
    for row in rng.choices(rows, k=len(rows) // 6 + 2):
        null_index = rng.randrange(2 * n_nullable)
        extra_rows.append(
            row[:null_index] + (None,) + row[null_index + 1 :]
            if null_index < n_nullable
            else row
        )
    return rng.sample(rows + extra_rows, len(rows) + len(extra_rows))


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with many nulls, duplicates, ties, phase overlaps and unusual IDs and texts."""
    rng = random.Random(seed)
    participants = [*EDGE_CASE_IDS, "twice 1", "twice 2"]
    activity_ids = [f"a{i}" for i in range(12)]
    responses, details, readings = [], [], []
    for participant in [*participants, "open", "backwards", "stranger"]:
        for day_number in range(28):
            scheduled_types = ["DAILY"] if day_number < 12 else ["MORNING", "EVENING"]
            extra_types = rng.choices(
                ["DAILY", "MORNING", "EVENING", "daily", "WEEKLY"], k=2
            )
            survey_types = [t for t in scheduled_types if rng.random() < 0.8]
            for record_type in survey_types + [
                t for t in extra_types if rng.random() < 0.15
            ]:
                malformed_ids = [
                    f"{record_type}_{day_number}",
                    f"{day_number}{record_type}",
                    f"xMORNING\nEVENING{day_number}",
                ]
                row = survey(
                    participant,
                    record_type,
                    day_number,
                    rng.choice([*range(-1, 11), 0, 1, 2, 3, -1, -2, 77, None]),
                    rng.choice(EDGE_CASE_TEXTS),
                    at(day_number + rng.choice([0, 0, 0, 1, 100, 250])),
                    rng.choice(malformed_ids) if rng.random() < 0.1 else None,
                )
                responses.append(row)
                for activity in rng.choices(
                    activity_ids, range(12, 0, -1), k=rng.randint(0, 6)
                ):
                    details.append(
                        (row[0], activity, rng.choice([*range(-1, 11), -1, -3, 12]))
                    )
            values_by_type = {
                "heartrate": [60.0, 70.0, 80.0, 0.0, -1.0],
                "steps": [
                    *(rng.randrange(8_000, 20_000) / 2 for _ in range(9)),
                    1_234_567.0,
                ],
                "sleep": [rng.randrange(24, 36) / 4, 6.5, 7.5, 30.0, -0.25],
                "Steps": [5.0],
            }
            for record_type, choices in values_by_type.items():
                for value in rng.choices(choices, k=rng.choice([0, 1, 1, 1, 1, 2, 3])):
                    received_at = at(day_number + rng.choice([1, 1, 1, 2, 120, 230]))
                    readings.append(
                        reading(
                            participant, day_number, record_type, value, received_at
                        )
                    )
    preferences = [
        (
            participant
            + rng.choice(["_PHASE_2", "_PHASE_2", "_PHASE_1", "_phase_2", ""]),
            activity,
        )
        for participant in participants
        for activity in rng.choices(activity_ids, k=8)
    ]
    roster = [*participants, "101", "open", "nobody"]
    return {
        "survey_responses": _inject_duplicates_and_nulls(rng, responses, 6),
        "survey_response_details": _inject_duplicates_and_nulls(
            rng, [*details, ("lost", "a1", 5)], 3
        ),
        "fitbit_data": _inject_duplicates_and_nulls(rng, readings, 4),
        "user_study_phases": _make_schedules(rng, participants),
        "activities": _inject_duplicates_and_nulls(
            rng, list(zip(activity_ids[:7], EDGE_CASE_NAMES)), 2
        ),
        "user_activities": _inject_duplicates_and_nulls(
            rng, list(zip(activity_ids[4:11], EDGE_CASE_NAMES[3:])), 2
        ),
        "user_activity_preferences": _inject_duplicates_and_nulls(rng, preferences, 2),
        "report_roster": [
            (participant,) for participant in roster if participant != "x_PHASE_2"
        ],
        "activity_replacements": EDGE_CASE_RULES,
        "consent_withdrawals": [
            (*request, at(20)) for request in enumerate(WITHDRAWN_IDS)
        ],
    }
