"""Diary tables formatted for reports: bulleted corrected names, whole numbers, heatmap colours."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from daybook.functions.colors import heat_color, palette_channels, scale_position
from daybook.functions.dates import day_abbrev
from daybook.functions.lists import bullet_list, null_if_empty, split_into_columns
from daybook.functions.numbers import format_whole
from daybook.functions.text import Replacements
from daybook.operators.activities import (
    ACTIVITY_LIST_COLUMNS,
    apply_name_corrections,
    load_replacement_rules,
)
from daybook.operators.phases import PHASE_NUMBER
from daybook.operators.runs import date_window_clause
from daybook.operators.surveys import (
    IS_MORNING,
    get_in_phase_survey_days,
    get_expected_surveys,
    join_on_day,
)
from daybook.plans.diaries import build_activity_lists, build_diary_days, diary_entries
from daybook.protocol import (
    DAY_KEY,
    MAX_RATING,
    MIN_RATING,
    PARTICIPANT_PHASE_KEY,
    PHASE_1,
    PHASE_2,
    PHASES,
    WEARABLE_MEASURES,
)
from daybook.sources.study import Source, Study, read_study

ACTIVITY_COLUMNS = ("activities_1", "activities_2", "activities_3")
COLORED_MEASURES = ("goodness", *WEARABLE_MEASURES)

# Each table's columns in report order, with their headings.
DISPLAY_LABELS = {
    PHASE_1: {
        "day": "Day",
        "date": "Date",
        "goodness": "Goodness",
        "activities_1": "Completed activities",
        "activities_2": "",
        "activities_3": "",
        "note": "Note",
        "steps": "Steps",
        "sleep": "Sleep",
    },
    PHASE_2: {
        "day": "Day",
        "date": "Date",
        "goodness": "Goodness",
        "planned_activities": "Planned activities",
        "completed_activities": "Completed activities",
        "morning_plan": "Morning plan",
        "evening_note": "Evening note",
        "steps": "Steps",
        "sleep": "Sleep",
    },
}


@dataclass(frozen=True)
class HeatPalettes:
    """Heatmap palettes for day ratings and device readings."""

    rating: str = "redyellowgreen"
    wearable: str = "indigo"

    def __post_init__(self) -> None:
        """Validate the palette names before any Spark job starts."""
        palette_channels(self.rating)
        palette_channels(self.wearable)

    def of(self, measure: str) -> str:
        """Return the palette name for ``measure``."""
        return self.wearable if measure in WEARABLE_MEASURES else self.rating


def with_day_number(days: DataFrame) -> DataFrame:
    """Add ``day_no``, the row number by date within each participant and phase."""
    return days.selectExpr(
        "*", f"row_number() {date_window_clause(PARTICIPANT_PHASE_KEY)} AS day_no"
    )


def with_heat_ranges(days: DataFrame) -> DataFrame:
    """Add the ``_low`` and ``_high`` bounds of each measure's colour scale to diary days.

    Ratings use the full scale; steps and sleep use the participant's own range in that phase.
    """
    phase_window = date_window_clause(
        PARTICIPANT_PHASE_KEY, "BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    bounds = [f"{MIN_RATING} AS goodness_low", f"{MAX_RATING} AS goodness_high"]
    for measure in WEARABLE_MEASURES:
        bounds.append(f"min({measure}_min) {phase_window} AS {measure}_low")
        bounds.append(f"max({measure}_max) {phase_window} AS {measure}_high")
    return days.selectExpr("*", *bounds)


def with_heat_colors(entries: DataFrame, palettes: HeatPalettes) -> DataFrame:
    """Add a ``_color`` column per measure, using the bounds from :func:`with_heat_ranges`."""
    positions, colors = {}, {}
    for measure in COLORED_MEASURES:
        positions[f"{measure}_position"] = scale_position(
            measure, f"{measure}_low", f"{measure}_high"
        )
        colors[f"{measure}_color"] = heat_color(
            f"{measure}_position", palettes.of(measure)
        )
    return entries.withColumns(positions).withColumns(colors)


def with_activity_cells(activity_lists: DataFrame, rules: Replacements) -> DataFrame:
    """Format each day's activity lists as bulleted cells for both phases' tables.

    A phase 1 column whose only name is an empty string stays blank, without a bullet.
    """
    cells = {
        **dict(
            zip(ACTIVITY_COLUMNS, split_into_columns("logged", len(ACTIVITY_COLUMNS)))
        ),
        "planned_activities": col("planned"),
        "completed_activities": col("completed"),
    }
    bullets = {name: bullet_list(name) for name in cells}
    for name in ACTIVITY_COLUMNS:
        bullets[name] = when(expr(f"{name} = array('')"), "").otherwise(bullets[name])
    return (
        activity_lists.withColumns(
            {
                name: apply_name_corrections(null_if_empty(name), rules)
                for name in ACTIVITY_LIST_COLUMNS
            }
        )
        .withColumns(cells)
        .withColumns(bullets)
        .drop(*ACTIVITY_LIST_COLUMNS)
    )


def with_display_values(entries: DataFrame) -> DataFrame:
    """Add the weekday and note columns, and format readings as whole numbers for display."""
    text_cols = {"day": day_abbrev("date"), "note": col("evening_note")}
    return entries.withColumns(
        text_cols | {name: format_whole(name) for name in WEARABLE_MEASURES}
    )


def display_columns(phase_id: str) -> list[Column]:
    """Return a phase's table columns in order, each with its heading as ``label`` metadata."""
    labels = DISPLAY_LABELS[phase_id]
    return [
        col(name).alias(name, metadata={"label": label})
        for name, label in labels.items()
    ]


def _build_diary_table(study: Study, phase_id: str) -> DataFrame:
    with diary_entries(study, phase_id) as expand_days:
        days = with_day_number(get_in_phase_survey_days(study, [phase_id]))
        cells = with_activity_cells(
            build_activity_lists(study, [phase_id]), load_replacement_rules(study)
        )
        entries = with_display_values(expand_days(join_on_day(days, cells)))
    return entries.select("pId", "day_no", *display_columns(phase_id))


def phase1_diary_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the phase 1 display table, with corrected activity names in three bulleted columns."""
    return _build_diary_table(read_study(spark, source), PHASE_1)


def phase2_diary_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the phase 2 display table, with corrected planned and completed names as bullets."""
    return _build_diary_table(read_study(spark, source), PHASE_2)


def diary_heat_colors(
    spark: SparkSession, source: Source, palettes: HeatPalettes = HeatPalettes()
) -> DataFrame:
    """Compute the heatmap colour of every distinct rating, steps and sleep cell in both diaries.

    Each measure is joined to its own values, which avoids a cross join of a day's readings.
    """
    study = read_study(spark, source)
    evenings = get_expected_surveys(study.responses).filter(f"NOT {IS_MORNING}")
    readings = study.readings.filter(col("fitbitDataType").isin(*WEARABLE_MEASURES))
    values = (
        readings.selectExpr(*DAY_KEY, "fitbitDataType AS series", "value")
        .union(evenings.select(*DAY_KEY, "phaseId", "goodness"))
        .distinct()
    )

    def build_cell_struct(measure: str) -> str:
        series = (
            f"if(n_worn > 0, '{measure}', NULL)"
            if measure in WEARABLE_MEASURES
            else "phaseId"
        )
        bounds = f"{measure}_low AS low, {measure}_high AS high"
        return f"struct('{measure}' AS measure, {series} AS series, {bounds})"

    cells = with_heat_ranges(build_diary_days(study, PHASES)).selectExpr(
        *DAY_KEY,
        f"{PHASE_NUMBER} AS phase",
        f"inline(array({', '.join(map(build_cell_struct, COLORED_MEASURES))}))",
    )
    color = when(col("measure") == "goodness", heat_color("position", palettes.rating))
    return (
        cells.join(values.hint("merge"), [*DAY_KEY, "series"], "left")
        .withColumn("position", scale_position("value", "low", "high"))
        .withColumn("color", color.otherwise(heat_color("position", palettes.wearable)))
        .select("pId", "phase", "date", "measure", "value", "position", "color")
    )
