"""Survey adherence, retention and device wear metrics.

Responses and readings are first aggregated to one row per day, so later group and window sizes
are bounded by the number of calendar days, regardless of a participant's raw row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    expr,
    lag,
    lit,
    product,
    row_number,
    trunc,
    try_divide,
    when,
)

from daybook.functions.dates import month_label
from daybook.functions.formulas import named_exprs
from daybook.functions.ratings import rating_or_null
from daybook.functions.text import has_text
from daybook.operators.activities import phase_preferences
from daybook.operators.phases import (
    IS_PHASE_1,
    filter_to_phase_windows,
    phase_day,
    phase_length,
    get_valid_phase_windows,
)
from daybook.operators.runs import aggregate_runs, assign_run_ids
from daybook.operators.surveys import (
    get_in_phase_survey_days,
    get_expected_surveys,
    filter_survey_kind,
    join_on_day,
    drop_null_day_keys,
)
from daybook.operators.wearables import aggregate_daily_readings
from daybook.protocol import DAY_KEY, PARTICIPANT_PHASE_KEY, SURVEY_KINDS, UNANSWERED
from daybook.sources.study import Source, Study, read_study

ALL = "ALL"


def _phase_progress(study: Study) -> DataFrame:
    """Return answered and complete day counts and the last response date per non-empty phase."""
    response_stats = (
        get_in_phase_survey_days(study)
        .groupBy(PARTICIPANT_PHASE_KEY)
        .agg(
            count("*").cast("int").alias("n_answered_days"),
            count_if("complete").cast("int").alias("n_complete_days"),
            F.max("date").alias("last_answered"),
        )
    )
    progress = (
        get_valid_phase_windows(study.phases)
        .join(response_stats, PARTICIPANT_PHASE_KEY, "left")
        .fillna(0)
    )
    return progress.withColumn("n_days", phase_length())


def completion_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank runs of consecutive complete survey days by length within each participant and phase."""
    complete_days = get_in_phase_survey_days(read_study(spark, source)).filter(
        "complete"
    )
    runs = aggregate_runs(
        assign_run_ids(complete_days, PARTICIPANT_PHASE_KEY, "complete"),
        PARTICIPANT_PHASE_KEY,
    )
    rank_window = Window.partitionBy(PARTICIPANT_PHASE_KEY).orderBy(
        desc("n_days"), "start_date"
    )
    return runs.withColumn("streak_rank", row_number().over(rank_window))


def survey_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """Compare answered and complete days with expected days for each participant and phase."""
    return _phase_progress(read_study(spark, source)).selectExpr(
        *PARTICIPANT_PHASE_KEY,
        "n_days",
        "n_answered_days",
        "n_complete_days",
        "n_complete_days / n_days AS adherence",
        "last_answered",
    )


def missed_survey_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date ranges in each phase during which a participant answered no surveys.

    Each gap is derived from the answered day or phase end that follows it, which avoids
    generating a row for every missed day.
    """
    study = read_study(spark, source)
    phase_ends = get_valid_phase_windows(study.phases).withColumn(
        "date", col("endDate")
    )
    boundaries = (
        get_in_phase_survey_days(study).select(phase_ends.columns).union(phase_ends)
    )
    previous_date = lag("date").over(
        Window.partitionBy(PARTICIPANT_PHASE_KEY).orderBy("date")
    )
    return (
        boundaries.withColumn(
            "start_date", coalesce(date_add(previous_date, 1), "startDate")
        )
        .filter("start_date < date")
        .selectExpr(
            *PARTICIPANT_PHASE_KEY,
            "start_date",
            "date_sub(date, 1) AS end_date",
            "datediff(date, start_date) AS n_days",
            "date < endDate AS resumed",
        )
    )


def retention_curve(
    spark: SparkSession, source: Source, inactive_days: int = 7
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of participant retention by phase day.

    Participants with no response for at least the last ``inactive_days`` days of a phase count as
    dropouts. All others are censored at their last response.
    """
    is_dropout = col("n_days") - col("duration") >= inactive_days
    durations = (
        _phase_progress(read_study(spark, source))
        .withColumn("duration", coalesce(phase_day("last_answered"), lit(0)))
        .groupBy("phaseId", "duration")
        .agg(
            count_if(is_dropout).alias("n_dropouts"),
            count_if(~is_dropout).alias("n_censored"),
        )
    )
    by_phase = Window.partitionBy("phaseId")
    at_risk = F.sum(expr("n_dropouts + n_censored")).over(
        by_phase.orderBy(desc("duration"))
    )
    retention = product(expr("1 - n_dropouts / n_at_risk")).over(
        by_phase.orderBy("duration")
    )
    return durations.select(
        "phaseId", "duration", at_risk.alias("n_at_risk"), "n_dropouts", "n_censored"
    ).withColumn("retention", retention)


def study_funnel(spark: SparkSession, source: Source, final_days: int = 7) -> DataFrame:
    """Count participants at each funnel step, from enrolment to finishing, by start month."""
    study = read_study(spark, source)
    is_phase_1 = expr(IS_PHASE_1)
    has_response = col("last_answered").isNotNull()
    is_retained = col("last_answered") >= date_sub("endDate", final_days)
    preference_flags = (
        phase_preferences(study.preferences)
        .groupBy("pId")
        .agg(lit(True).alias("chose"))
    )
    participants = (
        _phase_progress(study)
        .groupBy("pId")
        .agg(
            F.max(when(is_phase_1, trunc("startDate", "month"))).alias("start_month"),
            bool_or(is_phase_1).alias("enrolled"),
            bool_or(is_phase_1 & has_response).alias("answered_phase1"),
            bool_or(~is_phase_1 & has_response).alias("answered_phase2"),
            bool_or(~is_phase_1 & is_retained).alias("finished"),
        )
        .filter("enrolled")
        .join(preference_flags, "pId", "left")
    )
    reached_step, step_counts = lit(True), []
    for step in ("enrolled", "answered_phase1", "chose", "answered_phase2", "finished"):
        reached_step = reached_step & col(step)
        step_counts.append(count_if(reached_step).alias(f"n_{step}"))
    return participants.groupBy("start_month").agg(*step_counts)


def wear_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize device wear per participant and phase, counting worn days with missing data."""
    study = read_study(spark, source)
    phase_windows = get_valid_phase_windows(study.phases)
    survey_flags = named_exprs(
        has_daily=f"bool_or({IS_PHASE_1})", has_other=f"bool_or(NOT {IS_PHASE_1})"
    )
    survey_days = (
        get_expected_surveys(study.responses).groupBy(DAY_KEY).agg(*survey_flags)
    )
    conditions = {
        "n_worn": "n_worn > 0",
        "n_worn_unsurveyed": f"n_worn > 0 AND if({IS_PHASE_1}, has_daily, has_other) IS NOT TRUE",
        "n_worn_without_sleep": "n_worn > 0 AND sleep_count = 0",
        "n_unworn_with_steps": "n_worn = 0 AND steps_max > 0",
    }
    counts = (
        filter_to_phase_windows(
            join_on_day(aggregate_daily_readings(study.readings), survey_days),
            phase_windows,
        )
        .groupBy(PARTICIPANT_PHASE_KEY)
        .agg(
            *(
                expr(f"int(count_if({condition})) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return (
        phase_windows.select(*PARTICIPANT_PHASE_KEY, phase_length().alias("n_days"))
        .join(counts, PARTICIPANT_PHASE_KEY, "left")
        .fillna(0)
        .withColumn("wear_rate", col("n_worn") / col("n_days"))
    )


def monthly_survey_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Report survey and participant counts and mean rating by month and kind, with subtotals."""
    responses = filter_survey_kind(
        drop_null_day_keys(read_study(spark, source).responses), SURVEY_KINDS
    )
    rating = rating_or_null("goodnessScore")
    per_participant = responses.groupBy(
        trunc("date", "month").alias("first_day"), "sId", "pId"
    ).agg(
        count("*").alias("n_rows"),
        count_if(col("goodnessScore") == UNANSWERED).alias("n_unanswered"),
        count_if(has_text("note")).alias("n_with_note"),
        F.sum(rating).alias("rating_total"),
        count(rating).alias("rating_count"),
    )
    totals = per_participant.cube("first_day", "sId").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("pId").alias("n_participants"),
        F.sum("n_unanswered").alias("n_unanswered"),
        F.sum("n_with_note").alias("n_with_note"),
        try_divide(F.sum("rating_total"), F.sum("rating_count")).alias("mean_goodness"),
    )
    return totals.select(
        coalesce(month_label("first_day"), lit(ALL)).alias("month"),
        coalesce("sId", lit(ALL)).alias("kind"),
        *totals.columns[2:],
    )
