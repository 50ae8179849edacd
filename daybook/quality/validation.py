"""Row-level validation of surveys and phase dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from daybook.functions.ratings import is_invalid_score
from daybook.functions.text import contains_interior
from daybook.operators.phases import IS_PHASE_DAY, phase_length, phase_schedule
from daybook.operators.skew import broadcast_or_salted_join
from daybook.operators.surveys import EXPECTED_PHASE
from daybook.protocol import PARTICIPANT_PHASE_KEY, PHASES, SURVEY_KINDS
from daybook.session import resolve_output_folder
from daybook.sources.study import Source, Study, read_study
from daybook.sources.tables import replace_table

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def with_rejection_reason(study: Study) -> DataFrame:
    """Return all responses with the first failed check as ``reason``, or null if all pass."""
    schedule_df = phase_schedule(study.phases).filter("n_rows = 1").dropna()
    responses_df = study.responses.withColumn("phaseId", expr(EXPECTED_PHASE))
    reason = (
        when(has_missing_key(), "missing_key")
        .when(~col("sId").isin(*SURVEY_KINDS), "unknown_kind")
        .when(is_invalid_score("goodnessScore"), "bad_rating")
        .when(~contains_interior("surveyId", col("sId")), "id_mismatch")
        .when(col("startDate").isNull(), "no_phase")
        .when(~expr(IS_PHASE_DAY), "outside_phase")
    )
    return broadcast_or_salted_join(
        responses_df, schedule_df, PARTICIPANT_PHASE_KEY, "left"
    ).select(*study.responses.columns, reason.alias("reason"))


def has_missing_key() -> Column:
    """Check whether a response has a null survey ID, participant ID, survey kind or date."""
    return expr("surveyId IS NULL OR pId IS NULL OR sId IS NULL OR date IS NULL")


def survey_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split the surveys into accepted and quarantined rows, and return the quarantined ones.

    A single pass writes both in full, as partitions ``verdict=accepted`` and ``verdict=quarantined``.
    """
    verdict = when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    checked_df = with_rejection_reason(read_study(spark, source)).withColumn(
        "verdict", verdict
    )
    stored_df = replace_table(
        checked_df, resolve_output_folder(spark, output), partition_by="verdict"
    )
    return stored_df.filter(col("verdict") == QUARANTINED).select(
        "surveyId", "pId", "sId", "date", "goodnessScore", "reason"
    )


def phase_schedule_check(spark: SparkSession, source: Source) -> DataFrame:
    """Flag phase dates that would cause a failed or empty report, in two rows per participant."""
    study = read_study(spark, source)
    roster_df = study.roster.select("pId", lit(True).alias("on_roster"))
    df = study.phases.unionByName(roster_df, allowMissingColumns=True).filter(
        "pId IS NOT NULL"
    )

    def summarize_phase(phase_id: str) -> Column:
        is_phase = col("phaseId") == phase_id
        n_rows = count_if(is_phase)
        start, end = (
            F.min(when(is_phase, col(bound))) for bound in ("startDate", "endDate")
        )
        failure_reason = (
            when(n_rows == 0, "missing")
            .when(n_rows > 1, "repeated")
            .when(start.isNull() | end.isNull(), "unbounded")
            .when(end <= start, "empty")
        )
        return struct(
            lit(phase_id).alias("phaseId"),
            n_rows.alias("n_rows"),
            start.alias("startDate"),
            end.alias("endDate"),
            failure_reason.alias("fault"),
        )

    participants_df = df.groupBy("pId").agg(
        (count("on_roster") > 0).alias("on_roster"),
        *(
            summarize_phase(phase_id).alias(name)
            for name, phase_id in zip(("one", "two"), PHASES)
        ),
    )
    has_overlap = expr(
        "one.fault IS NULL AND two.fault IS NULL"
        " AND one.startDate < two.endDate AND two.startDate < one.endDate"
    )
    phases_df = participants_df.select(
        "pId", "on_roster", has_overlap.alias("overlap"), inline(array("one", "two"))
    )
    return phases_df.select(
        *PARTICIPANT_PHASE_KEY,
        "on_roster",
        "n_rows",
        coalesce("fault", when(col("overlap"), "overlap").otherwise("ok")).alias(
            "status"
        ),
        when(col("fault").isNull(), phase_length()).alias("n_days"),
    )
