"""A pseudonymized external release, without ids, dates, free text or withdrawn participants."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, unhex

from daybook.operators.phases import IS_PHASE_DAY, phase_day, get_valid_phase_windows
from daybook.operators.ranking import number_rows
from daybook.operators.skew import broadcast_or_salted_join
from daybook.operators.surveys import join_details_to_surveys
from daybook.protocol import DAY_KEY
from daybook.session import materialize_as_table, resolve_output_folder
from daybook.sources.study import Source, Study, read_study
from daybook.sources.tables import replace_table

SECRET_ENV_VAR = "DAYBOOK_RELEASE_SECRET"
_HASH_BLOCK_BYTES = 64


def pseudonymize(participant: Column, secret: str) -> Column:
    """Return the HMAC-SHA-256 (RFC 2104) of an id, which can't be computed without the secret."""
    key = secret.encode()
    if len(key) > _HASH_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key.ljust(_HASH_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_key, participant.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def _build_observations(study: Study, phase_windows: DataFrame) -> DataFrame:
    """Union responses, readings and details, with one row per phase window they fall in."""
    day_cols = "position", "phaseId", "phase_day"

    def assign_phase_day(df: DataFrame) -> DataFrame:
        in_phase_df = broadcast_or_salted_join(df, phase_windows, ["pId"]).filter(
            IS_PHASE_DAY
        )
        return in_phase_df.withColumn("phase_day", phase_day())

    def to_release_schema(
        df: DataFrame, source: str, kind_col: str, value_col: str, activity_expr: str
    ) -> DataFrame:
        label_exprs = (
            f"'{source}' AS source",
            f"{kind_col} AS kind",
            f"string({activity_expr}) AS activity",
        )
        return df.selectExpr(*day_cols, *label_exprs, f"double({value_col}) AS value")

    surveys = assign_phase_day(study.responses.select("surveyId", *DAY_KEY, "sId"))
    surveys = surveys.select("surveyId", *day_cols, "sId").distinct()
    shared_ids = study.activities.selectExpr(
        "activityId", "activityId AS shared_id"
    ).distinct()
    details = join_details_to_surveys(
        broadcast_or_salted_join(study.details, shared_ids, ["activityId"], "left"),
        surveys,
    )
    return (
        to_release_schema(
            assign_phase_day(study.responses), "survey", "sId", "goodnessScore", "NULL"
        )
        .union(
            to_release_schema(
                assign_phase_day(study.readings),
                "reading",
                "fitbitDataType",
                "value",
                "NULL",
            )
        )
        .union(
            to_release_schema(
                details, "activity", "sId", "score", "nvl(shared_id, 'other')"
            )
        )
    )


def pseudonymous_study_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a pseudonymized release of consenting participants' ratings, activities and readings.

    Dates become days relative to the phase start, and user-defined activities become ``other``.
    The release is written to ``<output>/release``, and the key table mapping ``subject`` to
    ``pId`` to ``<output>/key``, which must stay with the study team.

    ``secret`` defaults to the ``DAYBOOK_RELEASE_SECRET`` environment variable. If neither is set,
    a random secret is generated and discarded, so the release can't be linked to any other.
    Spark's query plans and event logs contain values derived from the secret and must be
    protected like the key table.
    """
    study = read_study(spark, source)
    output_dir = resolve_output_folder(spark, output)
    secret = secret or os.environ.get(SECRET_ENV_VAR) or secrets.token_hex()
    consenting = study.roster.distinct().join(study.withdrawals, "pId", "left_anti")
    subjects = consenting.select(
        pseudonymize(col("pId"), secret).alias("subject"), "pId"
    )
    key_table = replace_table(subjects, f"{output_dir}/key")
    # Pseudonyms are long and don't compress, so shuffle the subject's position as a surrogate key.
    indexed_subjects, _ = number_rows(key_table, ["subject"])
    phase_windows = get_valid_phase_windows(study.phases).join(
        indexed_subjects.drop("subject"), "pId"
    )
    observations = _build_observations(study, materialize_as_table(phase_windows))
    release_df = observations.join(
        indexed_subjects.drop("pId").hint("shuffle_hash"), "position"
    )
    release_df = release_df.select("subject", *observations.drop("position").columns)
    # Sort so the files don't leak the source row order, which often follows the ids.
    return replace_table(
        release_df.sortWithinPartitions(release_df.columns), f"{output_dir}/release"
    )
