"""Exactly-once ingestion of survey responses into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, unix_date

from daybook.quality.validation import has_missing_key
from daybook.session import resolve_output_folder
from daybook.sources.tables import AppendTable
from daybook.streaming.runner import Pace, read_stream, run_micro_batches


def _get_new_rows(incoming_df: DataFrame, landing_table: AppendTable) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not already in the landing table."""
    existing_df = landing_table.read(near=incoming_df)
    join_condition = [
        incoming_df[name].eqNullSafe(existing_df[name]) for name in incoming_df.columns
    ]
    return incoming_df.distinct().join(existing_df, join_condition, "left_anti")


def stream_survey_landing(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate and append survey rows, quarantining those with a missing key.

    Exact duplicates are dropped even across batches; every edited version of a survey is kept.
    A duplicate has the same arrival time as its original, so the table is partitioned by arrival
    day and each batch reads only the partitions for its own days.
    """
    output_dir = resolve_output_folder(spark, output)
    responses = read_stream(spark, source, "survey_responses", pace)
    arrival_day = unix_date(to_date("receivedAt"))
    landing_table = AppendTable(
        spark, f"{output_dir}/landed", responses.schema, ["surveyId"], arrival_day
    )
    quarantine_table = AppendTable(spark, f"{output_dir}/quarantine", responses.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with quarantine_table.appending(
            batch_df.filter(has_missing_key()), f"batch-{batch_id}"
        ):
            landing_table.append(
                _get_new_rows(batch_df.filter(~has_missing_key()), landing_table)
            )
        landing_table.compact(pace.batches_per_compaction)

    run_micro_batches(responses, output_dir, pace, append_batch)
    return landing_table.read()
