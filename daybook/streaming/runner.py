"""Helpers for reading a table as a file stream and writing its micro-batches to a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.dates import month_number
from daybook.protocol import DAY_KEY
from daybook.sources.schemas import SCHEMAS
from daybook.sources.study import table_path
from daybook.sources.tables import KeyedTable, create_empty_table

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger interval, micro-batch size and compaction frequency for a stream.

    Without an ``interval``, such as ``"5 minutes"``, the stream processes all available files and
    stops; the next call with the same output directory resumes from the checkpoint.
    """

    interval: str | None = None
    files_per_batch: int = 1_000
    batches_per_compaction: int = 16


def read_stream(
    spark: SparkSession, source: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    # A glob pattern lets the path refer to either a single file or a directory.
    path_glob = table_path(source, f"{{{table}}}")
    # By default Spark would skip a new file whose timestamp is a week older than the newest.
    options = {
        "maxFilesPerTrigger": trigger_config.files_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path_glob)


def run_micro_batches(
    stream_df: DataFrame,
    output_dir: str,
    trigger_config: Pace,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch. The last batch may be replayed after a restart."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_aggregates(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    trigger_config: Pace,
    transform_batch: Transform = lambda df: df,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate, and return the stored table.

    ``transform_batch`` is applied to each batch of changed rows before the upsert.
    """
    spark = aggregates_df.sparkSession
    schema = transform_batch(create_empty_table(spark, aggregates_df.schema)).schema
    table = KeyedTable(spark, f"{output_dir}/result", schema, keys)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(transform_batch(batch_df))
        table.compact(trigger_config.batches_per_compaction)

    run_micro_batches(aggregates_df, output_dir, trigger_config, upsert_batch)
    return table.read()


def merge_daily_facts(
    facts: DataFrame, aggregate: Transform, output_dir: str, trigger_config: Pace
) -> DataFrame:
    """Merge a stream of facts into one row per participant and day, and return the stored table."""
    month = month_number("date")
    table = KeyedTable(
        facts.sparkSession, f"{output_dir}/result", facts.schema, DAY_KEY, month
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(batch_df, aggregate)
        table.compact(trigger_config.batches_per_compaction)

    run_micro_batches(facts, output_dir, trigger_config, merge_batch)
    return table.read()
