"""Materialize intermediate tables to shared storage to cut lineage and survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybook.session import resolve_output_folder
from daybook.sources.editions import list_paths, get_filesystem_and_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    The upstream shuffle files are never read again, so Spark is configured to clean them up
    immediately. Peak disk usage is then that of the largest step, not the sum of all steps.
    """
    spark = df.sparkSession
    folder = resolve_output_folder(spark, folder)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` function that writes to a temporary folder, deleted on exit."""
    folder = resolve_output_folder(spark)
    counter = itertools.count()
    try:
        yield lambda df: materialize(df, f"{folder}/{next(counter)}")
    finally:
        file_system, path = get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)


def rename_part_files(spark: SparkSession, folder: str, extension: str) -> None:
    """Change the extension of the part files that Spark wrote to ``folder``."""
    for part_file in list_paths(spark, folder, "part-*"):
        file_system, path = get_filesystem_and_path(spark, part_file)
        if not file_system.rename(
            path,
            get_filesystem_and_path(spark, part_file.rpartition(".")[0] + extension)[1],
        ):
            raise OSError(f"cannot rename {part_file}")
