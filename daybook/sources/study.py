"""The ``Study`` container for the input tables, and its Parquet readers and writers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from daybook.session import run_concurrently
from daybook.sources.editions import Editions
from daybook.sources.schemas import (
    SCHEMAS,
    STUDY_TABLES,
    SourceError,
    require_columns,
    with_received_at,
)


def _table_property(name: str) -> property:
    return property(lambda study: study.table(name), doc=f"The ``{name}`` table.")


class Study:
    """The input tables. Each is loaded lazily, so a job requires only the tables it reads."""

    responses = _table_property("survey_responses")
    details = _table_property("survey_response_details")
    readings = _table_property("fitbit_data")
    phases = _table_property("user_study_phases")
    activities = _table_property("activities")
    user_activities = _table_property("user_activities")
    preferences = _table_property("user_activity_preferences")
    roster = _table_property("report_roster")
    replacements = _table_property("activity_replacements")
    withdrawals = _table_property("consent_withdrawals")

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    def replace(self, **overrides: DataFrame) -> Study:
        """Return a copy with the given tables overridden, keyed by database table name."""
        return Study(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )


Source = str | Study


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path of ``table``, which may be a file or a folder."""
    return f"{folder}/{table}.parquet"


def _read_footer_columns(df: DataFrame) -> list[str]:
    """Read column names from the first file's footer on the driver, avoiding a job per table."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return df.columns
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return [schema.getFieldName(i) for i in range(schema.getFieldCount())]


def read_study(
    spark: SparkSession, source: Source, stamp: datetime | None = None
) -> Study:
    """Read a study from a folder of ``<table>.parquet`` tables.

    If the folder contains snapshots, the study tables come from the latest one. The manually
    maintained roster and corrections are always read from the folder itself. A missing table or
    column raises an error naming it, except that a missing ``receivedAt`` defaults to ``stamp``
    if one is given.
    """
    if isinstance(source, Study):
        return source
    snapshot = Editions(spark, str(source)).latest()

    def load_table(name: str) -> DataFrame:
        folder = snapshot if snapshot and name in STUDY_TABLES else source
        try:
            df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
        except AnalysisException as error:
            raise SourceError(f"cannot read table {name} in {folder}") from error
        present = {column.lower() for column in _read_footer_columns(df)}
        if missing := [
            column for column in SCHEMAS[name].names if column.lower() not in present
        ]:
            df = with_received_at(df.drop(*missing), stamp)
            require_columns(name, df.columns)
        return df

    return Study(load_table)


def write_tables(
    spark: SparkSession, study: Study, folder: str, tables: Iterable[str]
) -> None:
    """Write the given tables concurrently to a folder that doesn't already contain them."""
    run_concurrently(
        spark,
        lambda name: study.table(name).write.parquet(table_path(folder, name)),
        tables,
    )


def write_study(spark: SparkSession, study: Study, folder: str) -> Study:
    """Write a snapshot that atomically supersedes the previous one, and read it back."""
    with Editions(spark, folder).create() as snapshot:
        write_tables(spark, study, snapshot, STUDY_TABLES)
    return read_study(spark, snapshot)
