"""Lossless CSV export and import of the study tables.

An export has a header, and all records use the header's line ending (LF or CRLF). A null is an
empty field and the empty string is ``""``. Quotes inside a quoted field are doubled, and
backslashes are literal.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructField, StructType

from daybook.session import resolve_output_folder, run_concurrently
from daybook.sources.editions import Editions
from daybook.sources.profiles import table_profile
from daybook.sources.schemas import (
    SCHEMAS,
    STUDY_TABLES,
    SourceError,
    declared_columns,
    require_columns,
)
from daybook.sources.study import Study, read_study, table_path

REJECTED = "rejected"
_CORRUPT_RECORD_COL = "unparsed_record"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default format truncates to milliseconds. Capping the file size allows parallel loads.
_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 200_000,
}


def export_path(folder: str, table: str) -> str:
    """Return the path of the CSV export of ``table``, which may be a file or a folder."""
    return f"{folder}/{table}.csv"


def export_study(
    spark: SparkSession,
    study: Study,
    folder: str,
    delimiter: str = ",",
    compression: str = "none",
) -> None:
    """Export the study tables as CSV to a folder with no existing exports.

    A ``compression`` codec such as ``gzip`` gives much smaller files that load the same way.
    """

    def export_table(table: str) -> None:
        writer = study.table(table).write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS)
        writer.csv(export_path(folder, table), sep=delimiter, compression=compression)

    run_concurrently(spark, export_table, STUDY_TABLES)


def read_export(
    spark: SparkSession, folder: str, table: str, delimiter: str = ","
) -> DataFrame:
    """Read a table's declared columns from CSV, with malformed records in ``unparsed_record``.

    Notes contain line breaks, so files are not splittable; export large tables as multiple files.
    """
    path = export_path(folder, table)
    # Spark reads a quoted empty string as null unless nullValue is a sentinel that never occurs.
    options = {
        **_CSV_OPTIONS,
        "sep": delimiter,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    try:
        first_line = spark.read.text(path, lineSep="\n").first()
        if first_line and first_line.value.endswith("\r"):
            options["lineSep"] = "\r\n"
        header = spark.read.options(**options).csv(path).columns
    except AnalysisException as error:
        raise SourceError(f"no export of table {table} at {path}") from error
    require_columns(table, header)

    declared_types = {field.name.lower(): field.dataType for field in SCHEMAS[table]}
    fields = [
        StructField(name, declared_types.get(name.lower(), StringType()))
        for name in header
    ]
    df = spark.read.options(**options).csv(
        path,
        schema=StructType([*fields, StructField(_CORRUPT_RECORD_COL, StringType())]),
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COL,
    )
    return df.select(*declared_columns(table), _CORRUPT_RECORD_COL)


def load_exports(
    spark: SparkSession, exports: str, output: str | None = None, delimiter: str = ","
) -> DataFrame:
    """Load CSV exports into a typed snapshot and return a profile of the written tables.

    Records that don't match their schema are kept as text in the snapshot's ``rejected`` folder.
    """
    is_valid = col(_CORRUPT_RECORD_COL).isNull()
    with Editions(spark, resolve_output_folder(spark, output)).create() as snapshot:

        def load_table(table: str) -> None:
            raw_df = read_export(spark, exports, table, delimiter)
            observation = Observation()
            df = raw_df.observe(
                observation, count(_CORRUPT_RECORD_COL).alias("n_rejected")
            )
            df.filter(is_valid).drop(_CORRUPT_RECORD_COL).write.parquet(
                table_path(snapshot, table)
            )
            if observation.get["n_rejected"]:
                raw_df.filter(~is_valid).write.parquet(
                    table_path(f"{snapshot}/{REJECTED}", table)
                )

        run_concurrently(spark, load_table, STUDY_TABLES)
    return table_profile(read_study(spark, snapshot))
