"""Explicit schemas for the input tables. Types are never inferred, so IDs keep leading zeros."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()


class SourceError(Exception):
    """Raised when a source is missing a required table or column."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The study database has no constraints: expect duplicate rows and IDs, and orphaned foreign keys.
STUDY_TABLES = {
    "survey_responses": _schema(
        surveyId=_STRING,
        pId=_STRING,
        sId=_STRING,
        date=DateType(),
        goodnessScore=IntegerType(),
        note=_STRING,
        receivedAt=TimestampNTZType(),
    ),
    "survey_response_details": _schema(
        surveyId=_STRING, activityId=_STRING, score=IntegerType()
    ),
    "fitbit_data": _schema(
        pId=_STRING,
        date=DateType(),
        fitbitDataType=_STRING,
        value=DoubleType(),
        receivedAt=TimestampNTZType(),
    ),
    "user_study_phases": _schema(
        pId=_STRING, phaseId=_STRING, startDate=DateType(), endDate=DateType()
    ),
    "activities": _schema(activityId=_STRING, name=_STRING),
    "user_activities": _schema(activityId=_STRING, name=_STRING),
    "user_activity_preferences": _schema(
        participantPhaseId=_STRING, activityId=_STRING
    ),
}

# Reference tables maintained manually by the study team.
REPORT_TABLES = {
    "report_roster": _schema(pId=_STRING),
    "activity_replacements": _schema(
        ruleId=LongType(), oldText=_STRING, newText=_STRING
    ),
    "consent_withdrawals": _schema(
        requestId=LongType(), pId=_STRING, receivedAt=TimestampNTZType()
    ),
}

SCHEMAS = {**STUDY_TABLES, **REPORT_TABLES}


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise ``SourceError`` listing any declared columns of ``table`` missing from ``columns``."""
    present = {name.lower() for name in columns}
    missing = [name for name in SCHEMAS[table].names if name.lower() not in present]
    if missing:
        raise SourceError(f"table {table} has no column {', '.join(missing)}")


def declared_columns(table: str) -> list[Column]:
    """Return the columns of ``table`` with their declared order, casing and types."""
    return [
        col(field.name).cast(field.dataType).alias(field.name)
        for field in SCHEMAS[table]
    ]


def to_arrival_timestamp(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``receivedAt`` literal, ignoring the session time zone."""
    return lit(timestamp.isoformat()).cast(TimestampNTZType())


def with_received_at(df: DataFrame, timestamp: datetime | None) -> DataFrame:
    """Add ``timestamp``, if given, as ``receivedAt`` unless ``df`` already has that column."""
    if timestamp is None or "receivedat" in map(str.lower, df.columns):
        return df
    return df.withColumn("receivedAt", to_arrival_timestamp(timestamp))
