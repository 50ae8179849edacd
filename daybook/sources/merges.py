"""Current-state tables of surveys and readings, maintained by incremental merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from daybook.functions.dates import month_number
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import AppendTable, KeyedTable

# Sort order for deduplicating a survey's rows: the greatest row is kept, and nulls sort lowest.
SURVEY_PRECEDENCE = ("receivedAt", "goodnessScore", "note", "pId", "sId", "date")
MAX_LIVE_VERSIONS = 16
READING_KEY = ("pId", "date", "fitbitDataType")

_READING_SCHEMA = """
    pId string, date date, fitbitDataType string, value double,
    first_received timestamp_ntz, last_received timestamp_ntz
"""


def latest_surveys(responses: DataFrame) -> DataFrame:
    """Return the latest row per ``surveyId``. Its nulls are never filled from older rows."""
    latest_df = responses.groupBy("surveyId").agg(
        F.max(struct(*SURVEY_PRECEDENCE)).alias("row")
    )
    return latest_df.select("surveyId", "row.*").select(responses.columns)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each reading's latest value (highest on ties) and its first and last arrival times."""
    latest = F.max(struct("last_received", "value"))
    return readings.groupBy(*READING_KEY).agg(
        latest["value"].alias("value"),
        F.min("first_received").alias("first_received"),
        latest["last_received"].alias("last_received"),
    )


class CurrentSurveys:
    """Stores the latest row per survey, regardless of edits, duplicates or arrival order.

    The table is hash-partitioned by survey ID, so a small batch reads few partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = SCHEMAS["survey_responses"]
        self.table = KeyedTable(spark, f"{folder}/surveys", schema, ["surveyId"])
        self.set_aside = AppendTable(spark, f"{folder}/surveys_set_aside", schema)

    def merge(self, responses: DataFrame, batch_name: str) -> None:
        """Merge a batch. Rows with a null ID are quarantined, once per ``batch_name``."""
        has_id = col("surveyId").isNotNull()
        with self.set_aside.appending(responses.filter(~has_id), batch_name):
            self.table.merge(responses.filter(has_id), latest_surveys)
        self.table.compact(MAX_LIVE_VERSIONS)


class CurrentReadings:
    """Stores one value per participant, day and type, partitioned by month to limit merge scans."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType.fromDDL(_READING_SCHEMA)
        month = month_number("date")
        self.table = KeyedTable(spark, f"{folder}/readings", schema, READING_KEY, month)
        self.set_aside = AppendTable(
            spark, f"{folder}/readings_set_aside", SCHEMAS["fitbit_data"]
        )

    def merge(self, readings: DataFrame, batch_name: str) -> None:
        """Merge a batch, quarantining rows with a null key or value so they never erase a value."""
        is_valid = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in (*READING_KEY, "value"))
        )
        updates_df = readings.filter(is_valid).selectExpr(
            *READING_KEY,
            "value",
            "receivedAt AS first_received",
            "receivedAt AS last_received",
        )
        with self.set_aside.appending(readings.filter(~is_valid), batch_name):
            self.table.merge(updates_df, latest_readings)
        self.table.compact(MAX_LIVE_VERSIONS)
