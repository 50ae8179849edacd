"""Text analysis of participants' evening notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, explode

from daybook.functions.ratings import is_valid_rating
from daybook.functions.text import words
from daybook.operators.surveys import filter_survey_kind
from daybook.protocol import EVENING_KINDS
from daybook.sources.study import Source, read_study


def note_word_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the note count, participant count and mean day rating per word in rated notes."""
    evening_surveys = filter_survey_kind(
        read_study(spark, source).responses, EVENING_KINDS
    )
    rated_notes = evening_surveys.dropna(subset=["pId", "note"]).filter(
        is_valid_rating("goodnessScore")
    )
    per_participant = (
        rated_notes.withColumn("word", explode(array_distinct(words("note"))))
        .groupBy("word", "pId")
        .agg(count("*").alias("n_notes"), F.sum("goodnessScore").alias("total"))
    )
    return per_participant.groupBy("word").agg(
        F.sum("n_notes").alias("n_notes"),
        count("*").alias("n_participants"),
        (F.sum("total") / F.sum("n_notes")).alias("mean_goodness"),
    )
