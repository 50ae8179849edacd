"""Prediction of day ratings from the text of participants' notes."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from daybook.functions.numbers import clamp
from daybook.functions.ratings import rating_or_null
from daybook.functions.text import has_text, normalized_name, words
from daybook.models.linear import MAX_ITERATIONS, constant_prediction, require_converged
from daybook.operators.surveys import filter_survey_kind
from daybook.protocol import EVENING_KINDS, MAX_RATING, MID_RATING, MIN_RATING
from daybook.session import materialize
from daybook.sources.study import Source, read_study

# Total L2 penalty. It is divided by the note count, so regularisation weakens with more data.
_TERM_PENALTY = 1.5


def _with_ngrams(notes: DataFrame) -> DataFrame:
    """Add each note's unigrams and bigrams. Bigrams distinguish "calm" from "not calm"."""
    bigrams_sql = (
        "transform(words, (word, i) -> concat_ws(' ', '', get(words, i - 1), word))"
    )
    return notes.withColumn("words", words("note")).withColumn(
        "terms", expr(f"concat(words, {bigrams_sql})")
    )


def note_rating_model(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 8, 1)
) -> DataFrame:
    """Predict the day rating for each evening note on or after ``cutoff``, rated or not.

    Trains a ridge regression on hashed terms from the rated notes before the cutoff. Identical
    notes are aggregated into one weighted example, so repeated phrases add no training cost.
    """
    evening_surveys = filter_survey_kind(
        read_study(spark, source).responses, EVENING_KINDS
    )
    notes = evening_surveys.filter(has_text("note")).select(
        "surveyId",
        "pId",
        "date",
        rating_or_null("goodnessScore").alias("goodness"),
        normalized_name("note").alias("note"),
    )
    train_df = materialize(
        notes.filter((col("date") < cutoff) & col("goodness").isNotNull())
        .groupBy("note")
        .agg(avg("goodness").alias("label"), count("*").alias("weight"))
        .transform(_with_ngrams)
        .select("terms", "label", "weight")
    )
    scoring_df = notes.filter(col("date") >= cutoff)
    constant = constant_prediction(train_df, col("label"), prior=MID_RATING)
    if constant is None:
        penalty = _TERM_PENALTY / train_df.agg(F.sum("weight")).first()[0]
        stages = [
            HashingTF(
                inputCol="terms", outputCol="counts", numFeatures=1 << 16, binary=True
            ),
            Normalizer(inputCol="counts", outputCol="features"),
            LinearRegression(
                weightCol="weight",
                regParam=penalty,
                standardization=False,
                maxIter=MAX_ITERATIONS,
                tol=1e-4,
            ),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        require_converged(model.stages[-1].summary.totalIterations)
        scoring_df = model.transform(_with_ngrams(scoring_df))
    else:
        scoring_df = scoring_df.withColumn("prediction", lit(constant))
    predicted = clamp(col("prediction"), MIN_RATING, MAX_RATING)
    return scoring_df.select(
        "surveyId", "pId", "date", "goodness", predicted.alias("predicted")
    )
