"""Activity ratings adjusted for each participant's rating bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from daybook.functions.formulas import named_exprs
from daybook.operators.activities import activity_scores
from daybook.operators.skew import adaptive_skew_join
from daybook.session import materialize_as_table
from daybook.sources.study import Source, read_study

MAX_ALS_ITERATIONS = 500


def _update_biases(
    scores: DataFrame, activity_biases: DataFrame, penalty: float
) -> DataFrame:
    """Run one ALS iteration: update the participant biases, then the activity biases."""
    joined = scores.join(
        activity_biases.selectExpr("activityId", "offset AS before"), "activityId"
    )
    denominator = f"(count(*) + {penalty:e})"
    participant_biases = joined.groupBy("pId").agg(
        *named_exprs(
            n_rated="count(*)", generosity=f"sum(above_mean - before) / {denominator}"
        )
    )
    agg_exprs = named_exprs(
        n_participants="count(*)",
        raw_rating="avg(mean_score)",
        before="max(before)",
        offset=f"sum(above_mean - generosity) / {denominator}",
        # Contraction factor: the fraction of the bias error that remains after one iteration.
        carry_over=f"sum(n_rated / (n_rated + {penalty:e})) / {denominator}",
        # Weight each participant by 1 / n_rated so these sum to cohort totals across activities.
        participant_share="sum(1 / n_rated)",
        generosity_share="sum(generosity / n_rated)",
    )
    return (
        adaptive_skew_join(joined, participant_biases, ["pId"])
        .groupBy("activityId")
        .agg(*agg_exprs)
    )


def adjusted_activity_ratings(
    spark: SparkSession, source: Source, penalty: float = 5.0, tolerance: float = 9e-4
) -> DataFrame:
    """Compute each activity's cohort rating, adjusted for participants' rating biases.

    Participant and activity biases are fitted by alternating ridge regression until every rating
    is guaranteed to be within the relative ``tolerance`` of the optimum.
    """
    study = read_study(spark, source)
    scores = materialize_as_table(activity_scores(study.details, study.responses))
    global_mean = scores.agg(avg("mean_score")).first()[0] or 0.0
    scores = scores.withColumn("above_mean", col("mean_score") - global_mean)
    initial_bias = F.sum("above_mean") / (count("*") + penalty)
    biases = materialize_as_table(
        scores.groupBy("activityId").agg(initial_bias.alias("offset"))
    )

    rating = col("offset") + global_mean
    error_bound = expr(
        "max(abs(offset - before)) * max(carry_over) / (1 - max(carry_over))"
    )
    exceeds_tolerance = error_bound > F.min(F.abs(rating)) * tolerance + 1e-9
    # Activity and participant biases have equal sums at the optimum. ALS alone approaches this
    # slowly, so recentre after each iteration to speed up convergence.
    imbalance = expr(
        "(sum(offset) - sum(generosity_share)) / (count(*) + sum(participant_share))"
    )
    for _ in range(MAX_ALS_ITERATIONS):
        biases = materialize_as_table(_update_biases(scores, biases, penalty))
        should_continue, shift = biases.agg(exceeds_tolerance, imbalance).first()
        if not should_continue:
            return biases.select(
                "activityId",
                "n_participants",
                "raw_rating",
                rating.alias("adjusted_rating"),
            )
        biases = biases.withColumn("offset", col("offset") - shift)
    raise RuntimeError(f"the ratings did not settle within {MAX_ALS_ITERATIONS} sweeps")
