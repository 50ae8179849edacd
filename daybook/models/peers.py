"""Participant similarity search by activities, and clustering by mood, movement and sleep."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    expr,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
)

from daybook.models.linear import MAX_ITERATIONS, require_converged
from daybook.operators.activities import shared_catalog_details, with_participant
from daybook.operators.ranking import number_rows
from daybook.operators.skew import repartition_across_cores
from daybook.operators.surveys import filter_survey_kind
from daybook.operators.wearables import daily_measures
from daybook.protocol import DAILY_MEASURES, EVENING_KINDS
from daybook.session import materialize, run_concurrently, register_pickle_by_value
from daybook.sources.study import Source, read_study

register_pickle_by_value(__name__)

# K-means can converge to a poor local optimum, so run it once for each of these initSteps values.
_SEEDING_STEPS = (2, 3, 6)
# A measure with a relative standard deviation below this is constant up to rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def _top_neighbours_in_block(block: pd.DataFrame, top_k: int) -> pd.DataFrame:
    """Return each participant's nearest neighbours in the block by exact Jaccard similarity."""
    block = block.sort_values("pId")
    ids = block["pId"].to_numpy()
    sizes = block["activities"].map(len).to_numpy()
    codes, vocabulary = pd.factorize(np.concatenate(block["activities"].to_numpy()))
    multi_hot = np.zeros((len(ids), len(vocabulary)), dtype=np.float32)
    multi_hot[np.repeat(np.arange(len(ids)), sizes), codes] = 1
    intersection = (multi_hot @ multi_hot.T).astype(float)
    similarity = intersection / (sizes[:, None] + sizes - intersection)
    np.fill_diagonal(similarity, -1)

    row_idx, results = np.arange(len(ids)), []
    for _ in range(min(top_k, len(ids) - 1)):
        peer_idx = similarity.argmax(axis=1)
        scores = similarity[row_idx, peer_idx]
        results.append(
            pd.DataFrame({"pId": ids, "peer_id": ids[peer_idx], "similarity": scores})
        )
        similarity[row_idx, peer_idx] = -1
    return pd.concat(results) if results else pd.DataFrame()


def similar_participants(
    spark: SparkSession, source: Source, top: int = 5, block_size: int = 512
) -> DataFrame:
    """Find each participant's most similar peers by their sets of shared-catalogue activities.

    Sorting participants by a MinHash signature places similar sets near each other. Each of several
    such orderings is split into equal-sized blocks, and neighbours are searched within each block.
    Similarities are exact, but peers that never share a block are missed. Duplicate sets do not
    skew the block sizes, and the cost is O(n log n).
    """
    study = read_study(spark, source)
    evening_surveys = filter_survey_kind(study.responses, EVENING_KINDS)
    completed = with_participant(shared_catalog_details(study), evening_surveys)
    sets = materialize(
        completed.groupBy("pId").agg(collect_set("activityId").alias("activities"))
    )
    n = max(sets.count(), 1)
    n_blocks = max(n // max(block_size, top + 1), 1)
    n_orderings = 1 + math.ceil(math.log2(n_blocks))
    signatures = sets.selectExpr(
        "*", f"explode(sequence(1, {n_orderings})) AS ordering"
    ).withColumn(
        "signature", expr("sort_array(transform(activities, id -> hash(ordering, id)))")
    )
    numbered, _ = number_rows(signatures, ["ordering", "signature", "pId"])
    # Each ordering has n rows, so no block spans two orderings. Decimal arithmetic avoids overflow.
    blocks = numbered.selectExpr(
        "pId", "activities", f"position * {n_blocks}BD div {n} AS block"
    )
    schema = "pId string, peer_id string, similarity double"
    candidates = (
        repartition_across_cores(blocks, "block")
        .groupBy("block")
        .applyInPandas(lambda block: _top_neighbours_in_block(block, top), schema)
    )
    ranked = sort_array(
        collect_set(struct(-col("similarity"), "peer_id", "similarity"))
    )
    return (
        candidates.groupBy("pId")
        .agg(F.slice(ranked, 1, top).alias("peers"))
        .select("pId", posexplode("peers").alias("index", "peer"))
        .selectExpr("pId", "index + 1 AS rank", "peer.peer_id", "peer.similarity")
    )


def participant_segments(
    spark: SparkSession, source: Source, n_segments: int = 5
) -> DataFrame:
    """Cluster participants with k-means on their standardised mean rating, steps and sleep."""
    columns = [f"mean_{measure}" for measure in DAILY_MEASURES]
    means = materialize(
        daily_measures(read_study(spark, source))
        .groupBy("pId")
        .agg(
            *(
                avg(measure).alias(name)
                for measure, name in zip(DAILY_MEASURES, columns)
            )
        )
        .dropna()
    )
    k = means.select(columns).distinct().limit(n_segments).count()
    if k < 2:
        return means.withColumn("segment", lit(0))

    stats = means.agg(*(array(avg(name), stddev_pop(name)) for name in columns)).first()
    standardised = [
        (
            (col(name) - mean) / std
            if std > abs(mean) * _ZERO_VARIANCE_TOLERANCE
            else lit(0.0)
        )
        for name, (mean, std) in zip(columns, stats)
    ]
    features_df = means.withColumn("features", array_to_vector(array(*standardised)))

    def fit(init_steps: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=init_steps, initSteps=init_steps, maxIter=MAX_ITERATIONS, tol=2e-3
        )
        model = kmeans.fit(features_df)
        require_converged(model.summary.numIter)
        return model

    best = min(
        run_concurrently(spark, fit, _SEEDING_STEPS),
        key=lambda m: m.summary.trainingCost,
    )
    return best.transform(features_df).select(
        *means.columns, col("prediction").alias("segment")
    )
