"""Collaborative filtering recommendations for shared activities a participant hasn't rated.

A predicted rating is the sum of the activity (item) baseline, the participant (user) bias and the
dot product of their latent factors. Alternating least squares (ALS) learns the item factors from
the residuals after removing baselines and biases. Model size depends only on the size of the shared
catalogue, which is checked before the model is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    count,
    expr,
    inline,
    sort_array,
    struct,
)

from daybook.operators.activities import activity_scores, shared_catalog_details
from daybook.operators.ranking import number_rows
from daybook.operators.skew import get_shuffle_partitions
from daybook.protocol import MAX_RATING, MID_RATING, MIN_RATING
from daybook.session import materialize, register_pickle_by_value
from daybook.sources.study import Source, Study, read_study

register_pickle_by_value(__name__)

MAX_SHARED_ACTIVITIES = 100_000
_ACTIVITY_PENALTY = 5
_PARTICIPANT_PENALTY = 1
_TASTE_PENALTY = 0.1
_TRAITS, _SWEEPS = 8, 10
_CELLS_PER_CHUNK = 2_000_000


@dataclass(frozen=True)
class _Recommender:
    activities: pd.Index
    levels: np.ndarray
    top: int
    traits: np.ndarray | None = None

    def residuals(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield each training rating's residual after removing the item baseline and user bias."""
        for users in self._chunks(batches):
            is_rated, _, residuals = self._profiles(users)
            user_idx, item_idx = np.nonzero(is_rated)
            user_ids = users["position"].to_numpy()[user_idx]
            yield pd.DataFrame(
                {"user": user_ids, "item": item_idx, "rating": residuals[is_rated]}
            )

    def recommend(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield each participant's held-out activity at rank 0, then their top unrated ones."""
        for users in self._chunks(batches):
            is_rated, user_bias, residuals = self._profiles(users)
            predicted = (
                self.levels
                + user_bias
                + self._tastes(is_rated, residuals) @ self.traits.T
            )
            predicted = predicted.clip(MIN_RATING, MAX_RATING)
            holdout_idx = self.activities.get_indexer(users["hidden"])
            is_rated[holdout_idx >= 0, holdout_idx[holdout_idx >= 0]] = True
            top_idx = np.where(is_rated, np.inf, -predicted).argsort(kind="stable")[
                :, : self.top
            ]
            top_idx[np.take_along_axis(is_rated, top_idx, axis=1)] = -1
            ranked_items = np.column_stack([holdout_idx, top_idx])
            user_idx, rank = np.nonzero(ranked_items >= 0)
            yield pd.DataFrame(
                {
                    "pId": users["pId"].to_numpy()[user_idx],
                    "rank": rank,
                    "activityId": self.activities[ranked_items[user_idx, rank]],
                    "actual": np.where(
                        rank == 0, users["actual"].to_numpy()[user_idx], np.nan
                    ),
                    "predicted": predicted[user_idx, ranked_items[user_idx, rank]],
                }
            )

    def _tastes(self, is_rated: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Solve for user factors by ridge regression of each user's residuals on item factors."""
        gram = np.tensordot(
            is_rated, self.traits[:, :, None] * self.traits[:, None, :], 1
        )
        penalties = (
            _TASTE_PENALTY
            * is_rated.sum(axis=1).clip(1)[:, None, None]
            * np.eye(_TRAITS)
        )
        return np.linalg.solve(gram + penalties, (residuals @ self.traits)[..., None])[
            ..., 0
        ]

    def _chunks(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunk_size = _CELLS_PER_CHUNK // len(self.activities)
            yield from (
                batch[i : i + chunk_size] for i in range(0, len(batch), chunk_size)
            )

    def _profiles(
        self, users: pd.DataFrame
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the user-item mask of observed ratings, the user biases and the residuals."""
        user_idx = np.repeat(np.arange(len(users)), users["activities"].map(len))
        item_idx = self.activities.get_indexer(
            np.concatenate(users["activities"].to_numpy())
        )
        deviations = np.full((len(users), len(self.activities)), np.nan)
        deviations[user_idx, item_idx] = np.concatenate(users["scores"].to_numpy())
        deviations -= self.levels
        is_rated = ~np.isnan(deviations)
        user_bias = np.nansum(deviations, axis=1) / (
            is_rated.sum(axis=1) + _PARTICIPANT_PENALTY
        )
        return (
            is_rated,
            user_bias[:, None],
            np.nan_to_num(deviations - user_bias[:, None]),
        )


def _with_holdout_rating(study: Study, min_ratings: int) -> DataFrame:
    """Collect ratings into one row per participant and split off a holdout rating.

    The middle rating by activity id is held out if the participant has at least ``min_ratings``.
    """
    holdout_sql = (
        f"if(size(ratings) >= {min_ratings}, ratings[(size(ratings) - 1) div 2], NULL)"
    )
    return (
        activity_scores(shared_catalog_details(study), study.responses)
        .groupBy("pId")
        .agg(
            sort_array(collect_list(struct("activityId", "mean_score"))).alias(
                "ratings"
            )
        )
        .withColumn("middle", expr(holdout_sql))
        .withColumn("known", expr("filter(ratings, rating -> NOT rating <=> middle)"))
        .selectExpr(
            "pId",
            "known.activityId AS activities",
            "known.mean_score AS scores",
            "middle.activityId AS hidden",
            "middle.mean_score AS actual",
        )
    )


def _fit_recommender(
    users: DataFrame, activities: pd.Index, top_k: int
) -> _Recommender:
    ratings = users.select(inline(arrays_zip("activities", "scores")))
    item_stats = ratings.groupBy("activities").agg(count("*"), F.sum("scores"))
    counts, totals = np.zeros((2, len(activities)))
    for item_id, n, total in item_stats.collect():
        counts[activities.get_loc(item_id)], totals[activities.get_loc(item_id)] = (
            n,
            total,
        )
    global_mean = totals.sum() / counts.sum() if counts.any() else MID_RATING
    baselines = (totals + _ACTIVITY_PENALTY * global_mean) / (
        counts + _ACTIVITY_PENALTY
    )
    model = _Recommender(activities, baselines, top_k)
    item_factors = np.zeros((len(activities), _TRAITS))
    if counts.any():
        residuals = users.mapInPandas(
            model.residuals, "user int, item int, rating float"
        )
        als = ALS(rank=_TRAITS, maxIter=_SWEEPS, regParam=_TASTE_PENALTY, seed=0)
        als_model = als.setNumBlocks(get_shuffle_partitions(users)).fit(
            materialize(residuals)
        )
        for item_idx, features in als_model.itemFactors.collect():
            item_factors[item_idx] = features
    return replace(model, traits=item_factors)


def activity_recommendations(
    spark: SparkSession, source: Source, top: int = 5, min_ratings_to_hide: int = 5
) -> DataFrame:
    """Recommend each participant's top unrated activities, holding out one rating for evaluation.

    The held-out rating is returned at rank 0 and does not influence any prediction.
    """
    study = read_study(spark, source)
    ids = study.activities.select("activityId").dropna().distinct()
    activities = pd.Index(sorted(row[0] for row in ids.take(MAX_SHARED_ACTIVITIES + 1)))
    if len(activities) > MAX_SHARED_ACTIVITIES:
        raise ValueError(
            f"the shared catalogue has more than {MAX_SHARED_ACTIVITIES} activities"
        )
    users, _ = number_rows(_with_holdout_rating(study, min_ratings_to_hide), ["pId"])
    return users.mapInPandas(
        _fit_recommender(users, activities, top).recommend,
        "pId string, rank int, activityId string, actual double, predicted double",
    )
