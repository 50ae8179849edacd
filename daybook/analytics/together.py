"""Co-occurrence analysis and frequent itemset mining of same-day activities."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    try_divide,
)

from daybook.functions.formulas import named_exprs
from daybook.operators.activities import completed_activities
from daybook.operators.skew import (
    COPY_COUNT_COL,
    broadcast_or_salted_join,
    get_shuffle_partitions,
    adaptive_skew_join,
    deduplicate_with_counts,
)
from daybook.operators.surveys import day_ratings, join_on_day
from daybook.protocol import DAY_KEY
from daybook.session import materialize, materialize_as_table
from daybook.sources.study import Source, Study, read_study

PAIR_KEYS = ["activity_a", "activity_b"]
_LARGE_BASKET_SPLITS = 64


def _build_baskets(study: Study) -> DataFrame:
    """Collect the sorted, distinct ``activities`` of each participant-day that has any."""
    activities = sort_array(collect_set("activityId"))
    return (
        completed_activities(study).groupBy(DAY_KEY).agg(activities.alias("activities"))
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select(*DAY_KEY, "rating", explode("activities").alias("activityId"))


def _aggregate_pairs_by_participant(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("pId", *PAIR_KEYS).agg(
        count("*").alias("n_days"),
        count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_total"),
    )


def _small_basket_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Generate all activity pairs from baskets of bounded size, without a shuffle."""
    return baskets.selectExpr(
        "*", "posexplode(activities) AS (i, activity_b)"
    ).selectExpr(
        "pId", "rating", "explode(slice(activities, 1, i)) AS activity_a", "activity_b"
    )


def _large_basket_cooccurrences(
    baskets: DataFrame, known_pairs: DataFrame, min_days: int
) -> DataFrame:
    """Generate pairs from baskets of any size, pruning those that cannot reach ``min_days``.

    A pair is a candidate if both activities occur in at least ``min_days`` large baskets, or if it
    also occurs in a small basket (``known_pairs``). The remaining known pairs are looked up only
    in the few large baskets that contain their less frequent activity.
    """
    items = _explode_baskets(baskets)
    item_counts = deduplicate_with_counts(items.select("activityId"), "n")

    frequent_items = adaptive_skew_join(
        items, item_counts.filter(col("n") >= min_days), ["activityId"]
    )
    salt = pmod(F.hash("activityId"), lit(_LARGE_BASKET_SPLITS))
    all_salts = explode(sequence(lit(0), lit(_LARGE_BASKET_SPLITS - 1)))
    left = frequent_items.select(*DAY_KEY, salt, "activityId", "rating")
    right = frequent_items.select(*DAY_KEY, all_salts, "activityId")
    frequent_item_pairs = (
        left.toDF(*DAY_KEY, "split", "activity_a", "rating")
        .join(
            right.toDF(*DAY_KEY, "split", "activity_b").hint("merge"),
            [*DAY_KEY, "split"],
        )
        .filter("activity_a < activity_b")
    )

    known_pair_matches = (
        known_pairs.join(item_counts.toDF("activity_a", "n_a"), "activity_a")
        .join(item_counts.toDF("activity_b", "n_b"), "activity_b")
        .filter(least("n_a", "n_b") < min_days)
        .selectExpr(
            *PAIR_KEYS,
            "if(n_a <= n_b, activity_a, activity_b) AS activityId",
            "if(n_a <= n_b, activity_b, activity_a) AS partner",
        )
        .join(items, "activityId")
        .join(
            items.withColumnRenamed("activityId", "partner"),
            [*DAY_KEY, "partner"],
            "left_semi",
        )
    )
    columns = ["pId", "rating", *PAIR_KEYS]
    return frequent_item_pairs.select(columns).union(known_pair_matches.select(columns))


def activity_pairs(
    spark: SparkSession, source: Source, min_days: int = 10, crowded_above: int = 128
) -> DataFrame:
    """Compute co-occurrence counts, lift and mean day rating for same-day activity pairs.

    Days with more than ``crowded_above`` activities are still counted exactly, but use candidate
    pruning and lookups to avoid work that is quadratic in the basket size.
    """
    study = read_study(spark, source)
    baskets = materialize(
        join_on_day(_build_baskets(study), day_ratings(study.responses))
    )
    is_large = size("activities") > crowded_above
    n_days, n_large_baskets = baskets.agg(count("*"), count_if(is_large)).first()

    # A participant has at most one small basket per day. Repartitioning the baskets by participant
    # lets their far more numerous pairs be aggregated per participant without another shuffle.
    small_baskets = baskets.filter(~is_large).repartition(
        get_shuffle_partitions(baskets), "pId"
    )
    if n_large_baskets:
        known_pairs = _small_basket_cooccurrences(baskets.filter(~is_large)).select(
            PAIR_KEYS
        )
        large_basket_items = materialize_as_table(
            _explode_baskets(baskets.filter(is_large)).select("activityId").distinct()
        )
        for key in PAIR_KEYS:
            known_pairs = known_pairs.join(
                large_basket_items.toDF(key), key, "left_semi"
            )
        cooccurrences = _large_basket_cooccurrences(
            baskets.filter(is_large), known_pairs.distinct(), min_days
        )
        skewed_participants = materialize_as_table(
            baskets.filter(is_large).select("pId").distinct()
        )
        cooccurrences = _small_basket_cooccurrences(
            small_baskets.join(skewed_participants, "pId", "left_semi")
        ).union(cooccurrences)
        other_cooccurrences = _small_basket_cooccurrences(
            small_baskets.join(skewed_participants, "pId", "left_anti")
        )
        per_participant = _aggregate_pairs_by_participant(other_cooccurrences).union(
            _aggregate_pairs_by_participant(cooccurrences)
        )
    else:
        per_participant = _aggregate_pairs_by_participant(
            _small_basket_cooccurrences(small_baskets)
        )
    pairs = (
        per_participant.groupBy(PAIR_KEYS)
        .agg(
            F.sum("n_days").alias("n_days"),
            count("*").alias("n_participants"),
            try_divide(F.sum("rating_total"), F.sum("n_rated")).alias("mean_rating"),
        )
        .filter(col("n_days") >= min_days)
    )
    item_counts = deduplicate_with_counts(
        _explode_baskets(baskets).select("activityId")
    )
    for key in PAIR_KEYS:
        pairs = adaptive_skew_join(pairs, item_counts.toDF(key, f"{key}_days"), [key])
    lift = col("n_days") / col("activity_a_days") * n_days / col("activity_b_days")
    return pairs.select(
        *PAIR_KEYS, "n_days", "n_participants", lift.alias("lift"), "mean_rating"
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each itemset (``items``) in at least ``min_count`` baskets, with its count (``freq``).

    Implements FP-growth with the conditional pattern bases stored as a table instead of trees,
    which are slow to transfer between tasks. Each row holds the number of baskets
    (``COPY_COUNT_COL``) containing both ``items`` and ``rest``. Each iteration counts itemsets one
    item larger and prunes ``rest`` to its frequent items in descending frequency order, so that
    progressively more rows become identical and can be merged.
    """
    initial_exprs = (
        "CAST(array() AS array<string>) AS items",
        "activities AS rest",
        f"1L AS {COPY_COUNT_COL}",
    )
    pattern_bases = baskets.selectExpr(*initial_exprs)
    extended_itemset = "array_append(items, item) AS items"
    results = []
    while True:
        candidate_counts = (
            pattern_bases.selectExpr("items", "explode(rest) AS item", COPY_COUNT_COL)
            .groupBy("items", "item")
            .agg(F.sum(COPY_COUNT_COL).alias("freq"))
        )
        frequent = materialize_as_table(
            candidate_counts.filter(col("freq") >= min_count)
        )
        results.append(frequent.selectExpr(extended_itemset, "freq"))
        if frequent.isEmpty():
            return reduce(DataFrame.union, results)
        items_by_frequency = named_exprs(
            usable="sort_array(collect_list(struct(freq, item)), false).item"
        )
        pattern_bases = materialize_as_table(
            broadcast_or_salted_join(
                pattern_bases,
                frequent.groupBy("items").agg(*items_by_frequency),
                ["items"],
            )
            .selectExpr(
                "items", COPY_COUNT_COL, "array_intersect(usable, rest) AS path"
            )
            .selectExpr("*", "posexplode_outer(path) AS (i, item)")
            .filter("i > 0")
            .selectExpr(extended_itemset, "slice(path, 1, i) AS rest", COPY_COUNT_COL)
            .groupBy("items", "rest")
            .agg(F.sum(COPY_COUNT_COL).alias(COPY_COUNT_COL))
        )


def activity_routines(
    spark: SparkSession, source: Source, min_days: int = 20, min_support: float = 0.01
) -> DataFrame:
    """Find frequent itemsets of two or more same-day activities using FP-growth."""
    baskets = materialize_as_table(
        _build_baskets(read_study(spark, source)).select("activities")
    )
    n_days = baskets.count()
    min_count = max(min_days, math.ceil(Fraction(str(min_support)) * n_days))
    itemsets = _mine_frequent_itemsets(baskets, min_count).filter(size("items") > 1)
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("activity_ids"),
        size("items").alias("n_activities"),
        col("freq").alias("n_days"),
        try_divide("freq", lit(n_days)).alias("support"),
    )
