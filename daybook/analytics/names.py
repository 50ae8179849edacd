"""Fuzzy matching and clustering of activity names to identify candidate spelling corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, md5, min_by, struct

from daybook.functions.text import normalized_name
from daybook.operators.activities import union_catalogs
from daybook.operators.components import connected_components
from daybook.operators.skew import adaptive_skew_join, deduplicate_with_counts
from daybook.operators.spelling import find_fuzzy_matches, build_single_edit_edges
from daybook.session import materialize
from daybook.sources.study import Source, read_study


def _name_counts(catalog: DataFrame) -> DataFrame:
    return deduplicate_with_counts(
        catalog.select(normalized_name("name").alias("name")).dropna(), "n_rows"
    )


def custom_activity_matches(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Match each user-defined name to the nearest shared activity within ``max_distance`` edits."""
    study = read_study(spark, source)
    shared_names = _name_counts(study.activities).select(col("name").alias("target"))
    return (
        find_fuzzy_matches(
            _name_counts(study.user_activities), shared_names, max_distance
        )
        .groupBy("name", "n_rows")
        .agg(F.min(struct("distance", "target")).alias("nearest"))
        .selectExpr(
            "name AS user_name",
            "nearest.target AS shared_name",
            "nearest.distance",
            "n_rows",
        )
    )


def activity_name_clusters(
    spark: SparkSession, source: Source, min_length: int = 5
) -> DataFrame:
    """Cluster names connected by single edits, using the most frequent spelling as canonical.

    Names shorter than ``min_length`` remain singletons, since one edit can produce a different
    word.
    """
    catalog = union_catalogs(read_study(spark, source))
    names = _name_counts(catalog).withColumn("node", md5("name"))
    components = connected_components(
        build_single_edit_edges(names.filter(length("name") >= min_length))
    )
    members = materialize(
        names.join(components, "node", "left").select(
            "name", "n_rows", coalesce("component", "node").alias("cluster")
        )
    )
    clusters = members.groupBy("cluster").agg(
        min_by("name", struct(-col("n_rows"), "name")).alias("canonical_name"),
        count("*").alias("cluster_size"),
    )
    return adaptive_skew_join(members, clusters, ["cluster"]).drop("cluster")
