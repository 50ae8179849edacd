"""Connected components by iterative graph contraction within partitions.

Edges between near-duplicates form large stars and cliques, which a task contracts in one pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from daybook.llm.scratch import Materializer
from daybook.llm.words import mix64
from daybook.operators.skew import salted_join

EDGES_PER_TASK = 500_000


def _find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    parents = np.arange(num_nodes)
    while not np.array_equal(src := parents[src], dst := parents[dst]):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def _contract_partitions(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Find each ``node``'s ``root`` per edge partition, and its smallest root as ``leader``."""

    def find_local_roots(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        _, first_indices, ranks = np.unique(
            mix64(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        return pa.table(
            {
                "node": nodes,
                "root": nodes[_find_roots(*ranks.reshape(2, -1), len(nodes))],
            }
        )

    partitioned_edges = edges.withColumn(
        "part", pmod(xxhash64("a", "b", lit(seed)), num_partitions)
    )
    roots = partitioned_edges.groupBy("part").applyInArrow(
        find_local_roots, "node long, root long"
    )
    return roots.withColumn("leader", F.min("root").over(Window.partitionBy("node")))


def component_labels(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each ``node`` a representative of its connected component as ``label``.

    ``edges`` must be a materialized two-column DataFrame. It is hash-partitioned into groups of
    bounded size, and each group is solved independently. A node's roots in different partitions
    form the edges of the next level. Roots are chosen in a new random order at each level, so
    even a long chain shrinks by a constant factor per level.
    """
    edges, levels = edges.toDF("a", "b"), []
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        num_partitions = max(
            math.ceil(edges.count() / edges_per_task), 1 if levels else min_partitions
        )
        level = materialize(
            _contract_partitions(edges.distinct(), num_partitions, seed=len(levels))
        )
        levels.append(level.filter("root = leader").select("node", "leader").distinct())
        if num_partitions == 1:
            break
        edges = level.filter("root != leader").selectExpr("root AS a", "leader AS b")

    labels = levels.pop().toDF("node", "label")
    for leaders in reversed(levels):
        joined = salted_join(
            leaders,
            labels.toDF("leader", "label"),
            ["leader"],
            xxhash64("node"),
            "left",
        )
        labels = materialize(
            joined.select("node", coalesce("label", "leader").alias("label"))
        )
    return labels


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Replace each ``label`` with the smallest ``node`` in its component."""
    min_nodes = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    joined = salted_join(labels, min_nodes, ["label"], xxhash64("node"))
    return joined.select("node", col("smallest").alias("label"))
