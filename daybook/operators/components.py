"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, min_by, xxhash64

from daybook.functions.formulas import named_exprs
from daybook.operators.skew import adaptive_skew_join
from daybook.session import materialize_as_table

_JOINS_PER_PLAN = 6


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader: the node with the lowest seeded hash among it and its neighbours."""
    neighbor_pairs = expr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other),"
        " struct(a AS node, a AS other), struct(b AS node, b AS other)))"
    )
    leader = min_by("other", xxhash64("other", lit(seed)))
    return edges.select(neighbor_pairs).groupBy("node").agg(leader.alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = adaptive_skew_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    ordered_endpoints = named_exprs(
        a="least(leader_a, leader_b)", b="greatest(leader_a, leader_b)"
    )
    return edges.filter("leader_a != leader_b").select(ordered_endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of a two-column edge list with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each round merges every node into
    its leader and shrinks the graph by a constant factor on average, so even a long chain converges
    in few rounds, and no task ever holds a whole component or neighbourhood in memory.
    """
    edges = materialize_as_table(edges.toDF("a", "b"))
    leaders_by_round = []
    while not edges.isEmpty():
        leaders_by_round.append(_select_leaders(edges, seed=len(leaders_by_round)))
        edges = materialize_as_table(_contract_edges(edges, leaders_by_round[-1]))

    labels = edges.toDF("node", "component")
    for depth, leaders in enumerate(reversed(leaders_by_round), start=1):
        labels = leaders.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
        if depth % _JOINS_PER_PLAN == 0:
            labels = materialize_as_table(labels)
    return labels
