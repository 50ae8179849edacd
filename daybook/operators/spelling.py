"""Fuzzy name matching using equi-joins instead of all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein

from daybook.operators.skew import repartition_across_cores


def find_fuzzy_matches(
    names: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Match each ``name`` to every ``target`` within ``max_distance`` edits; pairs may be duplicated.

    Each target is split into ``max_distance + 1`` segments, so at least one appears in any matching
    name unchanged and only slightly shifted (Li, Deng, Wang and Feng, 2011). Names are joined to
    targets on those segments, and the Levenshtein ``distance`` is computed only for these candidates.
    """
    n_segments = max_distance + 1
    segment_start = f"int(target_length * piece div {n_segments})"
    segment_length = (
        f"int(target_length * (piece + 1) div {n_segments}) - {segment_start}"
    )
    segments = targets.selectExpr(
        "target",
        "length(target) AS target_length",
        f"explode(sequence(0, {max_distance})) AS piece",
    ).withColumn("text", expr(f"substr(target, {segment_start} + 1, {segment_length})"))

    alignments = ", ".join(
        f"struct(length(name) - {length_diff} AS target_length, {segment} AS piece, {shift} AS shift)"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    )
    probes = names.selectExpr("*", f"inline(array({alignments}))").withColumn(
        "text", expr(f"substr(name, {segment_start} + shift + 1, {segment_length})")
    )
    return (
        probes.join(segments, ["target_length", "piece", "text"])
        .select(
            *names.columns, "target", levenshtein("name", "target").alias("distance")
        )
        .filter(col("distance") <= max_distance)
    )


def build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges between ``node`` ids that connect exactly the distinct ``name``s one edit apart.

    A wildcard (``hole``) is placed on each character of a name and in each gap. Names with the same
    prefix and suffix around a wildcard are all within one edit of each other, so linking each to the
    smallest node id connects the group. Only a 128-bit hash of the prefix and suffix is shuffled,
    regardless of name length.
    """
    wildcard_positions = expr("explode(sequence(0, 2 * length(name)))")
    signatures = (
        repartition_across_cores(names, "node")
        .withColumn("hole", wildcard_positions)
        .withColumn("head", expr("left(name, int(hole div 2))"))
        .withColumn("tail", expr("substr(name, int((hole + 1) div 2) + 1)"))
        .selectExpr(
            "node", "xxhash64(head, tail) AS high", "xxhash64(1, tail, head) AS low"
        )
    )
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    return (
        signatures.select("node", min_node.alias("first"))
        .filter("node != first")
        .distinct()
    )
