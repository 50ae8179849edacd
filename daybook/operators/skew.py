"""Utilities for handling data skew caused by hot keys and heavily duplicated rows.

Duplicate input rows fan out in joins, and the reports count every combination. The jobs therefore
keep each distinct row once with a count (:func:`deduplicate_with_counts`), multiply the counts in
joins, and expand the duplicates only in the final step (:func:`expand_duplicates`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

COPY_COUNT_COL = "copies"
DEDUP_ROWS_PER_TASK = 500_000
_MIN_BLOCK_SIZE = 1_000
# Above a million copies, block size and block count both grow as the square root, so both stay small.
_BLOCK_SIZE = f"greatest({_MIN_BLOCK_SIZE}, ceil(sqrt({COPY_COUNT_COL})))"
_MAX_SALTED_KEYS = 10_000
_ROWS_PER_SALT = 50
ROWS_PER_TASK = 500_000
EXPANSION_ROW_THRESHOLD = 20_000
_KEY_HASH_BUCKETS = 10_000


def deduplicate_with_counts(
    df: DataFrame, count_col: str = COPY_COUNT_COL
) -> DataFrame:
    """Return each distinct row with its count. Duplicates are combined map-side, before the shuffle."""
    return df.groupBy(df.columns).agg(expr(f"count(*) AS {count_col}"))


def deduplicate_with_counts_partitioned(df: DataFrame) -> DataFrame:
    """Run :func:`deduplicate_with_counts` on a stored, mostly distinct table with bounded task memory.

    Map-side aggregation of such rows only makes each task buffer everything it scans, so they are
    first hash-partitioned into about :data:`DEDUP_ROWS_PER_TASK` rows per partition. Partitions
    skewed by heavy duplication are still aggregated map-side. ``df`` is scanned several times.
    """
    n_partitions = math.ceil(df.count() / DEDUP_ROWS_PER_TASK)
    if n_partitions <= 1:
        return deduplicate_with_counts(df)
    partition_id = pmod(F.hash(*df.columns), lit(n_partitions))
    skewed_partitions = (
        df.groupBy(partition_id)
        .count()
        .filter(col("count") > 2 * DEDUP_ROWS_PER_TASK)
        .collect()
    )
    is_skewed = partition_id.isin([row[0] for row in skewed_partitions])
    repartitioned = df.filter(~is_skewed).repartition(n_partitions, *df.columns)
    return deduplicate_with_counts(repartitioned).union(
        deduplicate_with_counts(df.filter(is_skewed))
    )


def outer_join_cardinality(*count_cols: str) -> Column:
    """Return the row count of an outer join of sides with these counts; a missing side counts as 1."""
    return expr(" * ".join(f"greatest({count_col}, 1)" for count_col in count_cols))


def expand_duplicates(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Reverse :func:`deduplicate_with_counts`, spreading large counts across tasks in blocks.

    Rows with small counts are expanded in place, without a shuffle. ``df`` is scanned twice.
    """
    rows_in_block = (
        f"int(least({COPY_COUNT_COL} - block * {_BLOCK_SIZE}, {_BLOCK_SIZE}))"
    )
    fits_one_block = col(COPY_COUNT_COL) <= _MIN_BLOCK_SIZE
    blocks = (
        df.filter(~fits_one_block)
        .withColumn(
            "block",
            expr(f"explode(sequence(0, ({COPY_COUNT_COL} - 1) div {_BLOCK_SIZE}))"),
        )
        .hint("rebalance", *partition_cols, "block")
    )
    return (
        df.filter(fits_one_block)
        .withColumn("block", lit(0))
        .union(blocks)
        .withColumn("copy", expr(f"explode(array_repeat(0, {rows_in_block}))"))
        .drop(COPY_COUNT_COL, "block", "copy")
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores. Spark sizes tasks by bytes, giving too few for CPU-heavy rows."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def estimate_key_load(
    df: DataFrame, key: str, weight: str = "1"
) -> tuple[int, Column | None]:
    """Return a partition count for :func:`repartition_for_reuse` and a predicate for skewed keys.

    The count is a power of two that gives each task at most about :data:`ROWS_PER_TASK` rows. Row
    weights are summed over 10,000 hash buckets, so the keys themselves are never shuffled. The
    predicate matches every key in a bucket that exceeds twice the mean by
    :data:`EXPANSION_ROW_THRESHOLD`, and is ``None`` if no bucket does.
    """
    bucket = pmod(xxhash64(key), lit(_KEY_HASH_BUCKETS))
    bucket_sizes = dict(
        df.dropna(subset=key).groupBy(bucket).agg(expr(f"sum({weight})")).collect()
    )
    total = sum(bucket_sizes.values())
    skewed_buckets = [
        b
        for b, size in bucket_sizes.items()
        if size > 2 * total / _KEY_HASH_BUCKETS + EXPANSION_ROW_THRESHOLD
    ]
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = 2 ** math.ceil(math.log2(max(total / ROWS_PER_TASK, n_cores, 2)))
    return n_partitions, bucket.isin(skewed_buckets) if skewed_buckets else None


def repartition_for_reuse(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Drop rows with null keys and repartition by ``keys``, in one exchange that a query can reuse.

    Spark would otherwise push each consumer's filters and projections below the exchange, causing
    one shuffle per consumer. Passing the non-key columns through a generator blocks that pushdown.
    The keys are wrapped in a no-op expression, without which Spark would not recognise that a union
    of reused exchanges is still partitioned by them.
    """
    rekeyed = df.withColumns({key: greatest(key, key) for key in keys})
    non_null = rekeyed.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    repartitioned = (
        non_null.repartition(n_partitions, *keys)
        if n_partitions
        else non_null.repartition(*keys)
    )
    return repartitioned.select(*keys, inline(array(struct(df.drop(*keys).columns))))


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that was just aggregated by the same keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, but Spark would reuse the aggregate's partitioning instead. Wrapping a join key in a
    no-op expression forces a separate shuffle on the smaller side.
    """
    rekeyed = lookup_df.withColumn(keys[0], greatest(keys[0], keys[0]))
    return df.join(rekeyed, list(keys), how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join an arbitrarily skewed DataFrame to a lookup table with few rows per key, using salting.

    Rows with the 10,000 most frequent keys are distributed by the integer ``salt``, and the matching
    lookup rows are replicated for each salt value. No other key can account for more than 1/10,000
    of the rows. Only the hashes of the hot keys are broadcast. ``df`` is scanned twice, the first
    time for its keys only. ``how`` must be an inner or left-type join.
    """
    key_hash = xxhash64(*keys)
    salts_per_key = least(
        ceil(col("count") / _ROWS_PER_SALT), lit(4 * get_shuffle_partitions(df))
    )
    hot_keys = broadcast(
        df.groupBy(key_hash.alias("_key"))
        .count()
        .filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), "_key")
        .limit(_MAX_SALTED_KEYS)
        .select("_key", salts_per_key.alias("_salts"))
    )

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = side_df.withColumn("_key", key_hash).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt_expr).drop("_key", "_salts")

    n_salts = coalesce("_salts", lit(1))
    replicated = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return (
        add_salt(df, pmod(salt, n_salts))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows read directly from files, where a key may be skewed by many exact duplicates.

    A small lookup table is broadcast. Otherwise rows are salted by their position in the file, which
    distinguishes exact duplicates and stays the same when a failed task is retried.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(
        df, lookup_df, keys, xxhash64(monotonically_increasing_id()), how
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without reading any data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
