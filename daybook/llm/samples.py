"""Holdout folds and size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from daybook.llm.batches import select_id_and_text


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in every fold."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return coalesce(bucket == fold, lit(True))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``size`` ids, sampled by hash.

    Labels with a null id or value are dropped. An id with multiple labels gets the maximum.
    """
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long"), (col(label_col).cast("int") > 0).alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
