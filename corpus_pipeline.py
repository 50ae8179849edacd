"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output and the source directory containing the
``labels`` and ``benchmark`` tables. All stages but the last return only :data:`DOCUMENT_COLUMNS`.
Nulls in ``lang``, ``source`` and ``n_chars`` do not affect filtering, texts are never truncated
on read, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import length, row_number

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.jaccard import similarity_classes
from daybook.llm.quality import fit_line_model, evaluate_quality
from daybook.llm.queries import read_table, round_trip_digests
from daybook.llm.scratch import scratch, materialize
from daybook.llm.substrings import remove_repeats

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    evaluated = evaluate_quality(
        docs, fit_line_model(*training_tables), keep=DOCUMENT_COLUMNS
    )
    return evaluated.filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by text.

    Rows with a null id belong to no cluster and are all retained.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    canonical_ids = (
        similarity_classes(docs).filter("doc_id = component_id").hint("shuffle_hash")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(DOCUMENT_COLUMNS[1:])
    )
    deduped = (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return deduped.drop("place").union(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and recompute ``n_chars``, retaining rows left empty."""
    deduped = remove_repeats(docs, keep=DOCUMENT_COLUMNS)
    return deduped.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark passage."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text."""
    return round_trip_digests(docs, more=["token_ids"])


STAGES = [
    ("quality_rules", keep_quality),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing and rereading each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
