"""Queries that run each operator on a full source table, reducing large outputs to digests."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from daybook.llm.bpe import Tokenizer, encode
from daybook.llm.decontamination import measure_contamination
from daybook.llm.extraction import extract_main_text
from daybook.llm.jaccard import similarity_classes
from daybook.llm.language_model import score_texts, train_language_model
from daybook.llm.licenses import scan_licenses
from daybook.llm.quality import fit_line_model, evaluate_quality
from daybook.llm.samples import in_fold
from daybook.llm.substrings import remove_repeats
from daybook.llm.toxicity import learn_lexicon, score_toxicity
from daybook.llm.warc import archive_pages, page_index, read_warc, write_warc
from daybook.session import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the 20% holdout's labels."""
    docs = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels")
    return score_toxicity(docs, learn_lexicon(docs, labels.filter(~in_fold(0)))).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarise the matching items."""
    contamination = measure_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    joined_item_ids = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word and repetition counts, content share and filter flags."""
    docs = read_table(spark, source, "documents")
    model = fit_line_model(docs, read_table(spark, source, "labels"))
    return evaluate_quality(docs, model).drop("boilerplate_lines")


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive the pages by content, export them as WARC files, and index the exported records."""
    folder = resolve_output_folder(spark, output)
    archive = archive_pages(read_table(spark, source, "pages")).write(folder)
    write_warc(archive.records(), f"{folder}/warc")
    return page_index(read_warc(spark, f"{folder}/warc"))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return similarity_classes(read_table(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word passages; return removed word counts and digests of the text left."""
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences detected in each document and the ids of its legal sentences."""
    joined_columns = {
        name: array_join(name, ",") for name in ("licenses", "sentence_ids")
    }
    return scan_licenses(read_table(spark, source, "documents")).withColumns(
        joined_columns
    )


def round_trip_digests(
    docs: DataFrame, tokenizer_file: str | None = None, more: Sequence[str] = ()
) -> DataFrame:
    """Encode, decode and hash each text, by default with ``TOKENIZER_DIR``/:data:`TOKENIZER_FILE`."""
    tokenizer = Tokenizer(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return encode(
        docs, tokenizer, ["n_tokens", "token_bytes", "decoded", *more]
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip_digests(read_table(spark, source, "documents"), tokenizer_file)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under models trained without a 20% holdout."""
    docs = read_table(spark, source, "documents")
    model = train_language_model(docs.filter(~in_fold(1)))
    return score_texts(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
