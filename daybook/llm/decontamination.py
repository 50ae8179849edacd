"""Detect benchmark passages in documents with a prefix-filtered set join, in pure Spark SQL.

Each window of a benchmark item is represented as a set of positional shingles. A document span
that matches ``needed`` of a window's ``n`` shingles must match one of any ``n - needed + 1``, so
only that many are joined: the rarest in the corpus. Each joined shingle determines a candidate
start position. Candidate spans that fit within the document are then verified word by word.

The corpus is never shuffled. The benchmark is split into blocks based on its estimated size, and
one block at a time is broadcast against all documents, so no shingle can become a hot key.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    translate,
    when,
    xxhash64,
)

from daybook.llm.batches import select_id_and_text
from daybook.llm.scratch import scratch, materialize

# A word is a run of digits, ASCII letters and non-ASCII characters. Separators are listed
# individually because Java uses a lookup table for those; ranges are several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Per-word overhead in a broadcast row, in bytes, excluding the word itself.
_WORD_OVERHEAD = 24


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark passages.

    Attributes:
        window_words: passage length in words. A shorter item is treated as one passage.
        shingle_words: shingle length in words. A shorter passage is treated as one shingle.
        containment: minimum fraction of a passage's shingles that must match at their offsets.
            1 requires an exact match; lower values allow word substitutions.
        block_bytes: approximate size of each broadcast block of the benchmark.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    block_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.containment <= 1
            and min(self.window_words, self.shingle_words) >= 1
        ):
            raise ValueError(f"settings out of range: {self}")


def _split_words(text: Column) -> Column:
    """Tokenize text, lowercasing only A-Z. ``lower`` is faster but only safe for ASCII text."""
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _row_key() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(col("text").cast("string"))


def _shingle_hash(words_col: str, position_col: str, width: int) -> Column:
    """Hash up to ``width`` consecutive words starting at the given position."""
    return xxhash64(*(get(words_col, col(position_col) + i) for i in range(width)))


def _benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's distinct windows with their shingle width, count and required matches."""
    items = benchmark.select(
        "item_id", _split_words(col("text").cast("string")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - config.window_words + 1, lit(1)))
    return (
        items.filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select(
            "item_id", F.slice("words", "start", config.window_words).alias("passage")
        )
        .distinct()
        .withColumn("width", least(size("passage"), lit(config.shingle_words)))
        .withColumn("n_shingles", size("passage") - col("width") + 1)
        .withColumn("needed", ceil(F.round(col("n_shingles") * config.containment, 9)))
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and width. Codegen streams them without copying ``words``."""
    tokenized = select_id_and_text(docs).select(
        "doc_id", _row_key().alias("row_key"), _split_words(col("text")).alias("words")
    )
    # posexplode_outer stops the optimizer from inferring a size filter that re-tokenizes each text.
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    shingles = [_shingle_hash("words", "position", width) for width in widths]
    return exploded.withColumn(
        "shingle", explode(array(shingles)) if widths[1:] else shingles[0]
    )


def _prefix_shingles(
    windows: DataFrame, corpus: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each window's prefix: its rarest shingles, one of which any match must contain."""
    shingles = windows.withColumn(
        "offset", expr("explode(sequence(0, n_shingles - 1))")
    )
    shingles = shingles.withColumn(
        "shingle", _shingle_hash("passage", "offset", config.shingle_words)
    )
    distinct_shingles = broadcast(shingles.select("shingle").distinct())
    counts = (
        corpus.join(distinct_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("item_id", "passage").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    return (
        shingles.join(counts, "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= n_shingles - needed + 1 AND count > 0")
        .drop("rank", "count")
    )


def _find_candidates(prefixes: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the window-sized document span (``stretch``) around each prefix match, if in bounds."""
    return (
        corpus.join(broadcast(prefixes), "shingle")
        .withColumn("start", col("position") - col("offset"))
        .filter("start >= 0 AND start + size(passage) <= size(words)")
        .withColumn("stretch", expr("slice(words, start + 1, size(passage))"))
        .drop("shingle", "words", "word", "position", "offset")
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return every match as ``doc_id``, ``row_key``, ``item_id``, ``start`` and ``length``.

    ``row_key`` is a hash of the text and ``start`` is a zero-based word index. Edge cases are
    handled as in :func:`measure_contamination`.
    """
    with scratch(docs.sparkSession) as store:
        windows = store(_benchmark_windows(benchmark, config))
        row_bytes = octet_length(array_join("passage", "")) + _WORD_OVERHEAD * size(
            "passage"
        )
        total_bytes, widths = windows.agg(
            F.sum(row_bytes * expr("n_shingles - needed + 1")), collect_set("width")
        ).first()
        corpus = _document_shingles(docs, sorted(widths) or [1])
        n_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
        candidates = []
        for block in range(n_blocks):
            block_windows = windows.filter(
                pmod(xxhash64("item_id", "passage"), n_blocks) == block
            )
            candidates.append(
                store(
                    _find_candidates(
                        store(_prefix_shingles(block_windows, corpus, config)), corpus
                    )
                )
            )

        verified = reduce(DataFrame.union, candidates).filter(
            "size(filter(sequence(1, n_shingles),"
            " i -> slice(stretch, i, width) = slice(passage, i, width))) >= needed"
        )
        columns = [
            "doc_id",
            "row_key",
            "item_id",
            "start",
            size("passage").alias("length"),
        ]
        return materialize(verified.select(columns).distinct())


def _row_join_condition(docs: DataFrame, matches: DataFrame, row_key: Column) -> Column:
    return docs["doc_id"].eqNullSafe(matches["doc_id"]) & (
        row_key == matches["row_key"]
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each input row.

    ``n_hit`` counts the words covered by a matched passage. ``benchmark`` must have ``item_id``
    and ``text`` columns. Only A-Z are lowercased, and words are runs of ASCII letters, digits and
    non-ASCII characters. Texts are never truncated.

    Null or empty text has no words in either input. Each row is evaluated on its own text, even if
    its id is null or duplicated. Duplicate items count once, and items with a null id contribute
    to ``n_hit`` but not to ``item_ids``. An empty benchmark produces no matches, and an empty
    ``docs`` produces no rows.
    """
    matched_positions = flatten(
        collect_set(expr("sequence(start, start + length - 1)"))
    )
    matches = (
        find_passages(docs, benchmark, config)
        .groupBy("doc_id", "row_key")
        .agg(
            size(array_distinct(matched_positions)).alias("n_hit"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
    )
    word_counts = select_id_and_text(docs).select(
        "doc_id",
        _row_key().alias("key"),
        regexp_count("text", lit(_WORD)).alias("n_words"),
    )
    return word_counts.join(
        matches, _row_join_condition(word_counts, matches, word_counts["key"]), "left"
    ).select(
        word_counts["doc_id"],
        coalesce("n_words", lit(0)).cast("long").alias("n_words"),
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows in which :func:`measure_contamination` finds a match, preserving all columns."""
    matches = (
        find_passages(docs, benchmark, config).select("doc_id", "row_key").distinct()
    )
    matches = materialize(matches)
    return docs.join(
        matches, _row_join_condition(docs, matches, _row_key()), "left_anti"
    )
