"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from daybook.llm.decontamination import (
    OverlapConfig,
    measure_contamination,
    drop_contaminated,
    find_passages,
)
from daybook.llm.queries import benchmark_overlap
from daybook.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.helpers import sort_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_statement,
    documents,
    random_words,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(doc_id, text, items):
    words = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in ((item_id, split(text)) for item_id, text in items):
        n = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + n] for i in range(len(item_words) - n + 1) if item_words
        }
        for start in (i for i in range(len(words)) if words[i : i + n] in ngrams):
            matched_positions.update(range(start, start + n))
            matched_item_ids.add(item_id)
    return doc_id, len(words), len(matched_positions), sorted(matched_item_ids - {None})


def test_matches_brute_force_across_multiple_blocks(spark):
    rng = random.Random(2)
    passages = [random_words(rng, size) for size in (1, 2, 3, 9, 10, 11, 30, 30)] + [
        random_words(rng, 40, 2)
    ]
    items = [*enumerate([*map(" ".join, passages), *EDGE_CASE_TEXTS]), (None, "no id")]
    items += [items[6], (99, items[6][1].upper())]
    texts = [random_words(rng, 200, 2) for _ in range(5)] + [
        random_words(rng, 100_000) + passages[7]
    ]
    for passage in passages:
        texts += [
            passage,
            passage[1:],
            passage[:9],
            random_words(rng, 4) + passage[-12:] + passage,
        ]
    texts = [rng.choice([" ", ", ", "_\n"]).join(words).title() for words in texts]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "élan"]),
        (None, "No id!"),
        (0, "one"),
        (0, "one"),
    ]

    config = OverlapConfig(block_bytes=15_000)
    result_df = measure_contamination(
        documents(spark, rows), benchmark(spark, items), config
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_contamination(*row, items) for row in rows
    )


def test_partial_containment_allows_replaced_words(spark):
    benchmark_df = benchmark(spark, [(1, "a b c d e f g h i j")])
    docs_df = documents(
        spark, [(1, "z a b c d X f g h i j"), (2, "a b X d e f g X i j")]
    )
    result_df = find_passages(
        docs_df, benchmark_df, OverlapConfig(containment=0.6)
    ).drop("row_key")
    assert result_df.collect() == [(1, 1, 1, 10)]


@pytest.mark.parametrize(
    ("rows", "items", "kept"),
    [
        ([], [(1, "a")], []),
        ([(1, "a")], [], [(1, "a")]),
        (
            [(1, "a"), (1, "b"), (None, "a"), (None, None)],
            [(1, "a")],
            [(1, "b"), (None, None)],
        ),
    ],
)
def test_drop_contaminated_filters_per_row_and_handles_empty_tables(
    spark, rows, items, kept
):
    docs_df = documents(spark, rows)
    result_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert result_df.columns == docs_df.columns
    assert sort_rows(result_df.select("doc_id", "text").collect()) == kept


def test_benchmark_overlap_matches_reference_sql(spark, small_cohort):
    result_df = benchmark_overlap(spark, small_cohort)
    assert_matches_statement(result_df, small_cohort, BENCHMARK_OVERLAP_SQL)
