"""Test substring deduplication against a brute-force sliding-window implementation."""

import random

import pytest

from daybook.llm.queries import repeated_passages
from daybook.llm.statements import REPEATED_PASSAGES_SQL
from daybook.llm.substrings import remove_repeats
from tests.helpers import sort_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    collect_by_id,
    documents,
    random_words,
    split_words,
)


def brute_force_deduplicate(rows, window_size):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return deduplicated


@pytest.mark.parametrize("window", [20, 7])
def test_matches_brute_force_at_every_alignment(spark, window):
    rng = random.Random(window)
    texts = [random_words(rng, 300, vocabulary=2) for _ in range(15)]
    for offset in range(window):
        for length in (window - 1, window, 3 * window):
            passage = random_words(rng, length)
            texts += [
                random_words(rng, prefix_length)
                + passage
                + random_words(rng, offset % 3)
                for prefix_length in (offset, 3)
            ]
    texts += [random_words(rng, 50)] * 60 + [random_words(rng, 150_000) + texts[-1]]
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))

    actual = collect_by_id(
        remove_repeats(documents(spark, rows), window, shard_bytes=40_000)
    )

    expected = brute_force_deduplicate(rows, window)
    originals = dict(rows)
    assert {doc_id: split_words(row.text) for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        words = split_words(originals[doc_id])
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected[doc_id]),
        )
        assert row.n_removed or row.text == originals[doc_id]
        for start, length, source_id in row.repeats:
            repeated_text = " ".join(words[start : start + length])
            assert length >= window and repeated_text in " ".join(
                split_words(originals[source_id])
            )


def test_null_and_duplicate_ids_whitespace_and_passthrough_columns(spark):
    text = "a b c d e"
    rows = [
        (None, text),
        (None, None),
        (2, text),
        (2, text),
        (3, " x\n\na b\tc d e\ny "),
    ]
    result_df = remove_repeats(
        documents(spark, rows), 4, keep=["shard", "kept", "n_words"]
    )
    assert result_df.columns == [
        "doc_id",
        "shard",
        "kept",
        "text",
        "n_words",
        "n_removed",
        "repeats",
    ]
    assert sort_rows(result_df.drop("shard", "kept").collect()) == [
        (2, "", 5, 5, [(0, 5, 2)]),
        (2, text, 5, 0, []),
        (3, " x\n\ny ", 7, 5, [(1, 5, 2)]),
        (None, text, 5, 0, []),
        (None, None, 0, 0, []),
    ]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_cohort):
    result_df = repeated_passages(spark, small_cohort)
    assert_matches_statement(result_df, small_cohort, REPEATED_PASSAGES_SQL)
