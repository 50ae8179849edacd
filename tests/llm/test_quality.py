"""Test quality metrics and CRF inference against brute force, and predictions against labels."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from daybook.llm.crf import LinearChainCRF
from daybook.llm.quality import DEFAULT_LINE_MODEL, fit_line_model, evaluate_quality
from daybook.llm.queries import read_table
from daybook.llm.samples import in_fold
from tests.helpers import sort_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    read_sample_rows,
    split_words,
)


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def path_scores(model, features):
    emission_scores = features @ model.emission
    return {
        path: emission_scores[range(len(path)), path].sum()
        + model.transition[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=len(features))
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a", "a", "é#", "<b>", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(600))) for _ in range(60)]
    texts += [" ".join(random_words(rng, size, 3)) for size in (19, 20, 200, 100_000)]
    texts += [
        " ".join(random_words(rng, 15) * 2 + random_words(rng, suffix_length))
        for suffix_length in (69, 70)
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, texts[0]), (0, texts[0])]
    actual = evaluate_quality(
        documents(spark, rows), keep=["doc_id", "kept", "n_words"]
    ).collect()
    expected = [(doc_id, *brute_force_counts(text)) for doc_id, text in rows]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(3)
    model = LinearChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    sequences = [rng.normal(size=(length, 4)) for length in (3, 0, 1, 6, 2, 6)]
    best_paths = [
        max(s, key=s.get)
        for s in (path_scores(model, seq) for seq in sequences if len(seq))
    ]
    decoded = model.decode(np.vstack(sequences), np.array(list(map(len, sequences))))
    assert decoded.tolist() == [label for path in best_paths for label in path]

    scores = path_scores(model, sequences[3])
    probabilities = np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
    one_hot_paths = np.eye(3)[np.array(list(scores))]
    unary, pairwise = model.marginals(sequences[3][:, None, :])
    assert unary[:, 0] == pytest.approx(
        np.einsum("p,ptl->tl", probabilities, one_hot_paths)
    )
    assert pairwise == pytest.approx(
        np.einsum(
            "p,pta,ptb->ab", probabilities, one_hot_paths[:, :-1], one_hot_paths[:, 1:]
        )
    )


def test_line_classification_depends_on_adjacent_lines(spark):
    sentences = [
        "The river rose slowly through the night and covered the lower meadows by dawn.",
        "Nobody in the village could remember a spring with so much water in the valley.",
    ]
    menus = [
        "Home | News | Shop | Help | Jobs | Press",
        "Terms | Privacy | Contact | Map | Feed",
    ]
    texts = ["\nA short heading here\n".join(lines) for lines in (sentences, menus)]
    actual = collect_by_id(
        evaluate_quality(documents(spark, enumerate([*texts, "\n\n".join(texts)])))
    )
    assert [actual[i].boilerplate_lines for i in range(3)] == [[], [0, 1, 2], [4, 5, 6]]
    assert (actual[0].kept, actual[1].kept, actual[1].base_failed) == (
        True,
        False,
        False,
    )


def test_empty_tables_and_unusable_labels(spark):
    unusable_labels = [(None, 1), (1, None), (2, 1), (2, 1)]
    labels_df = spark.createDataFrame(unusable_labels, "doc_id long, quality int")
    assert (
        fit_line_model(documents(spark, [(1, "a"), (2, None)]), labels_df)
        is DEFAULT_LINE_MODEL
    )
    assert (
        fit_line_model(documents(spark, []), labels_df.limit(0)) is DEFAULT_LINE_MODEL
    )
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_held_out_accuracy(spark, cohort):
    docs_df = read_table(spark, cohort, "documents")
    labels_df = read_table(spark, cohort, "labels")
    model = fit_line_model(docs_df, labels_df.filter(~in_fold(0, 2)))
    predictions = collect_by_id(
        evaluate_quality(docs_df.filter(in_fold(0, 2)), model).filter("NOT base_failed")
    )
    held_out_labels = [
        row
        for row in read_sample_rows(cohort, "labels")
        if row["doc_id"] in predictions
    ]
    assert {row["quality"] for row in held_out_labels} == {0, 1}
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].kept == row["quality"]
                for row in held_out_labels
            ]
        )
        >= 0.99
    )
