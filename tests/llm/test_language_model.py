"""Test token counts against plain Python, model gradients, and scores on held-out texts."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from daybook.llm.language_model import score_texts, train_language_model
from daybook.llm.log_bilinear import LogBilinear
from daybook.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    read_sample_rows,
    split_words,
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def brute_force_base_score(text, counts, smoothed_total):
    tokens = tokenize(text)
    score = math.fsum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9),
    )


def count_tokens(texts):
    counts = Counter(token for text in texts for token in tokenize(text))
    return counts, counts.total() + 0.5 * (len(counts) + 1)


@pytest.fixture
def network():
    initial_model = LogBilinear.initial(np.array([0.4, 0.3, 0.2, 0.1]), 3)
    return replace(
        initial_model,
        weights=np.random.default_rng(10).normal(0, 0.5, len(initial_model.weights)),
    )


def test_probabilities_sum_to_one_in_every_context(network):
    trigrams = np.array(list(product(range(4), repeat=3)))
    probabilities = np.exp(
        network.log_probabilities(trigrams, network.log_normalisers())
    )
    assert probabilities.reshape(16, 4).sum(axis=1) == pytest.approx(
        np.ones(16), abs=1e-6
    )


def test_nce_gradient_matches_finite_differences(network):
    batch = np.array([[[0, 1, 2], [1, 1, 3]]])
    noise = np.array([[0, 2, 2]])

    def log_likelihood(weights):
        def odds(trigram):
            scores = replace(network, weights=weights).log_probabilities(
                trigram, np.zeros((4, 4))
            )
            return math.exp(scores[0]) / (3 * network.frequencies[trigram[0, 2]])

        noise_trigrams = [
            np.array([[a, b, noise_token]])
            for a, b, _ in batch[0]
            for noise_token in noise[0]
        ]
        data_loss = sum(math.log1p(1 / odds(trigram[None])) for trigram in batch[0])
        return -data_loss - sum(math.log1p(odds(trigram)) for trigram in noise_trigrams)

    steps = 1e-6 * np.eye(len(network.weights))
    weights = network.weights
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(batch, noise) == pytest.approx(numerical_gradient, abs=1e-5)


def test_learns_word_order_and_scores_edge_case_rows(spark):
    train_rows = [
        (1, "one two three four " * 40_000),
        *[(None, "x")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    model = train_language_model(documents(spark, train_rows), shortlist=6, classes=4)
    texts = ["ONE two three four", "one three two four", "new", *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (None, "x")]
    scored = score_texts(documents(spark, rows * 2), model).collect()
    actual = {row.doc_id: row for row in scored}
    token_stats = count_tokens(t for _, t in train_rows)
    assert len(scored) == 2 * len(rows)
    for doc_id, text in rows:
        assert actual[doc_id][1:4] == brute_force_base_score(text, *token_stats)
        assert -math.inf < actual[doc_id].score < 0
    assert actual[0].score > actual[1].score + 2


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []), classes=9)
    assert score_texts(documents(spark, []), model).collect() == []
    scored_df = score_texts(documents(spark, [(1, "a")]), model)
    assert scored_df.collect() == [(1, 2, 0, 0, pytest.approx(-2))]


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, cohort):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(cohort, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts, smoothed_total = count_tokens(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    actual = collect_by_id(language_model_scores(spark, cohort))
    total = counts.total()
    for doc_id, text in texts.items():
        n_tokens, n_known, base_score = brute_force_base_score(
            text, counts, smoothed_total
        )
        assert actual[doc_id][1:6] == (
            doc_id in held_out,
            n_tokens,
            n_known,
            total,
            base_score,
        )
    assert sum(actual[i].score for i in held_out) > 0.97 * sum(
        actual[i].base_score for i in held_out
    )
