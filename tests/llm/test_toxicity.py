"""Test the toxicity grammar on handcrafted clauses and the learned lexicon on held-out labels."""

import math
from itertools import product

import pytest

from daybook.llm.grammar import SYMBOLS, Transducer
from daybook.llm.queries import toxicity_scores
from daybook.llm.toxicity import SEED_LEXICON, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic insults and threats, written for these tests.
TOXIC_TEXTS = [
    "You are an IDIOT.",
    "No, you idiot!",
    "It is not raining. “Idiot”",
    "I’ll kill you",
    "Ich werde dich töten.",
    "calm words. " * 100_000 + "what a moron",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    'She said, "you are an idiot".',
    "I will not hurt you",
    "This will kill the process for you.",
    "You will kill it.",
]


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def test_term_weight_depends_on_context(spark):
    actual = collect_by_id(
        score_toxicity(documents(spark, enumerate([*TOXIC_TEXTS, *NON_TOXIC_TEXTS])))
    )
    assert [row.score >= 0.5 for _, row in sorted(actual.items())] == [True] * 6 + [
        False
    ] * 5
    assert actual[0].score == pytest.approx(1 - math.exp(-1.5 * SEED_LEXICON["idiot "]))
    assert actual[5][2:] == (1, "what a moron")


def test_transducer_composition_matches_sequential_application():
    def transition_a(state, symbol):
        return (state + symbol) % 3, (symbol + state) % len(SYMBOLS), 1.0 + state

    def transition_b(state, symbol):
        return symbol % 2, (symbol * 2 + state) % len(SYMBOLS), 0.5 + symbol

    composed = Transducer.tabulate(transition_a, [1, 2, 3]).then(
        Transducer.tabulate(transition_b, [5, 7])
    )
    for a, b, symbol in product(range(3), range(2), SYMBOLS):
        next_a, output_a, weight_a = transition_a(a, symbol)
        next_b, output_b, weight_b = transition_b(b, output_a)
        arc = tuple(
            table[2 * a + b, symbol]
            for table in (composed.target, composed.output, composed.weight)
        )
        assert arc == (2 * next_a + next_b, output_b, weight_a * weight_b)
    assert composed.final_weight.tolist() == [5, 7, 10, 14, 15, 21]


def test_edge_case_rows_and_empty_tables(spark):
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS]
    docs_df = documents(spark, rows)
    assert score_toxicity(docs_df).collect() == [
        (doc_id, 0.0, 0, None) for doc_id, _ in rows
    ]
    assert score_toxicity(documents(spark, [(1, None)]), {}).first().score == 0
    assert score_toxicity(documents(spark, [])).collect() == []
    for label_rows in ([], [(None, 1), (1, None), (1, 0), (1, 0), (2, 1)]):
        assert learn_lexicon(docs_df, labels(spark, label_rows)) == pytest.approx(
            SEED_LEXICON
        )


def test_held_out_accuracy(spark, samples):
    source = f"{samples}/sf0.1"
    predictions = collect_by_id(toxicity_scores(spark, source))
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(source, "labels")
    }
    pairs = [
        (predictions[doc_id].predicted, toxic)
        for doc_id, toxic in true_labels.items()
        if predictions[doc_id].held_out
    ]
    assert pairs.count((1, 1)) > 5 * pairs.count((0, 1))
    assert pairs.count((1, 0)) <= 0.01 * len(pairs)
