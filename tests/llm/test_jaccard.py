"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from daybook.llm.components import component_labels, relabel_by_min_node
from daybook.llm.jaccard import JaccardJoin, similar_pairs, similarity_classes
from daybook.llm.scratch import scratch
from tests.helpers import sort_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    split_words,
)


def make_shingles(text, size=5):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_similar_pairs(shingles_by_id, threshold_percent):
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(sorted(shingles_by_id.items()), 2)
        if x
        and 100 * (n_shared := len(x & y))
        >= threshold_percent * (len(x) + len(y) - n_shared)
    }


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def rows():
    """Build a corpus of near-duplicates, exact duplicates and edge cases.

    The near-duplicates include a large, loosely connected cluster, a chain of overlapping texts
    and pairs on either side of the similarity threshold.
    """
    rng = random.Random(5)
    base_words = random_words(rng, 160)
    chain_words = random_words(rng, 500)
    long_text = random_words(rng, 60_000)
    texts = [chain_words[start : start + 100] for start in range(0, 400, 9)]
    for _ in range(150):
        variant = base_words[: rng.choice([160, 160, rng.randrange(80, 160)])]
        for _ in range(rng.randrange(5)):
            variant[rng.randrange(len(variant))] = rng.choice(["x", "y"])
        texts.append(variant)
    for n_dropped in (10, 11):
        texts += [full_text := random_words(rng, 54), full_text[:-n_dropped]]
    texts += [random_words(rng, 30)] * 120 + [
        long_text,
        long_text[5000:],
        ["ONE"],
        ["É"],
        ["é"],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


def test_similarity_classes_match_brute_force(spark, rows):
    id_edge_cases = [
        (None, "p q"),
        (None, None),
        (7, "p q"),
        (7, "p q"),
        (7, "r s"),
        (8, "R S"),
    ]
    config = JaccardJoin(tile_shingles=8000, shard_bytes=50_000)
    actual = similarity_classes(
        documents(spark, rows + id_edge_cases), config
    ).collect()

    shingles_by_id = {doc_id: make_shingles(text) for doc_id, text in rows}
    labels = connected_components(
        shingles_by_id, brute_force_similar_pairs(shingles_by_id, 80)
    )
    expected = [
        (doc_id, len(shingles_by_id[doc_id]), label) for doc_id, label in labels.items()
    ]
    expected += [(None, 1, None), (None, 0, None), *[(7, 1, 7)] * 3, (8, 1, 7)]
    assert sort_rows(actual) == sort_rows(expected)


def test_similar_pairs_include_all_matches_between_distinct_shingle_sets(spark, rows):
    config = JaccardJoin(threshold=0.7, shingle_words=3, orders=5, tile_shingles=8000)
    actual = {
        (a, b): similarity
        for a, b, similarity in similar_pairs(documents(spark, rows), config).collect()
    }

    canonical_ids, duplicate_pairs = {}, {}
    for doc_id, text in sorted(rows):
        shingles = frozenset(make_shingles(text, 3))
        if shingles and canonical_ids.setdefault(shingles, doc_id) != doc_id:
            duplicate_pairs[canonical_ids[shingles], doc_id] = 1.0
    assert (
        actual
        == brute_force_similar_pairs(
            {doc_id: key for key, doc_id in canonical_ids.items()}, 70
        )
        | duplicate_pairs
    )


def test_empty_table(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


def test_connected_components_of_graph_too_large_for_one_task(spark):
    edges = [(i, i + 1) for i in range(600)] + [(2000, i) for i in range(1000, 1400)]
    with scratch(spark) as materialize:
        edges_df = materialize(spark.createDataFrame(edges, "a long, b long"))
        actual = dict(
            relabel_by_min_node(component_labels(edges_df, materialize, 250)).collect()
        )
    assert actual == dict.fromkeys(range(601), 0) | dict.fromkeys(
        [*range(1000, 1400), 2000], 1000
    )
