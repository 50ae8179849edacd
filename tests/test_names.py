"""Test fuzzy name matching and activity co-occurrence against brute-force references."""

import random
from itertools import product

import duckdb
import pytest

from daybook.analytics.names import activity_name_clusters, custom_activity_matches
from daybook.analytics.together import activity_pairs, activity_routines
from daybook.operators.components import connected_components
from daybook.operators.spelling import find_fuzzy_matches
from daybook.plain_sql import load_statement
from daybook.sources.tables import create_small_table
from tests.helpers import assert_matches_sql, make_study, collect_sorted_rows, survey


def random_names(seed: int, count: int, lengths: range) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (None, "".join(rng.choices("aAé🙂 ", k=rng.choice(lengths))))
        for _ in range(count)
    ]


def test_matches_all_names_within_edit_distance_two(spark, tmp_path):
    source = make_study(
        tmp_path,
        activities=random_names(1, 15, range(1, 11)),
        user_activities=random_names(2, 2_000, range(13)),
    )
    result = custom_activity_matches(spark, source)
    assert_matches_sql(result, source, load_statement("custom_activity_matches"))
    assert {row.distance for row in result.collect()} == {0, 1, 2}


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_join_matches_brute_force_levenshtein(spark, max_distance):
    texts = [
        ("".join(letters),)
        for size in range(1, 7)
        for letters in product("ab", repeat=size)
    ]
    names, targets = (
        create_small_table(spark, texts, f"{column} string")
        for column in ("name", "target")
    )
    expected = duckdb.sql(
        "SELECT a, b, levenshtein(a, b) AS d FROM unnest($1) x(a), unnest($1) y(b) WHERE d <= $2",
        params=[[text for (text,) in texts], max_distance],
    )
    assert set(
        collect_sorted_rows(find_fuzzy_matches(names, targets, max_distance))
    ) == set(expected.fetchall())


def test_clusters_match_transitive_closure(spark, tmp_path):
    source = make_study(tmp_path, user_activities=random_names(3, 500, range(3, 9)))
    result = activity_name_clusters(spark, source)
    assert_matches_sql(result, source, load_statement("activity_name_clusters"))
    assert max(row.cluster_size for row in result.collect()) > 20


def test_connected_components_handles_long_path_and_large_star_graphs(spark):
    edges = [(n, n + 1) for n in range(20_000)] + [(-1, -n) for n in range(2, 1_000)]
    labels = dict(
        connected_components(create_small_table(spark, edges, "a int, b int")).collect()
    )
    assert len(labels) == 21_000
    assert len({(node >= 0, label) for node, label in labels.items()}) == 2
    assert labels[0] != labels[-1]


@pytest.mark.parametrize("crowded_above", [0, 3, 5])
def test_activity_pairs_fully_counts_days_with_many_activities(
    spark, awkward, crowded_above
):
    result = activity_pairs(spark, awkward, crowded_above=crowded_above)
    assert_matches_sql(result, awkward, load_statement("activity_pairs"))


def test_routines_min_support_threshold_is_inclusive(spark, tmp_path):
    baskets = ["abc"] * 28 + ["xy"] * 27 + ["z"] * 2_745
    responses = [survey(str(p), "DAILY", 1) for p in range(len(baskets))]
    details = [
        (row[0], name, 5) for row, basket in zip(responses, baskets) for name in basket
    ]
    source = make_study(
        tmp_path, survey_responses=responses, survey_response_details=details
    )
    assert collect_sorted_rows(activity_routines(spark, source)) == [
        (ids, ids.count("|") + 1, 28, 0.01) for ids in ("a|b", "a|b|c", "a|c", "b|c")
    ]
