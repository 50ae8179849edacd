"""Test column expressions against plain Python reference results."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col
from daybook.functions.dates import day_abbrev, day_name
from daybook.functions.lists import bullet_list, split_into_columns
from daybook.functions.numbers import format_metric, format_whole, rounded_mean
from daybook.functions.text import (
    apply_replacements,
    contains_interior,
    sentence_case,
    words,
)
from daybook.plans.diary_tables import HeatPalettes
from daybook.sources.tables import create_small_table
from tests.helpers import day

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate(spark, column, values, data_type) -> list:
    df = create_small_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_sentence_case_only_trims_spaces_and_capitalizes_first_character(spark):
    cases = {"  felt OK ": "Felt OK", "élan": "Élan", "\tx ": "\tx", "🙂 a": "🙂 a"}
    cases |= {" ": "", None: None}
    assert evaluate(spark, sentence_case("x"), cases, "string") == list(cases.values())


@few_examples
@given(
    st.lists(st.text("ab.$\\'é", max_size=8), min_size=20),
    st.lists(
        st.tuples(
            st.text("ab.$\\'é", min_size=1, max_size=2), st.text("ab$1", max_size=2)
        )
    ),
)
def test_replacements_are_literal_and_ordered(spark, texts, rules):
    expected = [
        reduce(lambda acc, rule: acc.replace(*rule), rules, text) for text in texts
    ]
    assert (
        evaluate(spark, apply_replacements(col("x"), rules), texts, "string")
        == expected
    )


def test_apply_replacements_chains_many_rules(spark):
    rules = [(f"<{n}>", f"<{n + 1}>") for n in range(300)]
    result = evaluate(
        spark, apply_replacements(col("x"), rules), ["<0>!", None], "string"
    )
    assert result == ["<300>!", None]


def test_contains_interior_requires_a_character_on_each_side(spark):
    cases = {
        "xMORNINGy": True,
        "\nMORNING\n": True,
        "MORNING_1": False,
        "1_MORNING": False,
    }
    cases |= {"x_morning_y": False, "": False, None: False}
    assert evaluate(spark, contains_interior("x", "MORNING"), cases, "string") == list(
        cases.values()
    )


def test_words_tokenizes_on_non_letters(spark):
    result = evaluate(spark, words("x"), ["Don't  STOP2é🙂今日"], "string")
    assert result == [["don", "t", "stop", "é", "今日"]]


def test_weekday_names(spark):
    week = [day(day_number) for day_number in range(1, 8)]
    assert evaluate(spark, day_name("x"), week, "date") == [
        f"{value:%A}" for value in week
    ]
    abbreviations = evaluate(spark, day_abbrev("x"), [*week, None], "date")
    assert abbreviations == ["Mon", "Tues", "Weds", "Thurs", "Fri", "Sat", "Sun", None]


@pytest.mark.parametrize("n", [1, 3, 4])
def test_split_into_columns_matches_numpy_array_split(spark, n):
    lists = [list(range(size)) for size in range(12)]
    chunks = evaluate(
        spark, array(*split_into_columns("x", n)), [*lists, None], "array<int>"
    )
    assert chunks[:-1] == [
        [list(part) for part in np.array_split(items, n)] for items in lists
    ]
    assert chunks[-1] == [None] * n


def test_bullet_list_formatting(spark):
    result = evaluate(
        spark, bullet_list("x"), [["a, b", ""], [], None], "array<string>"
    )
    assert result == ["-&nbsp;a, b<br>-&nbsp;", "", None]


@pytest.mark.parametrize(
    ("halves", "mode"),
    [("to_even", ROUND_HALF_EVEN), ("away_from_zero", ROUND_HALF_UP)],
)
def test_rounded_mean_matches_decimal_arithmetic(spark, halves, mode):
    pairs = [[total, count] for count in range(1, 41) for total in range(-60, 200)]
    expected = [
        float((Decimal(total) / n).quantize(Decimal("0.1"), mode)) for total, n in pairs
    ]
    mean = rounded_mean("x[0]", "x[1]", 1, halves)
    assert evaluate(spark, mean, [*pairs, [0, 0]], "array<bigint>") == [*expected, None]


def test_number_formats(spark):
    values = [12345.0, 6.2, -0.0, -0.4, 2.5, 999.5, None]
    expected_metrics = ["12,345", "6.2", "0", "-0.4", "2.5", "999.5", "N/A"]
    assert evaluate(spark, format_metric("x"), values, "double") == expected_metrics
    expected_integers = ["12,345", "6", "0", "0", "2", "1,000", None]
    assert evaluate(spark, format_whole("x"), values, "double") == expected_integers


def test_unknown_palette_is_rejected():
    with pytest.raises(ValueError, match="unknown palette 'sepia'"):
        HeatPalettes(wearable="sepia")
