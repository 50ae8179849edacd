"""Helpers for activity name lists, kept as arrays until display so commas never split a name."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Prefix and separator for list items in a report cell.
BULLET = "-&nbsp;"
LINE_BREAK = "<br>"


def sorted_names(names: str) -> Column:
    """Sort names case-insensitively, breaking ties by exact spelling and keeping duplicates."""
    return expr(
        f"sort_array(transform({names}, n -> struct(lower(n) AS key, n AS name))).name"
    )


def dedupe_case_insensitive(names: str) -> Column:
    """Deduplicate the output of :func:`sorted_names` ignoring case, keeping the first spelling."""
    return expr(
        f"filter({names}, (n, i) -> i = 0 OR lower(n) != lower(get({names}, i - 1)))"
    )


def null_if_empty(items: str) -> Column:
    """Return the array, or null if it is empty."""
    return expr(f"if(size({items}) > 0, {items}, NULL)")


def split_into_columns(items: str, n: int = 3) -> list[Column]:
    """Split an array into ``n`` contiguous chunks of nearly equal size, larger chunks first."""
    if n < 1:
        raise ValueError(f"a list needs at least one column, got {n}")
    base_size = f"int(array_size({items}) div {n})"
    remainder = f"array_size({items}) % {n}"
    offsets = [f"({base_size} * {i} + least({i}, {remainder}))" for i in range(n + 1)]
    return [
        expr(f"slice({items}, {start} + 1, {end} - {start})")
        for start, end in pairwise(offsets)
    ]


def bullet_list(items: str) -> Column:
    """Format an array as one bullet per line. An empty array gives ``''`` and null stays null."""
    bullets = f"'{BULLET}' || array_join({items}, '{LINE_BREAK}{BULLET}')"
    return expr(f"if(array_size({items}) = 0, '', {bullets})")
