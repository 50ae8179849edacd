"""Column expressions for cleaning, correcting and tokenizing free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    contains,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    substr,
    trim,
    upper,
)

Replacements = Sequence[tuple[str, str]]

# Maximum number of rules applied as nested calls; more make the expression too deep to analyse.
_MAX_NESTED_RULES = 50

_HTML_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#39;"),
)


def sentence_case(text: Column | str) -> Column:
    """Trim spaces and uppercase the first character, leaving the rest unchanged."""
    trimmed = trim(text)
    return concat(upper(F.substring(trimmed, 1, 1)), substr(trimmed, lit(2)))


def normalized_name(name: Column | str) -> Column:
    """Trim and lowercase a name for comparison, returning null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def apply_replacements(text: Column, rules: Replacements) -> Column:
    """Apply literal, case-sensitive replacements in order, each to the previous one's result."""
    if len(rules) > _MAX_NESTED_RULES:
        pairs = lit([list(rule) for rule in rules])
        return aggregate(pairs, text, lambda acc, pair: replace(acc, pair[0], pair[1]))
    for old, new in rules:
        text = replace(text, lit(old), lit(new))
    return text


def contains_interior(text: str, substring: Column | str) -> Column:
    """Return whether ``substring`` occurs with a character on each side; false for null inputs."""
    interior = expr(f"substr({text}, 2, length({text}) - 2)")
    return coalesce(contains(interior, lit(substring)), lit(False))


def has_text(text: Column | str) -> Column:
    """Return whether ``text`` contains any character other than a space."""
    return trim(text) != ""


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, defined as runs of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or attribute; null becomes the empty string."""
    return apply_replacements(coalesce(text.cast("string"), lit("")), _HTML_ESCAPES)
