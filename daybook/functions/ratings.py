"""Column expressions for day and activity ratings on the 0 to 10 scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, struct, when

from daybook.protocol import MAX_RATING, MIN_RATING, UNANSWERED


def sentinel_to_null(score: str, sentinel: int = UNANSWERED) -> Column:
    """Replace the sentinel for an unanswered question with null, leaving other scores unchanged."""
    return nullif(score, lit(sentinel))


def is_valid_rating(score: str) -> Column:
    """Return whether the score is within the valid rating range."""
    return expr(f"{score} >= {MIN_RATING} AND {score} <= {MAX_RATING}")


def is_invalid_score(score: str) -> Column:
    """Return whether the score is neither a valid rating nor the ``UNANSWERED`` sentinel."""
    return expr(f"{score} < {UNANSWERED} OR {score} > {MAX_RATING}")


def rating_or_null(score: str) -> Column:
    """Return the score if it is a valid rating, otherwise null."""
    return when(is_valid_rating(score), col(score))


def timestamped_rating() -> Column:
    """Return a struct of a response's arrival time and day rating, which sorts by arrival time.

    Ties are broken by rating value. The result is null if there is no valid rating.
    """
    return when(is_valid_rating("goodnessScore"), struct("receivedAt", "goodnessScore"))


def latest_rating() -> Column:
    """Return an aggregate expression for the most recently received valid day rating."""
    return F.max(timestamped_rating())["goodnessScore"]
