"""Exact rounding of means and number formatting for reports."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit

MISSING_METRIC = "N/A"
# Readings are summed as fixed-point integers with this scale factor.
FIXED_POINT_SCALE = f"{10**18}BD"
# Readings of this magnitude have no exact fixed-point representation. No device produces them.
MAX_MAGNITUDE = 1e14


def fixed_point_sql(value: str) -> str:
    """Return SQL that scales a double's printed decimal value by :data:`FIXED_POINT_SCALE`.

    Fixed-point sums are exact in any order, and multiplication never loses decimal places. The
    result is null for magnitudes of :data:`MAX_MAGNITUDE` or more.
    """
    return f"CAST(try_multiply(try_cast({value} AS DECIMAL(38, 18)), {FIXED_POINT_SCALE}) AS DECIMAL(38, 0))"


def rounded_mean(
    total: str,
    count: str,
    decimals: int,
    rounding_mode: Literal["to_even", "away_from_zero"],
) -> Column:
    """Round ``total / count`` using the division remainder, so ties are detected exactly.

    ``total`` must be an integer or a decimal. Returns null if ``count`` is 0.
    """
    magnitude = f"abs({total}) * {10**decimals}"
    quotient = f"({magnitude} div nullif({count}, 0))"
    tie_increment = f"{quotient} % 2" if rounding_mode == "to_even" else "1"
    scaled_mean = (
        f"int(sign({total})) * ({quotient} + CASE sign(2 * try_mod({magnitude}, {count}) - {count})"
        f" WHEN 1 THEN 1 WHEN 0 THEN {tie_increment} ELSE 0 END)"
    )
    return expr(f"{scaled_mean} / {10**decimals}" if decimals else scaled_mean)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def format_metric(value: str) -> Column:
    """Format with thousands separators and at most one decimal: ``12,345``, ``6.2`` or ``N/A``."""
    return expr(
        f"nvl(format_number(double({value}) + 0, '#,##0.#'), '{MISSING_METRIC}')"
    )


def format_whole(value: str) -> Column:
    """Format as an integer with thousands separators, rounding half to even and avoiding ``-0``."""
    return expr(f"format_number(rint({value}) + 0, 0)")
