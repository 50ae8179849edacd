"""Detection of runs of consecutive calendar days (gaps and islands).

The input has one row per key and date, so each window partition is bounded by the number of days,
regardless of how many raw rows a participant has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from daybook.functions.formulas import named_exprs


def date_window_clause(keys: Sequence[str], frame: str = "UNBOUNDED PRECEDING") -> str:
    """Build an ``OVER`` clause ordered by date. Clauses with the same keys run in a single pass."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date ROWS {frame})"


def assign_run_ids(days: DataFrame, keys: Sequence[str], condition: str) -> DataFrame:
    """Add a ``run`` id shared by consecutive days that meet ``condition``; other days get null."""
    run_id = f"if({condition}, unix_date(date) - count_if({condition}) {date_window_clause(keys)}, NULL)"
    return days.selectExpr("*", f"{run_id} AS run")


def aggregate_runs(
    days_with_run_ids: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per run, with ``start_date``, ``end_date``, ``n_days`` and ``extra_aggs``.

    A key's days outside any run are grouped into one additional row with a null ``n_days``.
    """
    span_aggs = named_exprs(
        start_date="min(date)",
        end_date="max(date)",
        n_days="int(nullif(count(run), 0))",
    )
    return (
        days_with_run_ids.groupBy(*keys, "run").agg(*span_aggs, *extra_aggs).drop("run")
    )
