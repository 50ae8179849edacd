"""Helpers for building columns from Spark SQL expressions.

A SQL expression reaches the JVM in one Py4J call, while the equivalent tree of ``Column``
operators takes dozens. This saves seconds on a query plan as large as the report's.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**exprs: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def sql_literals(constants: Iterable[str | int]) -> str:
    """Format internal constants as comma-separated SQL literals. Unsafe for data or user input."""
    return ", ".join(map(repr, constants))
