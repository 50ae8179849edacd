"""Date and calendar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    expr,
    get,
    month,
    to_date,
    weekday,
    year,
)

from daybook.functions.formulas import sql_literals

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Weekday abbreviations used in reports.
DAY_ABBREVIATIONS = ("Mon", "Tues", "Weds", "Thurs", "Fri", "Sat", "Sun")


def day_name(date: Column | str) -> Column:
    """Return the full English weekday name of the date."""
    return get(expr(f"array({sql_literals(DAY_NAMES)})"), weekday(date))


def day_abbrev(date: Column | str) -> Column:
    """Return the abbreviated weekday name of the date."""
    return get(expr(f"array({sql_literals(DAY_ABBREVIATIONS)})"), weekday(date))


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(date) >= DAY_NAMES.index("Saturday")


def month_label(date: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def month_number(date: Column | str) -> Column:
    """Return the year and month as an integer, such as 202403."""
    return year(date) * 100 + month(date)


def days_late() -> Column:
    """Return the number of calendar days from a row's event date to its arrival date."""
    return datediff(to_date("receivedAt"), "date")
