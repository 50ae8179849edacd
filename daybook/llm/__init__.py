"""Operators that turn raw text and web pages into training data for language models.

Each operator takes DataFrames and selects only the columns it needs, so extra input columns never
cause name collisions. :mod:`daybook.llm.queries` applies them to a directory of Parquet tables.
"""

from daybook.session import register_pickle_by_value

register_pickle_by_value(__name__)
