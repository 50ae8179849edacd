"""Helpers for building small test studies and comparing results with reference SQL."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.plain_sql import load_statement
from daybook.sources.schemas import SCHEMAS


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def at(day_number: int, hour: int = 20) -> datetime:
    """Return a timestamp at ``hour`` on the given :func:`day`."""
    return datetime(2023, 12, 31, hour, microsecond=123_456) + timedelta(
        days=day_number
    )


def survey(
    participant_id,
    kind,
    day_number,
    score=None,
    note=None,
    received=None,
    survey_id=None,
):
    """Build a response row. Its ID defaults to ``<participant_id>_<kind>_<day_number>``."""
    survey_id = survey_id or f"{participant_id}_{kind}_{day_number}"
    return (
        survey_id,
        participant_id,
        kind,
        day(day_number),
        score,
        note,
        received or at(day_number),
    )


def reading(participant_id, day_number, data_type, value, received=None):
    """Build a device reading row. Its arrival time defaults to the next morning."""
    return (
        participant_id,
        day(day_number),
        data_type,
        value,
        received or at(day_number + 1, 6),
    )


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows of a study table as one Parquet file."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def make_study(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a study to a directory and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(output_dir)


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against a study's tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def expected(source: str, query_name: str) -> pd.DataFrame:
    """Return the result of one of the package's reference SQL queries."""
    return run_sql(source, load_statement(query_name)).to_pandas()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, tolerating nulls and floating-point error."""

    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_float_reprs,
            [round(value, 6) for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as tuples, sorted with :func:`sort_rows`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    """Assert that ``result`` matches the query's columns, types and rows, including duplicates."""
    actual_table = result.toArrow()
    expected_table = run_sql(source, sql)
    assert (actual_table.column_names, actual_table.schema.types) == (
        expected_table.column_names,
        expected_table.schema.types,
    )
    assert actual_table.num_rows == expected_table.num_rows, source
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        assert actual_row == expected_row or actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ), source


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
