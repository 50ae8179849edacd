"""Helpers for building small synthetic corpora and reading the sample tables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Élan ÉLAN\u00a0x 雪 🙂 \x00\x1c y",
    "same " * 45,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "shard",
    "bucket",
    "label",
    "score",
    "kept",
    "words",
    "n_words",
    "row_key",
    "digest",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def read_sample_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def assert_matches_statement(result: DataFrame, source: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
