"""Test that jobs without a reference SQL statement preserve their schema on empty input."""

import pyarrow as pa
import pytest

from daybook.plain_sql import load_statement, list_statement_names
from daybook.registry import jobs
from daybook.session import run_concurrently

JOBS = jobs()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - list_statement_names()))
def test_job_preserves_schema_on_empty_input(spark, awkward, empty, name):
    def run_job(source: str) -> pa.Table:
        return JOBS[name](spark, source).toArrow()

    baseline, empty_result = run_concurrently(spark, run_job, [awkward, empty])
    assert empty_result.column_names == baseline.column_names
    assert empty_result.schema.types == baseline.schema.types
    assert empty_result.num_rows <= baseline.num_rows
