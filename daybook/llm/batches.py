"""Helpers for applying vectorised functions to text columns in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 << 20


def select_id_and_text(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id`` as long and ``text`` as string, followed by the ``keep`` columns."""
    extra_cols = [name for name in keep if name not in ("doc_id", "text")]
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries to limit memory use by data size rather than row count."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = pc.fill_null(length_func(batch[column]), 0).to_numpy()
        slice_starts = np.flatnonzero(
            np.diff(np.cumsum(lengths) // _SLICE_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_rows(
    df: DataFrame,
    func: Callable[..., Mapping[str, Sequence]],
    output_ddl: str,
    inputs: Sequence[str] = ("text",),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to the ``inputs`` columns and return the ``keep`` columns plus its output.

    ``func`` receives one Arrow array per input and returns the columns declared in ``output_ddl``.
    An output column replaces a ``keep`` column of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_arrow_schema = arrow_schema(output_ddl)
    keep_cols = [
        name for name in dict.fromkeys(keep) if name.lower() not in output_schema.names
    ]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, inputs[0]):
            result = pa.record_batch(
                dict(func(*batch.select(inputs).columns)), schema=output_arrow_schema
            )
            arrays = [*batch.select(keep_cols).columns, *result.columns]
            yield pa.record_batch(
                arrays, names=[*keep_cols, *output_arrow_schema.names]
            )

    schema = StructType([*df.select(keep_cols).schema, *output_schema])
    return df.select(*dict.fromkeys([*keep_cols, *inputs])).mapInArrow(
        map_batches, schema
    )


def index_in(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is missing or null."""
    values = pa.array(values)
    indices = pc.index_in(
        values, value_set=pa.array(value_set).cast(values.type), skip_nulls=True
    )
    return pc.fill_null(indices, -1).to_numpy()


def lookup_values(
    values: pa.Array | np.ndarray,
    keys: pa.Array | np.ndarray,
    table: np.ndarray,
    default: float,
) -> np.ndarray:
    """Look up each value in ``keys`` and return the matching ``table`` entry, or ``default``."""
    return np.append(table, default)[index_in(values, keys)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row differing from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
