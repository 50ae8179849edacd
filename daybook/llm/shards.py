"""Corpus-wide lookups for every word position, without shuffling one row per position.

Documents are hash-partitioned by id into *shards* of a few megabytes, and fingerprints by value
into *buckets*. Both counts scale with the corpus, so each group has a constant expected size.
A shard first deduplicates its fingerprints, so even a passage that makes up a third of the corpus
yields only one entry per shard. It then sends each bucket one row of arrays and receives one back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, octet_length, pmod, xxhash64

from daybook.llm.batches import run_start_mask

SHARD_BYTES = 4 << 20
_ROW_BYTES = 100
_SHARDS_PER_BUCKET = 3


@dataclass(frozen=True)
class ShardLayout:
    """The number of shards and buckets a corpus is partitioned into."""

    shards: int
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardLayout:
        """Derive the layout from the corpus size, with at least one shard and bucket per core."""
        row_count, text_bytes = docs.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        num_shards = math.ceil(
            (row_count * _ROW_BYTES + (text_bytes or 0)) / shard_bytes
        )
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(num_shards, num_cores), max(num_shards // _SHARDS_PER_BUCKET, num_cores)
        )

    def group(self, docs: DataFrame) -> GroupedData:
        """Group documents by ``shard``. Hashing the id spreads duplicate texts across shards."""
        shard_key = xxhash64(coalesce("doc_id", xxhash64("text")))
        return docs.withColumn(
            "shard", pmod(shard_key, self.shards).cast("int")
        ).groupBy("shard")

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Reduce fingerprints to keys made of a bucket number followed by a 32-bit tag.

        Bucket size is constant, so the collision rate does not grow with the corpus.
        """
        return fingerprints % (self.buckets << 32)


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into its bucket number and tag."""
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)


def combine_keys(packed: pa.Table) -> np.ndarray:
    """Invert :func:`split_keys` for packed rows with a ``bucket`` and a ``tag`` list column."""
    return unpack_column(packed, "bucket").astype(np.int64) << 32 | unpack_column(
        packed, "tag"
    ).view(np.uint32)


def pack_entries(
    key_columns: dict[str, np.ndarray | np.generic], **value_columns: np.ndarray
) -> pa.Table:
    """Pack each run of entries with equal ``key_columns`` into one row, with values as lists."""
    num_entries = len(next(iter(value_columns.values())))
    key_columns = {
        name: np.broadcast_to(values, num_entries)
        for name, values in key_columns.items()
    }
    run_starts = np.flatnonzero(run_start_mask(*key_columns.values()))
    offsets = np.append(run_starts, num_entries).astype(np.int32)
    return pa.table(
        {name: values[run_starts] for name, values in key_columns.items()}
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in value_columns.items()
        }
    )


def unpack_column(packed: pa.Table, name: str) -> np.ndarray:
    """Invert :func:`pack_entries` for one column, returning one value per entry."""
    if pa.types.is_list(packed[name].type):
        return pc.list_flatten(packed[name]).to_numpy()
    list_column = next(
        column for column in packed.columns if pa.types.is_list(column.type)
    )
    return np.repeat(
        packed[name].to_numpy(), pc.list_value_length(list_column).to_numpy()
    )


def get_group_id(group: pa.Table, name: str) -> np.int32:
    """Return the shard or bucket number shared by all rows of a group."""
    return np.int32(group[name][0].as_py())
