"""Versioned Parquet tables that support full replacement, append and upsert by key."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.operators.skew import adaptive_skew_join
from daybook.session import in_background, materialize
from daybook.sources.editions import Editions, edition_number, list_paths

# Tombstone flag: a flagged row deletes the earlier rows for its key and carries no values.
DELETED = "deleted"
# Above this many partitions, Spark's parallel listing of a version is faster than single lookups.
_MAX_LISTED_PARTITIONS = 5_000


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows to be empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model estimates, via Arrow to avoid Python tasks on read."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def replace_table(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the latest version in ``folder`` and read it back."""
    spark = df.sparkSession
    with Editions(spark, folder).create() as version_path:
        df.write.parquet(version_path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(version_path)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of a table written by :func:`replace_table`."""
    version_path = Editions(spark, folder).latest()
    if version_path is None:
        raise FileNotFoundError(f"no complete table in {folder}")
    return spark.read.parquet(version_path)


class _Version(NamedTuple):
    """A live version's row count, ``2**bits`` hash partitions, and oldest superseded version."""

    folder: str
    n_rows: int
    bits: int
    replaces_from: int | None
    hashing: str = "xxhash64"


class _VersionedTable:
    """A table stored as incremental versions, each partitioned into ``part=N`` folders.

    The partition is a caller-supplied integer column, such as the month, or else a hash of ``keys``
    whose bit count scales with the version's size. Lookups read only the partitions they need.
    ``hashing`` names the Spark hash function; each version records the one it was written with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str] | None = None,
        partition_col: Column | None = None,
        rows_per_part: int = 500_000,
        hashing: str = "xxhash64",
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys or schema.names)
        self.part = partition_col
        self.rows_per_part = rows_per_part
        self.hashing = hashing
        self.editions = Editions(spark, folder)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows.

        If ``near`` is given, prune the scan to the partitions its rows map to. The result is then
        correct only for the keys in ``near`` and is meant to be joined with it.
        """
        df = self._resolve(self._live(), near)
        return df.where(col(DELETED).isNull()).select(self.schema.names)

    def compact(self, beyond_editions: int = 1) -> None:
        """Compact the newest versions into one if more than ``beyond_editions`` are live.

        An older version is included only if it is no larger than the newer ones combined. Each row
        is thus rewritten O(log n) times, and a small batch leaves most of the table untouched.
        """
        live = self._live()
        if len(live) <= beyond_editions:
            return
        start = beyond_editions - 1
        while start and live[start - 1].n_rows <= sum(
            version.n_rows for version in live[start:]
        ):
            start -= 1
        df = self._resolve(live[start:], None)
        self._rewrite(df if start else df.where(col(DELETED).isNull()), live[start:])

    def purge(self, deletes_df: DataFrame) -> None:
        """Rewrite the table as a single version without the rows that match ``deletes_df``."""
        if live := self._live():
            self._rewrite(
                self.read().join(deletes_df, deletes_df.columns, "left_anti"), live
            )

    def superseded(self) -> list[str]:
        """List superseded and uncommitted version folders, for the operator's retention policy."""
        live_folders = {version.folder for version in self._live()}
        return [
            folder for folder in self.editions.started() if folder not in live_folders
        ]

    def bits_for(self, n_rows: int) -> int:
        """Return the number of hash bits used to partition a version of ``n_rows`` rows."""
        return math.ceil(math.log2(max(n_rows / self.rows_per_part, 1)))

    def hashed(self, bits: int, hashing: str | None = None) -> Column:
        """Hash the keys into ``2**bits`` buckets. Finer buckets nest within coarser ones."""
        key_hash = call_function(hashing or self.hashing, *self.keys)
        return pmod(key_hash, lit(2**bits)).cast("int")

    def _part(self, bits: int, hashing: str | None = None) -> Column:
        return self.hashed(bits, hashing) if self.part is None else self.part

    def _live(self) -> list[_Version]:
        live, replaced_from = [], math.inf
        for folder in reversed(self.editions.complete()):
            if edition_number(folder) < replaced_from:
                live.insert(0, _Version(folder, **self.editions.notes(folder)))
                replaced_from = live[0].replaces_from or replaced_from
        return live

    def _grouped(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition by ``part`` and key hash. The hash splits a skewed partition, e.g. today's."""
        bits = self.bits_for(n_rows)
        return df.repartition(self._part(bits), self.hashed(bits))

    def _rewrite(self, df: DataFrame, replaced: Sequence[_Version]) -> None:
        n_rows = sum(version.n_rows for version in replaced)
        oldest = replaced[0]
        replaces_from = oldest.replaces_from or edition_number(oldest.folder)
        with self.editions.create() as folder:
            self._write(self._grouped(df, n_rows), folder, n_rows, replaces_from)

    def _write(
        self, df: DataFrame, folder: str, n_rows: int, replaces_from: int | None = None
    ) -> None:
        bits = self.bits_for(n_rows)
        flag_cols = [DELETED] * (DELETED in df.columns)
        output_df = df.select(
            *self.schema.names, *flag_cols, self._part(bits).alias("part")
        )
        output_df.sortWithinPartitions("part", *self.keys).write.partitionBy(
            "part"
        ).parquet(folder)
        self.editions.note(
            folder,
            n_rows=n_rows,
            bits=bits,
            replaces_from=replaces_from,
            hashing=self.hashing,
        )

    def _folders(
        self, versions: Sequence[_Version], near: DataFrame | None
    ) -> list[str]:
        if near is None or not versions:
            return [version.folder for version in versions]
        max_bits = max(version.bits for version in versions)
        partitions_by_hash = {}
        folders = []
        for hashing in {version.hashing for version in versions}:
            partitions_by_hash[hashing] = (
                near.select(self._part(max_bits, hashing)).distinct().collect()
            )
        for version in versions:
            lookup_ids = [row[0] for row in partitions_by_hash[version.hashing]]
            partitions = (
                {n % 2**version.bits for n in lookup_ids}
                if self.part is None
                else lookup_ids
            )
            if len(partitions) > _MAX_LISTED_PARTITIONS:
                folders.append(version.folder)
            elif partitions:
                # Glob alternatives with a slash are looked up directly, without listing the parent.
                patterns = ",".join(f"part={partition}/." for partition in partitions)
                folders += list_paths(self.spark, version.folder, f"{{{patterns}}}")
        return folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL(f"{DELETED} boolean, edition int")]
        )
        if not folders:
            return create_empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.editions.folder)
        return reader.parquet(*folders).select(schema.names)

    def _resolve(
        self, versions: Sequence[_Version], near: DataFrame | None
    ) -> DataFrame:
        return self._scan(self._folders(versions, near))


class AppendTable(_VersionedTable):
    """An append-only table whose content is the union of its live versions."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, unless a batch with the same ``label`` was already committed."""
        if label and self.editions.latest(label):
            return
        df = materialize(df.select(self.schema.names))
        if n_rows := df.count():
            with self.editions.create(label) as folder:
                self._write(self._grouped(df, n_rows), folder, n_rows)

    def appending(self, df: DataFrame, label: str) -> AbstractContextManager:
        """Append ``df`` in a background thread while the ``with`` block runs."""
        return in_background(self.spark, self.append, df, label)


class KeyedTable(_VersionedTable):
    """A merge-on-read table in which each key's rows come from the latest version containing it.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table.
    Keys must be non-null, and a custom ``partition_col`` must be derived from them.
    """

    def upsert(self, df: DataFrame) -> DataFrame:
        """Replace the stored rows for the keys in ``df`` and read the new rows back.

        ``df`` may include the tombstone column :data:`DELETED`, which must be true or null.
        """
        df = materialize(df)
        n_rows = df.count()
        with self.upserting(self._grouped(df, n_rows), n_rows) as written_df:
            return written_df.where(col(DELETED).isNull()).select(self.schema.names)

    def upsert_stored(self, df: DataFrame) -> DataFrame:
        """Like :meth:`upsert`, for rows read from a table with the same partitioning.

        The shuffle is skipped unless that would produce many more output files.
        """
        n_rows = df.count()
        bits = self.bits_for(n_rows)
        n_files = df.select(spark_partition_id(), self._part(bits)).distinct().count()
        if n_files > 2 * max(len(df.inputFiles()), 2**bits):
            df = self._grouped(df, n_rows)
        with self.upserting(df, n_rows) as written_df:
            return written_df.where(col(DELETED).isNull()).select(self.schema.names)

    @contextmanager
    def upserting(self, df: DataFrame, n_rows: int) -> Iterator[DataFrame]:
        """Write about ``n_rows`` pre-partitioned rows and yield them with their tombstone flags.

        The write is committed atomically when the block exits without an error.
        """
        with self.editions.create() as folder:
            self._write(df, folder, n_rows)
            yield self._scan([folder]).drop("edition")

    def merge(
        self, batch_df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``combine`` to a batch and the stored rows for its keys, and upsert the result.

        ``combine`` reduces rows to one per key and must be insensitive to order and duplicates.
        Batches can then arrive in any order, and an interrupted batch can be safely retried.
        """
        updates_df = materialize(combine(batch_df))
        if n_rows := updates_df.count():
            existing_df = self.read(near=updates_df).join(
                updates_df, self.keys, "left_semi"
            )
            with self.editions.create() as folder:
                merged_df = combine(
                    existing_df.select(updates_df.columns).union(updates_df)
                )
                self._write(self._grouped(merged_df, n_rows), folder, n_rows)

    def _resolve(
        self, versions: Sequence[_Version], near: DataFrame | None
    ) -> DataFrame:
        df = super()._resolve(versions, near)
        if len(versions) < 2:
            return df
        updates_df = df.where(col("edition") > edition_number(versions[0].folder))
        latest_version_df = updates_df.groupBy(self.keys).agg(
            F.max("edition").alias("newest")
        )
        joined_df = adaptive_skew_join(df, latest_version_df, self.keys, "left")
        return joined_df.where("newest IS NULL OR newest = edition")
