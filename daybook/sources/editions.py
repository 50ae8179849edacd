"""Versioned output folders with atomic commits.

A job never overwrites: it writes a new version to an ``edition=N`` folder and commits it with a
marker file once all files are written. Readers ignore uncommitted versions, so an interrupted job
leaves the last committed output intact and is safe to rerun. An output folder supports only one
writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COMPLETE, _NOTES = "_COMPLETE", "_NOTES"


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, on any Hadoop file system."""
    fs, path = get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, with the scheme Spark would resolve."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def edition_number(edition: str) -> int:
    """Parse the version number from an ``edition=N`` folder path."""
    return int(edition.rpartition("=")[2])


def _label_filename(label: str) -> str:
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"a label holds only letters, digits, dots and dashes, got {label!r}"
        )
    return f"_LABEL-{label}"


class Editions:
    """Manages the versions in one output folder, without ever listing their data files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def started(self) -> list[str]:
        """List all version folders, oldest first, including uncommitted ones."""
        return sorted(
            list_paths(self.spark, self.folder, "edition=*"), key=edition_number
        )

    def complete(self, label: str | None = None) -> list[str]:
        """List the committed version folders, oldest first, optionally filtered by ``label``."""
        committed = self._holding(_COMPLETE)
        if label:
            committed &= self._holding(_label_filename(label))
        return sorted(committed, key=edition_number)

    def latest(self, label: str | None = None) -> str | None:
        """Return the folder of the latest committed version, or ``None`` if there is none."""
        return next(reversed(self.complete(label)), None)

    def notes(self, edition: str) -> dict:
        """Read a version's metadata."""
        fs, path = get_filesystem_and_path(self.spark, f"{edition}/{_NOTES}")
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def note(self, edition: str, **metadata: int | None) -> None:
        """Write metadata for a version that is being created."""
        self._put(f"{edition}/{_NOTES}", json.dumps(metadata).encode())

    @contextmanager
    def create(self, label: str | None = None) -> Iterator[str]:
        """Yield a new version folder and commit it if the block exits without an error."""
        markers = [_label_filename(label), _COMPLETE] if label else [_COMPLETE]
        path = f"{self.folder}/edition={max(map(edition_number, self.started()), default=0) + 1}"
        yield path
        for marker in markers:
            self._put(f"{path}/{marker}", b"")

    def _holding(self, filename: str) -> set[str]:
        files = list_paths(self.spark, self.folder, f"edition=*/{filename}")
        return {file.rpartition("/")[0] for file in files}

    def _put(self, location: str, content: bytes) -> None:
        fs, path = get_filesystem_and_path(self.spark, location)
        with closing(fs.create(path, False)) as stream:
            stream.write(content)
