"""A content-addressed web archive with WARC import and export.

A *record* is a row with two binary columns. ``header`` holds the exact bytes before the payload:
the WARC fields and, for HTTP messages, the HTTP fields. ``payload`` holds the rest. An
:class:`Archive` stores headers in one table and deduplicated payloads, keyed by SHA-256, in another.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    md5,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    trim,
    when,
    xxhash64,
)

from daybook.llm.batches import map_rows
from daybook.llm.scratch import rename_part_files, materialize
from daybook.operators.skew import salted_join

_HEADERS_SCHEMA = "header binary, digest string"
_PAYLOADS_SCHEMA = "digest string, payload binary"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Archive:
    """``headers`` and ``payloads`` tables, joined on ``digest`` (null for an empty payload)."""

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> Archive:
        """Build an archive. :meth:`records` restores the input exactly, including duplicates."""
        digest = when(length("payload") > 0, sha2("payload", 256))
        return cls(
            records.select("header", digest.alias("digest")),
            _deduplicate_payloads(records),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Archive:
        return cls(
            spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers"),
            spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads"),
        )

    def write(self, path: str) -> Archive:
        """Write both tables to a new directory, payloads first to avoid dangling references."""
        payloads = materialize(self.payloads, f"{path}/payloads")
        return Archive(materialize(self.headers, f"{path}/headers"), payloads)

    def records(self) -> DataFrame:
        """Reconstruct the records. A missing or corrupt payload fails the job."""
        joined = salted_join(
            self.headers, self.payloads, ["digest"], xxhash64("header"), "left"
        )
        integrity_error = raise_error(
            format_string("payload %s is missing or damaged", "digest")
        )
        payload = (
            when(col("digest").isNull(), lit(b""))
            .when(sha2("payload", 256) == col("digest"), col("payload"))
            .otherwise(integrity_error)
        )
        return joined.select("header", payload.alias("payload"))


def _deduplicate_payloads(df: DataFrame) -> DataFrame:
    """Deduplicate non-empty payloads by content, with map-side deduplication before the shuffle."""
    distinct_df = df.filter(length("payload") > 0).select("payload").distinct()
    return distinct_df.select(sha2("payload", 256).alias("digest"), "payload")


def _header_line(name: str, value: Column | str) -> Column:
    """Format a header line, or return an empty string if the value is null."""
    return concat_ws(
        "", concat(lit(f"{name}: "), lit(value).cast("string"), lit("\r\n"))
    )


def field_value(name: str) -> Column:
    """Extract the first value of a field from a record's ``header``, or null if there is none."""
    pattern = rf"(?i)\r\n{re.escape(name)}: *([^\r]*)"
    return nullif(regexp_extract(col("header").cast("string"), pattern, 1), lit(""))


def archive_pages(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 100
) -> Archive:
    """Convert each row of ``page_id``, ``url`` and ``html`` to an untruncated UTF-8 WARC record.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id becomes a response and the others become revisits of it. Smaller payloads are always responses.

    Null html becomes an empty payload, and a null or blank URL becomes ``about:blank``. Spaces in a
    URL are escaped and control characters removed to prevent header injection. A row with a null id
    becomes a response that no revisit refers to. Duplicate rows produce identical records, and empty
    input gives an empty archive.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = regexp_replace(trim(col("url").cast("string")), r"\p{Cntrl}", "")
    uri = when(url != "", replace(url, lit(" "), lit("%20"))).otherwise("about:blank")
    captures = materialize(
        pages.select(
            col("page_id").cast("long"),
            uri.alias("uri"),
            sha2(payload, 256).alias("digest"),
            length(payload).alias("size"),
        ).withColumn(
            "record_id",
            regexp_replace(
                md5(concat_ws(" ", "page_id", "uri", "digest")),
                "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
                "<urn:uuid:$1-$2-3$3-8$4-$5>",
            ),
        )
    )
    originals = (
        captures.filter((col("size") >= min_revisit_bytes) & col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min(struct("page_id", "record_id")).alias("original"))
    )
    is_revisit = coalesce(col("page_id") > col("original.page_id"), lit(False))
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    http_header = concat(
        lit("HTTP/1.1 200 OK\r\n"),
        _header_line("Content-Type", "text/html; charset=utf-8"),
        _header_line("Content-Length", col("size")),
        lit("\r\n"),
    )
    warc_date = (captured_at or datetime.now()).astimezone(timezone.utc)
    header = concat(
        lit("WARC/1.1\r\n"),
        _header_line("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        _header_line("WARC-Record-ID", col("record_id")),
        _header_line("WARC-Date", f"{warc_date:%Y-%m-%dT%H:%M:%SZ}"),
        _header_line("WARC-Target-URI", col("uri")),
        _header_line("WARC-Payload-Digest", format_string("sha256:%s", "digest")),
        _header_line("WARC-Profile", when(is_revisit, _REVISIT_PROFILE)),
        _header_line("WARC-Refers-To", when(is_revisit, col("original.record_id"))),
        _header_line("Page-ID", col("page_id")),
        _header_line("Content-Type", "application/http; msgtype=response"),
        _header_line("Content-Length", length(http_header) + stored_bytes),
        lit("\r\n"),
        http_header,
    )
    headers = salted_join(
        captures, originals, ["digest"], xxhash64("record_id"), "left"
    ).select(
        header.cast("binary").alias("header"),
        when(stored_bytes > 0, col("digest")).alias("digest"),
    )
    return Archive(
        headers, _deduplicate_payloads(pages.select(payload.alias("payload")))
    )


def write_warc(records: DataFrame, path: str, compression_level: int = 6) -> None:
    """Write records to a new directory as ``*.warc.gz`` files, with one gzip member per record.

    Uses Spark's text writer, so any file system works and only successful tasks commit output. The
    writer appends a separator to each row. The separator is set to a zero byte, which stands in for
    the last byte of the gzip member. That byte is zero for any record under 16 MB; a larger record
    is followed by an empty member.
    """

    def compress_records(contents: pa.Array) -> dict[str, list[bytes]]:
        members = (
            gzip.compress(data, compression_level, mtime=0)
            for data in contents.to_pylist()
        )
        zero_terminated = (
            member + _EMPTY_GZIP_MEMBER if member[-1] else member for member in members
        )
        return {"member": [member[:-1] for member in zero_terminated]}

    serialized_df = records.select(
        concat("header", "payload", lit(_BLANK_LINE)).alias("record")
    )
    members_df = map_rows(
        serialized_df, compress_records, "member binary", inputs=("record",), keep=()
    )
    members_df.select(col("member").cast("string")).write.text(
        path, "none", lineSep="\0"
    )
    rename_part_files(records.sparkSession, path, ".warc.gz")


def _parse_records(content: bytes) -> Iterator[dict[str, bytes]]:
    """Yield the records of one WARC file, decompressing one record at a time."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(
            pa.CompressedInputStream(pa.BufferReader(content), "gzip")
        )
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {header[:40]!r}")
        while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\ncontent-length: *(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"WARC record is cut short or has a wrong length: {header[:200]!r}"
            )
        if re.search(rb"(?i)\r\ncontent-type: *application/http", header):
            http_header, blank_line, block = block.partition(_BLANK_LINE)
            header += http_header + blank_line
        yield {"header": header, "payload": block}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files.

    Each file is loaded whole into a task's memory, and a corrupt file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _parse_records(content.as_py()):
                buffer.append(record)
                buffered_bytes += sum(map(len, record.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "header binary, payload binary")


def page_index(records: DataFrame) -> DataFrame:
    """Build an index of the records produced by :func:`archive_pages`.

    Returns one row per record: its page id, payload size and digest, record type, and the page it
    revisits. Size and digest are computed from the payload bytes; a revisit inherits them from the
    response it refers to.
    """
    metadata = materialize(
        records.select(
            field_value("Page-ID").cast("long").alias("page_id"),
            field_value("WARC-Type").alias("record_type"),
            coalesce(*map(field_value, ("WARC-Refers-To", "WARC-Record-ID"))).alias(
                "holder"
            ),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses = (
        metadata.filter("record_type = 'response'").drop("record_type").distinct()
    )
    resolved = salted_join(
        metadata.select("page_id", "record_type", "holder"),
        responses.withColumnRenamed("page_id", "response_page"),
        ["holder"],
        xxhash64("page_id"),
        "left",
    )
    refers_to = when(col("record_type") == "revisit", col("response_page")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
