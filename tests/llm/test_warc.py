"""Test that pages and records round-trip through the archive and WARC files."""

import gzip
import hashlib

import pytest
from pyspark.sql.functions import lit

from daybook.llm.warc import Archive, archive_pages, page_index, read_warc, write_warc
from tests.helpers import sort_rows
from tests.llm.corpora import with_conflicting_columns


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return with_conflicting_columns(df)


def record(warc_type, content_type, block):
    headers = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\n"
    return (
        f"{headers}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_are_archived_as_response_and_revisit_records(spark, tmp_path):
    # Synthetic inputs: a payload that resembles a WARC record and a URL with an injected header.
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 10
    htmls = [
        None,
        "",
        *["x" * 99, "é" * 50] * 2,
        *[warc_like_html] * 120,
        "y" * 17_000_000,
    ]
    rows = [(200 - i, f"http://a.example/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (None, None, warc_like_html),
        (500, "x y\r\nWARC-Type: revisit", "z"),
        rows[125],
        rows[6],
    ]

    archive = archive_pages(pages(spark, rows)).write(str(tmp_path / "archive"))
    write_warc(archive.records(), str(tmp_path / "warc"))
    actual = page_index(read_warc(spark, str(tmp_path / "warc"))).collect()

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id not in (None, canonical_id)
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert sort_rows(actual) == sort_rows(expected)
    assert archive.payloads.count() == 5


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256))
    originals = [
        record("warcinfo", "application/warc-fields", b"software: none\r\n"),
        record(
            "response", "application/http", b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + body
        ),
        *[record("resource", "application/octet-stream", body)] * 2,
        record("metadata", "text/plain", b""),
    ]
    (tmp_path / "in.warc").write_bytes(b"".join(originals))
    Archive.of_records(read_warc(spark, str(tmp_path / "in.warc"))).write(
        str(tmp_path / "archive")
    )
    archive = Archive.read(spark, str(tmp_path / "archive"))
    write_warc(archive.records().orderBy("header").coalesce(1), str(tmp_path / "out"))

    (output_file,) = (tmp_path / "out").glob("part-*.warc.gz")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(sorted(originals))
    assert archive.payloads.count() == 2

    # Simulate corrupted payloads, missing payloads and a truncated file.
    corrupted_df = archive.payloads.withColumn("payload", lit(b"other"))
    for payloads_df in (corrupted_df, corrupted_df.limit(0)):
        with pytest.raises(Exception, match="missing or damaged"):
            Archive(archive.headers, payloads_df).records().collect()
    (tmp_path / "cut.warc").write_bytes(originals[1][:-20])
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_table(spark, tmp_path):
    archive = archive_pages(pages(spark, [])).write(str(tmp_path / "archive"))
    write_warc(archive.records(), str(tmp_path / "warc"))
    assert page_index(read_warc(spark, str(tmp_path / "warc"))).collect() == []
