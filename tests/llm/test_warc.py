"""Test WARC round trips and corruption reporting. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import shutil
import tracemalloc

import duckdb
import pyarrow.parquet as pq
import pytest

from tastelab.frames import create_local_dataframe
from tastelab.llm import queries, warc, warc_records
from tastelab.llm.queries_sql import ARCHIVED_PAGES_SQL
from tastelab.llm.warc import get_warc_field, read_archives, write_archives
from tastelab.llm.warc_records import build_compressed_record, read_records
from tests.comparing import assert_rows_equal
from tests.llm.made_up import generate_prose, with_conflicting_columns

EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>é</p>"),
    (2, "http://a.example/\r\nWARC-Type: forged", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (3, "http://a.example/3", None),
    (4, "http://a.example/4", ""),
    (5, "http://a.example/5", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (6, "http://a.example/6", generate_prose(6, 100_000)),
    (7, "http://a.example/7", "twice"),
    (7, "http://a.example/7", "twice"),
    (None, "http://a.example/8", "no id"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def assert_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect().register(
        "pages", pq.read_table(f"{data_dir}/pages.parquet")
    )
    archived_df = queries.archive_pages(spark, data_dir)
    assert_rows_equal(archived_df, connection.execute(ARCHIVED_PAGES_SQL).fetchall())
    return archived_df


def resource(content):
    return build_compressed_record({"WARC-Type": "resource"}, content)


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_reference_sql(spark, small_dir)


def test_handles_edge_case_pages_and_payload_skew(spark, folder_with, as_if_large):
    rows = EDGE_CASE_PAGES + [(n, "http://b.example/", "same") for n in range(100, 300)]
    archived_df = assert_matches_reference_sql(
        spark, folder_with(pages=pages(spark, rows))
    )
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    expected = [(1, 9, digest, "response", None), (2, 9, digest, "revisit", 1)]
    assert_rows_equal(archived_df.filter("page_id < 3"), expected)


def test_payloads_round_trip_as_valid_gzip_members(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "MAX_FILE_BYTES", 600)
    archive_dir = tmp_path / "a folder 100%"
    files_df = write_archives(
        pages(spark, EDGE_CASE_PAGES), str(archive_dir), min_revisit_bytes=10
    )
    assert files_df.count() > 3
    # Simulate an orphaned file from an uncommitted task attempt.
    shutil.copy(next(archive_dir.glob("*.warc.gz")), archive_dir / "lost.warc.gz")
    records_df = read_archives(spark, str(archive_dir))
    actual_df = records_df.select(
        get_warc_field("Page-ID").cast("long"),
        get_warc_field("WARC-Type"),
        "payload",
        "problem",
    )
    assert_rows_equal(
        actual_df,
        [
            (n, "response", (html or "").encode(), None)
            for n, _, html in EDGE_CASE_PAGES
        ],
    )
    for record in records_df.collect():
        content = (archive_dir / record.file.rpartition("/")[2]).read_bytes()
        member = gzip.decompress(
            content[record.offset : record.offset + record.n_bytes]
        )
        assert member.startswith(b"WARC/1.1\r\n")
        assert member.endswith(record.payload + b"\r\n\r\n")


def test_reads_external_archives_without_manifest(spark, tmp_path):
    digest = hashlib.sha256(b"hello").hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha256:{digest}\r\n"
    )
    archive_dir = tmp_path / "crawl one"
    archive_dir.mkdir()
    record = f"{header}Content-Length: 5\r\n\r\nhello\r\n\r\n"
    (archive_dir / "x.warc.gz").write_bytes(gzip.compress(record.encode()))
    actual_df = read_archives(spark, str(tmp_path)).select(
        get_warc_field("WARC-Type"), "payload", "problem"
    )
    assert_rows_equal(actual_df, [("resource", b"hello", None)])


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**15])
def test_reports_corrupt_records_and_continues_reading(monkeypatch, chunk_bytes):
    # These records are corrupted on purpose.
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", chunk_bytes)
    valid_member = resource(random.Random(9).randbytes(300))
    uncompressed = gzip.decompress(resource(b"hello"))
    members = [
        (valid_member, None),
        (gzip.compress(uncompressed.replace(b"hello", b"jello")), "wrong block digest"),
        (
            gzip.compress(uncompressed.replace(b"Length: 5", b"Length: 4")),
            "the block does not end",
        ),
        (
            build_compressed_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "wrong payload digest",
        ),
        (gzip.compress(b"something else"), "not a WARC record"),
        (
            valid_member[:200] + bytes([valid_member[200] ^ 1]) + valid_member[201:],
            "damaged gzip member",
        ),
        (valid_member, None),
        (valid_member[:-9], "damaged gzip member"),
    ]
    records = read_records(io.BytesIO(b"".join(member for member, _ in members)))
    for record, (member, problem) in zip(records, members, strict=True):
        assert record.n_bytes == len(member)
        assert record.problem.startswith(problem) if problem else record.problem is None


def test_reads_all_records_from_single_gzip_member(spark, tmp_path):
    payloads = [generate_prose(n, n).encode() for n in range(300)]
    archive = gzip.compress(gzip.decompress(b"".join(map(resource, payloads))))
    (tmp_path / "whole.warc.gz").write_bytes(archive)
    actual_df = read_archives(spark, str(tmp_path)).select(
        "payload", "problem", "offset", "n_bytes"
    )
    expected = [(payload, None, 0, None) for payload in payloads[:-1]]
    assert_rows_equal(actual_df, [*expected, (payloads[-1], None, 0, len(archive))])


def test_reports_decompression_bombs_with_bounded_memory():
    # These members are deliberate decompression bombs that expand about 1000x.
    zeros = bytes(32 * 2**20)
    members = [
        (resource(zeros), "the block has over 65536 bytes"),
        (gzip.compress(zeros), "not a WARC record"),
        (gzip.compress(b"WARC/1.1\r\nEndless: " + zeros), "not a WARC record"),
        (
            gzip.compress(b"WARC/1.1\r\nContent-Length: 5\r\n\r\n" + zeros),
            "the block does not end at its content length",
        ),
        (resource(b"hello"), None),
    ]
    stream = io.BytesIO(b"".join(member for member, _ in members))
    tracemalloc.start()
    try:
        actual = [
            (record.n_bytes, record.problem) for record in read_records(stream, 2**16)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [(len(member), problem) for member, problem in members]
    assert peak_bytes < 2**20


def test_truncated_file_yields_complete_records_and_reports_partial_record():
    first = resource(b"first")
    second = resource(b"second")
    for n_bytes in range(1, len(second)):
        complete, truncated = read_records(io.BytesIO(first + second[:n_bytes]))
        assert (complete.payload, complete.problem) == (b"first", None)
        assert truncated.n_bytes == n_bytes and truncated.problem.startswith(
            "damaged gzip member"
        )


def test_empty_table_produces_empty_archive(spark, folder_with):
    assert queries.archive_pages(spark, folder_with(pages=pages(spark, []))).isEmpty()
