"""Tests for lossless round trips through the web archive and WARC files. All pages and records are synthetic."""

import gzip

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventloom.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from eventloom.llm.tables import PAGE_COLUMNS
from eventloom.llm.warc_records import read_warc_files, write_warc_files
from eventloom.llm.web_archive import WebArchive
from tests.llm.support import make_pages_df
from tests.support import (
    LARGE_DATA_CONF,
    START,
    create_arrow_table,
    assert_matches_sql,
    settings,
    read_table_records,
    values,
)

LARGE, ALMOST = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", LARGE)
        for page_id in (1, 9, 9, 3, None)
    ),
    *((page_id, None, ALMOST) for page_id in (4, 5)),
    (6, "http://example.org/\r\nWARC-Type: revisit", None),
    (7, "", ""),
    (
        8,
        "http://example.org/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 50_000,
    ),
    (None, None, None),
]


def build_raw_warc_record(
    record_type, block, content_type=b"application/http;msgtype=response"
):
    headers = (
        b"warc-type:  %s\r\ncontent-type: %s\r\nCONTENT-LENGTH: %d\r\nX-Odd: \xff"
        % (record_type, content_type, len(block))
    )
    return b"WARC/1.0\r\n" + headers + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("which", ["sample", "odd", "empty"])
def test_archived_pages_match_reference_sql(spark, sample_dir, tmp_path, which):
    edge_case_rows = [dict(zip(PAGE_COLUMNS, page)) for page in EDGE_CASE_PAGES]
    rows = {
        "sample": read_table_records(sample_dir, "pages"),
        "odd": edge_case_rows,
        "empty": [],
    }[which]
    pq.write_table(create_arrow_table(rows, PAGE_COLUMNS), tmp_path / "pages.parquet")
    with settings(spark, LARGE_DATA_CONF if which == "odd" else {}):
        assert_matches_sql(
            archived_pages(spark, str(tmp_path)), tmp_path, ARCHIVED_PAGES_SQL
        )


def test_restores_warc_file_byte_for_byte_from_deduplicated_payloads(spark, tmp_path):
    body = bytes(range(256)) * 9
    original = b"".join(
        [
            build_raw_warc_record(
                b"warcinfo", b"software: none\r\n\r\n", b"application/warc-fields"
            ),
            *(
                build_raw_warc_record(
                    b"response", b"HTTP/1.0 200 OK\nX: %d\n\n" % i + body
                )
                for i in range(3)
            ),
            build_raw_warc_record(b"response", b"HTTP/1.1 304 cut off"),
        ]
    )
    (tmp_path / "plain.warc").write_bytes(original)
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(original[:99]) + gzip.compress(original[99:])
    )
    archive = WebArchive(spark, f"{tmp_path}/archive")
    for filename in ("plain.warc", "members.warc.gz"):
        archive.add_records(read_warc_files(spark, f"{tmp_path}/{filename}"))
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 3

    restored_df = (
        archive.records()
        .filter(F.col("file").endswith(".gz"))
        .coalesce(1)
        .sortWithinPartitions("position")
    )
    write_warc_files(restored_df, f"{tmp_path}/out")
    (output_path,) = tmp_path.glob("out/part-*.warc.gz")
    assert gzip.decompress(output_path.read_bytes()) == original


def test_page_records_round_trip_through_warc_files(spark, tmp_path):
    archive = WebArchive(spark, f"{tmp_path}/archive")
    conflicting_columns = dict.fromkeys(
        ("payload", "digest", "page", "size"), F.lit("mine")
    )
    archive.add_pages(
        make_pages_df(spark, EDGE_CASE_PAGES).withColumns(conflicting_columns), START
    )
    write_warc_files(archive.records(), f"{tmp_path}/out", compress=False)
    stored_records = values(archive.records(), "head", "payload")
    assert (
        values(read_warc_files(spark, f"{tmp_path}/out"), "head", "payload")
        == stored_records
    )
    assert [
        payload
        for header, payload in stored_records
        if b"\r\nWARC-Type: revisit\r\n" in header
    ] == [b""] * 4


def test_detects_corrupted_payload(spark, tmp_path):
    WebArchive(spark, f"{tmp_path}/sound").add_pages(
        make_pages_df(spark, [(1, None, "as sent")]), START
    )
    payloads = pq.read_table(tmp_path / "sound/payloads").set_column(
        1, "packed", [[zstandard.compress(b"changed")]]
    )
    pq.write_to_dataset(payloads, tmp_path / "changed/payloads")
    pq.write_to_dataset(
        pq.read_table(tmp_path / "sound/heads"), tmp_path / "changed/heads"
    )
    with pytest.raises(PySparkException, match="damaged the payload"):
        WebArchive(spark, f"{tmp_path}/changed").records().collect()


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(
        build_raw_warc_record(b"response", b"HTTP/1.1 200 OK\r\n\r\nbody")[:-6]
    )
    with pytest.raises(PySparkException, match="short.warc has a WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()
