"""Tests that WARC archives preserve records byte for byte. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit

from layerflow.llm.warc import PAGE_FIELD, REFERRED_PAGE_FIELD, Archive, warc_field
from tests.compare import to_multiset, rows
from tests.llm import corpus

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FETCHED_AT = datetime(2024, 1, 2, 3, 4, 5)
LARGE = "é" * 500
SMALL = "x" * 999
TRICKY = "\r\n\r\nWARC/1.1\r\nPage-ID: 7\r\n\0" * 20_000
PAGE_ROWS = [
    (1, "http://a.test/", LARGE),
    (9, "http://a.test/ x\r\nWARC-Type: revisit", LARGE),
    (9, "http://a.test/ x\r\nWARC-Type: revisit", LARGE),
    (None, None, LARGE),
    (2, "http://b.test/", SMALL),
    (3, "http://b.test/", SMALL),
    (4, "http://c.test/", None),
    (5, "http://c.test/", ""),
    (-6, "http://d.test/", TRICKY),
]


@pytest.fixture(scope="module")
def archive(huge, tmp_path_factory):
    pages_df = corpus.with_conflicting_columns(
        corpus.documents(huge, PAGE_ROWS, PAGES_SCHEMA)
    )
    return Archive.from_pages(
        pages_df, str(tmp_path_factory.mktemp("archive")), FETCHED_AT
    )


def select_warc_fields(archive, *field_names):
    return archive.records().select(
        *[warc_field(col("header"), name) for name in field_names], "payload"
    )


def test_large_duplicates_refer_to_max_page_id_and_payloads_are_deduplicated(archive):
    revisits = {1: ("revisit", "9"), None: ("revisit", "9")}
    assert rows(
        select_warc_fields(archive, PAGE_FIELD, "WARC-Type", REFERRED_PAGE_FIELD)
    ) == to_multiset(
        *[
            (
                page_id and str(page_id),
                *revisits.get(page_id, ("response", None)),
                (html or "").encode(),
            )
            for page_id, _, html in PAGE_ROWS
        ]
    )
    assert archive.payloads.count() == 4
    references = select_warc_fields(
        archive, PAGE_FIELD, "WARC-Record-ID", "WARC-Refers-To"
    ).collect()
    assert {row[2] for row in references} - {None} == {
        row[1] for row in references if row[0] == "9"
    }


def test_content_length_matches_record_block(archive):
    for row in archive.records().collect():
        header, _, block = row.record.partition(b"\r\n\r\n")
        assert (
            int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) == len(block) - 4
        )
        expected_body = b"" if b"\r\nWARC-Type: revisit" in header else row.payload
        assert block.partition(b"\r\n\r\n")[2] == expected_body + b"\r\n\r\n"


def test_export_import_round_trip_preserves_records(spark, archive, tmp_path):
    archive.export(str(tmp_path / "warc files"))
    external_record = (
        b"WARC/1.0\r\nwarc-type:  warcinfo\r\ncontent-length: 3\r\n\r\n\xff\0\n\r\n\r\n"
    )
    (tmp_path / "warc files" / "foreign.warc").write_bytes(external_record)
    imported = Archive.from_warc_files(
        spark, str(tmp_path / "warc files"), str(tmp_path / "again")
    )
    assert rows(imported.records(), "record") == rows(
        archive.records(), "record"
    ) + to_multiset((external_record,))
    files = (tmp_path / "warc files").glob("*.warc.gz")
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


@pytest.mark.parametrize("damage", ["changed", "lost"])
def test_corrupt_or_missing_payload_raises(archive, damage):
    corrupt_df = archive.payloads.withColumn("payload", concat("payload", lit(b"!")))
    corrupt_archive = Archive(
        archive.headers, corrupt_df if damage == "changed" else corrupt_df.limit(0)
    )
    with pytest.raises(PySparkException, match="missing or damaged"):
        corrupt_archive.records().select("header").collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    empty_archive = Archive.from_pages(
        corpus.documents(spark, [], PAGES_SCHEMA), str(tmp_path), FETCHED_AT
    )
    assert empty_archive.records().isEmpty()
