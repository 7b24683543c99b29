"""Tests for file, catalog and JDBC sources."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from layerflow.operators.lineage import add_source_file
from layerflow.queries import loading
from layerflow.schemas import FILES_SCHEMA, TEXTS_SCHEMA
from layerflow.sources import catalog, files
from layerflow.sources.listing import FileListing
from tests.compare import assert_matches_sql, to_multiset, rows
from tests.frames import create_arrow_table, create_df, write_files

# Synthetic input files, some intentionally malformed.
DELIVERY_FILES = {
    "texts/a.json": '{\n  "id": "a",\n  "text": " Ma\\u00df\\n"\n}',
    "texts/b (1)+%20 \xe9.json": '{"text": null, "id": "b", "pages": 3}',
    "texts/deep/cut.json": '{"id": "c", "text": "cu',
    "texts/empty +%20.json": "",
    "_a.json": '{"id": {"a": 1, "a": 2}, "text": "x"}',
    ".a.json": '{"id": "dot"}',
    "_d/a.json": '{"id": "below"}',
    "_d/.names.txt": "Sam",
    "texts/a.json.tmp": "{}",
    "texts/upper.JSON": "{}",
    "names +%20.txt": "\ufeffJon\r\n\r\n Arya \rlast",
    "entities/empty.txt": "",
}


@pytest.fixture(params=["loose", "packed"])
def delivery(request, tmp_path):
    if request.param == "loose":
        return write_files(tmp_path / "my delivery", DELIVERY_FILES)
    file_rows = [
        (path, content, datetime(2024, 1, 1))
        for path, content in DELIVERY_FILES.items()
    ]
    pq.write_table(
        create_arrow_table(file_rows, FILES_SCHEMA), tmp_path / "delivery.parquet"
    )
    return str(tmp_path / "delivery.parquet")


@pytest.fixture
def silver(spark, tmp_path):
    return catalog.create_layers(spark, str(tmp_path), f"{tmp_path.name}_")["silver"]


def test_json_scan_returns_one_row_per_file(spark, delivery):
    assert rows(
        files.scan_json_documents(spark, delivery, TEXTS_SCHEMA)
    ) == to_multiset(
        ("texts/a.json", "a", " Ma\xdf\n", False),
        ("texts/b (1)+%20 \xe9.json", "b", None, False),
        ("_a.json", None, "x", False),
        (".a.json", "dot", None, False),
        ("_d/a.json", "below", None, False),
        ("texts/deep/cut.json", None, None, True),
        ("texts/empty +%20.json", None, None, True),
    )


def test_json_scan_infers_string_fields(spark, delivery):
    inferred_df = files.scan_json_documents(spark, delivery)
    assert inferred_df.columns == ["etl_source", "id", "text", "is_corrupt"]


def test_text_scan_preserves_blank_lines_and_whitespace(spark, delivery):
    expected = [(line, "names +%20.txt") for line in ["Jon", "", " Arya ", "last"]]
    expected.append(("Sam", "_d/.names.txt"))
    assert rows(files.scan_text_lines(spark, delivery, "name")) == to_multiset(
        *expected
    )


def test_subdirectories_are_listed_by_multiple_tasks(spark, tmp_path):
    paths = [f"texts/{n % 16}/{n}.json" for n in range(64)]
    listing_df = FileListing(
        spark, write_files(tmp_path, dict.fromkeys(paths, ""))
    ).list(".json")
    assert rows(listing_df, "file_path") == to_multiset(*zip(paths))
    # Each task writes its listing to a separate file.
    assert listing_df.select(input_file_name()).distinct().count() > 1


def test_directory_listing_is_complete_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("layerflow.sources.listing._ENTRIES_PER_BATCH", 3)
    paths = [f"texts/{n}.json" for n in range(10)]
    listing_df = FileListing(
        spark, write_files(tmp_path, dict.fromkeys(paths, ""))
    ).list(".json")
    assert rows(listing_df, "file_path") == to_multiset(*zip(paths))


def test_scan_accepts_glob_pattern_or_single_file(spark, tmp_path):
    input_dir = write_files(tmp_path, {**DELIVERY_FILES, "entities.txt": "Jon"})
    documents_df = files.scan_json_documents(
        spark, f"{input_dir}/texts/[ae]*.json", TEXTS_SCHEMA
    )
    assert rows(documents_df, "etl_source", "id") == to_multiset(
        ("a.json", "a"), ("empty +%20.json", None)
    )
    lines_df = files.scan_text_lines(spark, f"{input_dir}/entities.txt", "name")
    assert rows(lines_df) == to_multiset(("Jon", "entities.txt"))
    nested_files_df = files.scan_files(spark, f"{input_dir}/{{_d,texts/d?ep}}", ".json")
    assert rows(nested_files_df, "file_path") == to_multiset(
        ("_d/a.json",), ("texts/deep/cut.json",)
    )
    with pytest.raises(FileNotFoundError):
        files.scan_text_lines(spark, f"{input_dir}/misspelt.txt", "name")


def test_scan_of_empty_directory_returns_no_rows(spark, tmp_path):
    assert files.scan_json_documents(spark, str(tmp_path), TEXTS_SCHEMA).isEmpty()
    assert files.scan_text_lines(spark, str(tmp_path), "name").isEmpty()


def test_source_paths_are_not_url_encoded(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a +%20\xe9.txt": "x"})
    source_path = add_source_file(spark.read.text(input_dir)).first().etl_source
    assert Path(source_path.removeprefix("file:")).read_text() == "x"


def test_extract_readership_preserves_rows_and_adds_lineage(huge, awkward_dir):
    bronze_df = loading.extract_readership(huge, awkward_dir)
    assert_matches_sql(
        bronze_df.drop("etl_source"), loading.STAMP_LOAD_TIME_SQL, awkward_dir
    )
    assert rows(bronze_df.select("etl_source").distinct()) == to_multiset(
        (f"file:{awkward_dir}/readership.parquet",)
    )


def test_layer_and_table_creation_is_idempotent(spark, tmp_path, silver):
    table = f"{silver}.t"
    copy_table = f"{silver}.copy"
    schema = create_df(spark, "id BIGINT, flag BOOLEAN").schema
    for _ in range(2):
        catalog.create_layers(spark, str(tmp_path), f"{tmp_path.name}_")
        catalog.create_table_with_defaults(spark, table, schema, {"flag": "true"})
        catalog.append_to_table(spark.range(1), table)
        catalog.create_table_like(spark, copy_table, table)
    assert rows(spark.table(table)) == to_multiset((0, True), (0, True))
    assert spark.table(copy_table).dtypes == spark.table(table).dtypes
    assert spark.table(copy_table).isEmpty()
    catalog.truncate_table(spark, table)
    assert spark.table(table).isEmpty()


def test_empty_dataframe_does_not_overwrite_table(spark, silver):
    first = f"{silver}.first"
    second = f"{silver}.second"
    catalog.overwrite_tables_if_nonempty(
        {first: spark.range(1), second: spark.range(1)}
    )
    assert catalog.overwrite_tables_if_nonempty(
        {first: spark.range(0), second: spark.range(5, 6)}
    ) == [second]
    assert rows(spark.table(first).union(spark.table(second))) == to_multiset(
        (0,), (5,)
    )
