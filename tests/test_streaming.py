"""Tests that streaming jobs match batch results regardless of batching, arrival order or restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from layerflow.plans import tables
from layerflow.queries import streams
from layerflow.queries.inputs import load_latest_model, read_input, stream_input
from layerflow.schemas import INPUT_SCHEMAS, LABEL
from layerflow.sources.warehouse import Transaction, Table, Warehouse
from layerflow.streaming import predictions, readings, runner, texts
from tests.compare import assert_matches_sql, to_multiset, rows
from tests.frames import create_df, write_files

NOON = datetime(2024, 1, 1, 12)


def list_parquet_files(warehouse: Warehouse, path_substring: str) -> set[Path]:
    return {
        path
        for path in Path(warehouse.root).rglob("*.parquet")
        if path_substring in str(path)
    }


@pytest.fixture
def drain_with_stops(spark, opened, awkward_dir, tmp_path, monkeypatch):
    """Return a function that streams an input table in three micro-batches, with rows out of order.

    The second micro-batch is interrupted twice: just before its transaction commits, and just after.
    """

    def run_with_failures(table_name, process_batch):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        landing_dir = tmp_path / "inbox"
        landing_dir.mkdir()
        for part in range(3):
            pq.write_table(table[part::3], landing_dir / f"{part}.parquet")
        original_commit = Transaction.finish
        failure_points = iter([None, "before", "after"])

        def commit_or_fail(txn):
            failure_point = next(failure_points, None)
            if failure_point != "before":
                original_commit(txn)
            if failure_point:
                raise InterruptedError

        def run_query():
            stream_df = runner.read_stream(
                spark, str(landing_dir), INPUT_SCHEMAS[table_name], files_per_batch=1
            )
            runner.consume_changes(
                opened, "job", stream_df, process_batch
            ).awaitTermination()

        monkeypatch.setattr(Transaction, "finish", commit_or_fail)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_query()
        run_query()
        assert opened.positions()["job"] == 2
        return opened

    return run_with_failures


def test_each_request_is_answered_exactly_once(spark, drain_with_stops, awkward_dir):
    process_batch = partial(
        predictions.answer_requests, model=load_latest_model(spark, awkward_dir)
    )
    replies_df = drain_with_stops("predict_requests", process_batch).read(
        tables.REPLIES
    )
    assert_matches_sql(replies_df, streams.STREAM_CLASSIFY_REQUESTS_SQL, awkward_dir)


def test_each_file_is_counted_or_quarantined_exactly_once(
    drain_with_stops, awkward_dir
):
    warehouse = drain_with_stops("landing_files", texts.ingest_files)
    distinct_df = warehouse.read(tables.DISTINCT_TEXTS)
    assert_matches_sql(distinct_df, streams.STREAM_FILE_INGEST_SQL, awkward_dir)
    ingested_count = sum(row.files for row in distinct_df.collect())
    assert ingested_count + warehouse.read(tables.QUARANTINED_FILES).count() == 50


def test_upserts_are_independent_of_arrival_order(drain_with_stops, awkward_dir):
    warehouse = drain_with_stops("scored_texts", texts.upsert_texts)
    store_df = warehouse.read(tables.TEXT_STORE)
    assert_matches_sql(store_df, streams.STREAM_TEXTS_UPSERT_SQL, awkward_dir)
    assert max(rows(warehouse.read(tables.MERGE_REJECTS)).values()) == 1


def test_dimension_versions_are_independent_of_arrival_order(
    drain_with_stops, awkward_dir
):
    warehouse = drain_with_stops("text_changes", texts.apply_dimension_changes)
    versions_df = texts.get_versions_in_feed_order(warehouse)
    expected_sql = f"SELECT * EXCLUDE (sk) FROM ({streams.STREAM_DIM_TEXT_SQL})"
    assert_matches_sql(versions_df.drop("sk"), expected_sql, awkward_dir)
    assert max(rows(versions_df, "sk").values()) == 1
    assert rows(warehouse.opening[tables.DIM_TEXT], "sk", "id") < rows(
        versions_df, "sk", "id"
    )


def test_each_reading_is_appended_exactly_once(drain_with_stops, awkward_dir):
    facts_df = drain_with_stops("readership", readings.append_facts).read(
        tables.FACT_READS
    )
    assert_matches_sql(
        facts_df.drop("run_id", "day"), streams.STREAM_FACT_READS_SQL, awkward_dir
    )


def test_late_readings_are_aggregated_by_event_hour(drain_with_stops, awkward_dir):
    warehouse = drain_with_stops("readership", readings.update_hourly_totals)
    totals_df = warehouse.read(tables.HOURLY_TOTALS)
    assert_matches_sql(totals_df, streams.STREAM_UNIVERSE_HOURLY_SQL, awkward_dir)


def test_late_conflicting_record_reverts_upsert(either, tmp_path):
    initial_df = create_df(
        either, INPUT_SCHEMAS["text_store"], ("known", "t", NOON, "f", "got")
    )
    warehouse = Warehouse(either, str(tmp_path), {tables.TEXT_STORE: initial_df})
    expected_states = [
        to_multiset(("known", "hp"), ("new", "hp")),
        to_multiset(("known", "got")),
    ]
    for label, expected in zip(["hp", "lotr"], expected_states):
        scored_rows = [(1, key, "t", NOON, "f", label) for key in ("known", "new")]
        with warehouse.step() as txn:
            texts.upsert_texts(
                txn, create_df(either, INPUT_SCHEMAS["scored_texts"], *scored_rows)
            )
        assert rows(warehouse.read(tables.TEXT_STORE), "id", LABEL) == expected


@pytest.mark.parametrize(
    ("name", "apply", "table"),
    [
        ("landing_files", texts.ingest_files, tables.DISTINCT_TEXTS),
        ("text_changes", texts.apply_dimension_changes, tables.DIM_TEXT),
        ("readership", readings.append_facts, tables.FACT_READS),
    ],
    ids=["files", "changes", "readings"],
)
def test_empty_micro_batch_is_noop(spark, opened, awkward_dir, name, apply, table):
    input_df = read_input(spark, awkward_dir, name)
    states = []
    for batch_df in (input_df, input_df.limit(0)):
        with opened.step() as txn:
            apply(txn, batch_df)
        states.append(rows(opened.read(table)))
    assert states[0] == states[1] != to_multiset()


def test_stream_fails_to_start_after_checkpoint_loss(spark, warehouse, awkward_dir):
    warehouse.run_once("job", 0, lambda _: None)
    stream_df = stream_input(spark, awkward_dir, "readership")
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        runner.consume_changes(warehouse, "job", stream_df, readings.append_facts)


def test_late_file_with_old_mtime_is_ingested(huge, tmp_path):
    warehouse = Warehouse(huge, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "inbox"
    for key, mtime in [("b", 1_700_000_000), ("a", 1_000_000_000)]:
        write_files(
            landing_dir, {f"{key}.json": f'{{"id": "{key}", "text": " same "}}'}
        )
        os.utime(landing_dir / f"{key}.json", (mtime, mtime))
        stream_df = runner.stream_files(huge, str(landing_dir))
        runner.consume_changes(
            warehouse, "job", stream_df, texts.ingest_files
        ).awaitTermination()
    assert rows(warehouse.read(tables.DISTINCT_TEXTS)) == to_multiset(
        ("same", "a", 2, datetime(2001, 9, 9, 1, 46, 40))
    )


def test_empty_and_hidden_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    valid_json = '{"id": "a", "text": "same"}'
    file_batches = [
        {"a.json": valid_json, "_d/b.json": valid_json, "empty.json": ""},
        {".c.json": valid_json},
        {},
    ]
    for file_batch in file_batches:
        landing_dir = write_files(tmp_path / "inbox", file_batch)
        texts.ingest_delivery(warehouse, "job", landing_dir).awaitTermination()
    assert rows(warehouse.read(tables.DISTINCT_TEXTS), "text", "files") == to_multiset(
        ("same", 3)
    )
    assert rows(warehouse.read(tables.QUARANTINED_FILES), "etl_source") == to_multiset(
        ("empty.json",)
    )


@pytest.mark.parametrize(
    ("apply", "table"),
    [
        (readings.append_facts, tables.FACT_READS),
        (readings.update_hourly_totals, tables.HOURLY_TOTALS),
    ],
    ids=["facts", "totals"],
)
def test_micro_batch_accesses_only_affected_date_partitions(
    spark, warehouse, apply, table
):
    def ingest_readings(*event_times):
        batch_rows = [(event_time, 1, "a", 0) for event_time in event_times]
        with warehouse.step() as txn:
            apply(txn, create_df(spark, INPUT_SCHEMAS["readership"], *batch_rows))

    ingest_readings(NOON, NOON + timedelta(days=1))
    first_day_files = {
        path: path.read_bytes() for path in list_parquet_files(warehouse, "2024-01-01")
    }
    for path in first_day_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"damaged")
    ingest_readings(NOON + timedelta(days=1), NOON + timedelta(days=1, hours=1))
    assert list_parquet_files(warehouse, "2024-01-01") == set(first_day_files) != set()
    for path, content in first_day_files.items():
        path.write_bytes(content)
    assert warehouse.read(table).count() == 3


@pytest.mark.parametrize(
    ("name", "apply", "table", "change", "new_texts"),
    [
        ("scored_texts", texts.upsert_texts, tables.TEXT_STORE, (), 0),
        (
            "text_changes",
            texts.apply_dimension_changes,
            tables.DIM_TEXT,
            ("INSERT", True, NOON),
            9,
        ),
    ],
    ids=["store", "dimension"],
)
def test_label_updates_do_not_rewrite_stored_texts(
    spark, warehouse, name, apply, table, change, new_texts
):
    for batch_id, label in enumerate(["got", "hp"]):
        existing_files = list_parquet_files(warehouse, f"{table.home}/")
        batch_rows = [
            (batch_id, key, f"text {key}", NOON, "f", label, *change)
            for key in "abcdefghi"
        ]
        with warehouse.step() as txn:
            apply(txn, create_df(spark, INPUT_SCHEMAS[name], *batch_rows))
    new_files = list_parquet_files(warehouse, f"{table.home}/") - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == new_texts
    assert rows(warehouse.read(table), LABEL)["hp",] == 9


def test_duplicate_text_updates_counts_without_rewriting_text(spark, warehouse):
    for key in "ba":
        file_row = (f"{key}.json", f'{{"id": "{key}", "text": "same"}}', NOON)
        with warehouse.step() as txn:
            texts.ingest_files(
                txn, create_df(spark, INPUT_SCHEMAS["landing_files"], file_row)
            )
    data_files = list_parquet_files(warehouse, f"{tables.DISTINCT_TEXTS.home}/")
    assert sum(pq.read_metadata(path).num_rows for path in data_files) == 1
    assert rows(warehouse.read(tables.DISTINCT_TEXTS)) == to_multiset(
        ("same", "a", 2, NOON)
    )


def test_consume_table_reads_only_committed_rows_exactly_once(spark, warehouse):
    source = Table("silver", "feed", "id BIGINT")
    target = Table("gold", "copy", "id BIGINT")

    def run_query():
        query = runner.consume_table(
            warehouse, "job", source, lambda txn, df: txn.append(target, df)
        )
        query.awaitTermination()

    run_query()
    for batch_id in range(2):
        warehouse.step().append(source, spark.range(90, 99))
        with warehouse.step() as txn:
            txn.append(source, spark.range(batch_id, batch_id + 1))
        run_query()
    run_query()
    assert rows(warehouse.read(target)) == to_multiset((0,), (1,))


def test_polling_stream_ingests_new_files(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "inbox")
    schema = INPUT_SCHEMAS["readership"]
    create_df(spark, schema, (NOON, 1, "a", 0)).write.parquet(landing_dir)
    stream_df = runner.read_stream(spark, landing_dir, schema)
    query = runner.consume_changes(
        warehouse,
        "job",
        stream_df,
        readings.update_hourly_totals,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        create_df(spark, schema, (NOON, 1, "a", 1), (NOON, 4, "b", 0)).write.parquet(
            landing_dir, "append"
        )
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.read(tables.HOURLY_TOTALS)) == to_multiset(
        ("unknown", NOON, 2, 5, 4)
    )
