"""Streaming jobs. Each streams an input table until all available data has been processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from layerflow.operators.dimensions import number_versions
from layerflow.plans.dimension import apply_own_changes
from layerflow.plans.store import merge_batches
from layerflow.plans.tables import (
    DIM_TEXT,
    DISTINCT_TEXTS,
    FACT_READS,
    HOURLY_TOTALS,
    LABELLED_TEXTS,
    REPLIES,
    TEXT_CHANGES,
    TEXT_STORE,
)
from layerflow.queries import fragments as sql
from layerflow.queries.dimension import DIM_TEXT_LOAD_SQL
from layerflow.queries.inputs import (
    RUN_TIME,
    load_latest_model,
    read_input,
    create_scratch_warehouse,
    stream_input,
)
from layerflow.queries.merges import TEXTS_UPSERT_SQL, UPSERT_CHANGE_FEED_SQL
from layerflow.schemas import READING_COLUMNS
from layerflow.sources.warehouse import Table, Warehouse
from layerflow.streaming import predictions, readings, runner, texts


def stream_classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per prediction request, with a label or an ``invalid`` status."""
    batch_handler = partial(
        predictions.answer_requests, model=load_latest_model(spark, data_dir)
    )
    return _run_stream_to_completion(
        spark, data_dir, "predict_requests", batch_handler
    ).read(REPLIES)


STREAM_CLASSIFY_REQUESTS_SQL = f"""
    WITH parsed AS MATERIALIZED (
        SELECT DISTINCT request_id, {sql.json_string("body", "text")} AS text FROM predict_requests
    )
    SELECT request_id, if(text IS NULL, 'invalid', 'ok') AS status,
           if(text IS NULL, NULL, label) AS label
    FROM parsed JOIN ({sql.predicted_labels("parsed", "request_id")}) USING (request_id)
"""


def classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored texts and classify them with the latest model."""
    batch_handler = partial(
        predictions.label_texts, model=load_latest_model(spark, data_dir)
    )
    return _run_stream_to_completion(spark, data_dir, "text_store", batch_handler).read(
        LABELLED_TEXTS
    )


CLASSIFY_STREAM_SQL = f"""
    SELECT s.* REPLACE (label AS universo_literario)
    FROM text_store s JOIN ({sql.predicted_labels()}) USING (id)
"""


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files and return cleaned texts, deduplicated across all files."""
    return _run_stream_to_completion(
        spark, data_dir, "landing_files", texts.ingest_files
    ).read(DISTINCT_TEXTS)


STREAM_FILE_INGEST_SQL = f"""
    SELECT {sql.stripped("text")} AS text, min(id) AS id, count(*) AS files,
           min(modified_at) AS first_seen
    FROM ({sql.json_files()}) WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY 1
"""


def stream_texts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored texts, handling late and duplicate records, and return the text store."""
    return _run_stream_to_completion(
        spark, data_dir, "scored_texts", texts.upsert_texts, TEXT_STORE
    ).read(TEXT_STORE)


STREAM_TEXTS_UPSERT_SQL = TEXTS_UPSERT_SQL


def stream_dim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed with exactly-once semantics and return the dimension."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "text_changes", texts.apply_dimension_changes, DIM_TEXT
    )
    return texts.get_versions_in_feed_order(warehouse)


STREAM_DIM_TEXT_SQL = DIM_TEXT_LOAD_SQL


def consume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scored batches, apply the resulting change feed and return the dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, TEXT_STORE, DIM_TEXT)
    with warehouse.step(RUN_TIME) as step:
        merge_batches(step, read_input(spark, data_dir, "scored_texts"))
    runner.consume_table(
        warehouse, "follow", TEXT_CHANGES, apply_own_changes
    ).awaitTermination()
    return number_versions(warehouse.read(DIM_TEXT), ["id"])


_MERGE_VERSIONS = f"""
    SELECT *, {sql.RUN_TIME_LITERAL} AS changed_at FROM ({UPSERT_CHANGE_FEED_SQL})
    WHERE change_action = 'INSERT' AND universo_literario IS NOT NULL
"""

CONSUME_CHANGES_SQL = sql.numbered_versions(sql.dimension_after(_MERGE_VERSIONS))


def stream_fact_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated readings from the export stream and return the fact table."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "readership", readings.append_facts, DIM_TEXT
    )
    return warehouse.read(FACT_READS).select("text_sk", *READING_COLUMNS)


STREAM_FACT_READS_SQL = sql.keyed_facts(
    "SELECT DISTINCT text_id, datetime, readers FROM readership"
)


def stream_universe_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals per literary universe, including late data and dropping duplicates."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "readership", readings.update_hourly_totals, DIM_TEXT
    )
    return warehouse.read(HOURLY_TOTALS)


STREAM_UNIVERSE_HOURLY_SQL = f"""
    SELECT universo_literario, date_trunc('hour', datetime) AS hour_start, count(*) AS readings,
           sum(readers)::BIGINT AS total_readers, max(readers) AS peak_readers
    FROM ({sql.LABELLED_READINGS}) GROUP BY ALL
"""


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    input_name: str,
    batch_handler: runner.ApplyBatch,
    *seed_tables: Table,
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, *seed_tables)
    stream_df = stream_input(spark, data_dir, input_name)
    runner.consume_changes(
        warehouse, f"stream_{input_name}", stream_df, batch_handler
    ).awaitTermination()
    return warehouse
