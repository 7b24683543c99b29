"""Micro-batch jobs for texts. Results are independent of row arrival order.

Each text is appended once. Later micro-batches rewrite only the labels, flags and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from layerflow.functions.text import strip_whitespace
from layerflow.operators.changes import INSERT, filter_changes
from layerflow.operators.dimensions import set_current_versions, number_versions
from layerflow.operators.merge import compact_upserts, validate_batches
from layerflow.operators.quality import validate_not_null
from layerflow.operators.skew import LookupTable
from layerflow.operators.snapshots import snapshot_minus
from layerflow.plans.dimension import validate_versions, build_versions_from_changes
from layerflow.plans.extract import quarantine_files
from layerflow.plans.tables import (
    DIM_BATCHES,
    DIM_REJECTS,
    DIM_TEXT,
    DISTINCT_TEXTS,
    MERGE_HISTORY,
    MERGE_REJECTS,
    SWEPT_FILES,
    TEXT_STORE,
)
from layerflow.schemas import LABEL, STORE_COLUMNS, TEXTS_SCHEMA
from layerflow.session import cached, run_in_parallel, scratch_scope
from layerflow.sources.files import is_packed, parse_documents
from layerflow.sources.listing import FileListing
from layerflow.sources.warehouse import ROW_KEY, Transaction, Table, Warehouse
from layerflow.streaming.runner import (
    consume_changes,
    list_skipped_files,
    get_duplicate_candidates,
    stream_files,
)


def ingest_delivery(
    warehouse: Warehouse, job: str, delivery_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that runs ``ingest_files`` on all files arriving in ``delivery_path``.

    Raw files that Spark's file source skips are ingested at startup and with each micro-batch.
    """
    stream_df = stream_files(warehouse.spark, delivery_path)
    if is_packed(delivery_path):
        return consume_changes(warehouse, job, stream_df, ingest_files, interval)
    listing = FileListing(warehouse.spark, delivery_path)

    def ingest_skipped_files(step: Transaction) -> None:
        skipped_df = list_skipped_files(listing, ".json").join(
            step.read(SWEPT_FILES), "file_path", "anti"
        )
        if not skipped_df.isEmpty():
            ingest_files(step, listing.read(skipped_df))
            step.append(SWEPT_FILES, skipped_df)

    def ingest_batch(step: Transaction, files: DataFrame) -> None:
        ingest_files(step, files)
        ingest_skipped_files(step)

    with scratch_scope(), warehouse.step() as step:
        ingest_skipped_files(step)
    return consume_changes(warehouse, job, stream_df, ingest_batch, interval)


def ingest_files(step: Transaction, files: DataFrame) -> None:
    """Merge new JSON files into the distinct texts table and quarantine invalid files."""
    documents_df = parse_documents(
        files.filter(col("file_path").endswith(".json")), TEXTS_SCHEMA
    )
    documents_df = documents_df.select(
        strip_whitespace("text").alias("text"),
        "id",
        lit(1).alias("files"),
        col("modified_at").alias("first_seen"),
        col("file_path").alias("etl_source"),
        "is_corrupt",
    )
    with cached(documents_df):
        valid_df, invalid_df = validate_not_null(documents_df, ["id", "text"])
        reason = when(col("is_corrupt"), "corrupt").otherwise(col("reason"))
        incoming_df = _aggregate_by_row_key(DISTINCT_TEXTS.keyed(valid_df))
        snapshot_df = _aggregate_by_row_key(
            step.read_keyed(DISTINCT_TEXTS).unionByName(incoming_df)
        )
        run_in_parallel(
            step.spark,
            lambda: step.amend(DISTINCT_TEXTS, snapshot_df, incoming_df),
            lambda: quarantine_files(step, invalid_df.withColumn("reason", reason)),
        )


def upsert_texts(step: Transaction, scored: DataFrame) -> None:
    """Upsert labelled texts, handling late rows, duplicates and partially delivered batches.

    A late row can conflict with one that is already merged, in which case both are rejected. The
    job therefore keeps each ID's history, including its original table row with a null batch ID,
    and recomputes the affected IDs from that history.
    """
    incoming_df, null_key_df = validate_not_null(
        scored.select("batch_id", *STORE_COLUMNS), ["id"]
    )
    affected_ids = LookupTable(incoming_df.select("id").distinct(), ["id"])
    target_df = step.read_keyed(TEXT_STORE)
    prior_history_df = affected_ids.join(step.read(MERGE_HISTORY), "left_semi")
    baseline_df = affected_ids.join(target_df.drop(ROW_KEY), "left_semi").join(
        prior_history_df.select("id").distinct(), "id", "left_anti"
    )
    new_history_df = snapshot_minus(
        incoming_df.unionByName(baseline_df, allowMissingColumns=True), prior_history_df
    )
    history_df = prior_history_df.unionByName(
        step.append(MERGE_HISTORY, new_history_df).rows
    )

    valid_df, conflicts_df = validate_batches(history_df, ["id"])
    merged_df = TEXT_STORE.keyed(compact_upserts(valid_df, ["id"], [LABEL]))
    snapshot_df = affected_ids.join(target_df, "left_anti").unionByName(merged_df)
    run_in_parallel(
        step.spark,
        lambda: step.amend(TEXT_STORE, snapshot_df, merged_df),
        lambda: _quarantine_rows(
            step, MERGE_REJECTS, null_key_df.unionByName(conflicts_df)
        ),
    )


def apply_dimension_changes(step: Transaction, changes: DataFrame) -> None:
    """Add an SCD Type 2 version for each new change. Feed batches may arrive out of order.

    For each ID, the version with the highest batch ID is current, even if it was inserted first.
    """
    valid_df, rejected_df = validate_versions(
        filter_changes(changes, INSERT).distinct()
    )
    applied_df = step.read(DIM_BATCHES)
    versions_df = build_versions_from_changes(
        step, valid_df.join(applied_df, ["id", "batch_id"], "left_anti")
    )
    latest_keys_df = (
        applied_df.join(versions_df, "id", "left_semi")
        .unionByName(versions_df.select(*applied_df.columns))
        .groupBy("id")
        .agg(max_by("sk", "batch_id").alias("sk"))
    )
    inserts_df = DIM_TEXT.keyed(versions_df.drop("batch_id"))
    snapshot_df = set_current_versions(
        step.read_keyed(DIM_TEXT).unionByName(inserts_df), latest_keys_df, ["id"]
    )
    run_in_parallel(
        step.spark,
        lambda: step.amend(DIM_TEXT, snapshot_df, inserts_df),
        lambda: step.append(DIM_BATCHES, versions_df),
        lambda: _quarantine_rows(step, DIM_REJECTS, rejected_df),
    )


def get_versions_in_feed_order(warehouse: Warehouse) -> DataFrame:
    """Return the dimension with ``version_no`` assigned in batch order, not arrival order."""
    step = warehouse.step()
    dim_df = step.read(DIM_TEXT).join(step.read(DIM_BATCHES).drop("id"), "sk", "left")
    return number_versions(dim_df, ["id"], ["batch_id", "sk"]).drop("batch_id")


def _aggregate_by_row_key(texts_df: DataFrame) -> DataFrame:
    return texts_df.groupBy(ROW_KEY).agg(
        first("text").alias("text"),
        F.min("id").alias("id"),
        F.sum("files").alias("files"),
        F.min("first_seen").alias("first_seen"),
    )


def _quarantine_rows(step: Transaction, table: Table, rejected_df: DataFrame) -> None:
    """Append the rejected rows that are not already in the quarantine table."""
    existing_df = step.read(table)
    rejected_df = rejected_df.select(*existing_df.columns)
    if step.exists(table):
        existing_df = get_duplicate_candidates(
            existing_df, rejected_df, ["batch_id", "id"]
        )
    step.append(table, snapshot_minus(rejected_df, existing_df))
