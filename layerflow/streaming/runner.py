"""Stream readers and exactly-once micro-batch processing for the warehouse.

Jobs must accept arbitrarily late data, so watermarks cannot be used to evict state. They keep
their state in warehouse tables alongside their output instead of in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from layerflow.functions.clock import to_utc_ntz
from layerflow.operators.skew import fits_broadcast
from layerflow.schemas import FILES_SCHEMA
from layerflow.session import scratch_scope
from layerflow.sources.files import is_packed
from layerflow.sources.listing import FileListing
from layerflow.sources.warehouse import Transaction, Table, Warehouse

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_HIDDEN_PATH_PATTERN = "(^|/)[_.]"

ApplyBatch = Callable[[Transaction, DataFrame], object]


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    # The file source requires a directory unless the path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return _build_stream_reader(spark, schema, files_per_batch).parquet(
        f"{parent}{separator}{{{name}}}"
    )


def stream_files(
    spark: SparkSession, delivery_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a delivery's files, either raw or packed into Parquet, with one row per file.

    Spark's file source skips some raw files; use ``list_skipped_files`` to find them.
    """
    if is_packed(delivery_path):
        return read_stream(spark, delivery_path, FILES_SCHEMA, files_per_batch)
    reader = _build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    files_df = reader.option("recursiveFileLookup", True).load(delivery_path)
    return files_df.select(
        FileListing(spark, delivery_path).relative(col("path")).alias("file_path"),
        col("content").cast("string").alias("content"),
        to_utc_ntz("modificationTime").alias("modified_at"),
    ).filter(~col("file_path").rlike(_HIDDEN_PATH_PATTERN))


def list_skipped_files(listing: FileListing, suffix: str) -> DataFrame:
    """List the empty and hidden (``_`` or ``.`` prefix) files that ``stream_files`` skips."""
    return listing.list(suffix).filter(
        (col("size") == 0) | col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    )


def consume_changes(
    warehouse: Warehouse,
    job: str,
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch in one transaction. Without an ``interval``, stop once caught up.

    Spark replays a micro-batch if the query stops before checkpointing it. The batch ID is
    committed atomically with the table writes, so the replay is skipped.
    """
    checkpoint_dir = f"streams/{job}"
    has_progress = warehouse.step().position(job) is not None
    if has_progress and not warehouse.folder.contains(f"{checkpoint_dir}/offsets"):
        # Batch IDs would restart at 0, so new batches would be skipped as already committed.
        raise RuntimeError(
            f"{job} has lost its checkpoint; restore it, or use a new job name"
        )

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            warehouse.run_once(job, batch_id, lambda txn: apply_batch(txn, batch_df))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(apply_once).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/{checkpoint_dir}"
    ).start()


def consume_table(
    warehouse: Warehouse,
    job: str,
    table: Table,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Consume an append-only warehouse table, such as the change feed, as a stream.

    Each micro-batch contains one or more complete writes, all from committed transactions.
    """
    reader = _build_stream_reader(warehouse.spark, table.schema, None).option(
        "recursiveFileLookup", True
    )
    feed_df = reader.parquet(warehouse.publish_feed(table))
    return consume_changes(warehouse, job, feed_df, apply_batch, interval)


def get_duplicate_candidates(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows to deduplicate a batch against.

    If the batch's key hashes fit in a broadcast, a semi join prunes the rows before any shuffle.
    """
    key_hashes_df = batch_df.select(xxhash64(*keys).alias("_digest"))
    if not fits_broadcast(key_hashes_df):
        return existing_df
    return existing_df.join(
        broadcast(key_hashes_df), xxhash64(*keys) == col("_digest"), "left_semi"
    )


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
