"""Helpers for accessing the input tables in a data directory."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from layerflow.filesystem import Folder
from layerflow.operators.classify import TokenModel
from layerflow.operators.clean import clean_entities
from layerflow.operators.snapshots import get_latest_snapshot
from layerflow.plans.tables import DIM_TEXT, ENTITIES, READS, TEXT_STORE, TEXTS, Dataset
from layerflow.schemas import INPUT_SCHEMAS
from layerflow.session import create_scratch_dir
from layerflow.sources.catalog import create_layers
from layerflow.sources.files import scan_parquet
from layerflow.sources.warehouse import Table, Warehouse
from layerflow.streaming.runner import read_stream

# Timestamp of the next pipeline run for the data directory.
RUN_TIME = datetime(2024, 4, 1, 2)

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024**2


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return scan_parquet(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning small inputs so expensive per-row work uses all cores."""
    df = read_input(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, input_path(data_dir, name)).size()
        < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def read_loads(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    """Read the retained snapshots of each dataset."""
    tables = {READS: "read_loads", TEXTS: "text_loads", ENTITIES: "entity_loads"}
    return {
        dataset: read_input(spark, data_dir, name) for dataset, name in tables.items()
    }


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    return read_stream(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a scratch warehouse, initializing ``seed_tables`` from inputs of the same name."""
    seed_data = {
        table: read_input(spark, data_dir, table.name) for table in seed_tables
    }
    return Warehouse(spark, create_scratch_dir(spark), seed_data)


def create_scoring_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Seed a scratch warehouse with the dimension and a text store partitioned for full scoring."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_TEXT)
    warehouse.opening[TEXT_STORE] = read_repartitioned(spark, data_dir, "text_store")
    return warehouse


def scratch_prefix() -> str:
    """Generate a unique prefix to avoid collisions with real bronze, silver and gold schemas."""
    return f"layerflow_{uuid4().hex[:12]}_"


def scratch_schema(spark: SparkSession, layer: str) -> str:
    """Create catalog schemas in a scratch directory, and return the schema name for ``layer``."""
    return create_layers(spark, create_scratch_dir(spark), scratch_prefix())[layer]


def read_latest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the entity names from the latest snapshot."""
    return clean_entities(
        get_latest_snapshot(read_input(spark, data_dir, "entity_loads")).select("name")
    )


def load_latest_model(spark: SparkSession, data_dir: str) -> TokenModel:
    """Load the latest saved version of the classifier."""
    return TokenModel.of_version(read_input(spark, data_dir, "model_weights"))


def next_run_id(*last_run_ids: int | None) -> int:
    """Return the highest given run id plus one, treating ``None`` as 0."""
    return max(run_id or 0 for run_id in last_run_ids) + 1
