"""Audit columns that record each row's load time and source file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, url_decode

from layerflow.functions.clock import timestamp_literal


def add_load_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add ``etl_created_at``. The caller supplies the timestamp so reruns are deterministic."""
    return df.withColumn("etl_created_at", timestamp_literal(load_time))


def add_source_file(df: DataFrame) -> DataFrame:
    """Add ``etl_source``, the path of each row's source file. ``df`` must be a file scan."""
    # Spark percent-encodes the path but not "+", which url_decode would turn into a space.
    encoded_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return df.withColumn("etl_source", url_decode(encoded_path))
