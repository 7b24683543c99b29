"""Readers for landing files.

A delivery is a directory, glob pattern or single file, or the same files packed into a Parquet
table (a path ending in ``.parquet``) with one row of ``file_path``, ``content`` and ``modified_at``
per file. Packing avoids listing millions of small files. Both formats produce the same rows, with
paths relative to the delivery root, and both include empty and hidden files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, isnull, schema_of_variant
from pyspark.sql.types import StructType

from layerflow.functions.documents import parse_json_object
from layerflow.functions.text import split_lines
from layerflow.operators.columns import other_columns, with_column_once
from layerflow.schemas import FILES_SCHEMA
from layerflow.sources.listing import FileListing

# Exceeding this limit suggests that the JSON keys are data, such as ids, rather than field names.
_MAX_INFERRED_FIELDS = 10_000


def scan_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet files with the given schema, defaulting to the schema stored in the files."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def is_packed(delivery_path: str) -> bool:
    """Return whether a delivery is a packed Parquet table rather than individual files."""
    return delivery_path.rstrip("/").endswith(".parquet")


def scan_files(spark: SparkSession, delivery_path: str, suffix: str) -> DataFrame:
    """Return ``file_path``, ``content`` and ``modified_at`` for each file ending in ``suffix``."""
    if is_packed(delivery_path):
        packed_df = scan_parquet(spark, delivery_path, FILES_SCHEMA)
        return packed_df.filter(col("file_path").endswith(suffix))
    listing = FileListing(spark, delivery_path)
    return listing.read(listing.list(suffix))


def parse_documents(files_df: DataFrame, schema: str | StructType) -> DataFrame:
    """Parse ``content`` as a JSON object into the schema's fields and an ``is_corrupt`` flag."""
    json_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed_df = with_column_once(
        files_df, "_document", parse_json_object("content", json_schema)
    )
    passthrough_columns = other_columns(files_df, ["content"])
    return parsed_df.select(
        *passthrough_columns, "_document.*", isnull("_document").alias("is_corrupt")
    )


def scan_json_documents(
    spark: SparkSession, delivery_path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Return one row per ``.json`` file with ``etl_source``, its fields and ``is_corrupt``.

    If no schema is given, an extra pass over the files infers the top-level string fields.
    """
    files_df = scan_files(spark, delivery_path, ".json").select("file_path", "content")
    documents_df = parse_documents(files_df, schema or _infer_string_schema(files_df))
    return documents_df.withColumnRenamed("file_path", "etl_source")


def scan_text_lines(spark: SparkSession, delivery_path: str, column: str) -> DataFrame:
    """Return one row per ``.txt`` line with ``etl_source``, keeping blank lines and whitespace."""
    files_df = scan_files(spark, delivery_path, ".txt")
    return files_df.select(explode(split_lines("content")), "file_path").toDF(
        column, "etl_source"
    )


def _infer_string_schema(files_df: DataFrame) -> StructType:
    fields_df = files_df.select(explode(from_json("content", "map<string,variant>")))
    keys_df = (
        fields_df.filter(schema_of_variant("value") == "STRING")
        .select("key")
        .distinct()
    )
    key_rows = keys_df.take(_MAX_INFERRED_FIELDS + 1)
    schema = StructType()
    if len(key_rows) > _MAX_INFERRED_FIELDS:
        raise ValueError(
            "the files share no schema that could be inferred; declare one"
        )
    for (field_name,) in sorted(key_rows):
        schema.add(field_name, "string")
    return schema
