"""Helpers for building small Arrow tables and DataFrames from Python rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from layerflow.operators.classify import TokenModel
from layerflow.schemas import LABELS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema such as ``"id STRING, n INT"``."""
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[type_name])
            for i, (name, type_name) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def column(spark: SparkSession, schema: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame from ``values``."""
    return create_df(spark, schema, *[(value,) for value in values])


def create_keyword_model(spark: SparkSession, **keywords: str) -> TokenModel:
    """Create a model that predicts each given label from a single uppercase token."""
    weights = [(token, LABELS.index(label), 1) for label, token in keywords.items()]
    return TokenModel(
        create_df(spark, "token STRING, class_index INT, weight BIGINT", *weights)
    )


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write UTF-8 files at paths relative to ``folder`` and return the folder's path."""
    for relative_path, content in contents.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content.encode())
    return str(folder)
