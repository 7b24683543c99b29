"""Manage Spark catalog tables for SQL users and tools that use a metastore."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow.operators.columns import quote
from layerflow.sources.warehouse import LAYERS


def create_layers(spark: SparkSession, root: str, prefix: str = "") -> dict[str, str]:
    """Create any missing layer schemas under ``root`` and return all schema names by layer."""
    schemas = {layer: prefix + layer for layer in LAYERS}
    for layer, schema in schemas.items():
        statement = f"CREATE SCHEMA IF NOT EXISTS {quote(schema)} LOCATION :location"
        spark.sql(statement, {"location": f"{root}/{layer}"})
    return schemas


def create_table_like(spark: SparkSession, target: str, source: str) -> None:
    """Create ``target`` as an empty table with the schema of ``source``, if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_table_name(target)} LIKE {_quote_table_name(source)} USING parquet"
    )


def create_table_with_defaults(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    defaults: Mapping[str, str],
) -> None:
    """Create a table if it does not exist, with the given SQL expressions as column defaults."""
    columns_ddl = ", ".join(
        f"{quote(field.name)} {field.dataType.simpleString()}"
        + (f" DEFAULT {defaults[field.name]}" if field.name in defaults else "")
        for field in schema
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_table_name(table_name)} ({columns_ddl}) USING parquet"
    )


def truncate_table(spark: SparkSession, table_name: str) -> None:
    """Remove all rows from a managed table, preserving its schema."""
    spark.sql(f"TRUNCATE TABLE {_quote_table_name(table_name)}")


def overwrite_table(df: DataFrame, table_name: str) -> None:
    """Overwrite a table's data and schema, creating the table if it does not exist."""
    df.write.saveAsTable(
        _quote_table_name(table_name), format="parquet", mode="overwrite"
    )


def overwrite_tables_if_nonempty(datasets: Mapping[str, DataFrame]) -> list[str]:
    """Overwrite each table whose DataFrame is non-empty and return the names of those tables."""
    tables_to_write = [
        table_name for table_name, df in datasets.items() if not df.isEmpty()
    ]
    for table_name in tables_to_write:
        overwrite_table(datasets[table_name], table_name)
    return tables_to_write


def append_to_table(df: DataFrame, table_name: str) -> None:
    """Append rows to a table, matching columns by name. Omitted columns use their defaults."""
    df.sparkSession.sql(
        f"INSERT INTO {_quote_table_name(table_name)} BY NAME SELECT * FROM {{rows}}",
        rows=df,
    )


def _quote_table_name(table_name: str) -> str:
    return ".".join(quote(part) for part in table_name.split("."))
