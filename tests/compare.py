"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from layerflow.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _get_sorted_rows(actual)
    expected_rows = _get_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame, or the given columns, as a multiset of tuples."""
    selected_df = df.select(*columns) if columns else df
    return Counter(_to_hashable(row) for row in selected_df.collect())


def to_multiset(*expected: tuple) -> Counter:
    """Convert expected rows to the multiset format returned by ``rows``."""
    return Counter(_to_hashable(row) for row in expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(row: tuple) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _get_type_name(field.type)) for field in table.schema]


def _get_type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    def get_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=get_sort_key
    )


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
