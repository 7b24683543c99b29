"""Working with the columns of a frame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, desc, explode
from pyspark.sql.types import StringType

from layerflow.functions.hashing import comparison_key


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns. Names are taken literally, dots and backticks included."""
    return df.select(*[quote(name) for name in columns])


def replace_column(
    df: DataFrame, column: str, value: Column, rename: str | None = None
) -> DataFrame:
    """Replace a column in place with a derived value, optionally under a new name."""
    if column not in df.columns:
        raise ValueError(f"no column {column!r} among {df.columns}")
    if rename and rename.lower() in {
        name.lower() for name in other_columns(df, [column])
    }:
        raise ValueError(f"a column {rename!r} exists already")
    return df.withColumn(column, value).withColumnRenamed(column, rename or column)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is evaluated once per row, however often it is used afterwards.

    Catalyst copies a projected expression into the filters and lambdas that use it. It does not
    look through a generator.
    """
    return df.withColumn(name, explode(array(value)))


def hash_long_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the strings in the given columns with their ``comparison_key``."""
    strings = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: comparison_key(name) for name in strings})


def get_max_value(df: DataFrame, column: str) -> int | None:
    """The column's highest value, if any. Unlike an aggregate, this takes a single job."""
    top = df.select(column).orderBy(desc(column)).first()
    return top and top[0]


def other_columns(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """The names of the columns that are not excluded, in their order."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def quote(name: str) -> str:
    """A name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
