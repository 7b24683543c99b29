"""Aggregation of large DataFrames by high-cardinality keys.

Spark partially aggregates each file split before the shuffle. With nearly unique keys that saves
nothing, and the task holds its whole split in memory, at tens of times its size on disk. This module
repartitions by data size first. Size estimates and samples affect only partitioning, not results.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, pmod, xxhash64
from pyspark.sql.types import StringType

from layerflow.operators.skew import (
    HotKeys,
    LookupTable,
    estimate_size_bytes,
    measure_size_bytes,
    get_shuffle_partitions,
    size_bytes_agg,
)
from layerflow.session import materialize

TASK_BYTES_SETTING = "spark.layerflow.taskBytes"

_DEFAULT_TASK_BYTES = 64 * 1024**2
# Inputs up to this fraction of the target task size are faster to aggregate than to measure.
_SMALL_SHARE = 1 / 8
_LEAST_ROWS_PER_CODE = 8
_PIECE = "_piece"
_STRING = "_string"


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count at ``spark.layerflow.taskBytes`` each. Scans large inputs."""
    return (
        1 if _is_small(df) else max(1, ceil(measure_size_bytes(df) / _task_bytes(df)))
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``df.groupBy(*keys).agg(*aggregates)`` in tasks of about ``spark.layerflow.taskBytes``.

    Groups with the same first key are co-located for better compression, unless that key is hot and
    needs salting. Hot groups are partially aggregated before the shuffle to avoid oversized tasks.
    """

    def aggregate(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        return input_df.groupBy(*keys, *extra_keys).agg(*aggregates)

    if not keys or (num_partitions := estimate_num_partitions(df)) == 1:
        return aggregate(df)
    num_partitions = max(num_partitions, get_shuffle_partitions(df.sparkSession))
    hot_keys = HotKeys(df, keys[:1], num_partitions)
    if not hot_keys:
        return aggregate(df.repartition(num_partitions, keys[0]))

    hot_groups = HotKeys(df, keys, num_partitions)
    salted = df.filter(~hot_groups.is_hot).withColumn(
        _PIECE, pmod(xxhash64(*keys), hot_keys.salts)
    )
    result = aggregate(
        salted.repartition(num_partitions, keys[0], _PIECE), _PIECE
    ).drop(_PIECE)
    return (
        result.union(aggregate(df.filter(hot_groups.is_hot))) if hot_groups else result
    )


class HashEncodedFrame:
    """Hash-encodes a string column to reduce shuffle size, exposing the result as ``rows``.

    The column is encoded only if the DataFrame is large, its strings repeat, and there are no hash
    collisions. Codes are therefore equal exactly when the strings are. Null has its own code.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        self.rows = df
        self._column = column
        self._strings: LookupTable | None = None
        self._tasks = 1
        if df.schema[column].dataType != StringType() or _is_small(df):
            return
        stats = df.agg(count("*"), approx_count_distinct(column), size_bytes_agg(df))
        row_count, distinct_count, size_bytes = stats.first()
        if row_count < distinct_count * _LEAST_ROWS_PER_CODE:
            return
        strings = df.select(col(column).alias(_STRING)).distinct()
        codes = materialize(strings.withColumn(column, _code(_STRING)))
        if codes.groupBy(column).agg(count("*").alias("_n")).filter("_n > 1").isEmpty():
            self.rows = df.withColumn(column, _code(column))
            self._strings = LookupTable(codes, [column])
            self._tasks = ceil(size_bytes / _task_bytes(df))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode a DataFrame derived from ``rows``, sizing tasks for the restored strings."""
        if self._strings is None:
            return df
        joined = self._strings.join(df, sample_from=self.rows, tasks=self._tasks)
        return joined.withColumn(self._column, col(_STRING)).select(*df.columns)


def _code(column: str) -> Column:
    return xxhash64(column)


def _is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= _task_bytes(df) * _SMALL_SHARE


def _task_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
