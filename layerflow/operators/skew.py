"""Skew-aware joins for data where one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Lookups here nearly always join against an aggregate, so they handle hot keys explicitly. Sampling
only affects how rows are partitioned; it never changes the result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextvars import copy_context
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from layerflow.functions.basic import dictionary
from layerflow.operators.columns import quote
from layerflow.session import materialize

HOT_KEY_ROWS_SETTING = "spark.layerflow.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_TASK = 32
_BYTES_PER_FIELD = 16
_SALT = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """The hot keys of a DataFrame, detected by sampling. Falsy if there are none.

    A key is hot if it has more rows than an average shuffle task and at least
    ``spark.layerflow.hotKeyRows`` rows, so hot keys never outnumber tasks. Keys are identified by
    hash, and null counts as a value. ``tasks`` overrides the session's shuffle partition count.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], tasks: int | None = None
    ) -> None:
        spark = df.sparkSession
        min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        tasks = tasks or get_shuffle_partitions(spark)
        self._digest = f"xxhash64({', '.join(map(quote, keys))})"
        # The rollup's grand total row (null digest) gives the sample size.
        top_key_counts = dict(
            df.select(*keys)
            .sample(fraction, seed=0)
            .selectExpr(f"{self._digest} AS digest")
            .rollup("digest")
            .count()
            .filter(col("count") >= min_rows * fraction)
            .orderBy(desc("count"))
            .take(tasks + 1)
        )
        rows_per_task = top_key_counts.pop(None, 0) / tasks
        self._tasks_filled = {
            key: n / rows_per_task
            for key, n in top_key_counts.items()
            if n > rows_per_task
        }

    def __bool__(self) -> bool:
        return bool(self._tasks_filled)

    @property
    def is_hot(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self._tasks_filled)
        return expr(f"{self._digest} IN ({hash_literals})") if self else lit(False)

    @property
    def salts(self) -> Column:
        """The number of salt buckets for a row's key: proportional to its size if hot, else 1."""
        salt_counts = {
            str(key): ceil(n * _SALTS_PER_TASK) for key, n in self._tasks_filled.items()
        }
        get_salt_count = dictionary(salt_counts, "int")
        return when(
            self.is_hot, get_salt_count(expr(self._digest).cast("string"))
        ).otherwise(1)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on compressed file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the approximate in-memory size of ``df``. Requires a full scan."""
    return df.agg(size_bytes_agg(df)).first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the measured size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_broadcast_threshold(df)
    if threshold <= 0:
        return False
    return measure_size_bytes(df) <= threshold


class LookupTable:
    """A lookup table with one or a few rows per key, for joins to data of any size and skew.

    If Spark's size estimate is within the broadcast threshold, Spark plans the join. If not, the
    table is measured once and broadcast if it fits. Otherwise a shuffle join is used: rows with a
    hot key are salted, and only the lookup rows for those keys are replicated.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], small: bool | None = None
    ) -> None:
        """Pass ``small`` to reuse a ``fits_broadcast`` result from a DataFrame at least as large."""
        self._table = table
        self._keys = list(keys)
        self._known_small = small

    @cached_property
    def _spark_will_broadcast(self) -> bool:
        return estimate_size_bytes(self._table) <= _get_broadcast_threshold(self._table)

    @cached_property
    def _is_small(self) -> bool:
        return (
            fits_broadcast(self._table)
            if self._known_small is None
            else self._known_small
        )

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        sample_from: DataFrame | None = None,
        tasks: int = 1,
    ) -> DataFrame:
        """Left, inner, semi or anti join ``df`` to the lookup table. Null join keys never match.

        Pass ``sample_from`` to detect hot keys on a DataFrame that is cheaper to scan than ``df``.
        A shuffle join uses at least ``tasks`` partitions, regardless of how well the data compresses.
        """

        def shuffle_join(
            left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
        ) -> DataFrame:
            if tasks > 1:
                left_df = left_df.repartition(num_partitions, *join_keys)
                right_df = right_df.repartition(num_partitions, *join_keys)
            return left_df.join(right_df, join_keys, how)

        if self._spark_will_broadcast:
            return df.join(self._table, self._keys, how)
        if self._is_small:
            return df.join(broadcast(self._table), self._keys, how)
        num_partitions = max(tasks, get_shuffle_partitions(df.sparkSession))
        hot_keys = HotKeys(
            df if sample_from is None else sample_from, self._keys, num_partitions
        )
        if not hot_keys:
            return shuffle_join(df, self._table, self._keys)

        # The salt is deterministic on task retry, yet spreads duplicates from different partitions.
        row_hash = xxhash64(spark_partition_id(), *map(quote, df.columns))
        salt = when(
            hot_keys.is_hot, pmod(row_hash, hot_keys.salts).cast("int")
        ).otherwise(0)
        all_salts = explode(sequence(lit(0), hot_keys.salts - 1))
        key_casts = {key: col(key).cast(df.schema[key].dataType) for key in self._keys}
        replicated_df = self._table.withColumns(key_casts).withColumn(_SALT, all_salts)
        return shuffle_join(
            df.withColumn(_SALT, salt), replicated_df, [*self._keys, _SALT]
        ).drop(_SALT)


class MaterializedLookupTable(LookupTable):
    """A ``LookupTable`` that is expensive to recompute, such as an aggregate of a large table.

    If its size is needed, the table is materialized and measured in one write. Joins read that copy.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        super().__init__(table, keys)
        # Tie the materialized copy to the lookup's scratch scope, not to that of its first join.
        self._scope = copy_context()

    @cached_property
    def _is_small(self) -> bool:
        threshold = _get_broadcast_threshold(self._table)
        observation = Observation()
        if threshold <= 0:
            return False
        observed_df = self._table.observe(
            observation, size_bytes_agg(self._table).alias("bytes")
        )
        self._table = self._scope.copy().run(materialize, observed_df)
        return observation.get["bytes"] <= threshold


def size_bytes_agg(df: DataFrame) -> Column:
    """Return the aggregate expression behind ``measure_size_bytes``, for use in an existing scan."""
    return coalesce(F.sum(sum(_field_bytes(field) for field in df.schema)), lit(0))


def _field_bytes(field: StructField) -> Column:
    value = col(quote(field.name))
    if not isinstance(field.dataType, AtomicType):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(_BYTES_PER_FIELD)
    return coalesce(octet_length(value), lit(0)).cast("long") + _BYTES_PER_FIELD


def _get_broadcast_threshold(df: DataFrame) -> int:
    size = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
