"""Approximate aggregations using mergeable sketches. Only sketches are shuffled, not raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    date_add,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from layerflow.functions.basic import collection_literal
from layerflow.operators.snapshots import RUN

# HyperLogLog with 2**k registers has a standard error of about 1 / sqrt(2**k): 0.4% and 0.8%.
_LOAD_PRECISION = 16
_DAY_PRECISION = 14

# Pre-merge each run's partial sketches into this many buckets so no single task receives them all.
_MERGE_BUCKETS = 256

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_deltas(
    loads: DataFrame, columns: Sequence[str], runs: Sequence[int]
) -> DataFrame:
    """Return each run's exact ``row_count`` and approximate ``distinct`` and ``new`` tuple counts."""
    # xxhash64 skips nulls, so include null flags to distinguish which column a value was in.
    row_hash = xxhash64(*columns, *[isnull(name) for name in columns])
    sketches_df = loads.groupBy(RUN, spark_partition_id() % _MERGE_BUCKETS).agg(
        count("*").alias("_rows"),
        hll_sketch_agg(row_hash, _LOAD_PRECISION).alias("_sketch"),
    )
    run_array = collection_literal(list(runs), "array<bigint>")
    next_run = get(run_array, array_position(run_array, col(RUN)).cast("int"))
    # Each sketch contributes to its own run (age 0) and to the next run's baseline (age 1).
    target_runs = posexplode(array(RUN, next_run)).alias("_age", RUN)
    exploded_df = sketches_df.select("_rows", "_sketch", target_runs).filter(
        col(RUN).isNotNull()
    )
    is_current_run = col("_age") == 0
    estimates_df = exploded_df.groupBy(RUN).agg(
        F.sum(when(is_current_run, col("_rows"))).alias("row_count"),
        _estimate_distinct_where(is_current_run).alias("distinct"),
        (
            _estimate_distinct_where(lit(True))
            - _estimate_distinct_where(~is_current_run)
        ).alias("new"),
    )
    return estimates_df.withColumn("new", least(greatest("new", lit(0)), "distinct"))


def estimate_rolling_distinct(
    df: DataFrame, day: Column, value_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over trailing windows that end on each ``day`` with data."""
    sketches_df = df.groupBy(day.alias("day")).agg(
        hll_sketch_agg(xxhash64(value_col), _DAY_PRECISION).alias("_sketch")
    )
    age = col("_age")
    estimates = [
        _estimate_distinct_where(age < days).alias(name)
        for name, days in window_days.items()
    ]
    return (
        sketches_df.withColumn(
            "_age", explode(sequence(lit(0), lit(max(window_days.values()) - 1)))
        )
        .groupBy(date_add("day", age).alias("day"))
        .agg(F.min(age).alias("_youngest"), *estimates)
        .filter(col("_youngest") == 0)
        .drop("_youngest")
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact row count in ``rows`` and one estimate per named quantile."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    quantile_exprs = [estimates[i].alias(name) for i, name in enumerate(quantiles)]
    return df.groupBy(*keys).agg(count("*").alias("rows"), *quantile_exprs)


def _estimate_distinct_where(condition: Column) -> Column:
    merged_sketch = hll_union_agg(when(condition, col("_sketch")))
    return hll_sketch_estimate(merged_sketch)
