"""Row numbering and window functions that avoid moving a whole key or table into a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from layerflow.functions.basic import ColumnOrName, as_column, collection_literal
from layerflow.operators.columns import other_columns
from layerflow.operators.skew import HotKeys, get_shuffle_partitions
from layerflow.session import materialize

ROW_ID = "_row_id"

_SLICE = "_slice"
_SEQUENCE = "_sequence"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key by ``order_by`` (nulls last), breaking ties on the other columns.

    Uses an aggregation, so duplicates are combined map-side before the shuffle.
    """
    tiebreak_cols = other_columns(df, [*keys, *order_by])
    sort_exprs = [expr for name in order_by for expr in (col(name).isNull(), col(name))]
    if not sort_exprs and not tiebreak_cols:
        return df.distinct()
    first_rows_df = df.groupBy(*keys).agg(
        F.min(struct(*sort_exprs, *tiebreak_cols)).alias("_first")
    )
    return first_rows_df.select(
        *[name if name in keys else f"_first.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    For ``n`` up to 1,000, Spark also applies the limit in each task before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= n
    )


class KeySequence:
    """Generator of gapless surrogate keys. ``last`` is the highest key assigned so far."""

    def __init__(self, last: int) -> None:
        self.last = last

    def assign(
        self, df: DataFrame, order_by: Sequence[str], key: str = "sk"
    ) -> DataFrame:
        """Prepend a column of the next surrogate keys, in ascending ``order_by`` order, nulls last.

        The sort is distributed, and only one summary row per partition is collected.
        """
        sliced_df = _sort_into_slices(df, [asc_nulls_last(name) for name in order_by])
        slice_stats = (
            sliced_df.groupBy(_SLICE).agg(F.min(_SEQUENCE), count("*")).collect()
        )
        offsets = [0] * (1 + max((row[_SLICE] for row in slice_stats), default=0))
        for slice_id, first_sequence, row_count in sorted(slice_stats):
            offsets[slice_id] = self.last + 1 - first_sequence
            self.last += row_count
        offset = collection_literal(offsets, "array<bigint>")[col(_SLICE)]
        return sliced_df.select((col(_SEQUENCE) + offset).alias(key), *df.columns)


def assign_surrogate_keys(
    df: DataFrame, start_after: int, order_by: Sequence[str], key: str = "sk"
) -> DataFrame:
    """Assign surrogate keys from ``start_after + 1``, independent of input order and partitioning."""
    return KeySequence(start_after).assign(df, order_by, key)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add arbitrary unique row IDs, materialized so that they stay stable across retries."""
    return materialize(df.withColumn(ROW_ID, monotonically_increasing_id()))


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can also be computed over consecutive slices of its partition.

    ``within`` evaluates the function inside one slice, and ``summary`` aggregates a slice. ``carry``
    derives a slice's carry-over value from the other slices' summaries. ``combine`` merges the
    within-slice result with the carry-over value, which may be null.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(row_number().over, count("*"), _sum_preceding, _add_carry)


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        lambda w: F.sum(value).over(_up_to(w, 0)),
        F.sum(value),
        _sum_preceding,
        _add_carry,
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum of a non-null value over the whole group."""

    def sum_partition(column: ColumnOrName, window: WindowSpec) -> Column:
        return F.sum(column).over(_up_to(window, Window.unboundedFollowing))

    return WindowMeasure(
        lambda w: sum_partition(value, w),
        F.sum(value),
        lambda s, w: sum_partition(s, w) - s,
        _add_carry,
    )


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return a lag measure: the previous row's value, or null for the first row."""
    return _offset_measure(value, lag, max_by)


def following(value: ColumnOrName) -> WindowMeasure:
    """Return a lead measure: the next row's value, or null for the last row."""
    return _offset_measure(value, lead, min_by)


def latest(value: ColumnOrName) -> WindowMeasure:
    """Return a forward-fill measure: the last non-null value up to and including the current row."""
    return WindowMeasure(
        lambda w: F.last(value, ignorenulls=True).over(_up_to(w, 0)),
        max_by(value, when(as_column(value).isNotNull(), col(_SEQUENCE))),
        lambda summary, w: F.last(summary, ignorenulls=True).over(_up_to(w, -1)),
        coalesce,
    )


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: dict[str, WindowMeasure],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order_by``.

    Hot keys use ``add_sliced_window_measures``; all other keys use a regular window. Pass
    ``sample_from`` to detect hot keys on a DataFrame that is cheaper to scan than ``df``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_exprs = {
        name: measure.combine(measure.within(window), lit(None))
        for name, measure in measures.items()
    }
    hot_keys = HotKeys(df if sample_from is None else sample_from, keys)
    non_skewed_df = df.filter(~hot_keys.is_hot).withColumns(window_exprs)
    if not hot_keys:
        return non_skewed_df
    return non_skewed_df.unionByName(
        add_sliced_window_measures(df.filter(hot_keys.is_hot), keys, order_by, measures)
    )


def add_sliced_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Add measures like ``add_window_measures``, for a few keys that are too large for one task.

    Rows are range-partitioned into evenly sized slices. Each slice is computed independently, then
    adjusted by a carry-over value from a window over one summary row per key and slice.
    """
    # Wrap the key in a struct to make the join null-safe.
    sliced_df = _sort_into_slices(df, [*keys, *order_by]).withColumn(
        "_key", struct(*keys)
    )
    cross_slice_window = Window.partitionBy("_key").orderBy(_SLICE)
    carry_df = (
        sliced_df.groupBy(_SLICE, "_key")
        .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
        .select(
            _SLICE,
            "_key",
            *[
                m.carry(col(name), cross_slice_window).alias(f"_carry_{name}")
                for name, m in measures.items()
            ],
        )
    )
    slice_window = Window.partitionBy(_SLICE, "_key").orderBy(_SEQUENCE)
    measure_exprs = [
        measure.combine(measure.within(slice_window), col(f"_carry_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    # Repartition explicitly: sorted rows compress so well that AQE would coalesce the slices.
    repartitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE
    )
    # Safe to broadcast: carry_df has at most (slices + hot keys) rows, i.e. two per task.
    joined_df = repartitioned_df.join(broadcast(carry_df), [_SLICE, "_key"])
    return joined_df.select(*other_columns(df, measures), *measure_exprs)


def _sort_into_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally, then add each row's partition ID and a sequence number within that partition.

    The input partition ID is the last range key, so many tied rows can spread over several
    slices. The result is materialized because range boundaries vary between evaluations.
    """
    sorted_df = (
        df.withColumn(_SLICE, spark_partition_id())
        .repartitionByRange(*order_by, _SLICE)
        .sortWithinPartitions(*order_by)
    )
    position_exprs = {
        _SLICE: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_exprs))


def _offset_measure(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row.
    value_struct = struct(as_column(value).alias("value"))
    return WindowMeasure(
        offset_fn(value_struct).over,
        boundary_agg(value_struct, _SEQUENCE),
        lambda summary, window: offset_fn(summary).over(window),
        lambda within, carry: coalesce(within, carry)["value"],
    )


def _up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _sum_preceding(summary: Column, window: WindowSpec) -> Column:
    return F.sum(summary).over(_up_to(window, -1))


def _add_carry(within: Column, carry: Column) -> Column:
    return within + coalesce(carry, lit(0).cast("long"))
