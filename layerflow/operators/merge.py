"""Upserts into keyed tables, since Parquet has no native MERGE support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    element_at,
    first,
    get,
    lag,
    lead,
    lit,
    nth_value,
    struct,
    to_json,
    when,
)

from layerflow.functions.basic import any_null
from layerflow.operators.changes import build_change_rows
from layerflow.operators.columns import other_columns
from layerflow.operators.quality import ValidationResult, validate_not_null
from layerflow.operators.skew import LookupTable
from layerflow.operators.snapshots import TIMELINE, timeline
from layerflow.session import materialize


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert ``source`` into ``target``: set ``update_columns`` on matches and insert new keys.

    Updates to null are applied, and nothing is deleted. Null keys never match, so their rows are
    inserted. The job fails if the source has duplicate keys.
    """
    keys = list(keys)
    unique_source = _assert_unique_keys(
        source.filter(~any_null(keys)).select(*target.columns), keys
    )
    updates = unique_source.select(*keys, struct(*update_columns).alias("_update"))
    is_matched = col("_update").isNotNull()
    updated = target.join(updates, keys, "left").withColumns(
        {
            c: when(is_matched, col("_update")[c]).otherwise(col(c))
            for c in update_columns
        }
    )
    inserts = unique_source.join(target, keys, "left_anti")
    null_key_rows = source.filter(any_null(keys)).select(*target.columns)
    return (
        updated.select(*target.columns).unionByName(inserts).unionByName(null_key_rows)
    )


def validate_batches(
    batches: DataFrame, keys: Sequence[str], batch_column: str = "batch_id"
) -> ValidationResult:
    """Deduplicate to one row per batch and key, rejecting rows that would make a merge ambiguous.

    Exact duplicates count once. Rows with a null key are rejected, as are all rows of a key that
    conflict within one batch.
    """
    group_keys = [*keys, batch_column]
    row = struct(*other_columns(batches, group_keys))
    unique_row = when(~any_null(keys) & (F.min(row) == F.max(row)), F.min(row))
    groups = materialize(batches.groupBy(*group_keys).agg(unique_row.alias("_row")))
    valid = groups.filter(col("_row").isNotNull()).select(*group_keys, "_row.*")

    keyed_rows, null_key_rows = validate_not_null(batches, keys)
    conflict_lookup = LookupTable(
        groups.filter(col("_row").isNull()).select(*group_keys), group_keys
    )
    conflicting = conflict_lookup.join(keyed_rows, "left_semi").withColumn(
        "reason", lit("conflicting rows")
    )
    return ValidationResult(
        valid.select(*batches.columns),
        null_key_rows.unionByName(conflicting).distinct(),
    )


def compact_upserts(
    batches: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    batch_column: str = "batch_id",
) -> DataFrame:
    """Compact batches into one merge source, equivalent to merging them in ascending order.

    Returns each key's first row with the ``update_columns`` of its last. A null batch sorts first.
    """
    columns = other_columns(batches, [batch_column])
    insert_only = [name for name in columns if name not in {*keys, *update_columns}]
    first_and_last = batches.groupBy(*keys).agg(
        F.min(struct(batch_column, *insert_only)).alias("_first"),
        F.max(struct(batch_column, *update_columns)).alias("_last"),
    )
    values = [f"_first.{name}" for name in insert_only] + [
        f"_last.{name}" for name in update_columns
    ]
    return first_and_last.select(*keys, *values).select(*columns)


def build_upsert_history(
    target: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    batch_column: str = "batch_id",
) -> DataFrame:
    """Return every state of each key as validated batches are merged in order.

    Each row has the batch (null for existing target rows), the ``before`` and ``after`` values,
    and ``is_final``. Any number of batches takes one shuffle, and a key has at most one row per
    batch. ``get_final_state`` and ``build_change_feed`` derive the table and its change feed.
    """
    value_columns = other_columns(target, keys)
    window = Window.partitionBy(*keys).orderBy(batch_column)
    insert_only = {
        c: nth_value(c, 1).over(window)
        for c in value_columns
        if c not in update_columns
    }
    combined = target.unionByName(
        batches.select(batch_column, *target.columns), allowMissingColumns=True
    )
    states = combined.withColumns(
        {
            **insert_only,
            "_replaced": lag(struct(*update_columns)).over(window),
            "is_final": lead(batch_column).over(window).isNull(),
        }
    )
    before = struct(
        *[
            name if name in insert_only else f"_replaced.{name}"
            for name in value_columns
        ]
    )
    return states.select(
        batch_column,
        *keys,
        when(col("_replaced").isNotNull(), before).alias("before"),
        struct(*value_columns).alias("after"),
        "is_final",
    )


def get_final_state(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the final table state from the output of ``build_upsert_history``."""
    return history.filter("is_final").select(*keys, "after.*")


def build_change_feed(
    history: DataFrame, keys: Sequence[str], batch_column: str = "batch_id"
) -> DataFrame:
    """Build a feed of each batch's changes to the prior state, from ``build_upsert_history``."""
    upserts = history.filter(col(batch_column).isNotNull())
    return build_change_rows(
        upserts, [batch_column, *keys], col("before"), col("after")
    )


def merge_corrections(
    target: DataFrame,
    loads: DataFrame,
    keys: Sequence[str],
    value: str,
    runs: Sequence[int],
) -> DataFrame:
    """Upsert each run's maximum ``value`` per key, and count how many times the value changed.

    ``target`` and the result have the keys, the value, ``first_<value>`` and ``corrections``.
    """
    first_value_column = f"first_{value}"
    non_null = loads.filter(col(value).isNotNull())
    run_values = timeline(
        non_null, keys, runs, lambda in_run: F.max(when(in_run, col(value)))
    )
    # The stored value, if any, followed by the value from each run that contains the key.
    history = concat(array(value), coalesce(TIMELINE, array(value)))
    joined = target.join(run_values, list(keys), "full").withColumn(
        "_seen", array_compact(history)
    )
    change_flags = [
        when(get("_seen", i) != get("_seen", i + 1), 1).otherwise(0)
        for i in range(len(runs))
    ]
    return joined.select(
        *keys,
        element_at("_seen", -1).alias(value),
        coalesce(first_value_column, get("_seen", 0)).alias(first_value_column),
        sum(change_flags, coalesce("corrections", lit(0))).alias("corrections"),
    )


def _assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row = first(struct(*other_columns(df, keys)))
    key_counts = df.groupBy(*keys).agg(row.alias("_row"), count("*").alias("_rows"))
    error_message = concat(lit("duplicate source key "), to_json(struct(*keys)))
    validated = key_counts.filter(
        assert_true(col("_rows") == 1, error_message).isNull()
    )
    return validated.select(*keys, "_row.*")
