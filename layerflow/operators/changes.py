"""Compute, filter, compact and replay change data capture (CDC) feeds for keyed tables.

A feed has the table's columns plus ``change_action`` and ``is_update``. A new key produces one
``INSERT`` row and a removed key one ``DELETE`` row. An update produces both, holding the new and
old values respectively, with ``is_update`` set to true. Within a batch, deletes precede inserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, struct, when

from layerflow.operators.columns import other_columns

INSERT = "INSERT"
DELETE = "DELETE"


def filter_changes(
    changes: DataFrame, action: str, is_update: bool | None = None
) -> DataFrame:
    """Filter a change feed by ``action`` and, optionally, by the ``is_update`` flag."""
    filtered = changes.filter(col("change_action") == action)
    return (
        filtered
        if is_update is None
        else filtered.filter(col("is_update") == is_update)
    )


def build_change_rows(
    df: DataFrame, keys: Sequence[str], before: Column, after: Column
) -> DataFrame:
    """Build feed rows from before and after images: structs that are null if the key is absent."""
    images = df.select(*keys, before.alias("_before"), after.alias("_after"))
    before, after = col("_before"), col("_after")
    return (
        images.filter(~before.eqNullSafe(after))
        .withColumn("change_action", explode(lit([DELETE, INSERT])))
        .withColumn("is_update", before.isNotNull() & after.isNotNull())
        .withColumn(
            "_image", when(col("change_action") == DELETE, before).otherwise(after)
        )
        .filter(col("_image").isNotNull())
        .select(*keys, "change_action", "is_update", "_image.*")
    )


def compute_change_feed(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots of a table with unique keys, using null-safe comparison."""
    key = struct(*keys).alias("_key")
    image = struct(*other_columns(after, keys))
    old = before.select(key, image.alias("_old"))
    new = after.select(key, image.alias("_new"))
    joined = old.join(new, "_key", "full").select("_key.*", "_old", "_new")
    return build_change_rows(joined, keys, col("_old"), col("_new"))


def compact_changes(
    changes: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    batch: str = "batch_id",
) -> DataFrame:
    """Compact multiple batches into one net change per key, dropping changes that cancel out."""
    change = _ordered_change(value_columns, batch)
    first = F.min(change).alias("_first")
    last = F.max(change).alias("_last")
    first_and_last = _known(changes).groupBy(*keys).agg(first, last)
    before = when(~col("_first.inserts"), col("_first.image"))
    after = when(col("_last.inserts"), col("_last.image"))
    return build_change_rows(first_and_last, keys, before, after)


def replay_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], batch: str = "batch_id"
) -> DataFrame:
    """Apply all batches to ``table`` in one pass, since only the latest change per key matters."""
    change = _ordered_change(other_columns(table, keys), batch)
    latest_changes = _known(changes).groupBy(*keys).agg(F.max(change).alias("_last"))
    unchanged = table.join(latest_changes, list(keys), "left_anti")
    upserts = latest_changes.filter("_last.inserts").select(*keys, "_last.image.*")
    return unchanged.unionByName(upserts).select(*table.columns)


def count_value_transitions(
    changes: DataFrame, keys: Sequence[str], column: str, batch: str = "batch_id"
) -> DataFrame:
    """Count each batch's updates by the ``old`` and ``new`` value of a categorical column."""
    is_insert = col("change_action") == INSERT
    is_delete = col("change_action") == DELETE
    updates = (
        changes.filter("is_update")
        .groupBy(batch, *keys)
        .agg(
            F.max(when(is_delete, col(column))).alias("old"),
            F.max(when(is_insert, col(column))).alias("new"),
            bool_or(is_insert).alias("_complete"),
        )
        .filter("_complete")
    )
    counts = updates.groupBy(batch, "old", "new").agg(count("*").alias("updates"))
    batch_total = F.sum("updates").over(Window.partitionBy(batch))
    return counts.withColumn("share", col("updates") / batch_total)


def _known(changes: DataFrame) -> DataFrame:
    return changes.filter(col("change_action").isin(INSERT, DELETE))


def _ordered_change(value_columns: Sequence[str], batch: str) -> Column:
    """Build a change struct that sorts in replay order: by batch, then deletes before inserts."""
    is_insert = col("change_action") == INSERT
    return struct(
        batch, is_insert.alias("inserts"), struct(*value_columns).alias("image")
    )
