"""Type-2 slowly changing dimensions.

A dimension has a surrogate key ``sk``, the business keys, some attributes, ``effective_from`` and
``is_effective``. Each row is one version of a key, and exactly one of them should be effective.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct, when

from layerflow.functions.clock import timestamp_literal
from layerflow.operators.changes import INSERT, filter_changes
from layerflow.operators.columns import get_max_value, other_columns, hash_long_strings
from layerflow.operators.ordering import (
    assign_surrogate_keys,
    following,
    group_sum,
    latest,
    add_window_measures,
    position,
    previous,
    running_sum,
)
from layerflow.operators.skew import LookupTable

VERSION_COLUMNS = ("sk", "effective_from", "is_effective")
_VERSION_ORDER = ("effective_from", "sk")


def get_max_surrogate_key(df: DataFrame, key: str = "sk") -> int:
    """Return the highest surrogate key, floored at 0. New keys start after this value."""
    return max(get_max_value(df, key) or 0, 0)


def current_versions(
    dim: DataFrame, keys: Sequence[str], attributes: Sequence[str] = ()
) -> DataFrame:
    """Return each key's effective ``sk`` and attributes, breaking ties by the highest ``sk``."""
    attribute_aggs = [max_by(name, "sk").alias(name) for name in attributes]
    return (
        dim.filter("is_effective")
        .groupBy(*keys)
        .agg(F.max("sk").alias("sk"), *attribute_aggs)
    )


def set_current_versions(
    dim: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each key in ``current``, mark only the row with the given ``sk`` as effective."""
    lookup = LookupTable(current.select(*keys, struct("sk").alias("_chosen")), keys)
    is_current = col("sk").eqNullSafe(col("_chosen.sk"))
    flag = when(col("_chosen").isNull(), col("is_effective")).otherwise(is_current)
    return lookup.join(dim).withColumn("is_effective", flag).select(*dim.columns)


def changes_to_versions(
    changes: DataFrame, columns: Sequence[str], effective_from: Column
) -> DataFrame:
    """Build one effective version per distinct ``INSERT`` change, without a surrogate key."""
    start = effective_from.alias("effective_from")
    inserts = filter_changes(changes, INSERT).select(*columns, start)
    return inserts.distinct().withColumn("is_effective", lit(True))


def add_versions(dim: DataFrame, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append versions that have an ``sk``, and expire all but the latest row per affected key."""
    combined = dim.unionByName(versions.select(*dim.columns))
    return set_current_versions(combined, current_versions(versions, keys), keys)


def scd2_expire(dim: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set ``is_effective`` to false on every row of the keys that have an ``INSERT`` change."""
    changed_keys = filter_changes(changes, INSERT).select(*keys).distinct()
    return set_current_versions(
        dim, changed_keys.withColumn("sk", lit(None).cast("long")), keys
    )


def scd2_insert_new(
    dim: DataFrame, changes: DataFrame, keys: Sequence[str], effective_from: Column
) -> DataFrame:
    """Insert an initial version for each new business key in a single batch of changes."""
    unmatched = changes.join(dim.select(*keys).distinct(), list(keys), "left_anti")
    inserts = changes_to_versions(
        unmatched, other_columns(dim, VERSION_COLUMNS), effective_from
    )
    return dim.unionByName(
        assign_surrogate_keys(inserts, get_max_surrogate_key(dim), keys)
    )


def scd2_apply(
    dim: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    effective_from: Column,
    batch_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply an SCD2 merge: add a version for each ``INSERT`` change and expire older versions.

    Updates are treated the same as inserts, and deletes are ignored. A batch must have at most one
    ``INSERT`` per key; ``batch_columns`` defines the order of multiple batches.
    """
    columns = [*batch_columns, *other_columns(dim, VERSION_COLUMNS)]
    inserts = changes_to_versions(changes, columns, effective_from)
    versions = assign_surrogate_keys(
        inserts, get_max_surrogate_key(dim), [*batch_columns, *keys]
    )
    return add_versions(dim, versions, keys)


def number_versions(
    dim: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("sk",)
) -> DataFrame:
    """Add a 1-based ``version_no`` per key. The keys come first, followed by ``version_no``."""
    numbered = add_window_measures(dim, keys, order_by, {"version_no": position()})
    return numbered.select(
        *keys, col("version_no").cast("int"), *other_columns(dim, keys)
    )


def with_version_intervals(
    dim: DataFrame, keys: Sequence[str], attribute: str
) -> DataFrame:
    """Add ``version_no``, ``effective_to`` and the attribute's ``previous_value`` in time order."""
    measures = {
        "version_no": position(),
        "previous_value": previous(attribute),
        "effective_to": following("effective_from"),
    }
    intervals = add_window_measures(dim, keys, _VERSION_ORDER, measures)
    return intervals.withColumn("version_no", col("version_no").cast("int"))


def get_versions_as_of(
    dim: DataFrame, keys: Sequence[str], as_of: datetime, attribute: str
) -> DataFrame:
    """Return each key's version at ``as_of``; ``changed_since`` flags later attribute changes."""
    has_started = col("effective_from") <= timestamp_literal(as_of)
    version = struct(*_VERSION_ORDER, *other_columns(dim, [*keys, *VERSION_COLUMNS]))
    later_value = when(~has_started, struct(attribute))
    states = dim.groupBy(*keys).agg(
        F.max(when(has_started, version)).alias("_then"),
        F.min(later_value).alias("_least"),
        F.max(later_value).alias("_greatest"),
    )
    as_of_value = struct(f"_then.{attribute}")
    has_changed = (col("_least") != as_of_value) | (col("_greatest") != as_of_value)
    return states.filter(col("_then").isNotNull()).select(
        *keys, "_then.*", has_changed.eqNullSafe(True).alias("changed_since")
    )


def plan_repair(dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each row to its surviving version (``kept_sk``) and its corrected ``is_effective`` flag.

    A version is redundant if its attributes equal those of the previous version. Each key's
    latest non-redundant version becomes the effective one.
    """
    attributes = other_columns(dim, [*keys, *VERSION_COLUMNS])
    hashed = hash_long_strings(dim, attributes)
    values = struct(*attributes)
    lagged = add_window_measures(
        hashed, keys, _VERSION_ORDER, {"_before": previous(values)}
    )
    is_kept = col("_kept")
    flagged = lagged.select(
        *keys, *VERSION_COLUMNS, (~col("_before").eqNullSafe(values)).alias("_kept")
    )
    measures = {
        "kept_sk": latest(when(is_kept, col("sk"))),
        "_kept_so_far": running_sum(is_kept.cast("int")),
        "_kept_in_all": group_sum(is_kept.cast("int")),
    }
    is_effective = is_kept & (col("_kept_so_far") == col("_kept_in_all"))
    return add_window_measures(
        flagged, keys, _VERSION_ORDER, measures, sample_from=dim
    ).select(
        "sk",
        *keys,
        "kept_sk",
        is_effective.alias("is_effective"),
        (~col("is_effective").eqNullSafe(is_effective)).alias("flag_changed"),
    )


def apply_repair(dim: DataFrame, plan: DataFrame) -> DataFrame:
    """Drop redundant versions and correct ``is_effective`` using the output of ``plan_repair``."""
    is_dropped = col("sk") != col("kept_sk")
    fixes = plan.filter(is_dropped | col("flag_changed")).select(
        "sk", is_dropped.alias("_dropped"), col("is_effective").alias("_flag")
    )
    deduplicated = (
        LookupTable(fixes, ["sk"]).join(dim).filter(~col("_dropped").eqNullSafe(True))
    )
    flag = coalesce("_flag", "is_effective")
    return deduplicated.withColumn("is_effective", flag).select(*dim.columns)


def remap_surrogate_keys(df: DataFrame, key_map: DataFrame, column: str) -> DataFrame:
    """Replace each surrogate key that a repair dropped (``sk``) with its ``kept_sk``."""
    lookup = LookupTable(key_map.select(col("sk").alias(column), "kept_sk"), [column])
    return (
        lookup.join(df)
        .withColumn(column, coalesce("kept_sk", column))
        .select(*df.columns)
    )


def reconcile(
    store: DataFrame, dim: DataFrame, key: str, label: str, text: str
) -> DataFrame:
    """Compare a keyed table with the current versions and report each key's first discrepancy."""
    store = hash_long_strings(store, [text])
    dim = hash_long_strings(dim, [text])
    is_effective = col("is_effective")
    versions = dim.groupBy(key).agg(
        count_if(is_effective).alias("_versions"),
        F.max(when(is_effective, struct("sk", label, text))).alias("_current"),
    )
    joined = store.select(key, struct(label, text).alias("_stored")).join(
        versions, key, "full"
    )
    stored = col("_stored")
    current = col("_current")
    current_count = col("_versions")
    status = (
        when(stored.isNull(), "not_in_store")
        .when(current_count.isNull(), "not_in_dimension")
        .when(current_count == 0, "no_current")
        .when(current_count > 1, "several_current")
        .when(~stored[label].eqNullSafe(current[label]), "label_differs")
        .when(~stored[text].eqNullSafe(current[text]), "text_differs")
        .otherwise("ok")
    )
    return joined.select(
        key,
        status.alias("status"),
        coalesce(current_count, lit(0)).alias("current_versions"),
        stored[label].alias("store_label"),
        current[label].alias("dim_label"),
    )
