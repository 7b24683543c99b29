"""Change detection between full snapshots of a dataset.

Snapshots are compared by aggregation rather than by join. This is null-safe, combines duplicates
map-side before the shuffle, and needs only one shuffle for any number of runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    position,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from layerflow.functions.basic import collection_literal
from layerflow.operators.changes import build_change_rows
from layerflow.operators.columns import get_max_value, other_columns, hash_long_strings
from layerflow.operators.grouping import HashEncodedFrame, aggregate_by
from layerflow.operators.skew import MaterializedLookupTable

RUN = "run_id"
TIMELINE = "timeline"


def run_ids(loads: DataFrame) -> list[int]:
    """Return the distinct run IDs in ``loads``, in ascending order."""
    return sorted(row[RUN] for row in loads.select(RUN).distinct().collect())


def last_run_id(loads: DataFrame) -> int | None:
    """Return the latest run ID in ``loads``, or ``None`` if there is none."""
    return get_max_value(loads, RUN)


def snapshot(loads: DataFrame, run_id: int | None) -> DataFrame:
    """Return one run's rows without the run column. The result is empty if ``run_id`` is ``None``."""
    return loads.filter(col(RUN) == lit(run_id)).drop(RUN)


def get_latest_snapshot(loads: DataFrame) -> DataFrame:
    """Return the rows of the latest run."""
    return snapshot(loads, last_run_id(loads))


def snapshot_minus(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the distinct rows of ``current`` not in ``previous``, comparing all current columns."""
    seen_df = previous.select(*current.columns, lit(True).alias("_seen"))
    combined_df = current.withColumn("_seen", lit(False)).unionByName(seen_df)
    keys = _sort_string_columns_first(combined_df, current.columns)
    grouped_df = aggregate_by(combined_df, keys, F.max("_seen").alias("_seen"))
    return grouped_df.filter(~col("_seen")).select(*current.columns)


def snapshot_delta(
    current: DataFrame, previous: DataFrame, ignore: Sequence[str]
) -> DataFrame:
    """Return one row per combination of business values in ``current`` but not in ``previous``.

    The ``ignore`` columns, such as the load time, are excluded from the comparison. Their values
    all come from the same current row. Deleted rows are not reported.

    When columns are ignored, long strings are compared by hash, so the texts in ``previous`` are
    neither sorted nor shuffled.
    """
    business_cols = other_columns(current, ignore)
    passthrough_cols = other_columns(current, business_cols)
    if not passthrough_cols:
        return snapshot_minus(current, previous)
    packed_df = current.select(
        *business_cols, struct(*passthrough_cols, *business_cols).alias("_row")
    )
    combined_df = packed_df.unionByName(
        previous.select(*business_cols), allowMissingColumns=True
    )
    # The row struct forces a sort-based aggregation; a leading hash key resolves most comparisons.
    hashed_df = hash_long_strings(combined_df, business_cols).withColumn(
        "_hash", xxhash64(*business_cols)
    )
    in_previous = bool_or(isnull("_row")).alias("_seen")
    first_row = F.min("_row").alias("_row")
    return (
        aggregate_by(hashed_df, ["_hash", *business_cols], in_previous, first_row)
        .filter(~col("_seen"))
        .select(*[f"_row.{name}" for name in current.columns])
    )


def bulk_delta(
    current: DataFrame, previous: DataFrame, ignore: Sequence[str]
) -> DataFrame:
    """Compute ``snapshot_delta`` without sorting, for low-cardinality ignored string columns.

    Spark uses hash aggregation only if all aggregation buffers are fixed-width. Strings, such as
    export file names, are therefore hash-encoded and decoded by a lookup afterwards. If several
    current rows match, the ``ignore`` columns come from an arbitrary but deterministic one.

    The first string business column, such as a series ID, is also hash-encoded.
    """
    business_cols = other_columns(current, ignore)
    passthrough_cols = other_columns(current, business_cols)
    string_cols = [
        name
        for name in passthrough_cols
        if isinstance(current.schema[name].dataType, StringType)
    ]
    if not string_cols:
        return snapshot_delta(current, previous, ignore)
    string_hash = xxhash64(*string_cols, *map(isnull, string_cols))
    encoded_df = current.withColumn("_code", string_hash)
    fixed_width_cols = other_columns(encoded_df, [*business_cols, *string_cols])
    passthrough_aggs = [
        min_by(name, xxhash64(*fixed_width_cols)).alias(name)
        for name in fixed_width_cols
    ]
    combined_df = encoded_df.drop(*string_cols).unionByName(
        previous.select(*business_cols), allowMissingColumns=True
    )
    keys = _sort_string_columns_first(combined_df, business_cols)
    key_encoding = HashEncodedFrame(combined_df, keys[0])
    grouped_df = aggregate_by(
        key_encoding.rows,
        keys,
        bool_or(isnull("_code")).alias("_seen"),
        *passthrough_aggs,
    )
    delta_df = key_encoding.decode(grouped_df.filter(~col("_seen")).drop("_seen"))
    string_lookup = MaterializedLookupTable(
        encoded_df.select("_code", *string_cols).distinct(), ["_code"]
    )
    return string_lookup.join(delta_df, sample_from=encoded_df).select(*current.columns)


def timeline(
    loads: DataFrame,
    keys: Sequence[str],
    runs: Sequence[int],
    aggregate_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per key, with a ``timeline`` array of the key's state in each run.

    ``aggregate_fn`` takes a predicate that selects one run's rows and returns an aggregate over
    them, which must be null if no rows match.
    """
    states = build_run_array(runs, lambda _, run_id: aggregate_fn(col(RUN) == run_id))
    return aggregate_by(
        loads.filter(col(RUN).isin(list(runs))), keys, states.alias(TIMELINE)
    )


def build_presence_timeline(
    loads: DataFrame, keys: Sequence[str], runs: Sequence[int]
) -> DataFrame:
    """Build a timeline that is true for runs that contain the key, and null otherwise."""
    return timeline(loads, keys, runs, lambda in_run: F.max(when(in_run, True)))


def build_run_array(
    runs: Sequence[int], state_fn: Callable[[int, int], Column]
) -> Column:
    """Build an array of ``state_fn(index, run_id)``, correctly typed even if ``runs`` is empty."""
    if not runs:
        return F.slice(array(state_fn(0, 0)), 1, 0)
    return array(*[state_fn(index, run_id) for index, run_id in enumerate(runs)])


def get_state_transitions(timelines_df: DataFrame, runs: Sequence[int]) -> DataFrame:
    """Return one row per key and run where the state changes, with ``before`` and ``after`` states."""
    states_df = timelines_df.select("*", posexplode(TIMELINE).alias("_at", "after"))
    return states_df.select(
        _run_id_at(runs, col("_at")).alias(RUN),
        *other_columns(timelines_df, [TIMELINE]),
        get(TIMELINE, col("_at") - 1).alias("before"),
        "after",
    ).filter(~col("before").eqNullSafe(col("after")))


def compute_run_deltas(
    loads: DataFrame, runs: Sequence[int], ignore: Sequence[str]
) -> DataFrame:
    """Compute each run's ``snapshot_delta`` against the previous run. All first-run rows are new."""
    business_cols = other_columns(loads, [RUN, *ignore])
    passthrough_struct = struct(*other_columns(loads, [RUN, *business_cols]))
    timelines_df = timeline(
        loads,
        business_cols,
        runs,
        lambda in_run: F.min(when(in_run, passthrough_struct)),
    )
    inserts_df = get_state_transitions(timelines_df, runs).filter(
        col("before").isNull()
    )
    return inserts_df.select(RUN, *business_cols, "after.*")


def compute_snapshot_changes(
    loads: DataFrame, keys: Sequence[str], value_col: str, runs: Sequence[int]
) -> DataFrame:
    """Derive a CDC feed from consecutive snapshots, for a source without a change log.

    If a run has several values for a key, the smallest non-null value is used.
    """

    def build_row_image(in_run: Column) -> Column:
        min_value = F.min(when(in_run, col(value_col)))
        return when(bool_or(in_run), struct(min_value.alias(value_col)))

    transitions_df = get_state_transitions(
        timeline(loads, keys, runs, build_row_image), runs
    )
    return build_change_rows(transitions_df, [RUN, *keys], col("before"), col("after"))


def compute_presence_ranges(
    loads: DataFrame, keys: Sequence[str], runs: Sequence[int]
) -> DataFrame:
    """Return one row per key and range of consecutive runs that contain it (gaps and islands)."""
    # With "1" for present and "0" for absent, a range starts at "01" and ends at the next "10".
    presence_flags = build_run_array(
        runs, lambda i, _: when(get(TIMELINE, i), "1").otherwise("0")
    )
    pattern = concat_ws("", lit("0"), presence_flags, lit("0"))
    first_index = col("_first")
    last_index = col("_last")
    return (
        build_presence_timeline(loads, keys, runs)
        .withColumn("_pattern", pattern)
        .withColumn(
            "_first", explode(collection_literal(list(range(len(runs))), "array<int>"))
        )
        .filter(substring("_pattern", first_index + 1, 2) == "01")
        .withColumn("_last", position(lit("10"), "_pattern", first_index + 2) - 2)
        .select(
            *keys,
            _run_id_at(runs, first_index).alias("first_run_id"),
            _run_id_at(runs, last_index).alias("last_run_id"),
            (last_index - first_index + 1).cast("long").alias("runs"),
            (last_index == len(runs) - 1).alias("is_current"),
        )
    )


def _sort_string_columns_first(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return sorted(
        columns, key=lambda name: not isinstance(df.schema[name].dataType, StringType)
    )


def _run_id_at(runs: Sequence[int], index: Column) -> Column:
    return get(collection_literal(list(runs), "array<bigint>"), index)
