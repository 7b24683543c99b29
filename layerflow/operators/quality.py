"""Data quality checks, row counts and profiling for loaded data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    grouping,
    inline,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    substring_index,
    when,
)

from layerflow.functions.basic import any_null
from layerflow.functions.hashing import content_hash
from layerflow.operators.columns import hash_long_strings
from layerflow.operators.grouping import aggregate_by
from layerflow.operators.snapshots import RUN, run_ids


class ValidationResult(NamedTuple):
    """Rows that passed a check, and those that failed it with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def validate_not_null(df: DataFrame, columns: Sequence[str]) -> ValidationResult:
    """Reject rows with a null in any of ``columns``. ``reason`` names the first null column."""
    reason = coalesce(*[when(col(name).isNull(), f"null {name}") for name in columns])
    has_null = any_null(columns)
    return ValidationResult(
        df.filter(~has_null), df.filter(has_null).withColumn("reason", reason)
    )


def check_constraints(
    df: DataFrame, not_null: Sequence[str] = (), unique: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Return one row per constraint, with its violation count.

    Each duplicate after the first row violates a unique constraint; rows with a null in the key
    are exempt. The not-null constraints share a scan with the first unique constraint.
    """
    first_key, *other_keys = list(unique) or [()]
    report_dfs = [
        _check_table_constraints(df, not_null, first_key),
        *[_check_table_constraints(df, (), key) for key in other_keys],
    ]
    report_df = reduce(DataFrame.unionByName, report_dfs)
    return report_df.withColumn("passed", col("violations") == 0)


def load_counts(
    datasets: Mapping[str, DataFrame], **extra_datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per ``dataset``, with its row count in ``loaded_rows``.

    Each keyword argument adds a column counting another DataFrame per dataset (0 if it has none).
    """
    datasets_by_column = {"loaded_rows": datasets, **extra_datasets}
    # Tag each row with its output column and dataset to compute all counts in one aggregation.
    tagged_dfs = [
        df.select(lit(f"{column} of {name}").alias("cell"))
        for column, dfs_by_name in datasets_by_column.items()
        for name, df in dfs_by_name.items()
    ]

    def build_count_row(name: str) -> Column:
        counts = [
            count_if(col("cell") == f"{c} of {name}").alias(c)
            for c in datasets_by_column
        ]
        return struct(lit(name).alias("dataset"), *counts)

    counts_df = reduce(DataFrame.union, tagged_dfs).agg(
        array(*map(build_count_row, datasets)).alias("rows")
    )
    return counts_df.select(inline("rows"))


def union_named_frames(
    dfs_by_name: Mapping[str, DataFrame], name_col: str
) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as the first column."""
    tagged_dfs = [
        df.select(lit(name).alias(name_col), "*") for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, nulls last. Runs as a top-N, not a full sort."""
    return df.orderBy(*map(asc_nulls_last, order_by)).limit(n)


def preview_loads(loads: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the ``preview`` of each run, with the row number within the run in ``position``."""
    preview_dfs = [
        preview(loads.filter(col(RUN) == run_id), order_by, n)
        for run_id in run_ids(loads)
    ]
    run_window = Window.partitionBy(RUN).orderBy(*map(asc_nulls_last, order_by))
    combined_df = reduce(DataFrame.union, preview_dfs, loads.limit(0))
    return combined_df.withColumn("position", row_number().over(run_window))


def profile_loads(loads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts and run-over-run growth, per run and column."""

    def apply_to_grouped_column(expr_fn) -> Column:
        return coalesce(*[when(grouping(name) == 0, expr_fn(name)) for name in columns])

    hashed_df = hash_long_strings(loads, columns)
    value_counts_df = hashed_df.groupingSets(
        [[RUN, name] for name in columns], RUN, *columns
    ).agg(
        apply_to_grouped_column(lit).alias("column_name"),
        apply_to_grouped_column(isnull).alias("_is_null"),
        count("*").alias("_rows"),
    )
    profile_df = value_counts_df.groupBy(RUN, "column_name").agg(
        F.sum("_rows").alias("row_count"),
        F.sum(when(col("_is_null"), col("_rows")).otherwise(0)).alias("null_count"),
        count_if(~col("_is_null")).alias("distinct_count"),
    )
    previous_row_count = lag("row_count").over(
        Window.partitionBy("column_name").orderBy(RUN)
    )
    return profile_df.withColumn("growth", col("row_count") / previous_row_count)


def audit_content_hashes(text_loads: DataFrame) -> DataFrame:
    """Check whether each loaded text's ID matches its SHA-1 content hash and its JSON file name."""
    text_sha1 = content_hash("text").alias("text_sha1")
    hashed_df = text_loads.select(RUN, "id", "etl_source", text_sha1).distinct()
    file_name = substring_index("etl_source", "/", -1)
    checks = {
        "hash_matches": col("id") == col("text_sha1"),
        "file_matches": file_name == concat("id", lit(".json")),
    }
    return hashed_df.withColumns(
        {name: check.eqNullSafe(True) for name, check in checks.items()}
    )


def _check_table_constraints(
    df: DataFrame, not_null: Sequence[str], unique_key: Sequence[str]
) -> DataFrame:
    null_flags = {f"_nulls_{i}": isnull(name) for i, name in enumerate(not_null)}
    null_counts = [count_if(flag).alias(flag) for flag in null_flags]
    flagged_df = df.withColumns(null_flags).select(*unique_key, *null_flags)
    key_counts_df = aggregate_by(
        flagged_df, unique_key, count("*").alias("_rows"), *null_counts
    )
    rules = [("not_null", name, col(f"_nulls_{i}")) for i, name in enumerate(not_null)]
    if unique_key:
        rules.append(
            (
                "unique",
                ",".join(unique_key),
                when(~any_null(unique_key), col("_rows") - 1),
            )
        )
    if not rules:
        raise ValueError("give at least one rule")
    results = [
        struct(
            lit(rule).alias("rule"),
            lit(column_names).alias("column_names"),
            coalesce(F.sum("_rows"), lit(0)).alias("checked_rows"),
            coalesce(F.sum(violations), lit(0)).alias("violations"),
        )
        for rule, column_names, violations in rules
    ]
    return key_counts_df.agg(array(*results).alias("_results")).select(
        inline("_results")
    )
