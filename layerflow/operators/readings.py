"""Operators for the reader count time series.

The data is skewed: one featured text may account for a third of all rows, at arbitrary timestamps.
Windows partitioned by text therefore run only at hourly or daily grain, or with hot keys split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    lag,
    lit,
    to_date,
    try_divide,
    when,
)

from layerflow.functions.basic import any_null, integer_divide
from layerflow.functions.clock import epoch_micros, hour_start, hours_interval
from layerflow.operators.ordering import (
    following,
    add_window_measures,
    add_sliced_window_measures,
    previous,
    running_sum,
)
from layerflow.operators.skew import HotKeys
from layerflow.operators.snapshots import (
    RUN,
    TIMELINE,
    build_run_array,
    build_presence_timeline,
    get_state_transitions,
)
from layerflow.schemas import READING_COLUMNS

_TEXT_ID_PATTERN = r"\A[0-9a-f]{40}\z"
_MICROS_PER_HOUR = 3_600_000_000


def filter_valid_rows(readings_df: DataFrame) -> DataFrame:
    """Keep rows with a text ID, a timestamp and a non-negative reader count, including duplicates."""
    return readings_df.filter(~any_null(READING_COLUMNS) & (col("readers") >= 0))


def distinct_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Return the deduplicated valid readings from an export or the fact table."""
    return filter_valid_rows(readings_df).select(*READING_COLUMNS).distinct()


def totals_per_text(readings_df: DataFrame, *periods: Column) -> DataFrame:
    """Count distinct valid ``readings`` and sum their ``total_readers``, per text and period."""
    return (
        distinct_valid_readings(readings_df)
        .groupBy("text_id", *periods)
        .agg(F.count("*").alias("readings"), F.sum("readers").alias("total_readers"))
    )


def validate_readings(readings_df: DataFrame) -> DataFrame:
    """Return each distinct reading with its ``copies`` count and ``verdict`` (``ok`` or an error)."""
    counts_df = readings_df.groupBy(*READING_COLUMNS).agg(F.count("*").alias("copies"))
    lag_lead_measures = {"_lower": previous("readers"), "_higher": following("readers")}
    windowed_df = add_window_measures(
        counts_df, ["text_id", "datetime"], ["readers"], lag_lead_measures, readings_df
    )
    verdict = (
        when(any_null(["text_id", "datetime"]), "missing_key")
        .when(~col("text_id").rlike(_TEXT_ID_PATTERN), "bad_id")
        .when(col("readers").isNull() | (col("readers") < 0), "bad_readers")
        .when((col("_lower") >= 0) | col("_higher").isNotNull(), "conflict")
        .otherwise("ok")
    )
    return windowed_df.select(*READING_COLUMNS, "copies", verdict.alias("verdict"))


def missing_hours(readings_df: DataFrame) -> DataFrame:
    """Find gaps of whole clock hours between each text's first and last valid reading."""
    hours_df = filter_valid_rows(readings_df).select(
        "text_id", hour_start("datetime").alias("gap_end")
    )
    previous_hour = lag("gap_end").over(
        Window.partitionBy("text_id").orderBy("gap_end")
    )
    return (
        hours_df.distinct()
        .select(
            "text_id", (previous_hour + hours_interval(1)).alias("gap_start"), "gap_end"
        )
        .filter(col("gap_start") < col("gap_end"))
        .withColumn(
            "missing_hours",
            integer_divide(col("gap_end") - col("gap_start"), hours_interval(1)),
        )
    )


def flag_spikes(
    readings_df: DataFrame,
    lookback_hours: int = 24,
    min_readings: int = 12,
    spike_factor: int = 5,
) -> DataFrame:
    """Flag spikes by comparing each valid reading with its text's trailing mean.

    A reading is a spike if the preceding ``lookback_hours`` contain at least ``min_readings``
    readings and it exceeds ``spike_factor`` times their mean.
    """
    valid_df = distinct_valid_readings(readings_df).withColumn(
        "_at", epoch_micros("datetime")
    )
    lookback_micros = lookback_hours * _MICROS_PER_HOUR
    hot_keys = HotKeys(filter_valid_rows(readings_df), ["text_id"])
    history_df = _history_by_window(valid_df.filter(~hot_keys.is_hot), lookback_micros)
    if hot_keys:
        history_df = history_df.unionByName(
            _history_by_events(valid_df.filter(hot_keys.is_hot), lookback_micros)
        )
    count, total = col("_count"), col("_total")
    exceeds_threshold = col("readers") > integer_divide(
        total * spike_factor, greatest(count, lit(1))
    )
    return history_df.select(
        *READING_COLUMNS,
        count.alias("history_readings"),
        try_divide(total, count).alias("history_mean"),
        ((count >= min_readings) & exceeds_threshold).alias("is_spike"),
    )


def daily_total_changes(loads: DataFrame, runs: Sequence[int]) -> DataFrame:
    """Return each run's changes to total readers per text and day. A null total means no entry."""
    presence_df = build_presence_timeline(
        filter_valid_rows(loads), READING_COLUMNS, runs
    )
    totals_by_run = build_run_array(
        runs, lambda i, _: F.sum(when(get(TIMELINE, i), col("readers")))
    )
    daily_groups = presence_df.groupBy("text_id", to_date("datetime").alias("day"))
    changes_df = get_state_transitions(
        daily_groups.agg(totals_by_run.alias(TIMELINE)), runs
    )
    return changes_df.toDF(RUN, "text_id", "day", "old_total", "new_total")


def _history_by_window(readings_df: DataFrame, lookback_micros: int) -> DataFrame:
    """Compute the trailing count and sum as the difference of two running totals.

    This avoids a sliding window frame, which Spark would re-aggregate for every row.
    """
    time_window = Window.partitionBy("text_id").orderBy("_at")
    preceding_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = time_window.rangeBetween(
        Window.unboundedPreceding, -lookback_micros - 1
    )

    def compute_trailing(aggregate: Column) -> Column:
        running_total, expired_total = (
            coalesce(aggregate.over(w), lit(0))
            for w in (preceding_window, expired_window)
        )
        return running_total - expired_total

    return readings_df.select(
        *READING_COLUMNS,
        compute_trailing(F.count("*")).alias("_count"),
        compute_trailing(F.sum("readers")).alias("_total"),
    )


def _history_by_events(readings_df: DataFrame, lookback_micros: int) -> DataFrame:
    """Compute the same result as ``_history_by_window`` with running sums that can be sliced.

    Each reading emits three events: query the totals (step 0), enter the window (+1), expire (-1).
    """
    step = col("_step")
    events_df = readings_df.withColumn("_step", explode(lit([0, 1, -1])))
    events_df = events_df.withColumn(
        "_at", col("_at") + when(step < 0, lookback_micros).otherwise(0)
    )
    measures = {
        "_count": running_sum(step),
        "_total": running_sum(step * col("readers")),
    }
    running_totals_df = add_sliced_window_measures(
        events_df, ["text_id"], ["_at", F.abs(step), "readers"], measures
    )
    return running_totals_df.filter(step == 0).select(*READING_COLUMNS, *measures)
