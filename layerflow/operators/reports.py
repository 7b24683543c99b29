"""Readership reports over an export or the fact table. Duplicate and invalid rows are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    grouping,
    hour,
    lag,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
)

from layerflow.functions.clock import hour_start, iso_weekday, week_start
from layerflow.operators.facts import label_totals, with_current_label
from layerflow.operators.ordering import (
    group_sum,
    add_window_measures,
    running_sum,
    top_n_per_group,
)
from layerflow.operators.readings import totals_per_text, distinct_valid_readings
from layerflow.operators.sketches import estimate_quantiles
from layerflow.schemas import LABEL
from layerflow.session import materialize


def label_readings(readings_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Enrich the distinct valid readings with the current label of their text."""
    return with_current_label(
        distinct_valid_readings(readings_df), dim_df, sample_from=readings_df
    )


def label_rollup(readings_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Roll up readings, readers and distinct texts by label, month and day, with a grand total."""
    daily_df = totals_per_text(readings_df, to_date("datetime").alias("day"))
    labelled_df = label_totals(daily_df, dim_df)
    level = (
        when(grouping(LABEL) == 1, "all")
        .when(grouping("month") == 1, "universe")
        .when(grouping("day") == 1, "month")
        .otherwise("day")
    )
    return (
        labelled_df.withColumn("month", trunc("day", "month"))
        .rollup(LABEL, "month", "day")
        .agg(
            level.alias("level"),
            F.sum("readings").alias("readings"),
            F.sum("total_readers").alias("total_readers"),
            count_distinct("text_id").alias("texts"),
        )
        .select("level", LABEL, "month", "day", "readings", "total_readers", "texts")
    )


def weekly_totals(readings_df: DataFrame) -> DataFrame:
    """Return the reading count and total readers per text and ``week_start``."""
    return totals_per_text(readings_df, week_start("datetime").alias("week_start"))


def most_read_weekly(
    readings_df: DataFrame, dim_df: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most read texts per label and week, with their ``share`` of the group total."""
    group_keys = [LABEL, "week_start"]
    weekly_df = label_totals(weekly_totals(readings_df), dim_df)
    top_df = top_n_per_group(
        weekly_df, group_keys, [desc("total_readers"), "text_id"], n
    )
    group_totals_df = weekly_df.groupBy(*group_keys).agg(
        F.sum("total_readers").alias("_all")
    )
    share = try_divide("total_readers", "_all").alias("share")
    return top_df.join(group_totals_df, group_keys).select(
        *group_keys, "position", "text_id", "total_readers", share
    )


def top_texts_by_daily_gain(readings_df: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's top ``n`` texts by ``gain`` in readers over the previous calendar day."""
    daily_df = totals_per_text(readings_df, to_date("datetime").alias("day"))
    window = Window.partitionBy("text_id").orderBy("day")
    has_previous_day = lag("day").over(window) == date_sub("day", 1)
    previous_readers = when(
        has_previous_day, lag("total_readers").over(window)
    ).otherwise(0)
    gains_df = (
        daily_df.withColumn("previous_readers", previous_readers)
        .withColumn("gain", col("total_readers") - col("previous_readers"))
        .filter(col("gain") > 0)
    )
    top_df = top_n_per_group(gains_df, ["day"], [desc("gain"), "text_id"], n)
    return top_df.select(
        "day", "position", "text_id", "total_readers", "previous_readers", "gain"
    )


def hour_of_week_profile(readings_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Return the reading count and reader total, exact median and share per label and hour of week."""
    labelled_df = label_readings(readings_df, dim_df).withColumns(
        {"weekday": iso_weekday("datetime"), "hour_of_day": hour("datetime")}
    )
    profile_df = _totals_with_median(labelled_df, [LABEL, "weekday", "hour_of_day"])
    label_total = F.sum("total_readers").over(Window.partitionBy(LABEL))
    return profile_df.withColumn("share", try_divide("total_readers", label_total))


def weekly_quantiles(readings_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Return the reading count and approximate reader count quantiles per label and week."""
    weekly_df = label_readings(readings_df, dim_df).withColumn(
        "week_start", week_start("datetime")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates_df = estimate_quantiles(
        weekly_df, [LABEL, "week_start"], "readers", quantiles
    )
    return estimates_df.withColumnRenamed("rows", "readings")


def hourly_totals(labelled_df: DataFrame, existing_totals_df: DataFrame) -> DataFrame:
    """Merge labelled readings into the existing totals per label and clock hour."""
    increments_df = labelled_df.select(
        LABEL,
        hour_start("datetime").alias("hour_start"),
        lit(1).alias("readings"),
        col("readers").alias("total_readers"),
        col("readers").alias("peak_readers"),
    )
    return (
        increments_df.unionByName(existing_totals_df)
        .groupBy(LABEL, "hour_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("total_readers").alias("total_readers"),
            F.max("peak_readers").alias("peak_readers"),
        )
    )


def _totals_with_median(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals and the exact median per group.

    Uses a cumulative histogram because ``F.median`` would hold an entire group in memory.
    """
    histogram_df = materialize(
        readings_df.groupBy(*keys, "readers").agg(count("*").alias("_rows"))
    )
    count_measures = {"_up_to": running_sum("_rows"), "_all": group_sum("_rows")}
    preceding_count = col("_up_to") - col("_rows")
    cumulative_count = col("_up_to")
    total_count = col("_all")
    is_median_bin = (2 * preceding_count <= total_count) & (
        2 * cumulative_count >= total_count
    )
    return (
        add_window_measures(histogram_df, keys, ["readers"], count_measures)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("readings"),
            F.sum(col("_rows") * col("readers")).alias("total_readers"),
            avg(when(is_median_bin, col("readers"))).alias("median_readers"),
        )
    )
