"""An hourly readership forecast.

The model is ``log(1 + readers) = level + weekly seasonality + daily harmonic``; the log transform
keeps spikes from dominating. All texts share the weekly seasonality. Each has its own level and a
daily harmonic that captures an earlier or later peak. Every component is fitted by an aggregation.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    cos,
    count,
    covar_pop,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    percentile_approx,
    sin,
    var_pop,
)

from layerflow.functions.clock import hour_start, iso_weekday, timestamp_literal
from layerflow.operators.readings import distinct_valid_readings
from layerflow.session import materialize

# Shrinks a text's daily harmonic towards zero, like 12 extra hours of data with no daily effect.
_RIDGE_PENALTY = 6.0


def backtest_forecast(
    readings: DataFrame, cutoff: datetime, min_hours: int = 24
) -> DataFrame:
    """Train on the hours before ``cutoff`` and forecast each observed hour from then on.

    Texts with fewer than ``min_hours`` of training data are excluded. The result also includes
    the ``actual`` value and the text's training mean as a ``baseline``.
    """
    hourly = _aggregate_hourly(readings)
    is_train = col("hour_start") < timestamp_literal(cutoff)
    # A week has 168 hours, so the seasonality table is always small enough to broadcast.
    seasonality = broadcast(_fit_weekly_seasonality(hourly.filter(is_train), min_hours))
    features = hourly.join(seasonality, "_slot", "left").fillna(0.0, ["_cycle"])
    coefficients = _fit_texts(features.filter(is_train), min_hours)

    harmonic = col("_sine") * col("_sine_weight") + col("_cosine") * col(
        "_cosine_weight"
    )
    forecast = greatest(expm1(col("_level") + col("_cycle") + harmonic), lit(0.0))
    return (
        features.filter(~is_train)
        .join(coefficients, "text_id")
        .select(
            "text_id", "hour_start", "actual", "baseline", forecast.alias("forecast")
        )
    )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    by_hour = distinct_valid_readings(readings).groupBy(
        "text_id", hour_start("datetime").alias("hour_start")
    )
    angle = hour("hour_start") * (math.tau / 24)
    return materialize(by_hour.agg(avg("readers").alias("actual"))).withColumns(
        {
            "_logged": log1p("actual"),
            "_slot": iso_weekday("hour_start") * 24 + hour("hour_start"),
            "_sine": sin(angle),
            "_cosine": cos(angle),
        }
    )


def _fit_weekly_seasonality(train: DataFrame, min_hours: int) -> DataFrame:
    """Estimate the median log-scale deviation from each text's mean, per hour of the week."""
    means = _aggregate_per_text(train, min_hours, avg("_logged").alias("_mean"))
    median_deviation = percentile_approx(
        col("_logged") - col("_mean"), 0.5, accuracy=200
    )
    return (
        train.join(means, "text_id")
        .groupBy("_slot")
        .agg(median_deviation.alias("_cycle"))
    )


def _fit_texts(train: DataFrame, min_hours: int) -> DataFrame:
    """Fit each text on deseasonalized values, so short series are not biased by hour coverage."""
    residual = col("_logged") - col("_cycle")
    weights = [
        (covar_pop(residual, x) / (var_pop(x) + _RIDGE_PENALTY / count("*"))).alias(
            f"{x}_weight"
        )
        for x in ("_sine", "_cosine")
    ]
    baseline = avg("actual").alias("baseline")
    return _aggregate_per_text(
        train, min_hours, baseline, avg(residual).alias("_level"), *weights
    )


def _aggregate_per_text(
    train: DataFrame, min_hours: int, *aggregates: Column
) -> DataFrame:
    aggregated = train.groupBy("text_id").agg(count("*").alias("_hours"), *aggregates)
    return aggregated.filter(col("_hours") >= min_hours)
