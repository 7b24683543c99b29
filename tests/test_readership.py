"""Tests for time series, approximations and forecasts against brute-force and exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest

from layerflow.operators.forecast import backtest_forecast
from layerflow.operators.readings import flag_spikes
from layerflow.queries import fragments, quality, readership
from layerflow.schemas import READING_SCHEMA
from tests.compare import assert_matches_sql, to_multiset, rows, run_sql
from tests.frames import create_df

START_TIME = datetime(2024, 3, 4)


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def collect_sql_rows(sql, folder):
    return list(zip(*[column.to_pylist() for column in run_sql(sql, folder).columns]))


def test_spike_lookback_window_is_exactly_one_day(either):
    day = timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    data = [("a", START_TIME + timedelta(hours=hour), 10) for hour in range(12)]
    data += [
        ("a", START_TIME + day, 50),
        ("a", START_TIME + day, 51),
        ("a", START_TIME + day + epsilon, 999),
    ]
    data += [("b", START_TIME + day, 999)]
    expected = []
    for text_id, event_time, readers in data:
        history = [
            n
            for key, ts, n in data
            if key == text_id and event_time - day <= ts < event_time
        ]
        is_spike = len(history) >= 12 and readers * len(history) > 5 * sum(history)
        expected.append((text_id, event_time, readers, len(history), is_spike))
    flagged_df = flag_spikes(
        create_df(either, READING_SCHEMA, *data, *data, ("a", START_TIME, -1))
    )
    assert rows(flagged_df.drop("history_mean")) == to_multiset(*expected)
    assert sum(row[-1] for row in expected) == 2


def test_approx_delta_size_is_within_tolerance(spark, folder):
    readings_by_run = defaultdict(list)
    readings_sql = (
        "SELECT run_id, json_array(text_id, datetime, readers)::VARCHAR FROM read_loads"
    )
    for run_id, reading in collect_sql_rows(readings_sql, folder):
        readings_by_run[run_id].append(reading)
    estimates = sorted(quality.approx_delta_size(spark, folder).collect())
    assert [row.run_id for row in estimates] == sorted(readings_by_run)
    previous = set()
    for run_id, row_count, distinct_count, new_count in estimates:
        current = set(readings_by_run[run_id])
        assert row_count == len(readings_by_run[run_id])
        assert distinct_count == pytest.approx(len(current), rel=0.03, abs=2)
        assert (
            0
            <= new_count
            == pytest.approx(
                len(current - previous), abs=max(4, 0.05 * len(current | previous))
            )
        )
        previous = current


def test_approx_active_texts_is_within_tolerance(spark, folder):
    texts_by_day = defaultdict(set)
    active_sql = f"SELECT DISTINCT datetime::DATE, text_id FROM ({fragments.VALID_READINGS}) WHERE readers > 0"
    for day, text_id in collect_sql_rows(active_sql, folder):
        texts_by_day[day].add(text_id)
    estimates = readership.approx_active_texts(spark, folder).collect()
    assert sorted(row.day for row in estimates) == sorted(texts_by_day)
    for day, *counts in estimates:
        for window_days, count in zip([1, 7, 28], counts):
            active_ids = set().union(
                *[
                    texts_by_day.get(day - timedelta(offset), ())
                    for offset in range(window_days)
                ]
            )
            assert count == pytest.approx(len(active_ids), rel=0.05, abs=2)


def test_approx_reader_quantiles_are_within_tolerance(spark, folder):
    sorted_readers_sql = f"""
        SELECT universo_literario, date_trunc('week', datetime)::DATE, list_sort(list(readers))
        FROM ({fragments.LABELLED_READINGS}) GROUP BY 1, 2
    """
    groups = {
        (label, week): values
        for label, week, values in collect_sql_rows(sorted_readers_sql, folder)
    }
    estimates = readership.approx_reader_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for label, week, reading_count, *quantiles in estimates:
        values = groups[label, week]
        assert reading_count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            assert estimate in values
            assert (
                bisect_left(values, estimate) <= (probability + 0.005) * reading_count
            )
            assert (
                bisect_right(values, estimate) >= (probability - 0.005) * reading_count
            )


def test_forecast_covers_hours_from_cutoff(spark, folder):
    expected_sql = f"""
        SELECT text_id, date_trunc('hour', datetime) AS hour_start, avg(readers) AS actual,
               avg(actual) FILTER (hour_start < '2024-03-25') OVER w AS baseline
        FROM ({fragments.VALID_READINGS}) GROUP BY 1, 2 WINDOW w AS (PARTITION BY text_id)
        QUALIFY hour_start >= '2024-03-25'
            AND count(*) FILTER (hour_start < '2024-03-25') OVER w >= 24
    """
    backtest_df = readership.readership_forecast(spark, folder)
    assert_matches_sql(backtest_df.drop("forecast"), expected_sql, folder)
    assert all(0 <= row.forecast < math.inf for row in backtest_df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale):
    backtest_df = readership.readership_forecast(spark, f"{data_root}/{scale}")
    hourly_rows = backtest_df.filter("actual > 0").collect()
    forecast_error = median(
        abs(row.forecast - row.actual) / row.actual for row in hourly_rows
    )
    baseline_error = median(
        abs(row.baseline - row.actual) / row.actual for row in hourly_rows
    )
    assert forecast_error <= 0.75 * baseline_error


def test_forecast_learns_seasonality_without_data_leakage(spark):
    cutoff = START_TIME + timedelta(days=14)
    hours = [START_TIME + timedelta(hours=n) for n in range(21 * 24)]

    def get_reader_count(hour):
        return 1_000_000 if hour >= cutoff else 400 if hour.hour >= 18 else 100

    readings_df = create_df(
        spark, READING_SCHEMA, *[("a", hour, get_reader_count(hour)) for hour in hours]
    )
    for row in backtest_forecast(readings_df, cutoff).collect():
        assert row.forecast == pytest.approx(
            get_reader_count(row.hour_start - timedelta(days=7)), rel=0.02
        )
