"""Readership reports, approximate aggregations and forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from layerflow.operators import readings, reports, sketches
from layerflow.operators.forecast import backtest_forecast
from layerflow.queries import fragments as sql
from layerflow.queries.inputs import read_input

FORECAST_CUT_OFF = datetime(2024, 3, 25)


def universe_readership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: readers by literary universe, month and day, with subtotals."""
    return reports.label_rollup(*_load_reads_and_dimension(spark, data_dir))


UNIVERSE_READERSHIP_ROLLUP_SQL = f"""
    SELECT CASE grouping(universo_literario, month, day)
               WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'universe' ELSE 'all' END AS level,
           universo_literario, month, day, count(*) AS readings,
           sum(readers)::BIGINT AS total_readers, count(DISTINCT text_id) AS texts
    FROM (SELECT *, date_trunc('month', datetime)::DATE AS month, datetime::DATE AS day
          FROM ({sql.LABELLED_READINGS}))
    GROUP BY ROLLUP (universo_literario, month, day) HAVING count(*) > 0
"""


def top_texts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 texts by readership for each literary universe and week."""
    return reports.most_read_weekly(*_load_reads_and_dimension(spark, data_dir))


TOP_TEXTS_WEEKLY_SQL = f"""
    SELECT universo_literario, week_start,
           (row_number() OVER (w ORDER BY total_readers DESC, text_id))::INT AS position,
           text_id, total_readers, total_readers / nullif(sum(total_readers) OVER w, 0) AS share
    FROM (SELECT universo_literario, date_trunc('week', datetime)::DATE AS week_start, text_id,
                 sum(readers)::BIGINT AS total_readers
          FROM ({sql.LABELLED_READINGS}) GROUP BY ALL)
    WINDOW w AS (PARTITION BY universo_literario, week_start)
    QUALIFY position <= 10
"""


def trending_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 texts by day-over-day readership gain."""
    return reports.top_texts_by_daily_gain(read_input(spark, data_dir, "readership"))


TRENDING_TEXTS_SQL = f"""
    WITH daily AS (
        SELECT text_id, datetime::DATE AS day, sum(readers)::BIGINT AS total_readers
        FROM ({sql.VALID_READINGS}) GROUP BY ALL
    ), gains AS (
        SELECT today.*, coalesce(yesterday.total_readers, 0) AS previous_readers,
               today.total_readers - previous_readers AS gain
        FROM daily today LEFT JOIN daily yesterday
          ON yesterday.text_id = today.text_id AND yesterday.day = today.day - 1
    )
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gain DESC, text_id))::INT AS position,
           text_id, total_readers, previous_readers, gain
    FROM gains WHERE gain > 0 QUALIFY position <= 20
"""


def readership_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing hours in each text's time series so they can be requested again."""
    return readings.missing_hours(read_input(spark, data_dir, "readership"))


READERSHIP_GAPS_SQL = f"""
    SELECT text_id, hour + INTERVAL 1 HOUR AS gap_start,
           lead(hour) OVER (PARTITION BY text_id ORDER BY hour) AS gap_end,
           date_diff('hour', gap_start, gap_end) AS missing_hours
    FROM (SELECT DISTINCT text_id, date_trunc('hour', datetime) AS hour FROM ({sql.VALID_READINGS}))
    QUALIFY missing_hours > 0
"""


def readership_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes by comparing each valid reading with its text's trailing 24-hour mean."""
    return readings.flag_spikes(read_input(spark, data_dir, "readership"))


READERSHIP_SPIKES_SQL = f"""
    SELECT *, count(*) OVER w AS history_readings, avg(readers) OVER w AS history_mean,
           history_readings >= 12 AND readers::HUGEINT * history_readings > 5 * sum(readers) OVER w
               AS is_spike
    FROM ({sql.VALID_READINGS})
    WINDOW w AS (PARTITION BY text_id ORDER BY datetime
                 RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def readership_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readership by literary universe, weekday and hour of day."""
    return reports.hour_of_week_profile(*_load_reads_and_dimension(spark, data_dir))


READERSHIP_WEEK_PROFILE_SQL = f"""
    SELECT *, total_readers / nullif(sum(total_readers) OVER (PARTITION BY universo_literario), 0)
                  AS share
    FROM (SELECT universo_literario, isodow(datetime)::INT AS weekday,
                 hour(datetime)::INT AS hour_of_day, count(*) AS readings,
                 sum(readers)::BIGINT AS total_readers, median(readers) AS median_readers
          FROM ({sql.LABELLED_READINGS}) GROUP BY ALL)
"""


def approx_active_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of texts with readers over rolling 1-, 7- and 28-day windows."""
    reads_df = readings.filter_valid_rows(read_input(spark, data_dir, "readership"))
    window_days = {"texts_1d": 1, "texts_7d": 7, "texts_28d": 28}
    active_df = reads_df.filter(col("readers") > 0)
    return sketches.estimate_rolling_distinct(
        active_df, to_date("datetime"), "text_id", window_days
    )


def approx_reader_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of reader counts per universe and week."""
    return reports.weekly_quantiles(*_load_reads_and_dimension(spark, data_dir))


def readership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an hourly forecast on the export's last week, training on the preceding weeks."""
    return backtest_forecast(
        read_input(spark, data_dir, "readership"), FORECAST_CUT_OFF
    )


def _load_reads_and_dimension(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "readership"), read_input(
        spark, data_dir, "dim_text"
    )
