"""Energy analysis and ingestion queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.power import csv_lines, forecast, loading, profiles, series, weather
from daybook.sources import tables
from daybook.sources.lake import Lake


def power_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's total, mean and share of consumption."""
    return profiles.zone_totals(tables.power_consumption(spark, data_dir))


def power_weather_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, max and min of temperature, humidity and wind speed, with each extreme's first timestamp."""
    return profiles.weather_statistics(tables.power_consumption(spark, data_dir))


def power_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max and min temperature and mean consumption by month of year."""
    return profiles.monthly_profile(tables.power_consumption(spark, data_dir))


def power_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean consumption by hour of day, with the peak hour flagged."""
    return profiles.hourly_profile(tables.power_consumption(spark, data_dir))


def power_load_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate load percentiles per zone and calendar month."""
    return profiles.load_quantiles(tables.power_consumption(spark, data_dir))


def power_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily consumption and peak load, with 7-day rolling and prior-year means."""
    return series.daily_trend(tables.power_consumption(spark, data_dir))


def power_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample consumption to hourly means, interpolating missing hours."""
    return series.resample_hourly(tables.power_consumption(spark, data_dir))


def power_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three hours in each zone's readings."""
    return series.find_reading_gaps(tables.power_consumption(spark, data_dir))


def power_peak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods with demand above the 90th percentile."""
    return series.find_peak_episodes(tables.power_consumption(spark, data_dir))


def power_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their zone, month and hour."""
    return series.detect_load_anomalies(tables.power_consumption(spark, data_dir))


def power_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each zone's consumption and each weather measure."""
    return weather.weather_correlation(tables.power_consumption(spark, data_dir))


def power_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress consumption on temperature, humidity and wind speed per zone and hour of day."""
    return weather.weather_regression(tables.power_consumption(spark, data_dir))


def power_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted load for the last four weeks, using calendar and weather features."""
    return forecast.backtest_load(
        Lake.fresh(spark, "load-forecast"), tables.power_consumption(spark, data_dir)
    )


def power_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize violations of each readings table constraint per input CSV file."""
    return csv_lines.summarize_rule_violations(tables.power_csv_lines(spark, data_dir))


def power_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the input CSV files and return the readings table."""
    return loading.seed_readings(
        Lake.fresh(spark, "seed-load"), tables.power_csv_lines(spark, data_dir)
    )


def power_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input CSV files into the readings table and return every row with its merge action."""
    lake = Lake.fresh(spark, "merge-readings")
    loading.store_readings(lake, tables.power_consumption(spark, data_dir))
    return loading.merge_readings(lake, tables.power_csv_lines(spark, data_dir))
