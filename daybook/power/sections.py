"""Standalone queries for each energy report section, over the readings table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.sql import alias_exprs
from daybook.power import figures
from daybook.sources import tables


def _load_metrics(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return figures.aggregate_readings(tables.power_consumption(spark, data_dir), *keys)


def power_total_energy_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total consumption per zone."""
    return _load_metrics(spark, data_dir).selectExpr(alias_exprs(**figures.ZONE_SUMS))


def power_total_energy_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total consumption over readings where all three zones are non-null."""
    return _load_metrics(spark, data_dir).selectExpr(
        alias_exprs(total_kwh=figures.ALL_ZONES_SUM)
    )


def power_average_consumption_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean consumption per zone."""
    return _load_metrics(spark, data_dir).selectExpr(alias_exprs(**figures.ZONE_MEANS))


def power_energy_distribution_percentage(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each zone's share of total consumption. The result is empty unless the total is positive."""
    return (
        _load_metrics(spark, data_dir)
        .filter(figures.HAS_SHARES)
        .selectExpr(alias_exprs(**figures.ZONE_SHARES))
    )


def power_highest_temperature_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature across all readings."""
    return _load_metrics(spark, data_dir).selectExpr(
        alias_exprs(temperature=figures.HIGHEST_TEMPERATURE)
    )


def power_lowest_temperature_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum temperature across all readings."""
    return _load_metrics(spark, data_dir).selectExpr(
        alias_exprs(temperature=figures.LOWEST_TEMPERATURE)
    )


def power_max_temperature_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature by month of year."""
    return _load_metrics(spark, data_dir, "month").selectExpr(
        "month", *alias_exprs(temperature=figures.HIGHEST_TEMPERATURE)
    )


def power_min_temperature_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum temperature by month of year."""
    return _load_metrics(spark, data_dir, "month").selectExpr(
        "month", *alias_exprs(temperature=figures.LOWEST_TEMPERATURE)
    )


def power_temperature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, max and min temperature."""
    return _load_metrics(spark, data_dir).selectExpr(
        alias_exprs(**figures.weather_statistics(figures.TEMPERATURE))
    )


def power_humidity_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, max and min humidity."""
    return _load_metrics(spark, data_dir).selectExpr(
        alias_exprs(**figures.weather_statistics(figures.HUMIDITY))
    )


def power_wind_speed_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, max and min wind speed."""
    return _load_metrics(spark, data_dir).selectExpr(
        alias_exprs(**figures.weather_statistics(figures.WIND_SPEED))
    )


def power_average_consumption_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean total consumption by hour of day."""
    return _load_metrics(spark, data_dir, "hour").selectExpr(
        "hour", *alias_exprs(average_kwh=figures.MEAN_LOAD)
    )


def power_peak_consumption_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the highest mean total consumption."""
    return _load_metrics(spark, data_dir, "hour").selectExpr(
        alias_exprs(**figures.PEAK_HOUR)
    )


def power_average_consumption_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean total consumption by month of year."""
    return _load_metrics(spark, data_dir, "month").selectExpr(
        "month", *alias_exprs(average_kwh=figures.MEAN_LOAD)
    )


def power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, number of months covered and date range of the readings."""
    return _load_metrics(spark, data_dir, "month").selectExpr(
        alias_exprs(**figures.COVERAGE)
    )
