"""Build all fifteen sections of the daily energy report in a single scan of the readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.functions.sql import Sql, columns, struct
from daybook.operators.dates import with_date_placeholders
from daybook.operators.reports import collect_list_where, value_where
from daybook.operators.tallies import IS_GRAND_TOTAL, rollup_by_attribute
from daybook.power import figures

# Schema of the stored report, in section order. Downstream consumers depend on these field names.
LAYOUT = {
    "total_energy_per_zone": "struct<zone1_kwh double, zone2_kwh double, zone3_kwh double>",
    "total_energy_all_zones": "double",
    "average_consumption_per_zone": "struct<zone1_kwh double, zone2_kwh double, zone3_kwh double>",
    "energy_distribution_percentage": "struct<zone1_percent double, zone2_percent double, zone3_percent double>",
    "highest_temperature_all_time": "double",
    "lowest_temperature_all_time": "double",
    "max_temperature_by_month": "map<string, double>",
    "min_temperature_by_month": "map<string, double>",
    "temperature_statistics": "struct<average_celsius double, max_celsius double, min_celsius double>",
    "humidity_statistics": "struct<average_percent double, max_percent double, min_percent double>",
    "wind_speed_statistics": "struct<average_mps double, max_mps double, min_mps double>",
    "average_consumption_by_hour": "map<string, double>",
    "peak_consumption_hour": "struct<hour int, average_kwh double>",
    "average_consumption_by_month": "map<string, double>",
    "summary": "struct<total_records bigint, months_covered bigint, date_range_start string, date_range_end string>",
}
OPTIONAL_SECTION = "energy_distribution_percentage"


def _overall_value(metric: Sql) -> Sql:
    return value_where(IS_GRAND_TOTAL, metric)


def _metric_map_by(dimension: str, metric: Sql) -> Sql:
    """Build a map from ``month_N`` or ``hour_N`` to the metric value, in numeric order."""
    entries = collect_list_where(
        f"{dimension} IS NOT NULL",
        dimension,
        struct(key=f"concat('{dimension}_', {dimension})", value=metric),
    )
    return f"map_from_entries({entries})"


_SECTIONS = {
    "total_energy_per_zone": _overall_value(struct(**figures.ZONE_SUMS)),
    "total_energy_all_zones": _overall_value(figures.ALL_ZONES_SUM),
    "average_consumption_per_zone": _overall_value(struct(**figures.ZONE_MEANS)),
    "energy_distribution_percentage": _overall_value(
        f"if({figures.HAS_SHARES}, {struct(**figures.ZONE_SHARES)}, NULL)"
    ),
    "highest_temperature_all_time": _overall_value(figures.HIGHEST_TEMPERATURE),
    "lowest_temperature_all_time": _overall_value(figures.LOWEST_TEMPERATURE),
    "max_temperature_by_month": _metric_map_by("month", figures.HIGHEST_TEMPERATURE),
    "min_temperature_by_month": _metric_map_by("month", figures.LOWEST_TEMPERATURE),
    "temperature_statistics": _overall_value(
        struct(**figures.weather_statistics(figures.TEMPERATURE))
    ),
    "humidity_statistics": _overall_value(
        struct(**figures.weather_statistics(figures.HUMIDITY))
    ),
    "wind_speed_statistics": _overall_value(
        struct(**figures.weather_statistics(figures.WIND_SPEED))
    ),
    "average_consumption_by_hour": _metric_map_by("hour", figures.MEAN_LOAD),
    "peak_consumption_hour": struct(**figures.PEAK_HOUR),
    "average_consumption_by_month": _metric_map_by("month", figures.MEAN_LOAD),
    "summary": struct(**figures.COVERAGE),
}


def energy_report(snapshots: DataFrame, dates: Sequence[date] = ()) -> DataFrame:
    """Return one report row per ``process_date``, including any ``dates`` that have no readings.

    Readings are pre-aggregated to at most 12 x 24 rows per date before the shuffle.
    """
    aggregated = with_date_placeholders(
        figures.aggregate_readings(snapshots, "process_date", "month", "hour"), dates
    )
    rollups = rollup_by_attribute(
        aggregated, "process_date", ["month", "hour"], figures.METRICS
    )
    return rollups.groupBy("process_date").agg(*columns(**_SECTIONS))
