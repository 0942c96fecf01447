"""Shared metric definitions for the energy report, as SQL expressions over aggregated readings.

Monthly and hourly metrics aggregate across all years and days. A reading with a null zone has a null
total but still contributes to its other zones, so the zone shares can sum to more than 100%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.functions.numbers import rounded, rounded_percent
from daybook.functions.sql import Sql
from daybook.functions.times import clock_text
from daybook.operators.tallies import (
    CountMetric,
    MinMaxMetric,
    DecimalMetric,
    aggregate_metrics,
)
from daybook.power.readings import ZONES, with_derived

READING_COUNT = CountMetric("readings")
TIME_RANGE = MinMaxMetric("datetime")
ZONE_LOADS = {zone: DecimalMetric(column) for zone, column in ZONES.items()}
TOTAL_LOAD = DecimalMetric("total_consumption")
TEMPERATURE = DecimalMetric("temperature")
HUMIDITY = DecimalMetric("humidity")
WIND_SPEED = DecimalMetric("wind_speed")
METRICS = [
    READING_COUNT,
    TIME_RANGE,
    *ZONE_LOADS.values(),
    TOTAL_LOAD,
    TEMPERATURE,
    HUMIDITY,
    WIND_SPEED,
]

# Per weather measure: the unit suffix for its field names and the decimal places for its mean.
WEATHER_FORMATS = {
    TEMPERATURE: ("celsius", 2),
    HUMIDITY: ("percent", 2),
    WIND_SPEED: ("mps", 3),
}

ZONE_SUMS = {
    f"zone{zone}_kwh": rounded(load.total, 2) for zone, load in ZONE_LOADS.items()
}
ZONE_MEANS = {f"zone{zone}_kwh": load.mean(2) for zone, load in ZONE_LOADS.items()}
ZONE_SHARES = {
    f"zone{zone}_percent": rounded_percent(load.total, TOTAL_LOAD.total)
    for zone, load in ZONE_LOADS.items()
}
HAS_SHARES = f"{TOTAL_LOAD.total} > 0"
ALL_ZONES_SUM = rounded(TOTAL_LOAD.total, 2)
MEAN_LOAD = TOTAL_LOAD.mean(2)
HIGHEST_TEMPERATURE = f"double({TEMPERATURE.highest})"
LOWEST_TEMPERATURE = f"double({TEMPERATURE.lowest})"

# Aggregates over hourly metrics. The peak has the highest unrounded mean; ties go to the earliest hour.
_PEAK_HOUR_SORT_KEY = f"if(hour IS NOT NULL AND {TOTAL_LOAD.count} > 0, ({TOTAL_LOAD.total} / {TOTAL_LOAD.count}, -hour), NULL)"
PEAK_HOUR = {
    "hour": f"max_by(hour, {_PEAK_HOUR_SORT_KEY})",
    "average_kwh": f"max_by({MEAN_LOAD}, {_PEAK_HOUR_SORT_KEY})",
}

# Aggregates over monthly metrics.
COVERAGE = {
    "total_records": f"coalesce(sum({READING_COUNT.count}) FILTER (WHERE month IS NOT NULL), 0)",
    "months_covered": "count(month)",
    "date_range_start": clock_text(f"min({TIME_RANGE.lowest})"),
    "date_range_end": clock_text(f"max({TIME_RANGE.highest})"),
}


def weather_statistics(measure: DecimalMetric) -> dict[str, Sql]:
    """Return expressions for the rounded mean and unrounded max and min of a weather measure."""
    unit, decimal_places = WEATHER_FORMATS[measure]
    return {
        f"average_{unit}": measure.mean(decimal_places),
        f"max_{unit}": f"double({measure.highest})",
        f"min_{unit}": f"double({measure.lowest})",
    }


def aggregate_readings(readings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the base metrics by ``keys``, or globally if none. Keys may include ``hour`` and ``month``."""
    return aggregate_metrics(with_derived(readings), keys, METRICS)
