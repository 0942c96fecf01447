"""Energy summary tables by zone, weather measure, month and hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.numbers import rounded_ratio
from daybook.functions.sql import Sql, array, literal, alias_exprs, struct
from daybook.operators.quantiles import approximate_percentiles
from daybook.power import figures
from daybook.power.figures import aggregate_readings
from daybook.power.readings import unpivot_zones, with_month_start


def time_of_lowest(value: Sql) -> Sql:
    """Build an aggregate for the earliest ``datetime`` with the minimum ``value``; null if all values are null."""
    return (
        f"(min(struct({value}, datetime)) FILTER (WHERE {value} IS NOT NULL)).datetime"
    )


def zone_totals(readings: DataFrame) -> DataFrame:
    """Return each zone's total, mean and share of consumption."""
    zone_structs = array(
        struct(
            zone=str(zone),
            readings=load.count,
            total_kwh=figures.ZONE_SUMS[f"zone{zone}_kwh"],
            average_kwh=figures.ZONE_MEANS[f"zone{zone}_kwh"],
            all_zones_kwh=figures.ALL_ZONES_SUM,
            share_percent=f"if({figures.HAS_SHARES}, {figures.ZONE_SHARES[f'zone{zone}_percent']}, NULL)",
        )
        for zone, load in figures.ZONE_LOADS.items()
    )
    return aggregate_readings(readings).selectExpr(f"inline({zone_structs})")


def weather_statistics(readings: DataFrame) -> DataFrame:
    """Return the mean, max and min of temperature, humidity and wind speed, with each extreme's first timestamp."""
    decimal_places = {
        measure.column: places
        for measure, (_, places) in figures.WEATHER_FORMATS.items()
    }
    measure_structs = array(
        struct(
            measure=literal(name),
            readings=f"count({name})",
            average=rounded_ratio(
                f"sum({name})", f"count({name})", decimal_places[name]
            ),
            highest=f"double(max({name}))",
            highest_at=time_of_lowest(f"-{name}"),
            lowest=f"double(min({name}))",
            lowest_at=time_of_lowest(name),
        )
        for name in decimal_places
    )
    return readings.selectExpr(f"{measure_structs} AS measures").selectExpr(
        "inline(measures)"
    )


def monthly_profile(readings: DataFrame) -> DataFrame:
    """Return max and min temperature and mean consumption by month of year."""
    return aggregate_readings(readings, "month").selectExpr(
        "month",
        "readings",
        *alias_exprs(
            max_temperature=figures.HIGHEST_TEMPERATURE,
            min_temperature=figures.LOWEST_TEMPERATURE,
            average_kwh=figures.MEAN_LOAD,
        ),
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Return mean consumption by hour of day (at most 24 rows), with the peak hour flagged."""
    is_peak = f"hour <=> {figures.PEAK_HOUR['hour']} OVER ()"
    return aggregate_readings(readings, "hour").selectExpr(
        "hour", "readings", *alias_exprs(average_kwh=figures.MEAN_LOAD, is_peak=is_peak)
    )


def load_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate load percentiles per zone and calendar month."""
    keys = ["zone", "month_start"]
    return approximate_percentiles(
        unpivot_zones(with_month_start(readings)), keys, "kwh", percentiles
    ).selectExpr(*keys, "percentile", "value_count AS readings", "value AS kwh")
