"""Shared transformations that add derived columns to readings and unpivot them by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.functions.sql import array, alias_exprs, struct
from daybook.functions.times import month_start
from daybook.schemas import CONSUMPTION

ZONES = dict(enumerate(CONSUMPTION, start=1))


def with_derived(readings: DataFrame) -> DataFrame:
    """Add ``hour`` (0 to 23), ``month`` (1 to 12) and ``total_consumption`` (null if any zone is null)."""
    derived_exprs = alias_exprs(
        hour="hour(datetime)",
        month="month(datetime)",
        total_consumption=" + ".join(CONSUMPTION),
    )
    return readings.selectExpr("*", *derived_exprs)


def with_month_start(readings: DataFrame) -> DataFrame:
    """Add ``month_start``, the partition column of the stored readings table."""
    return readings.selectExpr("*", f"{month_start('datetime')} AS month_start")


def unpivot_zones(readings: DataFrame) -> DataFrame:
    """Unpivot to one row per reading and ``zone``, with consumption in ``kwh``. Null values are kept."""
    zone_structs = array(
        struct(zone=str(zone), kwh=column) for zone, column in ZONES.items()
    )
    return readings.selectExpr(
        f"* EXCEPT ({', '.join(CONSUMPTION)})", f"inline({zone_structs})"
    )
