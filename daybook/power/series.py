"""Time series analysis of readings: trends, resampling, gaps, peaks and anomalies.

To avoid sorting all readings in one task, they are aggregated by hour or day before any global
ordering. The number of rows to sort then depends on the date range, not on the sampling rate.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from daybook.functions.sql import Sql, columns, alias_exprs
from daybook.functions.times import (
    epoch_day,
    epoch_hour,
    interval,
    seconds_between,
    epoch_to_timestamp,
)
from daybook.operators.quantiles import (
    quantile_position,
    get_values_at_positions,
    with_median,
)
from daybook.power.profiles import time_of_lowest
from daybook.power.readings import unpivot_zones, with_derived
from daybook.schemas import CONSUMPTION
from daybook.session import checkpoint

_STEPS_PER_KWH = 100_000


def _totals(readings: DataFrame) -> DataFrame:
    return with_derived(readings).selectExpr("datetime", "total_consumption AS kwh")


def _trailing_mean(start_offset: int, end_offset: int) -> Sql:
    """Build a rolling per-reading mean over daily rows, from ``start_offset`` to ``end_offset`` days ago."""
    window = f"OVER (ORDER BY unix_date(reading_date) RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"
    return f"try_divide(double(sum(total) {window}), sum(totals) {window})"


def daily_trend(readings: DataFrame) -> DataFrame:
    """Return daily consumption and peak load, with 7-day rolling and prior-year (same weekday) means."""
    daily_aggs = columns(
        readings="count(*)",
        totals="count(kwh)",
        total="coalesce(sum(kwh), 0)",
        peak_kwh="double(max(kwh))",
        peak_at=time_of_lowest("-kwh"),
    )
    daily = (
        _totals(readings)
        .groupBy(expr("date(datetime) AS reading_date"))
        .agg(*daily_aggs)
    )
    return daily.selectExpr(
        "reading_date",
        "readings",
        *alias_exprs(
            total_kwh="double(total)", average_kwh="try_divide(double(total), totals)"
        ),
        "peak_kwh",
        "peak_at",
        *alias_exprs(
            trailing_average_kwh=_trailing_mean(6, 0),
            year_ago_average_kwh=_trailing_mean(364, 364),
        ),
    )


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample total consumption to hourly means, filling missing hours by linear interpolation."""
    return (
        _totals(readings)
        .filter("kwh IS NOT NULL")
        .groupBy(*columns(hour_no=epoch_hour("datetime")))
        .agg(*columns(readings="count(*)", mean="double(sum(kwh)) / count(*)"))
        .selectExpr(
            "*",
            "coalesce(lead(hour_no) OVER (ORDER BY hour_no) - hour_no, 1) AS span",
            "coalesce(lead(mean) OVER (ORDER BY hour_no) - mean, 0) AS rise",
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS step")
        .selectExpr(
            f"{epoch_to_timestamp('HOUR', 'hour_no + step')} AS hour_start",
            "if(step = 0, readings, 0) AS readings",
            "mean + rise * step / span AS average_kwh",
            "step > 0 AS interpolated",
        )
    )


def find_reading_gaps(
    readings: DataFrame, gap_threshold: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between each zone's non-null readings.

    ``null_readings`` counts the rows inside a gap: zero indicates a meter outage, and a positive count
    an outage of this zone's sensor. A gap of over an hour cannot fall within one clock hour, so only
    each hour's first and last timestamps are needed. The date range bounds the size of the broadcast.
    """
    if gap_threshold < timedelta(hours=1):
        raise ValueError("gaps must be at least one hour long")
    next_reading_at = "lead(first_at) OVER (PARTITION BY zone ORDER BY hour_no)"
    gaps = checkpoint(
        unpivot_zones(readings.selectExpr("*", f"{epoch_hour('datetime')} AS hour_no"))
        .filter("kwh IS NOT NULL")
        .groupBy("zone", "hour_no")
        .agg(*columns(first_at="min(datetime)", last_at="max(datetime)"))
        .selectExpr("zone", *alias_exprs(gap_start="last_at", gap_end=next_reading_at))
        .filter(f"gap_end - gap_start > {interval(gap_threshold)}")
    )
    gap_days = gaps.selectExpr(
        "*",
        f"explode(sequence({epoch_day('gap_start')}, {epoch_day('gap_end')})) AS day",
    )
    null_counts = (
        unpivot_zones(
            readings.filter(" OR ".join(f"{column} IS NULL" for column in CONSUMPTION))
        )
        .filter("kwh IS NULL")
        .selectExpr("zone", "datetime", f"{epoch_day('datetime')} AS day")
        .join(broadcast(gap_days), ["zone", "day"])
        .filter("gap_start < datetime AND datetime < gap_end")
        .groupBy("zone", "gap_start")
        .count()
    )
    return gaps.join(broadcast(null_counts), ["zone", "gap_start"], "left").selectExpr(
        "zone",
        "gap_start",
        "gap_end",
        *alias_exprs(
            gap_seconds=seconds_between("gap_start", "gap_end"),
            null_readings="coalesce(count, 0)",
        ),
    )


def _merge_adjacent_segments(
    segments: DataFrame, time_bucket: Sql, max_gap: timedelta
) -> DataFrame:
    """Merge adjacent segments of the same run of high or low readings within each time bucket.

    ``opens`` and ``closes`` flag segments known to start or end a run. A segment with both flags is
    complete and gets its own window partition, so at most the first and last segments of a bucket
    remain to be merged at the next, coarser granularity.
    """
    window = "PARTITION BY block, finished_at ORDER BY started_at, high"
    prev_segment, next_segment = (
        f"{window_fn}(struct(high, started_at, ended_at)) OVER ({window})"
        for window_fn in ("lag", "lead")
    )
    gap_interval = interval(max_gap)
    segment_aggs = columns(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        readings="sum(readings)",
        peak="max(peak)",
        total="sum(total)",
        opens="bool_or(breaks_before) IS TRUE",
        closes="bool_or(breaks_after) IS TRUE",
    )
    return (
        segments.selectExpr(
            "*",
            *alias_exprs(
                block=time_bucket, finished_at="if(opens AND closes, started_at, NULL)"
            ),
        )
        .selectExpr("*", *alias_exprs(before=prev_segment, after=next_segment))
        .selectExpr(
            "*",
            f"opens OR before.high != high OR started_at - before.ended_at > {gap_interval} AS breaks_before",
            f"closes OR after.high != high OR after.started_at - ended_at > {gap_interval} AS breaks_after",
        )
        .selectExpr(
            "*",
            f"count_if(breaks_before) OVER ({window} ROWS UNBOUNDED PRECEDING) AS run",
        )
        .groupBy("block", "finished_at", "run", "high")
        .agg(*segment_aggs)
        .filter("high OR NOT (opens AND closes)")
        .drop("block", "finished_at", "run")
    )


def find_peak_episodes(
    readings: DataFrame, percentile: int = 90, max_gap: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Find runs of consecutive readings whose total exceeds the exact ``percentile`` of all totals.

    Readings with a null total are skipped, and a gap longer than ``max_gap`` ends a run.
    Runs are detected within each minute, then merged within each day, then across days.
    """
    totals = _totals(readings).filter("kwh IS NOT NULL")
    threshold_row = get_values_at_positions(
        totals, [], "kwh", [quantile_position(percentile, 100)]
    ).first()
    threshold = f"{threshold_row.value}BD" if threshold_row else "NULL"
    segments = totals.selectExpr(
        *alias_exprs(
            high=f"kwh > {threshold}", started_at="datetime", ended_at="datetime"
        ),
        *alias_exprs(
            readings="1L", peak="kwh", total="kwh", opens="false", closes="false"
        ),
    )
    for time_bucket in (
        f"{epoch_hour('started_at')} * 60 + minute(started_at)",
        epoch_day("started_at"),
        "'all'",
    ):
        segments = _merge_adjacent_segments(segments, time_bucket, max_gap)
    return segments.filter("high").selectExpr(
        "started_at",
        "ended_at",
        "readings",
        *alias_exprs(
            peak_kwh="double(peak)",
            average_kwh="double(total) / readings",
            threshold_kwh=f"double({threshold})",
        ),
    )


def detect_load_anomalies(readings: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Find zone readings more than ``mad_threshold`` median absolute deviations (MAD) from their group median.

    Exact medians are computed per zone, month of year and hour of day, giving at most
    3 x 12 x 24 groups. Unlike means, medians are robust to outliers.
    """
    keys = ["zone", "month", "hour"]
    # Scale to integer units of meter resolution, so halves and quarters from the medians are exact as doubles.
    scaled_kwh = f"rint(double(kwh) * {_STEPS_PER_KWH}) AS steps"
    loads = (
        unpivot_zones(with_derived(readings))
        .filter("kwh IS NOT NULL")
        .selectExpr(*keys, "id", "datetime", scaled_kwh)
    )
    deviations = with_median(loads, keys, "steps", "median").selectExpr(
        "*", "abs(steps - median) AS deviation"
    )
    kwh_columns = {"kwh": "steps", "median_kwh": "median", "mad_kwh": "mad"}
    return (
        with_median(deviations, keys, "deviation", "mad", bin_width=0.02)
        .filter(f"mad > 0 AND deviation > {mad_threshold:d} * mad")
        .selectExpr(
            "id",
            "zone",
            "datetime",
            *[
                f"{scaled_col} / {_STEPS_PER_KWH} AS {name}"
                for name, scaled_col in kwh_columns.items()
            ],
            "(steps - median) / mad AS score",
        )
    )
