"""Streaming ingestion and hourly aggregation of meter readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.sql import columns, alias_exprs
from daybook.functions.times import epoch_hour, epoch_to_timestamp
from daybook.operators.merging import MergeRule, get_latest_per_key
from daybook.power.csv_lines import validate_lines, rejected_lines
from daybook.power.readings import with_derived, with_month_start
from daybook.schemas import MEASURES
from daybook.session import cached, run_in_parallel
from daybook.sources.lake import Lake
from daybook.sources.stored_table import StoredTable
from daybook.streaming.batches import MicroBatch, ChangeLog, keeping_state, start_stream


def readings_change_log(lake: Lake) -> ChangeLog:
    """Return the change log of readings, keyed by ``datetime``."""
    aggregations = {
        "deliveries": "sum(deliveries)",
        "first_received_at": "min(first_received_at)",
    }
    return ChangeLog(
        lake.table("delivered_readings", partition_by="month_start"),
        lambda df: with_month_start(
            get_latest_per_key(df, "datetime", ["line_id"], [*MEASURES], **aggregations)
        ),
    )


def _hourly_load_table(lake: Lake) -> StoredTable:
    return lake.table("hourly_load", partition_by="year")


def ingest_lines(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Validate a stream of CSV lines, quarantine the invalid ones and keep the latest version of each reading."""
    quarantine = lake.quarantine("streamed_meter_lines", partition_by="received_month")

    def process_batch(batch: MicroBatch) -> None:
        with cached(validate_lines(batch.rows)) as validated:
            delivery_exprs = alias_exprs(
                deliveries="1", first_received_at="received_at"
            )
            readings = validated.filter("reason IS NULL").selectExpr(
                "*", *delivery_exprs
            )
            writes = [
                partial(
                    batch.append,
                    quarantine,
                    quarantine.clustered(rejected_lines(validated)),
                ),
                partial(readings_change_log(lake).add, batch, readings),
            ]
            run_in_parallel(lake.spark, writes)

    return start_stream(lake, "meter_lines", lines, process_batch, every)


def delivered_readings(lake: Lake) -> DataFrame:
    """Return the latest valid version of each reading, with its delivery count and the time it was first received."""
    return (
        readings_change_log(lake)
        .read()
        .select("datetime", "line_id", *MEASURES, "deliveries", "first_received_at")
    )


def track_hourly_load(
    lake: Lake, readings: DataFrame, every: str | None = None, partitions: int = 4
) -> StreamingQuery:
    """Maintain aggregates per clock hour over a stream of readings.

    The state store holds one small row per hour, so a few ``partitions`` are enough regardless of reading
    frequency. Each micro-batch upserts only the hours it changed.
    """
    aggregations = columns(
        readings="count(*)",
        complete_readings="count(total_consumption)",
        total="sum(total_consumption)",
        peak="max(total_consumption)",
        warmest="max(temperature)",
    )
    hourly_stats = (
        with_derived(readings)
        .groupBy(*columns(hour_no=epoch_hour("datetime")))
        .agg(*aggregations)
        .selectExpr(
            "* EXCEPT (hour_no)",
            f"{epoch_to_timestamp('HOUR', 'hour_no')} AS hour_start",
            "year(hour_start) AS year",
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(_hourly_load_table(lake), batch.rows, MergeRule(["hour_start"]))

    with keeping_state(readings.sparkSession, partitions):
        return start_stream(lake, "hourly_load", hourly_stats, process_batch, every)


def hourly_load(lake: Lake) -> DataFrame:
    """Return consumption metrics and the maximum temperature for each clock hour that has readings."""
    return (
        _hourly_load_table(lake)
        .read()
        .selectExpr(
            "hour_start",
            "readings",
            "complete_readings",
            "double(coalesce(total, 0)) AS total_kwh",
            "try_divide(double(total), complete_readings) AS average_kwh",
            "double(peak) AS peak_kwh",
            "double(warmest) AS max_temperature",
        )
    )
