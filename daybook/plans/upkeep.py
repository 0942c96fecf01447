"""Incrementally update the readings, customer and repository tables from incoming files and bronze snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from daybook.bank.history import merge_customers
from daybook.bank.records import with_record_id
from daybook.functions.times import SQL_TIMESTAMP_FORMAT
from daybook.power.loading import merge_readings, readings_table, seed_readings
from daybook.repos.history import merge_catalog
from daybook.sources.deliveries import read_delivered_lines
from daybook.sources.lake import Lake
from daybook.sources.listing import list_files


def load_meter_files(
    lake: Lake, folder: str, time_formats: Sequence[str] = (SQL_TIMESTAMP_FORMAT,)
) -> None:
    """Seed the readings table from the CSV files in a folder, or merge in new files if the table exists.

    The ``meter_files`` manifest lists the files of each load, with a ``reason`` for those that Spark skips.
    Files count as loaded only once the readings are committed with that load number, so a run can safely be
    interrupted or repeated. A loaded file is never reprocessed, even if it changes.
    """
    readings = readings_table(lake)
    manifest = lake.table("meter_files", partition_by="load_no")
    progress = readings.last_commit().progress
    load_no = progress.get("loads", 0) + 1
    files = list_files(lake.spark, [folder])
    if load_no > 1:
        files = files.subtract(manifest.read(range(1, load_no)).select(*files.columns))
    if files.isEmpty():
        return
    manifest.replace(files.selectExpr("*", f"{load_no} AS load_no"), [load_no])
    uris = [
        file.uri for file in manifest.read([load_no]).filter("reason IS NULL").collect()
    ]
    lines = read_delivered_lines(
        lake.spark, folder, uris, above=progress.get("highest_line_id", 0)
    )
    (merge_readings if readings.exists() else seed_readings)(
        lake, lines, time_formats, loads=load_no
    )


def merge_snapshots(lake: Lake, dates: Sequence[date]) -> None:
    """Merge the snapshots for ``dates`` into the customer table and the repository catalog."""
    merge_customers(lake, with_record_id(lake.bronze("file").read(dates)), dates)
    merge_catalog(lake, lake.bronze("web").read(dates))
