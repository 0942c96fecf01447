"""Queries that run each job on the tables in a data directory, using a fresh lake, and return the results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.dates import list_dates
from daybook.plans import audits, daily, publishing, snapshots
from daybook.schemas import REPOSITORY
from daybook.sources import tables
from daybook.sources.lake import Lake
from daybook.web.extraction import with_process_date

# The readings table has no process date, so its snapshot is written to this partition by default.
DEFAULT_PROCESS_DATE = date(2024, 3, 28)


def _archive_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "bank_archives").select("process_date")


def _page_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_process_date(
        tables.read_table(spark, data_dir, "listing_pages")
    ).select("process_date")


def table_inputs(
    spark: SparkSession, data_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return a table reader for each source of the daily pipeline."""
    return {
        "db": partial(tables.power_consumption, spark, data_dir),
        "file": partial(tables.bank_archives, spark, data_dir),
        "web": partial(tables.listing_pages, spark, data_dir),
    }


def delivery_dates(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the dates on which an archive was downloaded or a page was fetched."""
    return list_dates(
        _archive_dates(spark, data_dir).union(_page_dates(spark, data_dir))
    )


def daily_run_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for every delivery date and summarize it by date and source."""
    lake = Lake.fresh(spark, "daily-run")
    dates = delivery_dates(spark, data_dir)
    daily.DailyRun(lake, table_inputs(spark, data_dir)).run(dates)
    return daily.summarize_run(lake, dates)


def power_daily_report(
    spark: SparkSession, data_dir: str, process_date: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Ingest the readings table into bronze and return the flattened energy report."""
    lake = Lake.fresh(spark, "energy-report")
    daily.run_source(
        lake, "db", tables.power_consumption(spark, data_dir), [process_date]
    )
    return publishing.read_flattened_reports(lake, "db")


def bank_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives into bronze and return the flattened report for each date that has customers."""
    lake = Lake.fresh(spark, "customer-report")
    daily.run_source(
        lake,
        "file",
        tables.bank_archives(spark, data_dir),
        list_dates(_archive_dates(spark, data_dir)),
    )
    return publishing.read_flattened_reports(lake, "file", min_records=1)


def repos_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages into bronze and return the flattened report for each date that has repositories."""
    lake = Lake.fresh(spark, "repository-report")
    daily.run_source(
        lake,
        "web",
        tables.listing_pages(spark, data_dir),
        list_dates(_page_dates(spark, data_dir)),
    )
    return publishing.read_flattened_reports(lake, "web", min_records=1)


def bank_silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer report for every stored snapshot and return the flattened reports."""
    lake = Lake.fresh(spark, "rebuild-customer-reports")
    publishing.rebuild_reports(lake, "file", tables.bank_snapshots(spark, data_dir))
    return publishing.read_flattened_reports(lake, "file")


def repos_silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the repository report for every stored snapshot and return the flattened reports."""
    lake = Lake.fresh(spark, "rebuild-repository-reports")
    publishing.rebuild_reports(lake, "web", tables.repo_snapshots(spark, data_dir))
    return publishing.read_flattened_reports(lake, "web")


def snapshot_restore_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all repository snapshots, roll back to the previous one and return the current records."""
    lake = Lake.fresh(spark, "restore", bronze_format="parquet")
    bronze = lake.bronze("web")
    bronze.replace(tables.repo_snapshots(spark, data_dir))
    latest_dates = bronze.dates()[-2:]
    for process_date in reversed(latest_dates):
        snapshots.publish_as_current(lake, "web", process_date)
    return snapshots.read_current_data(lake, "web") if latest_dates else bronze.read()


def snapshot_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the customer and repository snapshots for missed runs, duplicate records and volume changes."""
    return snapshots.audit_snapshot_calendar(
        {
            "file": tables.bank_snapshots(spark, data_dir),
            "web": tables.repo_snapshots(spark, data_dir),
        }
    )


def delivery_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines, archives, pages and stored files by date and reason."""
    readers = (
        tables.power_csv_lines,
        tables.bank_archives,
        tables.listing_pages,
        tables.bronze_files,
    )
    return audits.summarize_rejections(*[read(spark, data_dir) for read in readers])


def delivery_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives and stored files that are duplicated within a snapshot and therefore inflate its report."""
    return audits.find_duplicate_uploads(
        tables.bank_archives(spark, data_dir), tables.bronze_files(spark, data_dir)
    )
