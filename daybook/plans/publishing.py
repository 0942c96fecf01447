"""Build reports from snapshots and write them to silver, one JSON object per source and date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from daybook.bank import report as bank
from daybook.functions.sql import Sql, alias_exprs
from daybook.operators.reports import (
    from_json_documents,
    flatten_reports,
    to_json_documents,
)
from daybook.power import report as power
from daybook.repos import report as repos
from daybook.schemas import Schema
from daybook.session import cached
from daybook.sources.lake import Lake


@dataclass(frozen=True)
class ReportSpec:
    """A source's report builder and schema, with the JSON paths of its record count and headline metric.

    For reports that scan their input several times, ``rescanned`` selects the columns to cache.
    """

    build: Callable[[DataFrame, Sequence[date]], DataFrame]
    layout: Schema
    record_count: str
    headline: str
    optional_section: str | None = None
    rescanned: Callable[[DataFrame], DataFrame] | None = None


REPORT_SPECS = {
    "db": ReportSpec(
        power.energy_report,
        power.LAYOUT,
        record_count="summary.total_records",
        headline="total_energy_all_zones",
        optional_section=power.OPTIONAL_SECTION,
    ),
    "file": ReportSpec(
        bank.customer_report,
        bank.REPORT_SCHEMA,
        record_count="summary_stats.total_customers",
        headline="churn_analysis.churn_rate",
    ),
    "web": ReportSpec(
        repos.repository_report,
        repos.LAYOUT,
        record_count="summary_stats.total_projects",
        headline="summary_stats.unique_owners",
        rescanned=repos.report_columns,
    ),
}


def build_report_documents(
    source: str, snapshots: DataFrame, dates: Sequence[date] = ()
) -> DataFrame:
    """Build a JSON report for each date in ``snapshots``, and for each of ``dates`` even if it has no records."""
    spec = REPORT_SPECS[source]
    return to_json_documents(spec.build(snapshots, dates), spec.optional_section)


def publish_reports(lake: Lake, source: str, dates: Sequence[date]) -> None:
    """Build and overwrite the reports for ``dates`` from bronze. Fails if a date has no snapshot.

    An empty snapshot produces a report of zeros, nulls and empty lists. Silver records the landing number
    each report was built from, so that stale reports can be detected.
    """
    bronze = lake.bronze(source)
    landings = bronze.landings(dates)
    snapshots = bronze.read(dates)
    # Cache only for JSON: Parquet scans benefit from column pruning, but every JSON scan would reparse all the data.
    projection = (
        REPORT_SPECS[source].rescanned
        if bronze.last_commit().file_format == "json"
        else None
    )
    with (
        cached(projection(snapshots)) if projection else nullcontext(snapshots)
    ) as records:
        lake.silver(source).replace(
            build_report_documents(source, records, dates), dates, **landings
        )


def find_stale_dates(lake: Lake, source: str, dates: Sequence[date]) -> list[date]:
    """Return the dates whose report is missing or was not built from the latest snapshot version."""
    silver_commit = lake.silver(source).last_commit()
    bronze_landings = lake.bronze(source).landings(dates)
    report_landings = {
        day: silver_commit.progress.get(day)
        for day, versions in silver_commit.versions.items()
        if versions
    }
    return sorted(
        {
            day
            for day in dates
            if report_landings.get(str(day), 0) != bronze_landings.get(str(day), -1)
        }
    )


def rebuild_reports(
    lake: Lake,
    source: str,
    snapshots: DataFrame | None = None,
    first: date = date.min,
    last: date = date.max,
) -> None:
    """Rebuild the reports from ``first`` to ``last`` inclusive, e.g. after a logic change. Bronze is not modified.

    Pass ``snapshots`` to use external bronze data instead of the lake's bronze table.
    """
    if snapshots is None:
        publish_reports(
            lake,
            source,
            [day for day in lake.bronze(source).dates() if first <= day <= last],
        )
    else:
        in_range_df = snapshots.filter(
            f"process_date BETWEEN DATE '{first}' AND DATE '{last}'"
        )
        lake.silver(source).replace(build_report_documents(source, in_range_df))


def read_reports(
    lake: Lake, source: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read reports from silver, with one typed column per section."""
    return from_json_documents(
        lake.silver(source).read(dates), REPORT_SPECS[source].layout
    )


def read_flattened_reports(
    lake: Lake, source: str, dates: Sequence[date] | None = None, min_records: int = 0
) -> DataFrame:
    """Read the reports that cover at least ``min_records`` records, flattened to one row per value.

    The energy report has no lists, so its ``item`` column is dropped.
    """
    flattened_df = flatten_reports(
        read_reports(lake, source, dates).filter(
            f"{REPORT_SPECS[source].record_count} >= {min_records:d}"
        )
    )
    return flattened_df.drop("item") if source == "db" else flattened_df


def headline_columns(source: str) -> list[Sql]:
    """Return SQL expressions that extract the record count, section count and headline metric from ``report``."""
    spec = REPORT_SPECS[source]
    return alias_exprs(
        reported_records=f"bigint(get_json_object(report, '$.{spec.record_count}'))",
        sections="size(json_object_keys(report))",
        headline=f"double(get_json_object(report, '$.{spec.headline}'))",
    )
