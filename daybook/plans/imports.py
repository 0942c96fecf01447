"""Backfill the lake from legacy snapshots: text files of undeclared format at ``<source>/<date>/<name>``.

The input files are never modified, and each is either loaded or quarantined. By default every date in the
folder is imported; a missing folder or requested date fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from daybook.bank import records as bank
from daybook.functions.sql import columns, alias_exprs
from daybook.operators.dates import with_date_placeholders
from daybook.plans.daily import SOURCES, summarize_run
from daybook.plans.publishing import publish_reports, build_report_documents
from daybook.power import exports as power
from daybook.repos import cleaning as repos
from daybook.schemas import BRONZE, SOURCE_FIELDS, STORED_FILE
from daybook.session import cached, run_in_parallel
from daybook.sources.lake import Lake
from daybook.sources.listing import list_date_folders, list_folder_dates
from daybook.sources.stored_files import FORMATS, StoredFiles
from daybook.sources.stored_table import StoredTable

# Per source: its historical file formats, and the function that casts its records to the schema.
_SOURCE_CONFIGS = {
    "db": (("json_array", "json_lines"), power.typed_readings),
    "file": (("json_array",), bank.typed_customers),
    "web": (FORMATS, repos.typed_repositories),
}

# In bronze, imported customer records use their file's id in place of the original archive id.
_BRONZE_COLUMN_EXPRS = alias_exprs(
    archive_id="coalesce(file_id, xxhash64(object_key))",
    extra_columns="CAST(NULL AS map<string, string>)",
)


def _write_records_and_quarantine(
    lake: Lake,
    folder: str,
    source: str,
    dates: Sequence[date],
    table: StoredTable,
    output_cols: Sequence[str],
) -> StoredFiles:
    """Overwrite ``dates`` in ``table`` with the valid records, and in the quarantine with rejected files and records."""
    formats, cast_records = _SOURCE_CONFIGS[source]
    files = StoredFiles(
        lake.spark, source, list_date_folders(lake.spark, f"{folder}/{source}", dates)
    )
    with cached(
        cast_records(files.records(formats)).selectExpr("*", *_BRONZE_COLUMN_EXPRS)
    ) as parsed_df:
        valid_df = table.clustered(
            parsed_df.filter("reason IS NULL").select(*output_cols)
        )
        rejected_df = parsed_df.filter("reason IS NOT NULL").select(
            *STORED_FILE, "record_no", "reason"
        )
        lake.store(
            table, valid_df, dates, quarantine=f"files/{source}", rejected=rejected_df
        )
    return files


def _write_file_counts(
    lake: Lake, source: str, dates: Sequence[date], files: StoredFiles
) -> None:
    """Write the number of input files and fully quarantined files for each date."""
    unreadable_df = (
        lake.quarantine(f"files/{source}").read(dates).filter("record_no IS NULL")
    )
    entries = files.names().unionByName(
        unreadable_df.select("process_date", "reason"), allowMissingColumns=True
    )
    agg_exprs = columns(files="count(object_key)", quarantined_files="count(reason)")
    _file_counts_table(lake, source).replace(
        with_date_placeholders(entries, dates).groupBy("process_date").agg(*agg_exprs),
        dates,
    )


def _file_counts_table(lake: Lake, source: str) -> StoredTable:
    return lake.table(f"imported_files/{source}", partition_by="process_date")


def _resolve_dates(
    lake: Lake, folder: str, source: str, dates: Sequence[date] | None
) -> Sequence[date]:
    return (
        list_folder_dates(lake.spark, f"{folder}/{source}") if dates is None else dates
    )


def import_files(
    lake: Lake, folder: str, source: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Compact a source's small files into one typed Parquet table partitioned by date, and return its rows.

    Bronze is not modified. Unreadable files and rejected records are quarantined.
    """
    dates = _resolve_dates(lake, folder, source, dates)
    table = lake.table(f"imported/{source}", partition_by="process_date")
    _write_records_and_quarantine(
        lake,
        folder,
        source,
        dates,
        table,
        ["file_id", "process_date", *SOURCE_FIELDS[source]],
    )
    return table.read(dates)


def rebuild_from_files(
    lake: Lake, folder: str, source: str, dates: Sequence[date] | None = None
) -> None:
    """Rebuild and overwrite the source's reports from the files. Dates without records get no report."""
    dates = _resolve_dates(lake, folder, source, dates)
    lake.silver(source).replace(
        build_report_documents(source, import_files(lake, folder, source, dates)), dates
    )


def import_history(
    lake: Lake,
    folder: str,
    sources: Sequence[str] = SOURCES,
    dates: Sequence[date] | None = None,
) -> None:
    """Import the files as regular snapshots, overwriting their dates in bronze, and publish their reports."""

    def import_source(source: str) -> None:
        source_dates = _resolve_dates(lake, folder, source, dates)
        files = _write_records_and_quarantine(
            lake,
            folder,
            source,
            source_dates,
            lake.bronze(source),
            list(BRONZE[source]),
        )
        _write_file_counts(lake, source, source_dates, files)
        publish_reports(lake, source, source_dates)

    run_in_parallel(lake.spark, [partial(import_source, source) for source in sources])


def summarize_import(lake: Lake) -> DataFrame:
    """Return file counts, bronze and current record counts, and report metrics per source and imported date."""

    def read_source_tables(
        tables: dict[str, StoredTable], *exprs: str
    ) -> list[DataFrame]:
        existing_tables = {
            source: table for source, table in tables.items() if table.exists()
        }
        return [
            table.read().selectExpr(f"'{source}' AS source", *exprs)
            for source, table in existing_tables.items()
        ]

    join_keys = ["source", "process_date"]
    file_count_dfs = read_source_tables(
        {source: _file_counts_table(lake, source) for source in SOURCES}, "*"
    )
    current_dfs = read_source_tables(
        {source: lake.table(f"current/{source}") for source in SOURCES}, "process_date"
    )
    summary = reduce(DataFrame.union, file_count_dfs).join(
        summarize_run(lake), join_keys
    )
    counts = (
        reduce(DataFrame.union, current_dfs, summary.select(*join_keys).limit(0))
        .groupBy(*join_keys)
        .count()
    )
    return summary.join(counts, join_keys, "left").selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) AS current_records"
    )
