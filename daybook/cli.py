"""Command-line interface for running the daily job, maintaining the lake and running individual queries."""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from daybook.functions.times import SQL_TIMESTAMP_FORMAT
from daybook.plans.daily import SOURCES, DailyRun, has_succeeded, summarize_run
from daybook.plans.exporting import export_json
from daybook.plans.imports import import_history, rebuild_from_files
from daybook.plans.landing import land_trusted_files
from daybook.plans.publishing import rebuild_reports
from daybook.plans.queries import table_inputs
from daybook.plans.report_history import refresh_reports, diff_reports
from daybook.plans.snapshots import publish_as_current
from daybook.plans.upkeep import load_meter_files, merge_snapshots
from daybook.registry import discover_queries
from daybook.session import build_session
from daybook.sources.archives import read_archives
from daybook.sources.database import read_database_table
from daybook.sources.formats import READERS, write_json_records
from daybook.sources.lake import Lake
from daybook.sources.stored_table import DataNotFoundError
from daybook.sources.tables import TABLE_SCHEMAS
from daybook.streaming import bank, power, repos
from daybook.streaming.batches import read_parquet_stream

_CREDENTIAL_ENV_VARS = {"user": "DAYBOOK_DB_USER", "password": "DAYBOOK_DB_PASSWORD"}

# Maps each stream name to its job and the input table that defines its schema.
_STREAMS = {
    "meter-lines": (power.ingest_lines, "power_csv_lines"),
    "hourly-load": (power.track_hourly_load, "power_consumption"),
    "archives": (bank.ingest_archives, "bank_archives"),
    "churn": (bank.track_churn, "bank_snapshots"),
    "pages": (repos.ingest_pages, "listing_pages"),
    "topics": (repos.track_topics, "repo_snapshots"),
}


def _open_lake(args: Namespace) -> Lake:
    return Lake(build_session(), args.lake, args.bronze_format)


def _cmd_run(args: Namespace) -> None:
    """Ingest all three sources and publish their reports, resuming any incomplete earlier run."""
    lake = _open_lake(args)
    dates = args.date or [datetime.now(UTC).date()]
    inputs = table_inputs(lake.spark, args.tables)
    if args.jdbc_url:
        credentials = {
            option: os.environ[name]
            for option, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        inputs["db"] = partial(
            read_database_table,
            lake.spark,
            args.jdbc_url,
            args.jdbc_table,
            options=credentials,
        )
    if args.archives:
        inputs["file"] = partial(read_archives, lake.spark, args.archives, dates)
    DailyRun(lake, inputs).run(dates, args.extract_again)
    summarize_run(lake, dates).orderBy("process_date", "source").show(
        len(dates) * len(SOURCES)
    )


def _cmd_status(args: Namespace) -> None:
    """Exit with 0 if a run has completed for the date's current snapshots, and with 1 otherwise."""
    if not has_succeeded(_open_lake(args), args.date):
        raise SystemExit(
            f"no run has finished for the current snapshots of {args.date}"
        )


def _cmd_rebuild(args: Namespace) -> None:
    """Rebuild a source's reports from its stored snapshots, or from historical files without importing them."""
    if args.folder:
        rebuild_from_files(_open_lake(args), args.folder, args.source)
    else:
        rebuild_reports(_open_lake(args), args.source, first=args.first, last=args.last)


def _cmd_refresh(args: Namespace) -> None:
    """Publish missing or stale reports and record their lineage in the audit trail."""
    refresh_reports(_open_lake(args))


def _cmd_changes(args: Namespace) -> None:
    """Print the report values that changed on a date, as JSON Lines."""
    changes_df = diff_reports(_open_lake(args)).filter(
        f"process_date = DATE '{args.date}'"
    )
    for change in (
        changes_df.orderBy(*changes_df.columns)
        .selectExpr("to_json(struct(*))")
        .toLocalIterator()
    ):
        print(change[0])


def _cmd_import(args: Namespace) -> None:
    """Import historical snapshots from <folder>/<source>/<date>/<file> and publish their reports."""
    import_history(_open_lake(args), args.folder, args.source or SOURCES, args.date)


def _cmd_land(args: Namespace) -> None:
    """Store trusted files of a known format as one day's snapshot."""
    land_trusted_files(_open_lake(args), args.source, args.path, args.format, args.date)


def _export(args: Namespace) -> None:
    """Export snapshots and reports as plain JSON to <folder>/<layer>/<source>/<date>/."""
    export_json(_open_lake(args), args.folder, args.date)


def _cmd_load(args: Namespace) -> None:
    """Validate the new meter CSV files in a folder and load them into the readings table."""
    load_meter_files(
        _open_lake(args), args.folder, args.time_format or [SQL_TIMESTAMP_FORMAT]
    )


def _cmd_compact(args: Namespace) -> None:
    """Compact the streaming change logs to one row per key. The streams must be stopped."""
    lake = _open_lake(args)
    for change_log in (
        power.readings_change_log(lake),
        repos.catalog_change_log(lake),
        repos.topic_change_log(lake),
    ):
        change_log.compact()


def _cmd_merge(args: Namespace) -> None:
    """Merge landed snapshots into the customer table and the repository catalog."""
    merge_snapshots(_open_lake(args), args.date)


def _cmd_stream(args: Namespace) -> None:
    """Process Parquet files as they arrive in the inbox directory, resuming from the last checkpoint."""
    lake, (job, table) = _open_lake(args), _STREAMS[args.name]
    job(
        lake,
        read_parquet_stream(lake.spark, args.inbox, TABLE_SCHEMAS[table]),
        args.every,
    ).awaitTermination()


def _cmd_restore(args: Namespace) -> None:
    """Publish a stored daily snapshot as the source's current data."""
    publish_as_current(_open_lake(args), args.source, args.date)


def _cmd_report(args: Namespace) -> None:
    """Print the stored report for a source and date."""
    report_row = _open_lake(args).silver(args.source).read([args.date]).first()
    if report_row is None:
        raise SystemExit(f"source {args.source} has no report of {args.date}")
    print(json.dumps(json.loads(report_row.report), indent=2, ensure_ascii=False))


def _cmd_query(args: Namespace) -> None:
    """Run a query and either show its first rows or write the full result."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(f"there is no query named {args.name}; see the command 'list'")
    result_df = queries[args.name](build_session(), args.tables)
    if args.output and args.format == "json":
        write_json_records(result_df, args.output)
    elif args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _cmd_list(_: Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name:40}{query.__doc__}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    tables_opts, lake_opts, source_opts, date_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    tables_opts.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    lake_opts.add_argument("--lake", required=True, help="root folder of the lake")
    lake_opts.add_argument(
        "--bronze-format",
        choices=["json", "parquet"],
        default="json",
        help="for a new lake",
    )
    source_opts.add_argument("--source", required=True, choices=SOURCES)
    date_opts.add_argument("--date", type=date.fromisoformat, required=True)

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        command_parser.set_defaults(action=action)
        return command_parser

    run_parser = add_command("run", _cmd_run, lake_opts, tables_opts)
    run_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="may be repeated; default today in UTC",
    )
    run_parser.add_argument(
        "--jdbc-url", help="take the readings from this database instead of the tables"
    )
    run_parser.add_argument("--jdbc-table", default="power_consumption")
    run_parser.add_argument(
        "--archives",
        help="take the archives from <folder>/<date>/ instead of the tables",
    )
    run_parser.add_argument(
        "--extract-again",
        action="store_true",
        help="replace snapshots that are already complete",
    )

    rebuild_parser = add_command("rebuild", _cmd_rebuild, lake_opts, source_opts)
    rebuild_parser.add_argument("--first", type=date.fromisoformat, default=date.min)
    rebuild_parser.add_argument("--last", type=date.fromisoformat, default=date.max)
    rebuild_parser.add_argument(
        "--folder", help="take every date of <folder>/<source>/ instead"
    )

    import_parser = add_command("import", _cmd_import, lake_opts)
    import_parser.add_argument(
        "--source",
        choices=SOURCES,
        action="append",
        help="may be repeated; default all",
    )
    for subparser in (import_parser, add_command("export", _export, lake_opts)):
        subparser.add_argument("--folder", required=True)
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            action="append",
            help="may be repeated; default all",
        )

    land_parser = add_command("land", _cmd_land, lake_opts, source_opts, date_opts)
    land_parser.add_argument(
        "--path", required=True, help="a file or a folder of files"
    )
    land_parser.add_argument("--format", required=True, choices=READERS)

    load_parser = add_command("load", _cmd_load, lake_opts)
    load_parser.add_argument("--folder", required=True)
    load_parser.add_argument(
        "--time-format",
        action="append",
        help=f"such as 'M/d/yyyy H:mm'; default '{SQL_TIMESTAMP_FORMAT}'",
    )

    add_command("merge", _cmd_merge, lake_opts).add_argument(
        "--date", type=date.fromisoformat, action="append", required=True
    )

    stream_parser = add_command("stream", _cmd_stream, lake_opts)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; default until caught up",
    )

    add_command("compact", _cmd_compact, lake_opts)
    add_command("refresh", _cmd_refresh, lake_opts)
    add_command("status", _cmd_status, lake_opts, date_opts)
    add_command("changes", _cmd_changes, lake_opts, date_opts)
    add_command("restore", _cmd_restore, lake_opts, source_opts, date_opts)
    add_command("report", _cmd_report, lake_opts, source_opts, date_opts)

    query_parser = add_command("query", _cmd_query, tables_opts)
    query_parser.add_argument("name")
    query_parser.add_argument("--output", help="a new folder for the result")
    query_parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet", help="of the output"
    )

    add_command("list", _cmd_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except (DataNotFoundError, FileNotFoundError) as exc:
        raise SystemExit(str(exc)) from exc
