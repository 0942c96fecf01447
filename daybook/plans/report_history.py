"""Track published reports: the snapshot version each was built from, and day-over-day changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from daybook.functions.sql import literal, alias_exprs, struct
from daybook.operators.reports import flatten_reports
from daybook.plans.daily import SOURCES, summarize_run
from daybook.plans.publishing import publish_reports, find_stale_dates, read_reports
from daybook.session import checkpoint, run_in_parallel
from daybook.sources.lake import Lake
from daybook.sources.stored_table import StoredTable

_AUDIT_TRAIL_SCHEMA = {
    "source": "string",
    "process_date": "date",
    "refresh_no": "int",
    "landing_no": "int",
    "bronze_records": "bigint",
    "reported_records": "bigint",
    "headline": "double",
}


def _audit_trail_table(lake: Lake) -> StoredTable:
    return StoredTable(
        lake.spark,
        lake.path("tables/report_trail"),
        schema=_AUDIT_TRAIL_SCHEMA,
        run_id=lake.run_id,
    )


def _publish_stale_reports(lake: Lake, source: str) -> None:
    if stale_dates := find_stale_dates(lake, source, lake.bronze(source).dates()):
        publish_reports(lake, source, stale_dates)


def refresh_reports(lake: Lake) -> None:
    """Publish missing or stale reports and record them in the audit trail.

    The audit trail tracks what it has logged, so it also picks up reports from a daily run or an interrupted refresh.
    """
    run_in_parallel(
        lake.spark,
        [partial(_publish_stale_reports, lake, source) for source in SOURCES],
    )
    audit_table = _audit_trail_table(lake)
    last_progress = audit_table.last_commit().progress
    progress = {"refreshes": last_progress.get("refreshes", 0) + 1}
    entries = audit_table.read([])
    for source in SOURCES:
        bronze_writes, silver_writes = (
            lake.bronze(source).last_commit().writes,
            lake.silver(source).last_commit().writes,
        )
        if new_dates := [
            day
            for day in lake.bronze(source).dates()
            if last_progress.get(f"{source}/{day}") != silver_writes[str(day)]
        ]:
            when_clauses = " ".join(
                f"WHEN DATE '{day}' THEN {bronze_writes[str(day)]}" for day in new_dates
            )
            version_exprs = alias_exprs(
                refresh_no=progress["refreshes"],
                landing_no=f"CASE process_date {when_clauses} END",
            )
            entries = entries.union(
                summarize_run(lake, new_dates, [source])
                .selectExpr("*", *version_exprs)
                .select(*_AUDIT_TRAIL_SCHEMA)
            )
            progress |= {
                f"{source}/{day}": silver_writes[str(day)] for day in new_dates
            }
    audit_table.append(entries, **progress)


def read_audit_trail(lake: Lake) -> DataFrame:
    """Read the full audit trail, flagging the latest entry for each source and date as ``is_current``."""
    is_current = "refresh_no = max(refresh_no) OVER (PARTITION BY source, process_date) AS is_current"
    return _audit_trail_table(lake).read().selectExpr("*", is_current)


def diff_reports(lake: Lake, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Return every value that was added, removed or changed between consecutive reports.

    List elements are matched on their first field (``entry``) and its ``occurrence``, so a repository that only
    moves within a list is not reported. Reads only silver, which has one row per source and date.
    """
    values = [
        flatten_reports(read_reports(lake, source), with_entries=True).selectExpr(
            f"{literal(source)} AS source", "*"
        )
        for source in sources
    ]
    occurrence = "dense_rank() OVER (PARTITION BY source, process_date, section, item > 0, entry ORDER BY item)"
    values = checkpoint(
        reduce(DataFrame.union, values).selectExpr(
            "*", f"if(item > 0, {occurrence}, 0) AS occurrence"
        )
    )

    report_keys = ["source", "process_date"]
    field_keys = ["section", "entry", "occurrence", "field"]
    date_pairs = (
        values.select(*report_keys)
        .distinct()
        .selectExpr(
            "*",
            "lag(process_date) OVER (PARTITION BY source ORDER BY process_date) AS previous_date",
        )
        .filter("previous_date IS NOT NULL")
    )
    value_expr = struct(number="num_value", text="text_value")
    old_df = values.selectExpr(
        "source", "process_date AS previous_date", *field_keys, f"{value_expr} AS old"
    )
    new_df = values.selectExpr(*report_keys, *field_keys, f"{value_expr} AS new")
    join_keys = [*report_keys, "previous_date", *field_keys]
    return (
        old_df.join(date_pairs, ["source", "previous_date"])
        .join(new_df.join(date_pairs, report_keys), join_keys, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *join_keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *alias_exprs(
                old_num="old.number",
                new_num="new.number",
                old_text="old.text",
                new_text="new.text",
            ),
            "try_divide(100 * (new.number - old.number), abs(old.number)) AS change_percent",
        )
    )
