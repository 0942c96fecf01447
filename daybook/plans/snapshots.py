"""Manage stored snapshots: summarize their contents, detect missing dates and restore an earlier snapshot."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from daybook.functions.sql import columns
from daybook.operators.dates import with_date_placeholders
from daybook.sources.lake import Lake, SnapshotTable

# The business key column of each source.
SOURCE_KEYS = {"db": "id", "file": "customer_id", "web": "full_name"}


def publish_as_current(lake: Lake, source: str, process_date: date) -> None:
    """Overwrite the source's current table with one snapshot. Reads only that partition and leaves bronze unchanged."""
    snapshot = lake.bronze(source).read([process_date])
    lake.table(f"current/{source}").replace(snapshot, process_date=str(process_date))


def read_current_data(lake: Lake, source: str) -> DataFrame:
    """Read the records last published as current."""
    return lake.table(f"current/{source}").read()


def customer_snapshot_sizes(snapshots: SnapshotTable) -> DataFrame:
    """Return the record count, distinct customer count and record id range of every snapshot, including empty ones."""
    agg_exprs = columns(
        records="count(record_id)",
        customers="count(DISTINCT customer_id)",
        first_record_id="min(record_id)",
        last_record_id="max(record_id)",
    )
    return (
        with_date_placeholders(snapshots.read(), snapshots.dates())
        .groupBy("process_date")
        .agg(*agg_exprs)
    )


def _daily_counts(source: str, snapshots: DataFrame) -> DataFrame:
    key_col = SOURCE_KEYS[source]
    agg_exprs = columns(
        records="count(*)",
        keyed=f"count({key_col})",
        distinct_keys=f"count(DISTINCT {key_col})",
    )
    return (
        snapshots.groupBy("process_date")
        .agg(*agg_exprs)
        .selectExpr("*", f"'{source}' AS source")
    )


def audit_snapshot_calendar(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Report missed runs, duplicate records and volume changes for every date in each source's date range."""
    window = "OVER (PARTITION BY source ORDER BY process_date)"
    return (
        reduce(
            DataFrame.unionByName,
            [
                _daily_counts(source, snapshots)
                for source, snapshots in histories.items()
            ],
        )
        .selectExpr(
            "*",
            f"lag(records) {window} AS previous",
            f"lead(process_date) {window} AS next_date",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(next_date, process_date) - 1, 0))) AS later",
        )
        .selectExpr(
            "source",
            "date_add(process_date, later) AS process_date",
            "later > 0 AS missing",
            "if(later > 0, 0, records) AS records",
            "if(later > 0, 0, distinct_keys) AS distinct_keys",
            "if(later > 0, 0, keyed - distinct_keys) AS repeated_records",
            "if(later > 0, NULL, 100 * (records - previous) / previous) AS change_percent",
        )
    )
