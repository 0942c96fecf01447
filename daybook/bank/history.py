"""Latest state, change detection and versioned history of customers across daily snapshots.

Records with a null ``customer_id`` are excluded. Duplicates within a snapshot are resolved by
keeping the highest ``record_id``. This leaves at most one row per customer per day, which bounds
the size of every per-customer window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from daybook.functions.sql import array, columns, alias_exprs, struct
from daybook.operators.dates import with_calendar
from daybook.operators.merging import UNION, MergeRule, get_latest_per_key
from daybook.operators.ranking import first_per_key
from daybook.schemas import CUSTOMER
from daybook.session import run_in_parallel
from daybook.sources.lake import Lake

ATTRIBUTE_COLUMNS = [name for name in CUSTOMER if name != "customer_id"]
RECENCY_COLUMNS = ("process_date", "record_id")
TRACKED_COLUMNS = ("geography", "num_of_products", "is_active_member", "exited")

# Per-customer window over the output of ``get_daily_customer_records``, oldest first.
CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id ORDER BY process_date)"


def get_latest_customers(snapshots: DataFrame) -> DataFrame:
    """Return the latest record for each customer."""
    valid_records = snapshots.filter("customer_id IS NOT NULL")
    return first_per_key(
        valid_records, ["customer_id"], "process_date DESC, record_id DESC"
    )


def get_daily_customer_records(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one record per customer per snapshot and add the previous and next snapshot dates."""
    valid_records = snapshots.filter("customer_id IS NOT NULL")
    return with_calendar(
        first_per_key(valid_records, ["customer_id", "process_date"], "record_id DESC"),
        snapshots,
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return customers 'added', 'removed' or 'changed' between consecutive snapshots, with the changed columns."""
    changed_cols_expr = array(
        f"if({name} <=> before.{name}, NULL, '{name}')"
        for name in sorted(ATTRIBUTE_COLUMNS)
    )
    window_exprs = alias_exprs(
        before=f"lag(struct({', '.join(ATTRIBUTE_COLUMNS)})) {CUSTOMER_WINDOW}",
        was_present=f"lag(process_date) {CUSTOMER_WINDOW} = previous_date",
        stays=f"lead(process_date) {CUSTOMER_WINDOW} = next_date",
    )
    # Each row emits two candidate events: an addition or change in its own snapshot, and a removal in the next.
    upsert_event = struct(
        process_date="process_date",
        previous_date="previous_date",
        change="if(was_present, 'changed', 'added')",
        changed_columns=f"if(was_present, array_except({changed_cols_expr}, array(NULL)), array())",
    )
    removal_event = struct(
        process_date="next_date",
        previous_date="process_date",
        change="if(stays, NULL, 'removed')",
        changed_columns="array()",
    )
    return (
        get_daily_customer_records(snapshots)
        .selectExpr("*", *window_exprs)
        .selectExpr("customer_id", f"inline(array({upsert_event}, {removal_event}))")
        .dropna(subset=["process_date", "previous_date", "change"])
        .filter("change != 'changed' OR size(changed_columns) > 0")
        .select(
            "process_date", "customer_id", "previous_date", "change", "changed_columns"
        )
    )


def customer_history(
    snapshots: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and period of unchanged ``tracked_cols``.

    ``valid_to`` is exclusive, and null for the current version. A version is closed when the customer
    is missing from a snapshot, but not when a date has no snapshot at all.
    """
    tracked_sql = ", ".join(tracked_cols)
    is_same_version = f"lag(struct(process_date, {tracked_sql})) {CUSTOMER_WINDOW} <=> struct(previous_date AS process_date, {tracked_sql})"
    return (
        get_daily_customer_records(snapshots)
        .selectExpr("*", f"{is_same_version} AS continues")
        .selectExpr("*", f"int(count_if(NOT continues) {CUSTOMER_WINDOW}) AS version")
        .groupBy("customer_id", "version", *tracked_cols)
        .agg(
            *columns(
                valid_from="min(process_date)",
                valid_to="max_by(next_date, process_date)",
            )
        )
        .selectExpr("customer_id", "version", "valid_from", "valid_to", *tracked_cols)
    )


def write_customer_history(lake: Lake, snapshots: DataFrame) -> DataFrame:
    """Overwrite the ``customer_history`` table and return its contents."""
    table = lake.table("customer_history")
    table.replace(customer_history(snapshots))
    return table.read()


def merge_customers(lake: Lake, snapshots: DataFrame, dates: Sequence[date]) -> None:
    """Upsert the full snapshots for ``dates`` into the ``customers`` table, quarantining null customer IDs.

    The merge is idempotent and accepts out-of-order snapshots, because the table stores the set of
    dates on which each customer was seen rather than a counter.
    """
    table = lake.table("customers")
    quarantine = lake.quarantine("customers")
    invalid_records = snapshots.filter("customer_id IS NULL").selectExpr(
        "*", "'customer_id_missing' AS reason"
    )
    valid_records = snapshots.filter("customer_id IS NOT NULL")
    updates = get_latest_per_key(
        valid_records,
        "customer_id",
        RECENCY_COLUMNS,
        ATTRIBUTE_COLUMNS,
        seen_on="collect_set(process_date)",
    )
    merge_rule = MergeRule(["customer_id"], RECENCY_COLUMNS, {"seen_on": UNION})
    latest_date = max(
        [table.last_commit().progress.get("latest_date", ""), *map(str, dates)]
    )
    run_in_parallel(
        lake.spark,
        [
            partial(quarantine.replace, quarantine.clustered(invalid_records), dates),
            partial(table.upsert, updates, merge_rule, latest_date=latest_date),
        ],
    )


def current_customers(lake: Lake) -> DataFrame:
    """Return all merged customers with their latest attributes and whether they are in the latest snapshot."""
    table = lake.table("customers")
    presence_exprs = alias_exprs(
        first_seen="array_min(seen_on)",
        last_seen="process_date",
        days_seen="bigint(size(seen_on))",
        in_latest=f"string(process_date) = '{table.last_commit().progress['latest_date']}'",
    )
    return table.read().selectExpr(*CUSTOMER, *presence_exprs)
