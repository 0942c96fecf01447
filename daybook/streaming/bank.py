"""Streaming ingestion of customer archives and churn aggregation over customer records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.bank import figures
from daybook.bank.records import (
    CSV_MEMBER,
    parse_customer_csv,
    split_records_and_archives,
)
from daybook.functions.sql import columns, alias_exprs
from daybook.operators.documents import register_pickle_by_value
from daybook.operators.layout import repartition_if_small
from daybook.operators.merging import ADD, MergeRule
from daybook.session import cached, run_in_parallel
from daybook.sources.archives import unpack_csv
from daybook.sources.lake import Lake
from daybook.streaming import customer_state
from daybook.streaming.batches import MicroBatch, keeping_state, start_stream

register_pickle_by_value(customer_state)


def ingest_archives(
    lake: Lake, archives: DataFrame, every: str | None = None, member: str = CSV_MEMBER
) -> StreamingQuery:
    """Append customer records from a stream of archives to the daily snapshots and quarantine invalid archives."""
    quarantine = lake.quarantine("archives")
    landed_table = lake.table("landed_archives")

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            parse_customer_csv(unpack_csv(repartition_if_small(batch.rows), member))
        ) as parsed:
            customers, outcomes = split_records_and_archives(parsed)
            writes = [
                partial(batch.append, lake.bronze("file"), customers),
                partial(
                    batch.append,
                    quarantine,
                    quarantine.clustered(outcomes.where("reason IS NOT NULL")),
                ),
                partial(
                    batch.append,
                    landed_table,
                    landed_table.clustered(outcomes.where("reason IS NULL")),
                ),
            ]
            run_in_parallel(lake.spark, writes)

    return start_stream(lake, "archives", archives, process_batch, every)


def archive_outcomes(lake: Lake) -> DataFrame:
    """Return each archive's ingestion status with its record and churned customer counts from the bronze table."""
    aggregations = columns(records="count(*)", churned="count_if(exited = 1)")
    bronze_counts = lake.bronze("file").read().groupBy("archive_id").agg(*aggregations)
    archives = (
        lake.table("landed_archives")
        .read()
        .unionByName(lake.quarantine("archives").read())
    )
    return archives.join(bronze_counts, "archive_id", "left").selectExpr(
        "archive_id",
        "process_date",
        "coalesce(reason, 'landed') AS status",
        "coalesce(records, 0) AS records",
        "coalesce(churned, 0) AS churned",
    )


def track_churn(
    lake: Lake,
    records: DataFrame,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Incrementally update churn totals per country, based on each customer's latest record.

    The state store keeps each customer's latest country and exit flag on disk. ``partitions`` sets the number of
    state partitions (default: one per core). Each micro-batch looks up only its own customers and adds the
    resulting deltas to the totals.
    """
    updates = records.where("customer_id IS NOT NULL").selectExpr(
        *alias_exprs(
            customer_id="customer_id",
            day="unix_date(process_date)",
            record_id="record_id",
        ),
        *alias_exprs(geography="geography", churned="exited <=> 1"),
        f"customer_id DIV {customer_state.IDS_PER_KEY} AS neighbours",
    )
    changes = updates.groupBy("neighbours").applyInPandasWithState(
        customer_state.changes,
        customer_state.CHANGE_SCHEMA,
        customer_state.STATE_SCHEMA,
        "update",
        "NoTimeout",
    )
    aggregations = columns(customers="sum(sign)", churned="sum(if(churned, sign, 0))")

    def process_batch(batch: MicroBatch) -> None:
        deltas = (
            batch.rows.where("geography IS NOT NULL")
            .groupBy("geography")
            .agg(*aggregations)
        )
        merge_rule = MergeRule(
            ["geography"], combine={"customers": ADD, "churned": ADD}
        )
        batch.upsert(lake.table("churn_totals"), deltas, merge_rule)

    with keeping_state(
        records.sparkSession,
        partitions or lake.spark.sparkContext.defaultParallelism,
        on_disk=True,
    ):
        return start_stream(lake, "customer_churn", changes, process_batch, every)


def churn_by_geography(lake: Lake) -> DataFrame:
    """Return customer counts and churn metrics for each country with at least one customer."""
    return (
        lake.table("churn_totals")
        .read()
        .where("customers > 0")
        .selectExpr("geography", *alias_exprs(**figures.CHURN_FIELDS))
    )
