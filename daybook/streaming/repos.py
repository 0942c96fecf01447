"""Streaming ingestion of listing pages and topic aggregation over repository records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.sql import columns
from daybook.functions.times import month_start
from daybook.operators.layout import repartition_if_small
from daybook.operators.merging import get_latest_per_key
from daybook.operators.ranking import top_n_per_key
from daybook.repos.rankings import topic_counts
from daybook.session import run_in_parallel
from daybook.sources.lake import Lake
from daybook.streaming.batches import MicroBatch, ChangeLog, keeping_state, start_stream
from daybook.web.extraction import failed_fetches, sightings

_STATE_COLUMNS = ("language", "stars", "updated_at")


def catalog_change_log(lake: Lake) -> ChangeLog:
    """Return the change log of the repository catalog, keyed by ``full_name``."""
    aggregations = {
        "sightings": "sum(sightings)",
        "first_fetched_at": "min(first_fetched_at)",
    }
    return ChangeLog(
        lake.table("repository_sightings"),
        lambda df: get_latest_per_key(
            df, "full_name", ["fetched_at", "page_id"], _STATE_COLUMNS, **aggregations
        ),
    )


def topic_change_log(lake: Lake) -> ChangeLog:
    """Return the change log of topic counts, keyed by ``process_date`` and ``topic``."""
    group_keys = columns(
        process_date="process_date",
        topic="topic",
        month_start=month_start("process_date"),
    )
    return ChangeLog(
        lake.table("daily_topic_counts", partition_by="month_start"),
        lambda df: df.groupBy(*group_keys).agg(*columns(count="sum(count)")),
    )


def ingest_pages(
    lake: Lake, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest state of each repository from a stream of pages and quarantine failed fetches."""
    quarantine = lake.quarantine("streamed_pages")

    def process_batch(batch: MicroBatch) -> None:
        updates = sightings(repartition_if_small(batch.rows)).selectExpr(
            "*", "1 AS sightings", "fetched_at AS first_fetched_at"
        )
        writes = [
            partial(
                batch.append,
                quarantine,
                quarantine.clustered(failed_fetches(batch.rows)),
            ),
            partial(catalog_change_log(lake).add, batch, updates),
        ]
        run_in_parallel(lake.spark, writes)

    return start_stream(lake, "pages", pages, process_batch, every)


def sighted_repositories(lake: Lake) -> DataFrame:
    """Return each repository's most recently fetched state, occurrence count, and first and last fetch times."""
    catalog = catalog_change_log(lake).read()
    return catalog.selectExpr(
        "full_name",
        "sightings",
        "first_fetched_at",
        "fetched_at AS last_fetched_at",
        *_STATE_COLUMNS,
    )


def track_topics(
    lake: Lake,
    records: DataFrame,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate a stream of repository records and maintain daily topic counts.

    Duplicates can arrive arbitrarily late, so the state store retains every record key on disk.
    ``partitions`` sets the number of state partitions (default: one per core).
    """
    dedup_keys = ["full_name", "fetched_at"]
    deduplicated = records.select(*dedup_keys, "process_date", "topics").dropDuplicates(
        dedup_keys
    )

    def process_batch(batch: MicroBatch) -> None:
        topic_change_log(lake).add(batch, topic_counts(batch.rows))

    with keeping_state(
        records.sparkSession,
        partitions or lake.spark.sparkContext.defaultParallelism,
        on_disk=True,
    ):
        return start_stream(lake, "topics", deduplicated, process_batch, every)


def weekly_topics(lake: Lake, limit: int = 10, days: int = 7) -> DataFrame:
    """Return the top ``limit`` topics for each sliding window of ``days`` days, identified by its end date."""
    window_counts = (
        repartition_if_small(topic_change_log(lake).table.read())
        .selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS later")
        .groupBy(*columns(window_end="date_add(process_date, later)"), "topic")
        .agg(*columns(count="sum(count)"))
    )
    return top_n_per_key(window_counts, ["window_end"], "count DESC, topic", limit)
