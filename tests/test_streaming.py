"""Test that streaming results match batch results despite out-of-order data, a restart and a replayed micro-batch."""

import random
import shutil
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook import cli
from daybook.schemas import CONSUMPTION, MEASURES
from daybook.sources.tables import TABLE_SCHEMAS
from daybook.streaming import bank, batches, power, repos
from tests.support import plain
from tests.support.awkward import card
from tests.support.frames import (
    create_arrow_table,
    assert_same_rows,
    get_file_mtimes,
    read_rows,
    collect_rows,
)


@pytest.fixture
def replay(spark, lake, awkward_dir, tmp_path, monkeypatch):
    """Stream a table as three files, failing after the second is written but before Spark commits the batch."""

    def start_failing_stream(lake, name, stream, apply, every):
        def apply_then_fail(batch):
            apply(batch)
            if batch.number == 1:
                raise OSError("staged stop")

        return batches.start_stream(lake, name, stream, apply_then_fail, every)

    def run(table, job):
        rows = read_rows(awkward_dir, table)
        input_dir = Path(tmp_path, "inbox")
        shuffled = random.Random(2).sample(rows, len(rows))
        input_dir.mkdir()

        def stream_parts(*parts):
            for part in parts:
                pq.write_table(
                    create_arrow_table(TABLE_SCHEMAS[table], shuffled[part::3]),
                    input_dir / f"{part}.parquet",
                )
            query = job(
                lake,
                batches.read_parquet_stream(
                    spark, str(input_dir), TABLE_SCHEMAS[table], files_per_batch=1
                ),
            )
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged stop"
        ):
            patch.setattr(f"{job.__module__}.start_stream", start_failing_stream)
            stream_parts(0, 1)
        assert stream_parts(2) == [1, 2]
        return rows

    return run


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def test_csv_lines(lake, replay):
    lines = replay("power_csv_lines", power.ingest_lines)
    valid_lines = plain.parse_valid_lines(lines)
    expected = [
        {name: deliveries[-1][name] for name in ["datetime", "line_id", *MEASURES]}
        | {
            "deliveries": len(deliveries),
            "first_received_at": min(line["received_at"] for line in deliveries),
        }
        for _, deliveries in group_rows(valid_lines, lambda line: line["datetime"])
    ]
    assert_same_rows(power.delivered_readings(lake), expected)
    quarantined_count = (
        lake.quarantine("streamed_meter_lines", "received_month").read().count()
    )
    assert quarantined_count + len(valid_lines) == sum(
        line["line_no"] != 1 for line in lines
    )


def test_hourly_load(lake, replay):
    readings = replay("power_consumption", power.track_hourly_load)
    expected = []
    for hour, rows in group_rows(
        readings, lambda row: row["datetime"].replace(minute=0, second=0, microsecond=0)
    ):
        totals = [
            sum(zones)
            for row in rows
            if None not in (zones := [row[name] for name in CONSUMPTION])
        ]
        temperatures = [
            float(row["temperature"]) for row in rows if row["temperature"] is not None
        ]
        expected.append(
            {
                "hour_start": hour,
                "readings": len(rows),
                "complete_readings": len(totals),
                "total_kwh": float(sum(totals)),
                "average_kwh": float(sum(totals) / len(totals)) if totals else None,
                "peak_kwh": max(map(float, totals), default=None),
                "max_temperature": max(temperatures, default=None),
            }
        )
    assert_same_rows(power.hourly_load(lake), expected)


def test_archives(lake, replay):
    archives = replay("bank_archives", bank.ingest_archives)
    bronze_df = lake.bronze("file").read().drop("record_no", "extra_columns")
    assert_same_rows(bronze_df, list(plain.extract_archive_customers(archives)))
    expected = [
        {
            "archive_id": archive["archive_id"],
            "process_date": archive["process_date"],
            "status": plain.read_archive(archive)[0],
            "records": len(list(plain.extract_archive_customers([archive]))),
            "churned": sum(
                record["exited"] == 1
                for record in plain.extract_archive_customers([archive])
            ),
        }
        for archive in archives
    ]
    assert_same_rows(bank.archive_outcomes(lake), expected)


def test_churn(lake, replay):
    records = replay("bank_snapshots", bank.track_churn)
    records.sort(key=lambda row: (row["process_date"], row["record_id"]))
    latest_by_customer = {
        row["customer_id"]: row for row in records if row["customer_id"] is not None
    }
    expected = []
    for geography, customers in group_rows(
        latest_by_customer.values(), lambda row: row["geography"]
    ):
        churned = sum(row["exited"] == 1 for row in customers)
        rate = (Decimal(100 * churned) / len(customers)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        if geography is not None:
            metrics = {
                "total_customers": len(customers),
                "churned": churned,
                "churn_rate": float(rate),
            }
            expected.append({"geography": geography, **metrics})
    assert_same_rows(bank.churn_by_geography(lake), expected)


def test_pages(lake, replay):
    pages = replay("listing_pages", repos.ingest_pages)
    valid_cards = [
        card
        for card in plain.cards(filter(plain.succeeded, pages))
        if card["outcome"] == "kept"
    ]
    expected = [
        {
            name: repo_cards[-1][name]
            for name in ("full_name", "language", "stars", "updated_at")
        }
        | {
            "sightings": len(repo_cards),
            "first_fetched_at": repo_cards[0]["fetched_at"],
            "last_fetched_at": repo_cards[-1]["fetched_at"],
        }
        for _, repo_cards in group_rows(
            sorted(valid_cards, key=lambda card: card["fetched_at"]),
            lambda card: card["href"],
        )
    ]
    assert_same_rows(repos.sighted_repositories(lake), expected)
    assert lake.quarantine("streamed_pages").read().count() == sum(
        not plain.succeeded(page) for page in pages
    )


def test_weekly_topics(lake, replay):
    records = {
        (row["full_name"], row["fetched_at"]): row
        for row in replay("repo_snapshots", repos.track_topics)
    }
    windows = defaultdict(Counter)
    for record in records.values():
        for day_offset in range(7):
            windows[record["process_date"] + timedelta(days=day_offset)].update(
                filter(None, record["topics"])
            )
    expected = [
        {"window_end": day, "place": rank, "topic": topic, "count": counts[topic]}
        for day, counts in windows.items()
        for rank, (_, topic) in enumerate(
            sorted((-count, topic) for topic, count in counts.items())[:10], start=1
        )
    ]
    assert_same_rows(repos.weekly_topics(lake), expected)


@pytest.mark.parametrize(
    ("table", "job", "changed", "result"),
    [
        (
            "power_csv_lines",
            power.ingest_lines,
            {"line_id": 10**9},
            power.delivered_readings,
        ),
        (
            "bank_snapshots",
            bank.track_churn,
            {"customer_id": -1, "geography": "New"},
            bank.churn_by_geography,
        ),
        (
            "listing_pages",
            repos.ingest_pages,
            {"http_status": 200, "html": card("/a/b")},
            repos.sighted_repositories,
        ),
        (
            "repo_snapshots",
            repos.track_topics,
            {"full_name": "a/b", "topics": ["new"] * 10**4},
            repos.weekly_topics,
        ),
    ],
)
def test_small_batch_is_written_incrementally(
    spark, lake, sample_dir, tmp_path, table, job, changed, result
):
    rows = read_rows(sample_dir, table)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def stream_file(file_name, batch_rows):
        mtimes_before = get_file_mtimes(lake.path("tables"))
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[table], batch_rows), input_dir / file_name
        )
        query = job(
            lake,
            batches.read_parquet_stream(spark, str(input_dir), TABLE_SCHEMAS[table]),
        )
        query.awaitTermination()
        new_files = [
            path
            for path in get_file_mtimes(lake.path("tables")).keys()
            - mtimes_before.keys()
            if path.suffix == ".parquet"
        ]
        state_rows_updated = sum(
            state.numRowsUpdated
            for batch in query.recentProgress
            for state in batch.stateOperators
        )
        return (
            sum(pq.read_metadata(path).num_rows for path in new_files),
            state_rows_updated,
            collect_rows(result(lake)),
        )

    *_, initial_result = stream_file("large.parquet", rows)
    rows_written, state_rows_updated, updated_result = stream_file(
        "small.parquet", [rows[-1] | changed]
    )
    # Churn aggregates have one row per country.
    assert (
        rows_written <= (2 * len(updated_result) if job is bank.track_churn else 1)
        and state_rows_updated <= 1
    )
    assert sorted(map(repr, updated_result)) != sorted(map(repr, initial_result))

    cli.main(["compact", "--lake", lake.root])
    assert_same_rows(result(lake), updated_result)


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(spark, lake):
    table, df = lake.table("numbers"), spark.range(1)
    batches.MicroBatch(df, "numbers", 5).append(table, df)
    with pytest.raises(RuntimeError, match="progress lost"):
        batches.MicroBatch(df, "numbers", 0).append(table, df)


def test_stream_runs_from_cli(lake, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/bank_snapshots.parquet", tmp_path / "inbox")
    cli.main(
        ["stream", "churn", "--lake", lake.root, "--inbox", str(tmp_path / "inbox")]
    )
    assert not bank.churn_by_geography(lake).isEmpty()
