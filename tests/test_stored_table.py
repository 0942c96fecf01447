"""Test read consistency of stored tables across reruns, failed writes and concurrent writers."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from daybook.plans.snapshots import (
    read_current_data,
    customer_snapshot_sizes,
    publish_as_current,
)
from daybook.schemas import CUSTOMER_SNAPSHOT, REPOSITORY_SNAPSHOT
from daybook.sources.stored_table import DataNotFoundError
from tests.support.frames import (
    with_failing_column,
    get_file_mtimes,
    create_df,
    collect_rows,
)

ONE = date(2024, 3, 1)
TWO = date(2024, 3, 2)
THREE = date(2024, 3, 3)


@pytest.fixture
def records(spark):
    def create_records(*pairs):
        return create_df(
            spark,
            CUSTOMER_SNAPSHOT,
            [{"process_date": day, "record_id": record_id} for day, record_id in pairs],
        )

    return create_records


@pytest.fixture
def table(lake, records):
    snapshots = lake.bronze("file", CUSTOMER_SNAPSHOT)
    snapshots.replace(records((ONE, 1), (TWO, 2), (TWO, 3)))
    return snapshots


def ids(df):
    return sorted(row["record_id"] for row in collect_rows(df))


def test_rerun_replaces_only_its_partition_without_modifying_existing_files(
    table, records
):
    previous_df = table.read()
    mtimes_before = get_file_mtimes(table.folder.path)
    table.replace(records((ONE, 9), (TWO, 4)), [TWO])

    assert ids(table.read()) == [1, 4]
    assert ids(previous_df) == [1, 2, 3]
    assert mtimes_before.items() <= get_file_mtimes(table.folder.path).items()
    assert [Path(path).parent.name for path in table.superseded_folders()] == [
        f"process_date={TWO}"
    ]


@pytest.mark.parametrize("dates", [[ONE], [ONE, TWO]])
def test_rerun_without_rows_leaves_readable_empty_snapshot(table, records, dates):
    table.replace(records((TWO, 4), (TWO, 5)), dates)
    assert ids(table.read([ONE])) == []
    assert {
        row["process_date"]: row["records"]
        for row in collect_rows(customer_snapshot_sizes(table))
    } == {ONE: 0, TWO: 2}


def test_reads_only_requested_partition(table):
    assert all(
        f"process_date={ONE}" in path for path in table.read([ONE, ONE]).inputFiles()
    )
    assert ids(table.read([ONE, ONE])) == [1]


def test_table_keeps_original_file_format(lake, table, records):
    reopened = replace(lake, bronze_format="parquet").bronze("file", CUSTOMER_SNAPSHOT)
    reopened.replace(records((THREE, 4)))
    assert ids(reopened.read()) == [1, 2, 3, 4]
    assert all(path.endswith(".json") for path in reopened.read().inputFiles())


def test_reading_missing_partition_or_table_raises(lake, table):
    with pytest.raises(DataNotFoundError, match=str(THREE)):
        table.read([ONE, THREE])
    with pytest.raises(DataNotFoundError):
        lake.table("nothing").read()


def test_failed_and_uncommitted_writes_are_not_visible(table, records):
    with pytest.raises(Exception, match="staged failure"):
        table.replace(with_failing_column(records((ONE, 9)), "record_id"), [ONE])
    table.draft(records((TWO, 9), (THREE, 9)))
    assert (table.dates(), ids(table.read())) == ([ONE, TWO], [1, 2, 3])

    table.append(records((TWO, 4)))
    assert ids(table.read()) == [1, 2, 3, 4]


def test_task_retries_do_not_write_duplicates(table, records):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged loss of a task")

    df = records((TWO, 4), (THREE, 5))
    table.append(df.mapInArrow(fail_first_attempt, df.schema))
    assert ids(table.read()) == [1, 2, 3, 4, 5]


def test_conflicting_concurrent_commit_fails(table, records):
    stale_write = table.draft(records((ONE, 8)))
    table.replace(records((ONE, 9)))
    with pytest.raises(FileExistsError):
        stale_write.commit()
    assert ids(table.read([ONE])) == [9]


def test_last_commit_returns_latest_progress(table, records):
    for commit_number in range(2, 7):
        table.append(records(), mark=commit_number)
        commit = table.last_commit()
        assert (commit.number, commit.progress) == (
            commit_number,
            {"mark": commit_number},
        )


def test_upsert_rewrites_only_affected_partitions(table, records):
    unaffected_partition = table.landings([ONE])
    table.upsert(
        records((TWO, 4), (THREE, 5)),
        lambda existing_df, incoming_df: existing_df.unionByName(incoming_df),
    )
    assert ids(table.read()) == [1, 2, 3, 4, 5]
    assert table.landings([ONE]) == unaffected_partition


def test_compaction_merges_appended_files_and_preserves_progress(table, records):
    unaffected_partition = table.landings([ONE])
    table.append(records((TWO, 4)), mark=1)
    table.compact()
    assert (ids(table.read()), len(table.read([TWO]).inputFiles())) == ([1, 2, 3, 4], 1)
    assert (table.landings([ONE]), table.last_commit().progress) == (
        unaffected_partition,
        {"mark": 1},
    )


def test_restoring_earlier_date_keeps_later_snapshots(spark, lake):
    rows = [
        {"topics": ["b", None, "", "b"], "description": "", "process_date": day}
        for day in (ONE, TWO)
    ]
    snapshots_df = create_df(spark, REPOSITORY_SNAPSHOT, rows)
    lake.bronze("web").replace(snapshots_df)
    publish_as_current(lake, "web", TWO)
    publish_as_current(lake, "web", ONE)
    with pytest.raises(DataNotFoundError):
        publish_as_current(lake, "web", THREE)

    assert (
        collect_rows(read_current_data(lake, "web")) == collect_rows(snapshots_df)[:1]
    )
    assert lake.bronze("web").dates() == [ONE, TWO]
