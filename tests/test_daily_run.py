"""End-to-end tests for the daily run: outputs, retries, failure handling and recovery."""

import json
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from daybook import cli
from daybook.bank.history import current_customers
from daybook.plans.daily import (
    DailyRun,
    has_succeeded,
    get_output_lineage,
    summarize_run,
)
from daybook.plans.exporting import export_json
from daybook.plans.queries import table_inputs
from daybook.plans.report_history import read_audit_trail
from daybook.plans.snapshots import read_current_data
from daybook.repos.history import catalog
from daybook.schemas import CONSUMPTION
from daybook.sources.lake import Lake
from daybook.sources.stored_table import DataNotFoundError
from tests.support.awkward import archive, card
from tests.support.frames import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    write_tables,
)

ONE, TWO = DATES = [date(2024, 3, 9), date(2024, 3, 10)]
EXPECTED_SUMMARY = {
    (ONE, "db", 1, 1, 15, 3.02),
    (TWO, "db", 1, 1, 15, 3.02),
    (ONE, "file", 3, 3, 12, 33.33),
    (TWO, "file", 0, 0, 12, None),
    (ONE, "web", 0, 0, 8, 0.0),
    (TWO, "web", 2, 2, 8, 1.0),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250)
    page = {
        "page_id": 1,
        "fetched_at": timestamp,
        "http_status": 200,
        "html": card("/a/b") + card("/a/c"),
    }
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        power_consumption=[
            {
                "id": 1,
                "datetime": timestamp,
                **dict.fromkeys(CONSUMPTION, Decimal("1.005")),
            }
        ],
        bank_archives=[
            {
                "archive_id": 1,
                "process_date": ONE,
                "content": archive("CustomerId,Exited\n1,1\n2,0\n3,\n"),
            }
        ],
        listing_pages=[page, {**page, "page_id": 2, "http_status": 503}],
    )


@pytest.fixture(scope="module")
def finished(spark, tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("finished") / "lake")
    cli.main(
        [
            "run",
            "--lake",
            root,
            "--tables",
            tables,
            "--date",
            str(ONE),
            "--date",
            str(TWO),
        ]
    )
    return Lake(spark, root)


@pytest.fixture
def own_copy(finished, lake):
    shutil.copytree(finished.root, lake.root)
    return lake


def collect_run_summary(lake):
    return {tuple(row.values()) for row in collect_rows(summarize_run(lake, DATES))}


def read_json_partition(lake, table, day):
    part_files = Path(lake.path(table), f"process_date={day}").glob("*/part-*")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def get_successful_dates(lake):
    return [str(day) for day in DATES if has_succeeded(lake, day)]


def test_writes_snapshot_and_report_per_source_and_date(finished):
    assert collect_run_summary(finished) == EXPECTED_SUMMARY
    assert get_successful_dates(finished) == [str(ONE), str(TWO)]
    assert [
        row["http_status"] for row in collect_rows(finished.quarantine("pages").read())
    ] == [503]


def test_bronze_has_iso_timestamps_and_explicit_nulls(finished):
    [reading] = read_json_partition(finished, "bronze/db", ONE)
    assert (reading["datetime"], reading["humidity"]) == (
        "2024-03-10T02:30:00.000250",
        None,
    )


def test_report_for_empty_input_has_zeros_nulls_and_empty_lists(finished):
    [report] = read_json_partition(finished, "silver/file", TWO)
    assert report["churn_analysis"] == {"distribution": [], "churn_rate": None}
    assert report["high_credit_score_customers"] == {
        "threshold": 700,
        "count": 0,
        "percentage": None,
    }
    assert read_json_partition(finished, "silver/web", ONE)[0]["top_10_trending"] == []


def test_rerun_reads_no_sources_and_modifies_no_files(finished):
    mtimes_before = get_file_mtimes(finished.root)
    DailyRun(finished, inputs={}, attempts=1).run(DATES)
    assert get_file_mtimes(finished.root) == mtimes_before


def test_cli_prints_report_and_restores_snapshot(finished, capsys):
    cli_args = ["--lake", finished.root, "--source", "web", "--date", str(TWO)]
    cli.main(["report", *cli_args])
    assert json.loads(capsys.readouterr().out)["top_10_prolific_owners"] == [
        {"owner": "a", "project_count": 2}
    ]
    cli.main(["restore", *cli_args])
    assert read_current_data(finished, "web").count() == 2
    with pytest.raises(SystemExit, match="holds no 2020-01-01"):
        cli.main(["restore", *cli_args, "--date", "2020-01-01"])


def test_cli_merges_snapshots_into_customer_and_catalog_tables(finished):
    cli.main(["merge", "--lake", finished.root, "--date", str(ONE), "--date", str(TWO)])
    assert (current_customers(finished).count(), catalog(finished).count()) == (3, 2)


def test_run_fails_before_publishing_when_source_retries_are_exhausted(
    spark, lake, tables
):
    attempts = []

    def raise_connection_error():
        attempts.append("db")
        raise ConnectionError("no route")

    with pytest.raises(ConnectionError):
        DailyRun(
            lake,
            {**table_inputs(spark, tables), "db": raise_connection_error},
            retry_seconds=0,
        ).run(DATES)

    assert len(attempts) == 3
    assert lake.bronze("web").dates() == DATES
    assert get_file_mtimes(lake.path("silver")) == {}
    assert get_successful_dates(lake) == []


def test_restart_writes_only_missing_or_stale_outputs(spark, lake, tables):
    remaining_failures = Counter(db=2, file=3)

    class FlakyRun(DailyRun):
        def publish(self, source, dates):
            remaining_failures[source] -= 1
            if remaining_failures[source] >= 0:
                raise OSError("storage is away")
            super().publish(source, dates)

    def collect_lineage():
        return {
            (row["layer"], row["source"], row["written_by"])
            for row in collect_rows(get_output_lineage(lake, DATES))
        }

    inputs = table_inputs(spark, tables)
    with pytest.raises(OSError, match="away"):
        FlakyRun(replace(lake, run_id="first"), inputs, retry_seconds=0).run(DATES)
    assert get_successful_dates(lake) == []

    DailyRun(replace(lake, run_id="by hand"), inputs).land("web", [TWO])
    DailyRun(replace(lake, run_id="restart"), inputs).run(DATES)

    assert collect_run_summary(lake) == EXPECTED_SUMMARY
    assert {entry for entry in collect_lineage() if entry[2] != "first"} == {
        ("bronze", "web", "by hand"),
        ("silver", "web", "restart"),
        ("silver", "file", "restart"),
    }
    assert get_successful_dates(lake) == [str(ONE), str(TWO)]


def test_rerun_failing_after_ingestion_is_not_marked_successful(
    spark, own_copy, tables
):
    class FailingPublishRun(DailyRun):
        def publish(self, source, dates):
            raise OSError("storage is away")

    with pytest.raises(OSError, match="away"):
        FailingPublishRun(own_copy, table_inputs(spark, tables), attempts=1).run(
            [TWO], extract_again=True
        )
    assert get_successful_dates(own_copy) == [str(ONE)]
    with pytest.raises(SystemExit, match="no run has finished"):
        cli.main(["status", "--lake", own_copy.root, "--date", str(TWO)])
    with pytest.raises(DataNotFoundError, match="no current report"):
        export_json(own_copy, f"{own_copy.root}-export")

    cli.main(["refresh", "--lake", own_copy.root])
    assert {
        (row["process_date"], row["landing_no"])
        for row in collect_rows(read_audit_trail(own_copy))
    } == {(ONE, 1), (TWO, 2)}
    DailyRun(own_copy, inputs={}).run(DATES)
    assert get_successful_dates(own_copy) == [str(ONE), str(TWO)]


def test_export_writes_only_current_data_to_fixed_paths(own_copy, tmp_path):
    export_dir = tmp_path / "plain export"
    bronze = own_copy.bronze("file")

    def read_export(path):
        return [
            json.loads(line)
            for file in (export_dir / path).glob("*.json")
            for line in file.read_text().splitlines()
        ]

    mtimes_before = get_file_mtimes(own_copy.root)
    export_json(own_copy, str(export_dir), records_per_file=1)
    assert get_file_mtimes(own_copy.root) == mtimes_before
    assert {
        row["CustomerId"]: row["Exited"] for row in read_export(f"bronze/file/{ONE}")
    } == {1: 1, 2: 0, 3: None}
    assert (
        read_export(f"bronze/db/{TWO}")[0]["datetime"] == "2024-03-10T02:30:00.000250"
    )

    other_day_mtimes = get_file_mtimes(export_dir / "bronze" / "db" / str(TWO))
    bronze.replace(
        bronze.read().filter("customer_id = 2").fillna({"balance": float("inf")}), [ONE]
    )
    cli.main(["rebuild", "--lake", own_copy.root, "--source", "file"])
    cli.main(
        [
            "export",
            "--lake",
            own_copy.root,
            "--folder",
            str(export_dir),
            "--date",
            str(ONE),
        ]
    )
    assert [
        (record["CustomerId"], record["Balance"])
        for record in read_export(f"bronze/file/{ONE}")
    ] == [(2, None)]
    assert (
        json.loads((export_dir / f"silver/file/{ONE}/data.json").read_text())[
            "summary_stats"
        ]["total_customers"]
        == 1
    )
    assert get_file_mtimes(export_dir / "bronze" / "db" / str(TWO)) == other_day_mtimes

    with pytest.raises(DataNotFoundError, match="2020-01-01"):
        export_json(own_copy, str(export_dir), [date(2020, 1, 1)])
    (export_dir / f"bronze/file/{ONE}/mine.json").write_text("{}")
    with pytest.raises(FileExistsError, match="mine.json"):
        export_json(own_copy, str(export_dir), [ONE])


def test_exported_partition_can_be_ingested_into_another_lake(finished, lake, tmp_path):
    export_json(finished, str(tmp_path / "export"), [TWO])
    for source in ("db", "web"):
        path = str(tmp_path / "export" / "bronze" / source / str(TWO))
        cli_args = ["--lake", lake.root, "--source", source, "--date", str(TWO)]
        cli.main(["land", *cli_args, "--path", path, "--format", "json-lines"])
        assert_same_rows(
            lake.bronze(source).read(),
            collect_rows(finished.bronze(source).read([TWO])),
        )


@pytest.mark.parametrize(
    ("source", "file_format", "text", "expected"),
    [
        (
            "db",
            "positional-csv",
            "a,b,c,d,e,f,g,h,i,j\n4,2024-03-10 02:30:00,9,,,,,,,",
            {"id": 4, "temperature": 9},
        ),
        (
            "file",
            "csv",
            "Age,Surname,Other\n40,Quill,x",
            {"age": 40, "surname": "Quill", "balance": None},
        ),
        (
            "file",
            "json-array",
            '[{"NumOfProducts": 2}]',
            {"num_of_products": 2, "record_no": 1},
        ),
        (
            "web",
            "indexed-tsv",
            "\tstars\ttopics\n0\t7\t['a', 'b']",
            {"stars": 7, "topics": ["a", "b"]},
        ),
    ],
)
def test_cli_ingests_trusted_files_as_snapshot(
    lake, tmp_path, source, file_format, text, expected
):
    (tmp_path / "delivery").write_text(text)
    cli_args = ["--lake", lake.root, "--source", source, "--date", str(ONE)]
    cli.main(
        [
            "land",
            *cli_args,
            "--path",
            str(tmp_path / "delivery"),
            "--format",
            file_format,
        ]
    )
    [record] = collect_rows(lake.bronze(source).read([ONE]))
    assert {name: record[name] for name in expected} == expected


def test_cli_prints_changed_report_values(finished, capsys):
    cli.main(["changes", "--lake", finished.root, "--date", str(TWO)])
    changes = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert {change["source"] for change in changes} == {"file", "web"}
    assert [
        change["change_percent"]
        for change in changes
        if change["field"] == "total_customers"
    ] == [-100]


def test_cli_lists_and_runs_queries(spark, tables, tmp_path, capsys):
    cli.main(["list"])
    assert "power_zone_totals" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "power_zone_totals",
            "--tables",
            tables,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    with pytest.raises(SystemExit, match="no query named"):
        cli.main(["query", "table_inputs", "--tables", tables])
