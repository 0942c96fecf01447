"""Test format detection, field inventory and import of unlabelled files against a reference implementation."""

from collections import defaultdict
from datetime import date
from importlib.resources import files

import pytest

from daybook import cli
from daybook.bank.history import current_customers
from daybook.plans.imports import import_files, summarize_import, rebuild_from_files
from daybook.plans.publishing import read_flattened_reports
from daybook.sources.queries import bronze_field_inventory, bronze_format_detection
from daybook.sources.stored_files import StoredFiles
from tests.support import plain
from tests.support.frames import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    setting,
)

DAY = date(2024, 3, 1)


def write_stored_files(folder, stored_files):
    for source in ("db", "file", "web"):
        (folder / source).mkdir(parents=True, exist_ok=True)
    for file in stored_files:
        path = (
            folder
            / file["source"]
            / str(file["process_date"])
            / f"data-{file['file_id']}.json"
        )
        path.parent.mkdir(exist_ok=True)
        path.write_bytes((file["content"] or "").encode())
    return str(folder)


def test_format_detection(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "bronze_files"):
        file_format, records = plain.parse_file(file)
        readable = records is not None
        detection = {
            "format": file_format,
            "readable": readable,
            "records": len(records) if readable else None,
        }
        expected.append(
            {name: file[name] for name in ("file_id", "source", "process_date")}
            | detection
        )
    assert_same_rows(bronze_format_detection(spark, data_dir), expected)


def test_field_inventory(spark, data_dir):
    values_by_field = defaultdict(list)
    for file in read_rows(data_dir, "bronze_files"):
        for record in plain.parse_file(file)[1] or ():
            for name, value in record.items():
                values_by_field[file["source"], file["process_date"], name].append(
                    (file["file_id"], value)
                )
    expected = [
        {
            "source": source,
            "process_date": day,
            "field": name,
            "files": len({file_id for file_id, _ in values}),
            "present": len(values),
            "filled": sum(value is not None for _, value in values),
            "dropped": source == "web" and name.isdigit(),
        }
        for (source, day, name), values in values_by_field.items()
    ]
    assert_same_rows(bronze_field_inventory(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("source", "parse"),
    [
        ("db", plain.file_readings),
        ("file", plain.file_customers),
        ("web", plain.file_repositories),
    ],
)
def test_imported_records(lake, tmp_path, data_dir, source, parse):
    stored_files = read_rows(data_dir, "bronze_files")
    assert_same_rows(
        import_files(lake, write_stored_files(tmp_path / "old", stored_files), source),
        list(parse(stored_files)),
    )


def compute_expected_energy_reports(stored_files):
    readings = list(plain.file_readings(stored_files))
    sql = files("daybook.plans").joinpath("sql/power_daily_report.sql").read_text()
    return [
        {**report_row, "process_date": day}
        for day in {reading["process_date"] for reading in readings}
        for report_row in run_sql(
            sql,
            power_consumption=[
                reading for reading in readings if reading["process_date"] == day
            ],
        )
    ]


def test_energy_reports_rebuilt_from_files(lake, tmp_path, data_dir):
    stored_files = read_rows(data_dir, "bronze_files")
    rebuild_from_files(lake, write_stored_files(tmp_path / "old", stored_files), "db")
    assert_same_rows(
        read_flattened_reports(lake, "db"),
        compute_expected_energy_reports(stored_files),
    )


def test_unreadable_files_and_records_without_timestamps_are_quarantined(
    lake, tmp_path
):
    # The malformed contents are synthetic test data.
    contents = [
        '[{"datetime": "2022-01-01T00:00:00"}, {"id": 5}]',
        '[{"id":',
        "\n",
        "\tid\n0\t1",
    ]
    stored_files = [
        {"file_id": n, "source": "db", "process_date": DAY, "content": text}
        for n, text in enumerate(contents)
    ]

    assert (
        import_files(
            lake, write_stored_files(tmp_path / "old", stored_files), "db"
        ).count()
        == 1
    )
    quarantined = {
        row["file_id"]: (row["reason"], row["content"])
        for row in collect_rows(lake.quarantine("files/db").read())
    }
    assert quarantined == {
        0: ("datetime_invalid", '{"id":5}'),
        1: ("malformed_json", contents[1]),
        2: ("empty_file", contents[2]),
        3: ("unexpected_format", contents[3]),
    }


def test_every_file_is_loaded_or_quarantined(lake, tmp_path):
    # The malformed contents are synthetic test data.
    record = '{"datetime": "2022-01-01T00:00:00"}\n'
    files = {
        "a b+%20.json": record,
        "_data-3.json": record,
        "empty.json": "",
        "cut.json": record + "{",
        "in/x": "[]",
    }
    folder = tmp_path / "old files" / "db" / str(DAY)
    (folder / "in").mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_text(content)

    assert import_files(lake, str(tmp_path / "old files"), "db").count() == 1
    quarantined = {
        row["object_key"].split("/")[-1]: row["reason"]
        for row in collect_rows(lake.quarantine("files/db").read())
    }
    assert quarantined == {
        "_data-3.json": "hidden_name",
        "empty.json": "empty_file",
        "cut.json": "malformed_json",
        "in": "nested_folder",
    }


def test_large_json_lines_file_is_split_across_tasks_and_never_read_whole(
    spark, tmp_path
):
    (tmp_path / str(DAY)).mkdir()
    (tmp_path / str(DAY) / "data.json").write_text('{"id": 1}\n' * 5000)
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "10000"),
        setting(spark, "spark.sql.sources.binaryFile.maxLength", "10000"),
    ):
        records_df = StoredFiles(spark, "db", [str(tmp_path / str(DAY))]).records()
        task_counts_df = (
            records_df.selectExpr("spark_partition_id() AS task", "record")
            .groupBy("task")
            .agg({"record": "count"})
        )
        counts = [count for _, count in task_counts_df.collect()]
    assert (sum(counts), len(counts)) == (5000, 5)


def test_imported_dates_behave_as_regular_snapshots(lake, tmp_path):
    customers = '[{"CustomerId": 7, "Age": 1}, {"CustomerId": 7, "Age": 2}]'
    contents = {"db": "[", "file": customers, "web": '{"full_name": "a/b"}'}
    stored_files = [
        {"file_id": 1, "source": source, "process_date": DAY, "content": text}
        for source, text in contents.items()
    ]
    lake_args = ["--lake", lake.root]
    for _ in range(2):
        cli.main(
            [
                "import",
                *lake_args,
                "--folder",
                write_stored_files(tmp_path / "old", stored_files),
            ]
        )
    cli.main(["rebuild", *lake_args, "--source", "file"])
    cli.main(["restore", *lake_args, "--source", "file", "--date", str(DAY)])
    cli.main(["merge", *lake_args, "--date", str(DAY)])

    assert [row["age"] for row in collect_rows(current_customers(lake))] == [2]
    columns = [
        "source",
        "files",
        "quarantined_files",
        "bronze_records",
        "reported_records",
        "current_records",
    ]
    assert sorted(map(tuple, summarize_import(lake).select(*columns).collect())) == [
        ("db", 1, 1, 0, 0, 0),
        ("file", 1, 0, 2, 2, 2),
        ("web", 1, 0, 1, 1, 0),
    ]


def test_small_files_are_compacted_to_one_per_date(lake, tmp_path):
    stored_files = [
        {"file_id": n, "source": "file", "process_date": DAY, "content": '[{"Age": 1}]'}
        for n in range(40)
    ]
    compacted_df = import_files(
        lake, write_stored_files(tmp_path / "old", stored_files), "file"
    )
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (40, 1)


def test_missing_folder_or_date_raises(lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        import_files(lake, str(tmp_path / "nowhere"), "db")
    with pytest.raises(FileNotFoundError, match="no snapshot of 2024-03-01"):
        rebuild_from_files(lake, write_stored_files(tmp_path / "old", []), "db", [DAY])
