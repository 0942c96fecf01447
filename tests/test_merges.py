"""Test that merge jobs produce the same table after reruns, out-of-order batches and failures."""

import os
from importlib.resources import files

import pytest
from pyspark.sql.functions import col

from daybook import cli
from daybook.bank.history import current_customers, merge_customers
from daybook.plans.incremental import (
    increments_table,
    land_new_readings,
    summarize_increments,
)
from daybook.power.loading import (
    line_quarantine_table,
    merge_readings,
    readings_table,
    seed_readings,
    store_readings,
)
from daybook.power.queries import power_seed_load, power_upsert_readings
from daybook.repos.history import catalog, merge_catalog
from daybook.schemas import MEASURES, READING
from daybook.sources import tables
from daybook.sources.deliveries import read_delivered_lines
from daybook.sources.listing import list_files
from tests.support import plain
from tests.support.awkward import DAYS
from tests.support.frames import (
    assert_same_rows,
    with_failing_column,
    get_file_mtimes,
    read_rows,
    collect_rows,
    run_sql,
    setting,
)

# Batches are out of order, and both the latest date and an older date appear twice.
BATCHES = [DAYS[3:], DAYS[:2], [DAYS[0], DAYS[2], DAYS[5]]]


def get_measures(row):
    return {name: row[name] for name in MEASURES}


def test_seed_keeps_first_valid_line_per_timestamp(spark, data_dir):
    valid_lines = plain.parse_valid_lines(read_rows(data_dir, "power_csv_lines"))
    loaded_rows = collect_rows(power_seed_load(spark, data_dir))

    expected = {line["datetime"]: get_measures(line) for line in reversed(valid_lines)}
    assert {row["datetime"]: get_measures(row) for row in loaded_rows} == expected
    assert (
        len({row["id"] for row in loaded_rows if row["id"] > 0})
        == len(loaded_rows)
        == len(expected)
    )


def test_seed_rerun_loads_or_quarantines_each_line_once(spark, lake, awkward_dir):
    lines_df = tables.power_csv_lines(spark, awkward_dir)
    loaded_rows = collect_rows(seed_readings(lake, lines_df))
    assert_same_rows(seed_readings(lake, lines_df), loaded_rows)

    rejected_rows = collect_rows(line_quarantine_table(lake).read())
    assert (
        len(loaded_rows) + len(rejected_rows) == lines_df.filter("line_no != 1").count()
    )
    assert len({row["reason"] for row in rejected_rows}) == 6


def test_upsert_keeps_last_valid_line_per_timestamp(spark, data_dir):
    originals = {
        row["datetime"]: row for row in read_rows(data_dir, "power_consumption")
    }
    latest_lines = {
        line["datetime"]: line
        for line in plain.parse_valid_lines(read_rows(data_dir, "power_csv_lines"))
    }
    expected = originals | latest_lines
    max_id = max((row["id"] for row in originals.values()), default=0)
    merged_rows = collect_rows(power_upsert_readings(spark, data_dir))

    assert sorted(row["datetime"] for row in merged_rows) == sorted(expected)
    assert len({row["id"] for row in merged_rows}) == len(merged_rows)
    for row in merged_rows:
        assert get_measures(row) == get_measures(expected[row["datetime"]])
        if original := originals.get(row["datetime"]):
            assert row["id"] == row["original_id"] == original["id"]
            assert row["action"] == (
                "unchanged"
                if get_measures(row) == get_measures(original)
                else "updated"
            )
        else:
            assert (row["action"], row["original_id"]) == ("inserted", None)
            assert row["id"] > max_id


def test_merge_readings_is_idempotent_and_atomic(spark, lake, awkward_dir):
    lines_df = tables.power_csv_lines(spark, awkward_dir)
    store_readings(lake, tables.power_consumption(spark, awkward_dir))
    first_run_rows = collect_rows(merge_readings(lake, lines_df).select(*READING))
    rejected_count = line_quarantine_table(lake).read().count()

    with pytest.raises(Exception, match="staged failure"):
        merge_readings(lake, with_failing_column(lines_df, "line"))
    assert_same_rows(readings_table(lake).read().select(*READING), first_run_rows)

    rerun_df = merge_readings(lake, lines_df)
    assert_same_rows(rerun_df.select(*READING), first_run_rows)
    assert rerun_df.filter("action != 'unchanged'").isEmpty()
    assert line_quarantine_table(lake).read().count() == rejected_count > 0


def test_customer_snapshots_merge_in_any_order(spark, lake, awkward_dir):
    snapshots_df = tables.bank_snapshots(spark, awkward_dir)
    for dates in BATCHES:
        merge_customers(
            lake, snapshots_df.filter(col("process_date").isin(dates)), dates
        )
    with pytest.raises(Exception, match="staged failure"):
        merge_customers(lake, with_failing_column(snapshots_df, "age"), DAYS)

    sql = files("daybook.bank").joinpath("sql/bank_current_upsert.sql").read_text()
    assert_same_rows(current_customers(lake), run_sql(sql, awkward_dir))
    assert (
        lake.quarantine("customers").read().count()
        == snapshots_df.filter("customer_id IS NULL").count()
    )


def test_repository_snapshots_merge_in_any_order(spark, lake, awkward_dir):
    snapshots_df = tables.repo_snapshots(spark, awkward_dir)
    for dates in BATCHES:
        merge_catalog(lake, snapshots_df.filter(col("process_date").isin(dates)))
    with pytest.raises(Exception, match="staged failure"):
        merge_catalog(lake, with_failing_column(snapshots_df, "stars"))

    sql = files("daybook.repos").joinpath("sql/repos_catalog_upsert.sql").read_text()
    assert_same_rows(catalog(lake), run_sql(sql, awkward_dir))


def test_incremental_runs_load_each_reading_exactly_once(spark, lake, awkward_dir):
    readings_df = tables.power_consumption(spark, awkward_dir)
    land_new_readings(lake, readings_df.filter("false"))
    land_new_readings(lake, readings_df.filter("id <= -7"))
    with pytest.raises(Exception, match="staged failure"):
        land_new_readings(lake, with_failing_column(readings_df, "humidity"))
    land_new_readings(lake, readings_df)
    land_new_readings(lake, readings_df)

    assert_same_rows(
        increments_table(lake).read().drop("run_no"), collect_rows(readings_df)
    )
    assert {
        (row["run_no"], row["last_id"] <= -7)
        for row in collect_rows(summarize_increments(lake))
    } == {(2, True), (3, False)}


def test_folder_load_seeds_then_upserts_readings(lake, tmp_path):
    folder = tmp_path / "meter"
    folder.mkdir()

    def write_and_load(name, text, mtime):
        (folder / name).write_bytes(text.encode())
        os.utime(folder / name, (mtime, mtime))
        cli.main(["load", "--lake", lake.root, "--folder", str(folder)])
        return {
            row["datetime"].day: row["temperature"]
            for row in collect_rows(readings_table(lake).read())
        }

    assert write_and_load(
        "b.csv", "Time\r\n2024-03-01 00:00:00,1,,,,,,,\r\n\r\n", mtime=60
    ) == {1: 1}
    assert write_and_load(
        "a.csv", "Time\n2024-03-01 00:00:00,2,,,,,,,\n2024-03-02 00:00:00,3,,,,,,,", 120
    ) == {1: 2, 2: 3}
    [blank_line] = collect_rows(line_quarantine_table(lake).read())
    assert (
        blank_line["file_name"],
        blank_line["line_no"],
        str(blank_line["received_at"]),
    ) == ("b.csv", 3, "1970-01-01 00:01:00")


def test_folder_load_is_idempotent(lake, tmp_path):
    folder = tmp_path / "meter"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "Time\n1/2/2017 0:00,1,,,,,,,\n2017-01-02 00:00:00,2,,,,,,,\n13/1/2017 0:00,3,,,,,,,"
    )
    (folder / "_b.csv").write_text("Time\n")
    load_args = [
        "load",
        "--lake",
        lake.root,
        "--folder",
        str(folder),
        "--time-format",
        "M/d/yyyy H:mm",
    ]
    cli.main([*load_args, "--time-format", "yyyy-MM-dd HH:mm:ss"])
    mtimes_before = get_file_mtimes(lake.root)
    cli.main(load_args)

    assert get_file_mtimes(lake.root) == mtimes_before
    [reading] = collect_rows(readings_table(lake).read())
    assert (str(reading["datetime"]), reading["temperature"]) == (
        "2017-01-02 00:00:00",
        1,
    )
    reasons = {
        row["line_no"]: row["reason"]
        for row in collect_rows(line_quarantine_table(lake).read())
    }
    assert reasons == {3: "datetime_repeated", 4: "datetime_invalid"}
    assert {
        row["reason"]
        for row in collect_rows(lake.table("meter_files", "load_no").read())
    } == {None, "hidden_name"}


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "".join(f"{line_no}\r\n" for line_no in range(1, 3001))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines_df = read_delivered_lines(
            spark,
            str(tmp_path),
            [list_files(spark, [str(tmp_path)]).first().uri],
            above=10,
        )
        assert (
            lines_df.filter("line = string(line_no) AND line_id = line_no + 10").count()
            == 3000
        )
