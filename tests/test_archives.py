"""Test customer archive extraction against the reference implementation."""

from datetime import date
from importlib.resources import files
from daybook.bank.queries import bank_csv_infer_types
from daybook.plans.queries import bank_daily_report
from daybook.schemas import ARCHIVE
from tests.support import plain
from tests.support.frames import assert_same_rows, read_rows, run_sql

DAY = date(2024, 3, 1)


def test_report_from_archives(spark, data_dir):
    records = plain.extract_archive_customers(read_rows(data_dir, "bank_archives"))
    sql = files("daybook.plans").joinpath("sql/bank_silver_rebuild.sql").read_text()
    assert_same_rows(
        bank_daily_report(spark, data_dir), run_sql(sql, bank_snapshots=records)
    )


def infer_narrowest_type(values):
    if values and all(plain.integer(value) is not None for value in values):
        return "bigint"
    return (
        "double"
        if values and all(map(plain.NUMBER_PATTERN.fullmatch, values))
        else "string"
    )


def test_inferred_types(spark, data_dir):
    expected = []
    for archive in read_rows(data_dir, "bank_archives"):
        header, *records = plain.read_archive(archive)[1] or [[]]
        for index, name in enumerate(header):
            values = [
                record[index]
                for record in records
                if index < len(record) and record[index]
            ]
            expected.append(
                {
                    "archive_id": archive["archive_id"],
                    "column_no": index + 1,
                    "column_name": name,
                    "inferred_type": infer_narrowest_type(values),
                    "filled": len(values),
                    "empty": len(records) - len(values),
                }
            )
    assert_same_rows(bank_csv_infer_types(spark, data_dir), expected)
