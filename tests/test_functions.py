"""Test scalar expressions against known inputs and outputs."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest

from daybook.functions import delimited, numbers, times
from daybook.functions.sql import literal
from daybook.repos.cleaning import clean_repositories
from tests.support.frames import apply_column_function, create_df, collect_rows


def assert_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_sql_literals_preserve_special_characters(spark):
    strings = [
        "it's",
        "back\\slash\\",
        '"',
        "${spark.app.name}",
        "\\u0041",
        "%_\\%",
        "line\nbreak",
        "'; --",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


def test_ratios_are_rounded_once_and_half_away_from_zero(spark):
    randint = random.Random(3).randint
    pairs = [
        (1005, 1000),
        (-1005, 1000),
        (2675, 1000),
        (5 * 10**15 - 1, 10**18),
        (1, 3),
        (0, 7),
    ]
    pairs += [(randint(-(10**9), 10**9), randint(1, 400)) for _ in range(300)]
    pairs_df = create_df(
        spark, {"n": "bigint", "d": "bigint"}, [{"n": n, "d": d} for n, d in pairs]
    )
    for row in collect_rows(
        pairs_df.selectExpr("*", f"{numbers.rounded_ratio('n', 'd', 2)} AS ratio")
    ):
        hundredths = int(abs(Fraction(row["n"], row["d"])) * 100 + Fraction(1, 2))
        assert row["ratio"] == (hundredths if row["n"] >= 0 else -hundredths) / 100, row


def test_ratios_handle_zero_denominator_and_large_values(spark):
    assert_function_results(
        spark,
        lambda value: numbers.rounded_ratio(f"{2**62}L", value, 2),
        {0: None, 1: 2.0**62},
        "bigint",
    )


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "12d", "12,5", "NaN", "Infinity", "0x10", "٣", ".", None]
    )
    assert_function_results(
        spark,
        numbers.parse_integer,
        {"+7": 7, "-007": -7, "1.0": None, str(2**63): None, **invalid_cases},
    )
    assert_function_results(
        spark,
        numbers.parse_double,
        {"1.": 1.0, "-.5E+2": -50.0, "1e999": None, **invalid_cases},
    )
    decimal_cases = {
        "1.005": Decimal("1.01"),
        "-1005e-3": Decimal("-1.01"),
        "99.995": None,
        "1e999999999": None,
    }
    decimal_cases |= {
        "1e-999999999": 0,
        "0e99999": 0,
        "1e-10000": 0,
        "25e-00001": Decimal("2.5"),
    }
    assert_function_results(
        spark,
        partial(numbers.parse_decimal, data_type="decimal(4,2)"),
        {**decimal_cases, **invalid_cases},
    )


def test_invalid_or_incomplete_timestamps_parse_to_null(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_function_results(
        spark,
        partial(times.parse_formatted_time, time_formats=[times.SQL_TIMESTAMP_FORMAT]),
        cases,
    )


def test_parses_multiple_timestamp_formats(spark):
    cases = {
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "03/04/2024 00:00": datetime(2024, 3, 4),
    }
    cases |= {
        "04.03.2024": datetime(2024, 3, 4),
        **dict.fromkeys(["13/1/2024 0:00", "1/1/2024 0:0", "04x03x2024"]),
    }
    assert_function_results(
        spark,
        partial(
            times.parse_formatted_time, time_formats=["M/d/yyyy H:mm", "dd.MM.yyyy"]
        ),
        cases,
    )
    for unsupported_format in ("MMM d yyyy", "yy-MM-dd", "HH:mm"):
        with pytest.raises(ValueError, match=unsupported_format):
            times.parse_formatted_time("value", [unsupported_format])


def test_timestamp_ntz_functions_ignore_session_time_zone(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30, 1, 500)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59)
    hour_cases = {
        dst_gap: datetime(2024, 3, 10, 2),
        pre_epoch: datetime(1969, 12, 31, 23),
    }
    assert_function_results(
        spark,
        lambda column: times.epoch_to_timestamp("HOUR", times.epoch_hour(column)),
        hour_cases,
        "timestamp_ntz",
    )
    assert_function_results(
        spark,
        times.clock_text,
        {dst_gap: "2024-03-10 02:30:01", pre_epoch: "1969-12-31 23:59:59"},
        "timestamp_ntz",
    )


def test_splits_and_unquotes_fields_of_any_length(spark):
    def parse_fields(column):
        return f"transform({delimited.split_fields(column, ',')}, field -> {delimited.unquote('field')})"

    long_line = '"' + 'x"",' * 100_000 + '",end'
    cases = {
        "": [""],
        ",a,": ["", "a", ""],
        '"a,""b""",5" disk': ['a,"b"', '5" disk'],
        long_line: ['x",' * 100_000, "end"],
    }
    assert_function_results(spark, parse_fields, cases)


def test_cleaning_parses_topics_and_stars_from_strings(spark):
    schema = dict.fromkeys(["0", "name", "language", "topics", "stars"], "string")
    raw_rows = [
        ("1", "None", "None", "['a', \"b\", '']", "12.9"),
        ("2", None, "nano", "[__import__('os')]", "1k"),
        ("3", "x", None, "a,b", "-3"),
    ]
    cleaned_df = clean_repositories(
        create_df(
            spark, schema, [dict(zip(schema, row, strict=True)) for row in raw_rows]
        )
    )
    assert collect_rows(cleaned_df) == [
        {"name": "None", "language": "", "topics": ["a", "b"], "stars": 12},
        {"name": None, "language": "nano", "topics": [], "stars": 0},
        {"name": "x", "language": "", "topics": [], "stars": -3},
    ]
