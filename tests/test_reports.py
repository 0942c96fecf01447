"""Test the energy, customer and repository JSON reports against hand-calculated examples."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from daybook.bank import sections
from daybook.bank.profiles import summary_stats
from daybook.plans.publishing import (
    REPORT_SPECS,
    rebuild_reports,
    build_report_documents,
    read_reports,
)
from daybook.repos import rankings
from daybook.schemas import BRONZE, CONSUMPTION, to_ddl
from daybook.sources.tables import bank_snapshots
from tests.support.frames import get_file_mtimes, create_df, collect_rows

DAY = date(2024, 3, 28)


def records(spark, source, columns, *rows):
    return create_df(
        spark,
        BRONZE[source],
        [{"process_date": DAY, **dict(zip(columns, row, strict=True))} for row in rows],
    )


def build_json_report(source, snapshots_df):
    [row] = collect_rows(build_report_documents(source, snapshots_df))
    return json.loads(row["report"])


@pytest.mark.parametrize("source", REPORT_SPECS)
def test_reports_match_declared_schema(spark, source):
    spec = REPORT_SPECS[source]
    report_df = spec.build(records(spark, source, []), []).drop("process_date")
    assert report_df.dtypes == spark.createDataFrame([], to_ddl(spec.layout)).dtypes


def test_energy_report(spark):
    readings_df = records(
        spark,
        "db",
        ["datetime", "temperature", *CONSUMPTION],
        (datetime(2017, 1, 1, 10), Decimal("5.5"), 10, 20, 30),
        (datetime(2017, 1, 1, 9), None, 30, 20, 10),
        (datetime(2017, 2, 1, 10), 12, 40, None, 20),
        (datetime(2018, 1, 1, 2, 0, 0, 5), Decimal("-1.5"), 10, 10, 10),
    )
    report = build_json_report("db", readings_df)

    assert list(report) == list(REPORT_SPECS["db"].layout)
    assert report["total_energy_all_zones"] == 150
    assert list(report["energy_distribution_percentage"].values()) == [60, 33.33, 46.67]
    assert report["temperature_statistics"] == {
        "average_celsius": 5.33,
        "max_celsius": 12,
        "min_celsius": -1.5,
    }
    assert report["average_consumption_by_month"] == {"month_1": 50, "month_2": None}
    assert list(report["average_consumption_by_hour"].items()) == [
        ("hour_2", 30),
        ("hour_9", 60),
        ("hour_10", 60),
    ]
    assert report["peak_consumption_hour"] == {"hour": 9, "average_kwh": 60}
    assert list(report["summary"].values()) == [
        4,
        2,
        "2017-01-01 09:00:00",
        "2018-01-01 02:00:00",
    ]


def test_energy_distribution_is_omitted_when_total_is_zero(spark):
    report = build_json_report(
        "db",
        records(
            spark, "db", ["datetime", *CONSUMPTION], (datetime(2017, 1, 1), 5, -5, 0)
        ),
    )
    assert REPORT_SPECS["db"].layout.keys() - report.keys() == {
        "energy_distribution_percentage"
    }
    assert report["highest_temperature_all_time"] is None


def test_customer_report(spark):
    customers_df = records(
        spark,
        "file",
        ["geography", "credit_score", "balance", "exited"],
        ("North", 700, 0.0, 1),
        ("North", 699, 100.0, 1),
        ("North", None, 200.0, 0),
        ("North", 850, None, None),
        ("East", 500, 50.025, 1),
        (None, 720, 0.0, 0),
    )
    report = build_json_report("file", customers_df)

    assert report["high_credit_score_customers"] == {
        "threshold": 700,
        "count": 3,
        "percentage": 50,
    }
    assert report["churn_analysis"] == {
        "distribution": [{"exited": True, "count": 3}, {"exited": False, "count": 2}],
        "churn_rate": 50,
    }
    assert list(report["balance_distribution"].values()) == [0, 200, 70.01, 5]
    assert [list(row.values()) for row in report["churn_by_geography"]] == [
        ["North", 4, 2, 50],
        ["East", 1, 1, 100],
    ]
    assert report["avg_age_by_geography"] == []


@pytest.mark.parametrize(
    ("balances", "mean"),
    [
        ([3.015, 1e20, -1e20], 1.01),
        ([-3.015, 1e27, -1e27], -1.01),
        ([2e7, -1.99, -1e-15, 0.01], 4999999.50),
        ([-2e7, 1.99, 1e-15, -0.01], -4999999.50),
        ([3e14, 0.0, 0.12], 100000000000000.04),
        ([float("inf"), 1.0], float("inf")),
    ],
)
def test_means_are_exact_at_any_magnitude(spark, balances, mean):
    customers_df = records(
        spark,
        "file",
        ["age", "balance"],
        *[(2**63 - 1, balance) for balance in balances],
    )
    [stats] = collect_rows(summary_stats(customers_df))
    assert (stats["avg_age"], stats["avg_balance"]) == (2.0**63, mean)


def test_summary_stats_raises_on_numeric_overflow(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        collect_rows(summary_stats(records(spark, "file", ["balance"], [1e300])))


def test_customer_section_entries_match_report_positions_and_have_unique_flags(
    spark, awkward_dir
):
    reports_df = REPORT_SPECS["file"].build(bank_snapshots(spark, awkward_dir), [])
    reports_by_date = {row["process_date"]: row for row in collect_rows(reports_df)}
    for section, data_type in REPORT_SPECS["file"].layout.items():
        if data_type.startswith("array"):
            entries = collect_rows(
                getattr(sections, f"bank_{section}")(spark, awkward_dir)
            )
            assert (
                len({(row["process_date"], row["place"]) for row in entries})
                == len(entries)
                > 0
            )
            for row in entries:
                assert (
                    reports_by_date[row["process_date"]][section][
                        row["place"] - 1
                    ].items()
                    <= row.items()
                )
    activity_rows = collect_rows(sections.bank_active_vs_inactive(spark, awkward_dir))
    assert len({(row["process_date"], row["flag"]) for row in activity_rows}) == len(
        activity_rows
    )


def test_repository_report(spark):
    repositories_df = records(
        spark,
        "web",
        ["full_name", "stars", "updated_at", "topics"],
        ("a/x", 1000, None, list("abcdefghijkl")),
        ("a/y", 500, "2024-03-28T01:00:00Z", ["l", ""]),
        ("b/z", 800, "2024-03-27T23:59:59Z", []),
        ("c/w", 0, "2024-03-28T02:00:00Z", []),
    )
    report = build_json_report("web", repositories_df)

    assert [row["full_name"] for row in report["top_10_most_starred"]] == [
        "a/x",
        "b/z",
        "a/y",
    ]
    assert [row["full_name"] for row in report["top_10_most_recent"]] == [
        "c/w",
        "a/y",
        "b/z",
    ]
    scores = [
        (row["full_name"], row["trending_score"]) for row in report["top_10_trending"]
    ]
    assert scores == [("a/y", 70), ("b/z", 68)]
    assert "".join(row["topic"] for row in report["top_10_topics"]) == "labcdefghi"
    assert report["summary_stats"]["unique_topics"] == 10
    assert rankings.summary_stats(repositories_df).select(
        "unique_topics", "distinct_topics"
    ).first() == (10, 12)


def test_rebuild_overwrites_reports_in_date_range_without_modifying_bronze(spark, lake):
    def get_customer_counts_by_day():
        reports = collect_rows(read_reports(lake, "file"))
        return {
            row["process_date"].day: row["summary_stats"]["total_customers"]
            for row in reports
        }

    snapshots_df = create_df(
        spark,
        BRONZE["file"],
        [{"process_date": date(2024, 3, day)} for day in (1, 2, 3)],
    )
    rebuild_reports(lake, "file", snapshots_df, last=date(2024, 3, 2))
    assert get_customer_counts_by_day() == {1: 1, 2: 1}

    lake.bronze("file").replace(snapshots_df.union(snapshots_df))
    bronze_mtimes = get_file_mtimes(lake.path("bronze"))
    rebuild_reports(lake, "file", first=date(2024, 3, 2))
    assert get_customer_counts_by_day() == {1: 1, 2: 2, 3: 2}
    assert get_file_mtimes(lake.path("bronze")) == bronze_mtimes
