"""Test the physical plan properties that determine whether queries scale on a cluster."""

import re

import pytest

from daybook.bank.report import customer_report
from daybook.plans.publishing import REPORT_SPECS
from daybook.power.csv_lines import validate_lines
from daybook.power.report import energy_report
from daybook.registry import discover_queries
from daybook.repos.report import repository_report
from daybook.sources import tables
from daybook.web.extraction import extract_repositories
from tests.support.frames import get_physical_plan

SECTION_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.endswith(".sections")
}


@pytest.mark.parametrize("name", SECTION_QUERIES)
def test_sections_avoid_python_udfs_and_non_equi_joins(spark, sample_dir, name):
    plan = get_physical_plan(SECTION_QUERIES[name](spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("power_highest_temperature_all_time", ["temperature"]),
        ("bank_churn_by_geography", ["process_date", "geography", "exited"]),
        ("repos_top_10_topics", ["topics", "process_date"]),
        ("repos_star_growth", ["full_name", "stars", "fetched_at", "process_date"]),
        ("web_card_fields", ["page_id", "html"]),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, name, columns):
    [scanned_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(discover_queries()[name](spark, sample_dir)),
    )
    assert re.findall(r"(\w+)#", scanned_columns) == columns


@pytest.mark.parametrize(
    "name",
    [
        "repos_top_10_most_starred",
        "repos_top_10_trending",
        "repos_star_growth",
        "bank_snapshot_changes",
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(discover_queries()[name](spark, sample_dir)),
    )


def test_energy_and_customer_reports_scan_once(spark, sample_dir):
    readings_df = tables.power_consumption(spark, sample_dir).selectExpr(
        "*", "date(datetime) AS process_date"
    )
    for report_df in (
        energy_report(readings_df),
        customer_report(tables.bank_snapshots(spark, sample_dir)),
    ):
        plan = get_physical_plan(report_df)
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_repository_report_scans_five_times(spark, sample_dir):
    snapshots_df = tables.repo_snapshots(spark, sample_dir)
    report_df = repository_report(snapshots_df)
    report_df.collect()
    assert (
        get_physical_plan(report_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 5
    )
    assert "description" not in REPORT_SPECS["web"].rescanned(snapshots_df).columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("repos_top_10_most_starred", "GreaterThan(stars,0)"),
        ("repos_top_10_trending", "GreaterThan(stars,0)"),
        ("repos_top_10_most_recent", "Not(In(updated_at"),
        ("repos_language_profile", "Not(In(language"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert (
        pushed
        in get_physical_plan(discover_queries()[name](spark, sample_dir)).partition(
            "PushedFilters"
        )[2]
    )


def test_text_is_parsed_once_despite_downstream_filters(spark, sample_dir):
    valid_df = validate_lines(tables.power_csv_lines(spark, sample_dir)).filter(
        "reason IS NULL"
    )
    assert get_physical_plan(valid_df).count("regexp_extract_all") == 1
    assert (
        get_physical_plan(
            extract_repositories(tables.listing_pages(spark, sample_dir))
        ).count("MapInArrow")
        == 1
    )
    json_format_count = 2
    assert (
        get_physical_plan(
            discover_queries()["bronze_field_inventory"](spark, sample_dir)
        ).count("from_json")
        == json_format_count
    )
