"""Test that approximate and iterative results match brute-force results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybook.bank.queries import bank_quantiles_approx
from daybook.operators.dates import split_backfill_and_latest
from daybook.power.queries import power_load_quantiles_approx, power_weather_regression
from daybook.power.readings import ZONES
from daybook.power.weather import weather_regression
from daybook.repos import sketches
from daybook.repos.queries import repos_distinct_approx, repos_heavy_hitters_approx
from daybook.sources import tables
from daybook.topics.queries import topic_centrality
from tests.support.frames import assert_same_rows, read_rows, collect_rows

MISSING_VALUE_MARKERS = ("", "None", "nan")


def assert_percentiles(actual, groups, percentiles):
    """Assert that percentile estimates are within the allowed rank error.

    ``actual`` maps ``(*group, percentile)`` to ``(group size, estimate)``.
    """
    assert actual.keys() == {
        (*group, percentile) for group in groups for percentile in percentiles
    }
    for (*group, percentile), (size, estimate) in actual.items():
        values = sorted(groups[tuple(group)])
        min_rank = (percentile / 100 - 0.002) * size
        max_rank = (percentile / 100 + 0.002) * size + 1
        assert size == len(values)
        assert (
            values[max(math.floor(min_rank), 1) - 1]
            <= estimate
            <= values[min(math.ceil(max_rank), size) - 1]
        )


def test_load_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "power_consumption"):
        for zone, column in ZONES.items():
            if row[column] is not None:
                groups[zone, row["datetime"].date().replace(day=1)].append(
                    float(row[column])
                )
    actual = {
        row[:3]: row[3:]
        for row in power_load_quantiles_approx(spark, data_dir).collect()
    }
    assert_percentiles(actual, groups, (5, 25, 50, 75, 95, 99))


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "bank_snapshots"):
        for measure in ("balance", "estimated_salary"):
            if (
                row["geography"] is not None
                and row[measure] is not None
                and not math.isnan(row[measure])
            ):
                groups[row["process_date"], row["geography"], measure].append(
                    row[measure]
                )
    actual = {
        row[:4]: row[4:] for row in bank_quantiles_approx(spark, data_dir).collect()
    }
    assert_percentiles(actual, groups, (10, 25, 50, 75, 90, 99))


def extract_items_by_kind(records):
    return {
        "repositories": [row["full_name"] for row in records],
        "owners": [
            row["owner"] for row in records if row["owner"] not in MISSING_VALUE_MARKERS
        ],
        "topics": [topic for row in records for topic in row["topics"] if topic],
    }


def assert_distinct_estimates(estimates, records):
    assert len(estimates) == 3 * len({row["process_date"] for row in records})
    for day, kind, daily_count, cumulative_count in estimates:
        daily_items = extract_items_by_kind(
            [row for row in records if row["process_date"] == day]
        )[kind]
        cumulative_items = extract_items_by_kind(
            [row for row in records if row["process_date"] <= day]
        )[kind]
        assert (daily_count, cumulative_count) == pytest.approx(
            (len(set(daily_items)), len(set(cumulative_items))), rel=0.03
        )


def test_distinct_estimates(spark, data_dir):
    assert_distinct_estimates(
        repos_distinct_approx(spark, data_dir).collect(),
        read_rows(data_dir, "repo_snapshots"),
    )


def test_merges_sketches_across_runs(spark, lake, awkward_dir):
    (backfill_df, _), (latest_df, _) = split_backfill_and_latest(
        tables.repo_snapshots(spark, awkward_dir)
    )
    for snapshots_df in (latest_df, backfill_df, latest_df):
        sketches.store_distinct_sketches(lake, snapshots_df)
    assert_distinct_estimates(
        sketches.estimate_distinct_counts(lake).collect(),
        read_rows(awkward_dir, "repo_snapshots"),
    )


def assert_heavy_hitters(actual, records):
    for kind in ("topic", "owner"):
        counts = Counter(extract_items_by_kind(records)[f"{kind}s"])
        total, estimates = counts.total(), {
            row["item"]: row for row in actual if row["kind"] == kind
        }
        assert {
            item for item, count in counts.items() if count >= 0.005 * total
        } <= estimates.keys()
        for item, row in estimates.items():
            assert row["total"] == total
            assert counts[item] >= 0.004 * row["total"]
            assert abs(row["estimate"] - counts[item]) <= 0.001 * row["total"]


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(
        collect_rows(repos_heavy_hitters_approx(spark, data_dir)),
        read_rows(data_dir, "repo_snapshots"),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "string(CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END)"
    df = spark.range(0, 120_000, 1, 3).selectExpr(
        "'' AS full_name", f"{item_expr} AS owner", "array(owner) AS topics"
    )
    assert_heavy_hitters(
        collect_rows(sketches.find_heavy_hitters(df)), collect_rows(df)
    )


def test_topic_centrality(spark, data_dir):
    records = sorted(
        read_rows(data_dir, "repo_snapshots"), key=lambda row: row["fetched_at"]
    )
    topic_sets = {
        row["full_name"]: set(filter(None, row["topics"])) for row in records
    }.values()
    topics = sorted(set().union(*topic_sets))
    actual = collect_rows(topic_centrality(spark, data_dir).orderBy("topic"))
    assert [row["topic"] for row in actual] == topics
    if topics:
        incidence = np.array(
            [[topic in topic_set for topic in topics] for topic_set in topic_sets],
            dtype=float,
        )
        weights = incidence.T @ incidence * (1 - np.eye(len(topics)))
        transitions = np.where(weights.any(axis=0), weights, 1)
        teleport = np.full(len(topics), 0.15 / len(topics))
        expected = np.linalg.solve(
            np.eye(len(topics)) - 0.85 * transitions / transitions.sum(axis=0), teleport
        )
        assert [row["score"] for row in actual] == pytest.approx(expected, rel=1e-3)
        assert [row["neighbours"] for row in actual] == list(
            np.count_nonzero(weights, axis=0)
        )
        assert sum(row["score"] for row in actual) == pytest.approx(1)


def test_weather_regression(spark, data_dir):
    samples, expected = defaultdict(list), []
    for row in read_rows(data_dir, "power_consumption"):
        for zone, column in ZONES.items():
            if None not in (
                sample := [
                    1,
                    row["temperature"],
                    row["humidity"],
                    row["wind_speed"],
                    row[column],
                ]
            ):
                samples[zone, row["datetime"].hour].append(sample)
    for (zone, hour), rows in samples.items():
        features = np.array(rows, dtype=float)[:, :4]
        load = np.array(rows, dtype=float)[:, 4]
        coefficients, residual, rank, _ = np.linalg.lstsq(features, load)
        has_fit = len(rows) >= 10 and rank == 4 and np.ptp(load) > 0
        stats = (
            [*coefficients.tolist(), 1 - float(residual[0] / load.var()) / len(rows)]
            if has_fit
            else [None] * 5
        )
        names = ["intercept", "per_degree", "per_humidity", "per_wind", "r_squared"]
        expected.append(
            {
                "zone": zone,
                "hour": hour,
                "readings": len(rows),
                **dict(zip(names, stats, strict=True)),
            }
        )
    assert_same_rows(
        power_weather_regression(spark, data_dir), expected, tolerance=1e-8
    )


def test_regression_returns_nulls_without_unique_solution(spark):
    readings_df = spark.range(90).selectExpr(
        "make_timestamp_ntz(2024, 1, 1, int(id % 3), int(id div 3), 0) AS datetime",
        "id % 7 + 0.1 AS temperature",
        "if(id % 3 = 1, 3 * temperature - 0.7, id % 11) AS humidity",
        "if(id % 3 = 2, 0.3, id % 5) AS wind_speed",
        "5 + 2 * temperature - wind_speed AS power_consumption_zone1",
        "0.1 AS power_consumption_zone2",
        "if(id < 27, id, NULL) AS power_consumption_zone3",
    )
    fits_df = weather_regression(readings_df)
    assert fits_df.count() == 9
    [valid_fit] = fits_df.dropna(how="all", subset=fits_df.columns[3:]).collect()
    assert valid_fit == pytest.approx((1, 0, 30, 5, 2, 0, -1, 1))
