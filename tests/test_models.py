"""Test that models beat their baselines on holdout data, avoid data leakage and handle edge-case or empty input."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from daybook.bank import models as bank
from daybook.power.forecast import backtest_load
from daybook.repos import models as repos
from daybook.repos.models import backtest_stars, predict_languages
from daybook.repos.themes import NO_THEME, assign_themes, theme_shares
from daybook.schemas import CONSUMPTION, CUSTOMER_SNAPSHOT, REPOSITORY_SNAPSHOT
from daybook.sources import tables
from tests.support.frames import (
    assert_same_rows,
    create_df,
    read_rows,
    collect_rows,
    run_sql,
)


def get_latest_customers(data_dir):
    records = sorted(
        read_rows(data_dir, "bank_snapshots"),
        key=lambda row: (row["process_date"], row["record_id"]),
    )
    return {
        row["customer_id"]: row for row in records if row["customer_id"] is not None
    }


def filter_complete_cases(customers, features):
    return [
        row
        for row in customers
        if all(row[name] is not None and math.isfinite(row[name]) for name in features)
    ]


def standardise_features(customers, features):
    values = np.array(
        [[row[name] for name in features] for row in customers], dtype=float
    )
    return (values - values.mean(axis=0)) / values.std(axis=0)


def compute_mean_absolute_error(rows, predicted_col, actual_col):
    return np.mean(
        [
            abs(row[predicted_col] - row[actual_col])
            for row in rows
            if row[actual_col] is not None
        ]
    )


def test_churn_model_meets_holdout_auc_without_leakage(spark, lake, sample_dir):
    snapshots_df = tables.bank_snapshots(spark, sample_dir)
    scores_df = bank.predict_churn(lake, snapshots_df)
    holdout_rows = [row for row in collect_rows(scores_df) if row["held_out"]]
    churned_scores, retained_scores = (
        [row["churn_probability"] for row in holdout_rows if row["label"] == label]
        for label in (1, 0)
    )
    auc = np.mean(np.greater.outer(churned_scores, retained_scores))

    assert auc > 0.7
    assert lake.table(
        "churn_model_quality"
    ).read().first().area_under_roc == pytest.approx(auc, abs=0.005)

    flipped_labels_df = snapshots_df.withColumn(
        "exited", expr("if(customer_id % 5 = 0, 1 - exited, exited)")
    )
    assert_same_rows(
        bank.predict_churn(lake, flipped_labels_df).drop("label"),
        collect_rows(scores_df.drop("label")),
        tolerance=1e-9,
    )


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_customer_gets_a_churn_score(spark, lake, data_dir):
    scores = collect_rows(
        bank.predict_churn(lake, tables.bank_snapshots(spark, data_dir))
    )
    customers = get_latest_customers(data_dir)
    labels = {
        customer_id: row["exited"] if row["exited"] in (0, 1) else None
        for customer_id, row in customers.items()
    }
    assert {row["customer_id"]: row["label"] for row in scores} == labels
    assert all(0 <= row["churn_probability"] <= 1 for row in scores)
    assert all(row["held_out"] == (row["customer_id"] % 5 == 0) for row in scores)


def test_churn_odds_ratios_match_reference_logistic_regression(spark, data_dir):
    labelled_rows = [
        row
        for row in get_latest_customers(data_dir).values()
        if row["exited"] in (0, 1)
    ]
    customers = filter_complete_cases(labelled_rows, bank.ODDS_FEATURES)
    expected = []
    if customers:
        design_matrix = np.column_stack(
            [
                np.ones(len(customers)),
                standardise_features(customers, bank.ODDS_FEATURES),
            ]
        )
        labels = np.array([row["exited"] for row in customers])
        weights = np.zeros(8)
        l2_penalty = np.diag([0] + [0.01] * 7)
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design_matrix @ weights))
            hessian = (
                design_matrix.T * (probs * (1 - probs)) @ design_matrix / len(labels)
                + l2_penalty
            )
            weights -= np.linalg.solve(
                hessian,
                design_matrix.T @ (probs - labels) / len(labels) + l2_penalty @ weights,
            )
        terms = zip(["intercept", *bank.ODDS_FEATURES], weights, strict=True)
        expected = [
            {"term": term, "customers": len(labels), "odds_ratio": math.exp(weight)}
            for term, weight in terms
        ]
    assert_same_rows(
        bank.compute_churn_odds_ratios(tables.bank_snapshots(spark, data_dir)),
        expected,
        tolerance=1e-3,
    )


def test_odds_ratios_are_empty_without_churned_customers(spark, sample_dir):
    assert bank.compute_churn_odds_ratios(
        tables.bank_snapshots(spark, sample_dir).withColumn("exited", lit(0))
    ).isEmpty()


def test_segments_are_compact_with_correct_centroid_distances(spark, lake, data_dir):
    customers = filter_complete_cases(
        get_latest_customers(data_dir).values(), bank.SEGMENT_FEATURES
    )
    assignments = collect_rows(
        bank.segment_customers(lake, tables.bank_snapshots(spark, data_dir))
    )
    assignments_by_id = {row["customer_id"]: row for row in assignments}
    segments = np.array(
        [assignments_by_id[row["customer_id"]]["segment"] for row in customers]
    )
    segment_sizes = {
        row["segment"]: row["customers"]
        for row in collect_rows(lake.table("customer_segments").read())
    }
    assert len(assignments) == len(customers)
    assert segment_sizes == Counter(segments)
    if customers:
        points = standardise_features(customers, bank.SEGMENT_FEATURES)
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = np.linalg.norm(points - centroids[segments], axis=1)
        assert [
            assignments_by_id[row["customer_id"]]["distance"] for row in customers
        ] == pytest.approx(distances)
        assert (
            np.mean(
                np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
                == segments
            )
            >= 0.95
        )
        assert (distances**2).sum() <= 0.7 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_customers_with_identical_features_share_a_segment(spark, lake, kinds):
    defaults = {
        "process_date": date(2024, 1, 1),
        **dict.fromkeys(bank.SEGMENT_FEATURES, 1),
    }
    rows = [
        {"record_id": n, "customer_id": n, **defaults, "age": n % kinds}
        for n in range(6)
    ]
    assignments = collect_rows(
        bank.segment_customers(lake, create_df(spark, CUSTOMER_SNAPSHOT, rows))
    )
    assert (
        len({(row["customer_id"] % kinds, row["segment"]) for row in assignments})
        == kinds
    )
    assert [row["distance"] for row in assignments] == pytest.approx([0] * 6)


def test_load_forecast_beats_hourly_mean_baseline(spark, lake, sample_dir):
    readings_df = tables.power_consumption(spark, sample_dir)
    forecasts_df = backtest_load(lake, readings_df)
    rows = collect_rows(forecasts_df)
    holdout_start = min(row["datetime"] for row in rows)
    assert (
        max(row["datetime"] for row in rows).date() - holdout_start.date()
    ).days == 27

    zone_metrics = lake.table("load_forecast_errors").read().orderBy("zone").collect()
    for metrics, column in zip(zone_metrics, CONSUMPTION, strict=True):
        hourly_mean_sql = f"avg({column}) FILTER (datetime < '{holdout_start}') OVER (PARTITION BY hour(datetime))"
        abs_errors_sql = f"SELECT abs({column} - {hourly_mean_sql}) AS miss FROM power_consumption QUALIFY datetime >= '{holdout_start}'"
        [baseline] = run_sql(
            f"SELECT avg(miss) AS error FROM ({abs_errors_sql})", sample_dir
        )
        mae = compute_mean_absolute_error(
            [row for row in rows if row["zone"] == metrics.zone],
            "predicted_kwh",
            "actual_kwh",
        )
        assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
            (mae, baseline["error"])
        )
        assert mae <= 0.8 * baseline["error"]

    perturbed_df = readings_df.withColumns(
        {
            name: expr(f"if(datetime < '{holdout_start}', {name}, 1)")
            for name in CONSUMPTION
        }
    )
    assert_same_rows(
        backtest_load(lake, perturbed_df).drop("actual_kwh"),
        collect_rows(forecasts_df.drop("actual_kwh")),
        1e-9,
    )


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_load_forecast_is_null_only_for_a_zone_without_history(spark, lake, data_dir):
    null_columns = {
        name: expr(f"nullif({name}, {name})")
        for name in ("humidity", "power_consumption_zone2")
    }
    for row in collect_rows(
        backtest_load(
            lake, tables.power_consumption(spark, data_dir).withColumns(null_columns)
        )
    ):
        assert (
            row["predicted_kwh"] is None
            if row["zone"] == 2
            else math.isfinite(row["predicted_kwh"])
        )


def test_language_model_beats_majority_class_baseline(spark, lake, sample_dir):
    snapshots_df = tables.repo_snapshots(spark, sample_dir)
    predictions_df = predict_languages(lake, snapshots_df)
    labelled_rows = [
        row for row in collect_rows(predictions_df) if row["known_language"]
    ]
    [(majority_class, _)] = Counter(
        row["known_language"] for row in labelled_rows if not row["held_out"]
    ).most_common(1)
    accuracy = np.mean(
        [
            row["known_language"] == row["predicted_language"]
            for row in labelled_rows
            if row["held_out"]
        ]
    )
    baseline = np.mean(
        [
            row["known_language"] == majority_class
            for row in labelled_rows
            if row["held_out"]
        ]
    )

    assert accuracy >= baseline + 0.2
    assert lake.table("language_model_quality").read().first()[1:] == pytest.approx(
        (accuracy, baseline)
    )

    perturbed_df = snapshots_df.withColumn(
        "language", expr("if(length(full_name) % 5 = 0, 'Other', language)")
    )
    expected = collect_rows(predictions_df.drop("known_language"))
    assert_same_rows(
        predict_languages(lake, perturbed_df).drop("known_language"), expected
    )


@pytest.mark.parametrize("language", ["language", "'Only'", "'nan'"])
def test_predicted_languages_come_from_training_labels(
    spark, lake, awkward_dir, language
):
    snapshots_df = tables.repo_snapshots(spark, awkward_dir).withColumn(
        "language", expr(language)
    )
    rows = collect_rows(predict_languages(lake, snapshots_df))
    training_labels = {row["known_language"] for row in rows if not row["held_out"]} - {
        None
    }
    assert len(rows) == snapshots_df.select("full_name").distinct().count()
    assert {row["predicted_language"] for row in rows} <= (training_labels or {None})


def test_star_forecast_covers_repositories_with_a_history(spark, lake, data_dir):
    sql = """
        WITH days AS (
            SELECT *, process_date < (SELECT max(process_date) - 6 FROM repo_snapshots) AS past
            FROM repo_snapshots WHERE stars > 0
            QUALIFY row_number() OVER (PARTITION BY full_name, process_date ORDER BY fetched_at DESC) = 1
        ), known AS (
            SELECT full_name, max_by(stars, process_date) AS last_known_stars
            FROM days WHERE past GROUP BY ALL HAVING count(*) >= 2
        )
        SELECT full_name, process_date, stars AS actual_stars, last_known_stars
        FROM days JOIN known USING (full_name) WHERE NOT past"""
    rows = collect_rows(backtest_stars(lake, tables.repo_snapshots(spark, data_dir)))
    assert all(0 <= row.pop("predicted_stars") < math.inf for row in rows)
    assert_same_rows(rows, run_sql(sql, data_dir))


def test_star_forecast_beats_last_value_baseline(spark, lake, sample_dir):
    snapshots_df = tables.repo_snapshots(spark, sample_dir)
    forecasts_df = backtest_stars(lake, snapshots_df)
    rows = collect_rows(forecasts_df)
    errors = [
        compute_mean_absolute_error(rows, column, "actual_stars")
        for column in ("predicted_stars", "last_known_stars")
    ]
    assert errors[0] <= 0.5 * errors[1]
    assert list(lake.table("star_forecast_errors").read().first()[1:]) == pytest.approx(
        errors
    )

    holdout_start = min(row["process_date"] for row in rows)
    perturbed_df = snapshots_df.withColumn(
        "stars", expr(f"if(process_date < '{holdout_start}', stars, stars * 3)")
    )
    assert_same_rows(
        backtest_stars(lake, perturbed_df).drop("actual_stars"),
        collect_rows(forecasts_df.drop("actual_stars")),
    )


def test_recovers_synthetic_themes(spark):
    rng = random.Random(4)
    subjects = ["cook", "sail", "knit"]
    descriptions = [
        "A tool for " + " ".join(f"{subject}{n}" for n in rng.sample(range(40), 8))
        for subject in subjects * 100
    ]
    rows = [
        {
            "full_name": str(n),
            "process_date": date(2024, 1, 1),
            "fetched_at": "",
            "topics": [],
            "description": text,
        }
        for n, text in enumerate([*descriptions, None, "nan", "?!"])
    ]
    shares = collect_rows(
        theme_shares(create_df(spark, REPOSITORY_SNAPSHOT, rows), themes=3)
    )
    actual = {
        frozenset(word[:4] for word in row["terms"].split()): row[
            "projects_without_topics"
        ]
        for row in shares
    }
    assert actual == {
        frozenset(): 3,
        **{frozenset([subject]): 100 for subject in subjects},
    }


def test_theme_shares_cover_all_listed_repositories(spark, data_dir):
    listings = {
        (row["full_name"], row["process_date"])
        for row in read_rows(data_dir, "repo_snapshots")
    }
    expected_counts = Counter(day for _, day in listings)
    actual_counts = Counter()
    for row in collect_rows(theme_shares(tables.repo_snapshots(spark, data_dir))):
        actual_counts[row["process_date"]] += row["projects"]
        assert row["share_percent"] == pytest.approx(
            100 * row["projects"] / expected_counts[row["process_date"]]
        )
        assert (row["theme"] == NO_THEME) == (row["terms"] == "")
    assert actual_counts == expected_counts


def test_duplicate_descriptions_form_a_single_theme(spark):
    rows = [
        {
            "full_name": str(n),
            "process_date": date(2024, 1, 1),
            "fetched_at": "",
            "description": "parser" * (n < 3),
        }
        for n in range(40)
    ]
    shares_df = theme_shares(create_df(spark, REPOSITORY_SNAPSHOT, rows))
    assert {row["terms"]: row["projects"] for row in collect_rows(shares_df)} == {
        "parser": 3,
        "": 37,
    }


def test_theme_vocabulary_includes_rare_and_frequent_terms(spark):
    common_text = " ".join(f"common{n}" for n in range(10_000))
    descriptions = [common_text] * 3 + ["rare words"] * 2 + ["unheard"]
    rows = [
        {"full_name": str(n), "description": text}
        for n, text in enumerate(descriptions)
    ]
    themes_df = assign_themes(create_df(spark, REPOSITORY_SNAPSHOT, rows), themes=3)
    terms_by_repo = {row["full_name"]: row["terms"] for row in collect_rows(themes_df)}
    assert (len(terms_by_repo), terms_by_repo["3"], terms_by_repo["5"]) == (
        6,
        "rare words",
        "unheard",
    )


def test_language_model_supports_high_cardinality_labels(spark, lake):
    # Five-character names fall in the holdout set.
    rows = [
        {
            "full_name": f"{n:04}{suffix}",
            "fetched_at": "",
            "language": f"L{n}",
            "topics": [f"t{n}"],
        }
        for n in range(1200)
        for suffix in ("", "h", "aa", "bb")[: 4 if n < 1000 else 2]
    ]
    predictions_df = predict_languages(
        lake, create_df(spark, REPOSITORY_SNAPSHOT, rows)
    )
    assert (
        predictions_df.filter(
            "held_out AND predicted_language = known_language"
        ).count()
        == 1200
    )


@pytest.mark.parametrize("broadcast_votes", [0, 20, 10_000])
def test_language_scores_are_aggregated_in_bounded_partitions(
    spark, monkeypatch, broadcast_votes
):
    monkeypatch.setattr(repos, "_BROADCAST_VOTES", broadcast_votes)
    monkeypatch.setattr(repos, "_SCORES_PER_TASK", 2000)
    terms_sql = "array('everywhere', concat('t', id % 20), 'unknown') AS terms"
    repositories_df = spark.range(2000).selectExpr("string(id) AS full_name", terms_sql)
    model_df = spark.range(20).selectExpr(
        "explode(array('everywhere', concat('t', id))) AS term",
        "struct(string(id) AS language, 1000 * id AS prior, id + 1 AS evidence) AS vote",
    )

    rows = collect_rows(
        repos._score_languages(repositories_df, model_df, 20).withColumn(
            "task", spark_partition_id()
        )
    )

    assert (
        len(rows) == 40_000
        and max(Counter(row["task"] for row in rows).values()) < 3000
    )
    assert {
        (int(row["full_name"]), int(row["language"])): row["score"] for row in rows
    } == {
        (n, language): 1000 * language + (language + 1) * (1 + (n % 20 == language))
        for n in range(2000)
        for language in range(20)
    }


def test_constant_feature_scales_to_zero_across_partitions(spark, sample_dir):
    customers_df = tables.bank_snapshots(spark, sample_dir).withColumn(
        "estimated_salary", expr("3.3D + 0 * rand()")
    )
    scaled_df = bank._with_scaled_features(
        customers_df.repartition(7, "record_id"), ["estimated_salary"]
    )
    assert scaled_df.select("point").distinct().collect() == [([0.0],)]
