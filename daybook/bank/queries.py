"""Query entry points that run the customer analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.bank import churn, history, models, profiles, quality
from daybook.bank.records import CSV_MEMBER
from daybook.operators.dates import split_backfill_and_latest
from daybook.sources import archives, tables
from daybook.sources.lake import Lake


def bank_geography_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, churn, average salary and average age per country and day."""
    return profiles.compute_geography_profile(tables.bank_snapshots(spark, data_dir))


def bank_customer_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts by country, gender, activity flag, exit flag and product count."""
    return profiles.compute_customer_distributions(
        tables.bank_snapshots(spark, data_dir)
    )


def bank_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily summary statistics."""
    return profiles.summary_stats(tables.bank_snapshots(spark, data_dir))


def bank_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate balance and salary percentiles per country and day."""
    return profiles.compute_amount_quantiles(tables.bank_snapshots(spark, data_dir))


def bank_credit_score_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, churn and average balance per credit score band."""
    return churn.compute_credit_score_segments(tables.bank_snapshots(spark, data_dir))


def bank_churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn by country, gender, product count and activity flag, including all subtotals."""
    return churn.build_churn_cube(tables.bank_snapshots(spark, data_dir))


def bank_churn_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn counts and lost balance since the previous snapshot, per country."""
    return churn.compute_churn_flows(tables.bank_snapshots(spark, data_dir))


def bank_retention_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's survival curve over years of tenure."""
    return churn.compute_retention_by_tenure(tables.bank_snapshots(spark, data_dir))


def bank_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed between consecutive snapshots."""
    return history.diff_snapshots(tables.bank_snapshots(spark, data_dir))


def bank_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's country, product count, activity and exit flag."""
    return history.write_customer_history(
        Lake.fresh(spark, "customer-history"), tables.bank_snapshots(spark, data_dir)
    )


def bank_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the earlier snapshots, upsert the latest one, and return all merged customers."""
    lake = Lake.fresh(spark, "current-customers")
    for snapshots, dates in split_backfill_and_latest(
        tables.bank_snapshots(spark, data_dir)
    ):
        history.merge_customers(lake, snapshots, dates)
    return history.current_customers(lake)


def bank_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, min and max of each column per day."""
    return quality.profile_snapshots(tables.bank_snapshots(spark, data_dir))


def bank_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily drift (PSI) of credit score, age, balance and salary against the first snapshot."""
    return quality.compute_snapshot_drift(tables.bank_snapshots(spark, data_dir))


def bank_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each downloaded CSV to expose schema drift across archives."""
    return archives.infer_column_types(
        tables.bank_archives(spark, data_dir), CSV_MEMBER
    )


def bank_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate a new model, and return each customer's churn probability."""
    return models.predict_churn(
        Lake.fresh(spark, "churn-model"), tables.bank_snapshots(spark, data_dir)
    )


def bank_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn odds ratio of each feature, holding the others constant."""
    return models.compute_churn_odds_ratios(tables.bank_snapshots(spark, data_dir))


def bank_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by credit score, age, tenure, balance and salary."""
    return models.segment_customers(
        Lake.fresh(spark, "segments"), tables.bank_snapshots(spark, data_dir)
    )
