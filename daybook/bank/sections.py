"""Customer report sections as standalone tables, covering every snapshot in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.bank import figures, profiles
from daybook.functions.sql import Sql, alias_exprs
from daybook.sources import tables


def _aggregate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return figures.aggregate_customers(tables.bank_snapshots(spark, data_dir))


def _aggregate_by_attribute(
    spark: SparkSession, data_dir: str, attribute: str
) -> DataFrame:
    return figures.aggregate_by_category(
        tables.bank_snapshots(spark, data_dir), attribute
    )


def _listed(
    aggregates: DataFrame, order_by: Sql, *category_cols: str, **fields: Sql
) -> DataFrame:
    """Select a report section's columns and rank the few aggregate rows per day as ``place``."""
    entries = aggregates.selectExpr(
        "process_date", *category_cols, *alias_exprs(**fields)
    )
    return entries.selectExpr(
        "process_date", figures.daily_rank(order_by), *category_cols, *fields
    )


def bank_distribution_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country, ranked by count descending."""
    return _listed(
        _aggregate_by_attribute(spark, data_dir, "geography"),
        "count DESC, geography",
        "geography",
        **figures.COUNT_FIELDS,
    )


def bank_distribution_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per gender, ranked by count descending."""
    return _listed(
        _aggregate_by_attribute(spark, data_dir, "gender"),
        "count DESC, gender",
        "gender",
        **figures.COUNT_FIELDS,
    )


def bank_active_vs_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per raw activity flag value, ranked by flag descending."""
    activity_metrics = _aggregate_by_attribute(spark, data_dir, "is_active_member")
    return _listed(
        activity_metrics,
        "flag DESC",
        flag="is_active_member",
        **figures.ACTIVITY_COUNT_FIELDS,
    )


def bank_high_credit_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers with a high credit score."""
    return _aggregate_daily(spark, data_dir).selectExpr(
        "process_date", *alias_exprs(**figures.HIGH_CREDIT_SCORE_FIELDS)
    )


def bank_churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per raw exit flag value and add the overall churn rate."""
    return profiles.churn_analysis(tables.bank_snapshots(spark, data_dir))


def bank_avg_salary_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by average salary descending, excluding those with no salary data."""
    country_metrics = _aggregate_by_attribute(spark, data_dir, "geography").filter(
        f"{figures.SALARY.count} > 0"
    )
    return _listed(
        country_metrics,
        "avg_salary DESC, geography",
        "geography",
        **figures.SALARY_FIELDS,
    )


def bank_avg_age_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by average age descending, excluding those with no age data."""
    country_metrics = _aggregate_by_attribute(spark, data_dir, "geography").filter(
        f"{figures.AGE.count} > 0"
    )
    return _listed(
        country_metrics, "avg_age DESC, geography", "geography", **figures.AGE_FIELDS
    )


def bank_customer_segmentation_by_products(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count customers by number of products."""
    return _listed(
        _aggregate_by_attribute(spark, data_dir, "num_of_products"),
        "num_products",
        **figures.PRODUCT_COUNT_FIELDS,
    )


def bank_balance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and average balance."""
    return _aggregate_daily(spark, data_dir).selectExpr(
        "process_date", *alias_exprs(**figures.BALANCE_FIELDS)
    )


def bank_tenure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and average tenure."""
    tenure_exprs = alias_exprs(
        **figures.TENURE_FIELDS, total_customers=figures.TENURE.count
    )
    return _aggregate_daily(spark, data_dir).selectExpr("process_date", *tenure_exprs)


def bank_churn_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and churn per country, ranked by churned count descending."""
    return _listed(
        _aggregate_by_attribute(spark, data_dir, "geography"),
        "churned DESC, geography",
        "geography",
        **figures.CHURN_FIELDS,
    )
