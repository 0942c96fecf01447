"""Daily customer metrics as flat tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.bank import figures
from daybook.functions.numbers import rounded_percent
from daybook.functions.sql import columns, alias_exprs
from daybook.operators.quantiles import approximate_percentiles
from daybook.operators.tallies import merge_metrics


def compute_geography_profile(snapshots: DataFrame) -> DataFrame:
    """Compute daily customer count, churn, average salary and average age per country."""
    return figures.aggregate_by_category(snapshots, "geography").selectExpr(
        "process_date",
        "geography",
        *alias_exprs(**figures.CHURN_FIELDS),
        *alias_exprs(
            salary_count=figures.SALARY.count,
            avg_salary=figures.SALARY_FIELDS["avg_salary"],
        ),
        *alias_exprs(
            age_count=figures.AGE.count, avg_age=figures.AGE_FIELDS["avg_age"]
        ),
    )


def compute_customer_distributions(snapshots: DataFrame) -> DataFrame:
    """Count daily records for each value of country, gender, activity flag, exit flag and product count."""
    string_cols = columns(
        **{name: f"string({name})" for name in figures.CATEGORY_COLUMNS}
    )
    return (
        snapshots.groupBy("process_date", *figures.CATEGORY_COLUMNS)
        .count()
        .unpivot(["process_date", "count"], string_cols, "attribute", "category")
        .filter("category IS NOT NULL")
        .groupBy("process_date", "attribute", "category")
        .agg(*columns(customers="sum(count)"))
    )


def summary_stats(snapshots: DataFrame) -> DataFrame:
    """Compute daily summary statistics for customers, churn, high credit scores, balances and tenure."""
    country_metrics = figures.aggregate_customers(snapshots, "geography")
    summary_exprs = alias_exprs(
        total_customers=figures.CUSTOMERS.count,
        countries="countries",
        churn_rate=figures.CHURN_RATE,
        high_score_count=figures.HIGH_CREDIT_SCORE_FIELDS["count"],
        high_score_percentage=figures.HIGH_CREDIT_SCORE_FIELDS["percentage"],
        **figures.SUMMARY_MEAN_FIELDS,
        **figures.BALANCE_FIELDS,
        **figures.TENURE_FIELDS,
        customers_with_tenure=figures.TENURE.count,
    )
    daily_metrics = merge_metrics(
        country_metrics,
        ["process_date"],
        figures.BASE_AGGREGATES,
        countries="count(geography)",
    )
    return daily_metrics.selectExpr("process_date", *summary_exprs)


def churn_analysis(snapshots: DataFrame) -> DataFrame:
    """Count daily records per exit flag value and add the churn rate over all of that day's records."""
    daily_window = "OVER (PARTITION BY process_date)"
    overall_rate = rounded_percent(
        f"sum({figures.CHURNED.count}) {daily_window}",
        f"sum({figures.CUSTOMERS.count}) {daily_window}",
    )
    return (
        figures.aggregate_customers(snapshots, "exited")
        .selectExpr(
            "process_date",
            *alias_exprs(
                flag="exited", **figures.EXIT_COUNT_FIELDS, churn_rate=overall_rate
            ),
        )
        .filter("flag IS NOT NULL")
        .selectExpr(
            "process_date", figures.daily_rank("flag DESC"), "* EXCEPT (process_date)"
        )
    )


def compute_amount_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate balance and salary percentiles per country and day."""
    group_cols = ["process_date", "geography"]
    valid_records = figures.replace_nan_with_null(
        snapshots.filter("geography IS NOT NULL")
    )
    amounts = valid_records.unpivot(
        group_cols, figures.AMOUNT_COLUMNS, "measure", "amount"
    )
    return approximate_percentiles(
        amounts, [*group_cols, "measure"], "amount", percentiles
    ).selectExpr(*group_cols, "measure", "percentile", "value_count", "value AS amount")
