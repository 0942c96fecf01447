"""Shared metric definitions for the customer report, built on daily aggregates.

Records are not deduplicated by customer. Rates use all records in a group as the denominator,
including those with a null flag or score, while each average ignores nulls in its own column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.functions.numbers import rounded_percent
from daybook.functions.sql import Sql
from daybook.operators.tallies import (
    DoubleMetric,
    CountMetric,
    IntegerMetric,
    aggregate_metrics,
)

# Inclusive threshold for reporting a credit score as high.
HIGH_CREDIT_SCORE = 700

AMOUNT_COLUMNS = ("balance", "estimated_salary")
CATEGORY_COLUMNS = (
    "geography",
    "gender",
    "is_active_member",
    "exited",
    "num_of_products",
)

CUSTOMERS = CountMetric("customers")
CHURNED = CountMetric("churned", "exited = 1")
HIGH_SCORES = CountMetric("high_scores", f"credit_score >= {HIGH_CREDIT_SCORE}")
AGE, TENURE, CREDIT_SCORE = (
    IntegerMetric(name) for name in ("age", "tenure", "credit_score")
)
BALANCE, SALARY = (DoubleMetric(name) for name in AMOUNT_COLUMNS)
BASE_AGGREGATES = [
    CUSTOMERS,
    CHURNED,
    HIGH_SCORES,
    AGE,
    TENURE,
    CREDIT_SCORE,
    BALANCE,
    SALARY,
]

COUNT_FIELDS = {"count": CUSTOMERS.count}
ACTIVITY_COUNT_FIELDS = {"is_active": "is_active_member != 0", **COUNT_FIELDS}
EXIT_COUNT_FIELDS = {"exited": "exited != 0", **COUNT_FIELDS}
PRODUCT_COUNT_FIELDS = {"num_products": "num_of_products", **COUNT_FIELDS}

CHURN_RATE = rounded_percent(CHURNED.count, CUSTOMERS.count)
CHURN_FIELDS = {
    "total_customers": CUSTOMERS.count,
    "churned": CHURNED.count,
    "churn_rate": CHURN_RATE,
}
HIGH_CREDIT_SCORE_FIELDS = {
    "threshold": str(HIGH_CREDIT_SCORE),
    "count": HIGH_SCORES.count,
    "percentage": rounded_percent(HIGH_SCORES.count, CUSTOMERS.count),
}

SALARY_FIELDS = {"avg_salary": SALARY.mean(2), "customer_count": SALARY.count}
AGE_FIELDS = {"avg_age": AGE.mean(1), "customer_count": AGE.count}
SUMMARY_MEAN_FIELDS = {
    "avg_age": AGE.mean(1),
    "avg_salary": SALARY.mean(2),
    "avg_credit_score": CREDIT_SCORE.mean(1),
}
TENURE_FIELDS = {
    "min_tenure_years": TENURE.lowest,
    "max_tenure_years": TENURE.highest,
    "avg_tenure_years": TENURE.mean(1),
}
BALANCE_FIELDS = {
    "min_balance": BALANCE.lowest,
    "max_balance": BALANCE.highest,
    "avg_balance": BALANCE.mean(2),
    "customers_with_balance": BALANCE.count,
}


def daily_rank(order_by: Sql) -> Sql:
    """Return an expression that numbers the rows within each ``process_date``, aliased as ``place``."""
    return f"row_number() OVER (PARTITION BY process_date ORDER BY {order_by}) AS place"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in the amount columns."""
    return df.withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in AMOUNT_COLUMNS}
    )


def aggregate_customers(snapshots: DataFrame, *category_cols: str) -> DataFrame:
    """Compute the base aggregates, grouped by ``process_date`` and the given category columns."""
    return aggregate_metrics(
        replace_nan_with_null(snapshots),
        ["process_date", *category_cols],
        BASE_AGGREGATES,
    )


def aggregate_by_category(snapshots: DataFrame, category_col: str) -> DataFrame:
    """Compute the base aggregates per ``process_date`` and non-null value of ``category_col``."""
    return aggregate_customers(
        snapshots.filter(f"{category_col} IS NOT NULL"), category_col
    )
