"""Customer churn analysis. A customer has churned if ``exited`` is 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product, try_divide

from daybook.bank.figures import HIGH_CREDIT_SCORE, replace_nan_with_null
from daybook.bank.history import (
    CUSTOMER_WINDOW,
    get_daily_customer_records,
    get_latest_customers,
)
from daybook.functions.sql import columns
from daybook.session import checkpoint

CUBE_ATTRIBUTES = ("geography", "gender", "num_of_products", "is_active_member")

_CHURN_COUNT_EXPRS = {"customers": "count(*)", "churned": "count_if(exited = 1)"}


def compute_credit_score_segments(
    snapshots: DataFrame, band_width: int = 50
) -> DataFrame:
    """Compute the count, churn rate and average balance of current customers per credit score band.

    Customers with a null score are excluded from the bands but included in the ``share_percent`` denominator.
    """
    bands = (
        replace_nan_with_null(get_latest_customers(snapshots))
        .groupBy(
            expr(
                f"try_subtract(credit_score, pmod(credit_score, {band_width:d})) AS band_start"
            )
        )
        .agg(*columns(**_CHURN_COUNT_EXPRS, avg_balance="avg(balance)"))
    )
    return (
        bands.selectExpr("*", "sum(customers) OVER () AS all_customers")
        .filter("band_start IS NOT NULL")
        .selectExpr(
            "band_start",
            f"band_start >= {HIGH_CREDIT_SCORE} AS is_high",
            "customers",
            "100 * customers / all_customers AS share_percent",
            "churned",
            "100 * churned / customers AS churn_rate",
            "avg_balance",
        )
    )


def build_churn_cube(snapshots: DataFrame) -> DataFrame:
    """Build a churn cube of current customers over ``CUBE_ATTRIBUTES``, including all subtotals.

    Rolled-up attributes are shown as '*'. A customer with a null attribute is excluded only from
    rows grouped by that attribute. ``lift`` is the ratio of a row's churn rate to the overall rate.
    """
    # Pre-aggregate first: the cube expands each input row 16x, which is far costlier on customer-level rows.
    base_counts = checkpoint(
        get_latest_customers(snapshots)
        .groupBy(*CUBE_ATTRIBUTES)
        .agg(*columns(**_CHURN_COUNT_EXPRS))
    )
    overall_rate = base_counts.selectExpr(
        "100 * sum(churned) / sum(customers)"
    ).scalar()
    grouping_flags = {f"by_{name}": f"grouping({name}) = 0" for name in CUBE_ATTRIBUTES}
    cube = base_counts.cube(*CUBE_ATTRIBUTES).agg(
        *columns(customers="sum(customers)", churned="sum(churned)", **grouping_flags)
    )
    grouped_by_args = ", ".join(
        f"if(by_{name}, '{name}', NULL)" for name in CUBE_ATTRIBUTES
    )
    return (
        cube.selectExpr(
            f"concat_ws(',', {grouped_by_args}) AS grouped_by",
            *[
                f"if(by_{name}, string({name}), '*') AS {name}"
                for name in CUBE_ATTRIBUTES
            ],
            "customers",
            "churned",
            "100 * churned / customers AS churn_rate",
        )
        .dropna(subset=CUBE_ATTRIBUTES)
        .withColumn("lift", try_divide("churn_rate", overall_rate))
    )


def compute_churn_flows(snapshots: DataFrame) -> DataFrame:
    """Count, per country, each snapshot's retained customers who have churned or are missing in the next.

    Country and ``lost_balance`` are taken from the earlier snapshot.
    """
    agg_exprs = columns(
        at_risk="count(*)",
        newly_exited="count_if(leaves)",
        vanished="count_if(NOT stays)",
        exit_rate="100 * count_if(leaves) / count(*)",
        lost_balance="coalesce(sum(balance) FILTER (WHERE leaves), 0)",
    )
    return (
        replace_nan_with_null(get_daily_customer_records(snapshots))
        .selectExpr(
            "*",
            f"lead(process_date) {CUSTOMER_WINDOW} <=> next_date AS stays",
            f"lead(exited) {CUSTOMER_WINDOW} AS later",
        )
        .filter("exited = 0 AND geography IS NOT NULL AND next_date IS NOT NULL")
        .selectExpr(
            "next_date AS process_date",
            "geography",
            "balance",
            "stays",
            "stays AND later = 1 AS leaves",
        )
        .groupBy("process_date", "geography")
        .agg(*agg_exprs)
    )


def compute_retention_by_tenure(snapshots: DataFrame) -> DataFrame:
    """Compute each country's Kaplan-Meier survival curve over years of tenure.

    Retained customers are censored at their tenure. Each window partition has only one row per tenure year.
    """
    tenure_counts = (
        get_latest_customers(snapshots)
        .filter("geography IS NOT NULL AND tenure >= 0 AND exited IN (0, 1)")
        .groupBy("geography", "tenure")
        .agg(*columns(**_CHURN_COUNT_EXPRS))
    )
    at_risk_expr = (
        "sum(customers) OVER (PARTITION BY geography ORDER BY tenure DESC) AS at_risk"
    )
    survival = product(expr("1 - churned / at_risk")).over(
        Window.partitionBy("geography").orderBy("tenure")
    )
    risk_table = tenure_counts.selectExpr(
        "geography",
        "tenure",
        at_risk_expr,
        "churned",
        "customers - churned AS censored",
    )
    return risk_table.withColumn("survival", survival)
