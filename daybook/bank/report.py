"""The daily customer report: twelve sections computed in a single scan of the records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.bank import figures
from daybook.functions.sql import Sql, columns, struct
from daybook.operators.dates import with_date_placeholders
from daybook.operators.reports import collect_list_where, value_where
from daybook.operators.tallies import IS_GRAND_TOTAL, rollup_by_attribute

# Sections of the stored report, in order. Downstream consumers depend on these field names.
REPORT_SCHEMA = {
    "distribution_by_geography": "array<struct<geography string, count bigint>>",
    "distribution_by_gender": "array<struct<gender string, count bigint>>",
    "active_vs_inactive": "array<struct<is_active boolean, count bigint>>",
    "high_credit_score_customers": "struct<threshold int, count bigint, percentage double>",
    "churn_analysis": "struct<distribution array<struct<exited boolean, count bigint>>, churn_rate double>",
    "avg_salary_by_geography": "array<struct<geography string, avg_salary double, customer_count bigint>>",
    "avg_age_by_geography": "array<struct<geography string, avg_age double, customer_count bigint>>",
    "customer_segmentation_by_products": "array<struct<num_products bigint, count bigint>>",
    "balance_distribution": (
        "struct<min_balance double, max_balance double, avg_balance double, customers_with_balance bigint>"
    ),
    "tenure_analysis": (
        "struct<min_tenure_years bigint, max_tenure_years bigint, avg_tenure_years double, total_customers bigint>"
    ),
    "churn_by_geography": "array<struct<geography string, total_customers bigint, churned bigint, churn_rate double>>",
    "summary_stats": (
        "struct<total_customers bigint, countries bigint, avg_age double, avg_salary double, avg_credit_score double>"
    ),
}


def _overall_metric(metric_expr: Sql) -> Sql:
    return value_where(IS_GRAND_TOTAL, metric_expr)


def _list_by_metric_desc(attribute: str, fields: dict[str, Sql], by: str) -> Sql:
    """Collect one struct per attribute value, sorted by metric ``by`` descending, then by value; skip nulls in either."""
    entry = struct(**{attribute: attribute}, **fields)
    return collect_list_where(
        f"{attribute} IS NOT NULL AND {fields[by]} IS NOT NULL",
        f"-{fields[by]}, {attribute}",
        entry,
    )


def _list_by_attribute_asc(attribute: str, fields: dict[str, Sql]) -> Sql:
    return collect_list_where(f"{attribute} IS NOT NULL", attribute, struct(**fields))


_SECTIONS = {
    "distribution_by_geography": _list_by_metric_desc(
        "geography", figures.COUNT_FIELDS, by="count"
    ),
    "distribution_by_gender": _list_by_metric_desc(
        "gender", figures.COUNT_FIELDS, by="count"
    ),
    "active_vs_inactive": f"reverse({_list_by_attribute_asc('is_active_member', figures.ACTIVITY_COUNT_FIELDS)})",
    "high_credit_score_customers": _overall_metric(
        struct(**figures.HIGH_CREDIT_SCORE_FIELDS)
    ),
    "churn_analysis": struct(
        distribution=f"reverse({_list_by_attribute_asc('exited', figures.EXIT_COUNT_FIELDS)})",
        churn_rate=_overall_metric(figures.CHURN_RATE),
    ),
    "avg_salary_by_geography": _list_by_metric_desc(
        "geography", figures.SALARY_FIELDS, by="avg_salary"
    ),
    "avg_age_by_geography": _list_by_metric_desc(
        "geography", figures.AGE_FIELDS, by="avg_age"
    ),
    "customer_segmentation_by_products": _list_by_attribute_asc(
        "num_of_products", figures.PRODUCT_COUNT_FIELDS
    ),
    "balance_distribution": _overall_metric(struct(**figures.BALANCE_FIELDS)),
    "tenure_analysis": _overall_metric(
        struct(**figures.TENURE_FIELDS, total_customers=figures.TENURE.count)
    ),
    "churn_by_geography": _list_by_metric_desc(
        "geography", figures.CHURN_FIELDS, by="churned"
    ),
    "summary_stats": struct(
        total_customers=_overall_metric(figures.CUSTOMERS.count),
        countries="count(geography)",
        **{
            name: _overall_metric(mean)
            for name, mean in figures.SUMMARY_MEAN_FIELDS.items()
        },
    ),
}


def customer_report(snapshots: DataFrame, dates: Sequence[date] = ()) -> DataFrame:
    """Build one report row per ``process_date``, including any ``dates`` that have no records.

    Records are pre-aggregated to one row per combination of categories before the shuffle.
    """
    base_aggregates = with_date_placeholders(
        figures.aggregate_customers(snapshots, *figures.CATEGORY_COLUMNS), dates
    )
    rollups = rollup_by_attribute(
        base_aggregates,
        "process_date",
        figures.CATEGORY_COLUMNS,
        figures.BASE_AGGREGATES,
    )
    return rollups.groupBy("process_date").agg(*columns(**_SECTIONS))
