"""Mergeable count, sum, min and max metrics, so that a single scan can feed multiple rollups.

Catalyst prunes any partial aggregates that no output column uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.numbers import is_finite, rounded_ratio
from daybook.functions.sql import Sql, array, columns

# Matches each key's grand total row in the output of ``rollup_by_attribute``.
IS_GRAND_TOTAL = "breakdown = '*'"


class CountMetric:
    """Count of the rows matching a condition.

    ``parts`` maps each partial aggregate column to two expressions: one that computes it from input rows,
    and one that merges partial results, with ``{}`` as a placeholder for the column name.
    """

    def __init__(self, name: str, condition: Sql = "true") -> None:
        self.count = name
        self.parts = {name: (f"count_if({condition})", "coalesce(sum({}), 0)")}


class MinMaxMetric(CountMetric):
    """Count, min and max of a column's non-null values."""

    def __init__(self, column: str) -> None:
        super().__init__(f"{column}_count", f"{column} IS NOT NULL")
        self.column = column
        self.lowest = f"{column}_min"
        self.highest = f"{column}_max"
        self.parts[self.lowest] = (f"min({column})", "min({})")
        self.parts[self.highest] = (f"max({column})", "max({})")


class DecimalMetric(MinMaxMetric):
    """Min, max and exact ``total`` of a decimal column. The total is 0 if there are no values."""

    def __init__(self, column: str) -> None:
        super().__init__(column)
        self.total = f"coalesce({column}_sum, 0)"
        self.parts[f"{column}_sum"] = (f"sum({column})", "sum({})")

    def mean(self, scale: int) -> Sql:
        """Build an expression for the exact mean, rounded half away from zero, or null if there are no values."""
        return rounded_ratio(f"{self.column}_sum", self.count, scale)


class IntegerMetric(DecimalMetric):
    """Metric for a bigint column, summed as a decimal to avoid overflow."""

    def __init__(self, column: str) -> None:
        super().__init__(column)
        self.parts[f"{column}_sum"] = (
            f"sum(cast({column} AS decimal(22, 0)))",
            "sum({})",
        )


class DoubleMetric(MinMaxMetric):
    """Min, max and exact mean of a double column that contains no NaN.

    Each double is cast to its printed decimal value, up to 18 places, so the mean is independent of row
    order. Large values need fewer decimal places and small values need fewer integer digits, so they are
    summed separately at different scales. A finite value or a sum of 1e28 or more fails the job.
    """

    def __init__(self, column: str) -> None:
        super().__init__(column)
        for bucket, condition, scale in (
            ("large", ">= 1e7", 10),
            ("small", "< 1e7", 18),
        ):
            value_expr = (
                f"if(abs({column}) {condition} AND {is_finite(column)}, {column}, NULL)"
            )
            self.parts[f"{column}_{bucket}"] = (
                f"sum(cast({value_expr} AS decimal(38, {scale})))",
                "sum({})",
            )

    def mean(self, scale: int) -> Sql:
        """Build an expression for the exact mean, rounded half away from zero.

        The result is null if there are no values, and infinite or NaN if any value is infinite.
        """
        large_sum, small_sum = (
            f"coalesce({self.column}_{bucket}, 0)" for bucket in ("large", "small")
        )
        # Truncating the total toward zero, well beyond the requested scale, does not change the rounded result.
        lower_bound, upper_bound = (
            f"{large_sum} + {round_fn}({small_sum}, 9)"
            for round_fn in ("floor", "ceil")
        )
        exact_mean = rounded_ratio(
            f"greatest({lower_bound}, least({upper_bound}, 0))", self.count, scale
        )
        min_plus_max = f"{self.lowest} + {self.highest}"
        return f"if({is_finite(min_plus_max)}, {exact_mean}, {min_plus_max})"


def aggregate_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[CountMetric]
) -> DataFrame:
    """Compute the partial aggregates of ``metrics``, with one row per key."""
    aggs = {
        name: agg_expr
        for metric in metrics
        for name, (agg_expr, _) in metric.parts.items()
    }
    return df.groupBy(*keys).agg(*columns(**aggs))


def merge_metrics(
    partials_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[CountMetric],
    **extra_aggs: Sql,
) -> DataFrame:
    """Merge finer-grained partial aggregates into one row per key, and compute any ``extra_aggs``."""
    aggs = {
        name: merge_template.format(name)
        for metric in metrics
        for name, (_, merge_template) in metric.parts.items()
    }
    return partials_df.groupBy(*keys).agg(*columns(**aggs, **extra_aggs))


def rollup_by_attribute(
    partials_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    metrics: Sequence[CountMetric],
) -> DataFrame:
    """Roll up metrics grouped by key and all attributes into per-attribute subtotals and a grand total per key.

    In one attribute's subtotal rows, the other attributes are null. Rows with a null attribute are excluded from
    its subtotals. The result stays partitioned by key, so it can be aggregated into reports without a shuffle.
    """
    breakdowns = array(
        ["'*'", *[f"if({name} IS NULL, NULL, '{name}')" for name in attributes]]
    )
    exploded_df = (
        partials_df.repartition(key)
        .selectExpr("*", f"explode({breakdowns}) AS breakdown")
        .filter("breakdown IS NOT NULL")
        .selectExpr(
            f"* EXCEPT ({', '.join(attributes)})",
            *[
                f"if(breakdown = '{name}', {name}, NULL) AS {name}"
                for name in attributes
            ],
        )
    )
    return merge_metrics(exploded_df, [key, "breakdown", *attributes], metrics)
