"""Exact and approximate quantiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from daybook.functions.sql import Sql, array, columns
from daybook.session import checkpoint


def quantile_position(numerator: int, denominator: int, size: Sql = "size") -> Sql:
    """Build an expression for a quantile's nearest-rank position, ``ceil(size * numerator / denominator)``."""
    return f"(({size}) * {numerator:d} + {denominator - 1:d}) div {denominator:d}"


def get_values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    positions: Sequence[Sql],
    bin_width: float = 0.001,
) -> DataFrame:
    """Return exact order statistics for each group, as ``keys``, ``position`` and ``value``.

    ``positions`` are 1-based in ascending order and may reference ``size``, the group's non-null count.
    Spark's exact percentiles load a whole group into one task. To avoid that, a first pass builds a
    histogram to find the bin containing each position, and a second sorts the distinct values of only
    those bins. ``bin_width`` is relative to the magnitude of the values and affects performance, not
    the result. One row per group and position is broadcast, so ``keys`` must have low, bounded
    cardinality. ``keys`` may be empty.
    """
    bin_expr = f"rint(signum(double(value)) * ln(1 + abs(double(value))) / {bin_width}D) AS bin"
    binned_df = (
        df.selectExpr(*keys, f"{column} AS value")
        .filter("value IS NOT NULL")
        .selectExpr("*", bin_expr)
    )
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    contains_position = "position > through - count AND position <= through"
    target_bins_df = (
        binned_df.groupBy(*keys, "bin")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_by} ORDER BY bin) AS through",
            f"sum(count) OVER ({partition_by}) AS size",
        )
        .selectExpr("*", f"explode(array_distinct({array(positions)})) AS position")
        .filter(contains_position)
        .selectExpr(*keys, "bin", "position", "through - count AS before_bin")
    )
    bin_window = f"PARTITION BY {', '.join([*keys, 'position'])} ORDER BY value"
    return (
        binned_df.join(broadcast(target_bins_df), [*keys, "bin"])
        .groupBy(*keys, "position", "before_bin", "value")
        .count()
        .selectExpr("*", f"before_bin + sum(count) OVER ({bin_window}) AS through")
        .filter(contains_position)
        .selectExpr(*keys, "position", "value")
    )


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    bin_width: float = 0.001,
) -> DataFrame:
    """Add each group's exact median of a double column as ``output_col``.

    Avoids loading a whole group into one task. ``keys`` must have low, bounded cardinality.
    """
    middle_values_df = get_values_at_positions(
        df,
        keys,
        column,
        [quantile_position(1, 2), quantile_position(1, 2, size="size + 1")],
        bin_width,
    )
    medians_df = checkpoint(
        middle_values_df.groupBy(*keys).agg(
            expr(f"(min(value) + max(value)) * 0.5 AS {output_col}")
        )
    )
    return df.join(broadcast(medians_df), list(keys), "left")


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact ``value_count`` and a ``value`` accurate to ``rank_error`` for each key and ``percentile``.

    Each task builds a sketch of its own rows, so only bounded-size sketches are shuffled.
    """
    fractions = array(f"{percentile:d} / 100" for percentile in percentiles)
    estimates = (
        f"percentile_approx(double({column}), {fractions}, {round(1 / rank_error)})"
    )
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *columns(
                value_count="count(*)",
                value=estimates,
                percentile=array(map(str, percentiles)),
            )
        )
        .selectExpr(*keys, "value_count", "inline(arrays_zip(percentile, value))")
    )
