"""Select the top N rows per key.

Spark applies the per-key limit within each task before the shuffle, so even a heavily skewed key
shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.sql import Sql


def _rank_and_filter(
    df: DataFrame, keys: Sequence[str], order_by: Sql, limit: int
) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_expr).filter(f"place <= {limit:d}")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sql, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based rank column ``place`` after the key columns."""
    other_cols = [name for name in df.columns if name not in keys]
    return _rank_and_filter(df, keys, order_by, limit).selectExpr(
        *keys, "place", *other_cols
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sql) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return _rank_and_filter(df, keys, order_by, 1).drop("place")
