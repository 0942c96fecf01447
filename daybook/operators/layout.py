"""Operators that tune partitioning and query execution without changing the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing.

    An input with more partitions than cores is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def block_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from being pushed below ``columns``, which would recompute them."""
    other_cols = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup_df`` of unknown size.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits
    skewed partitions across tasks. Splitting requires a shuffle on both sides, but a lookup already
    aggregated on the join keys needs none. Adding a hash of the keys to the join forces both shuffles.
    """
    key_hash = f"xxhash64({', '.join(join_keys)}) AS route"
    return (
        df.selectExpr("*", key_hash)
        .join(lookup_df.selectExpr("*", key_hash), [*join_keys, "route"], how)
        .drop("route")
    )
