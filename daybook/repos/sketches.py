"""Approximate counts over the full history in bounded memory, using mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from daybook.functions.sql import columns, alias_exprs
from daybook.operators.merging import MergeRule
from daybook.repos.cleaning import is_known
from daybook.sources.lake import Lake

# 2**14 registers take about 8 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCHES_PER_MERGE = 1000


def store_distinct_sketches(lake: Lake, snapshots: DataFrame) -> None:
    """Upsert HyperLogLog sketches of repositories, owners and topics for each date in ``snapshots``.

    Sketches for other dates are preserved, so a daily run only needs to read its own snapshot.
    """
    owner = f"if({is_known('owner')}, owner, NULL)"
    items_by_kind = f"map('repositories', array(full_name), 'owners', array({owner}), 'topics', array_remove(topics, ''))"
    # Hash values first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(nvl2(item, xxhash64(item), NULL), {_REGISTER_BITS})"
    sketches = (
        snapshots.selectExpr(
            "process_date", f"explode({items_by_kind}) AS (kind, items)"
        )
        .selectExpr("process_date", "kind", "explode_outer(items) AS item")
        .groupBy("process_date", "kind")
        .agg(*columns(sketch=sketch_expr))
    )
    lake.table("distinct_sketches").upsert(
        sketches, MergeRule(["process_date", "kind"])
    )


def estimate_distinct_counts(lake: Lake) -> DataFrame:
    """Estimate daily and cumulative distinct counts per ``kind``, using only the stored sketches."""
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY kind ORDER BY process_date)"
    )
    estimates = alias_exprs(
        on_date="hll_sketch_estimate(sketch)",
        so_far=f"hll_sketch_estimate({cumulative_sketch})",
    )
    return (
        lake.table("distinct_sketches")
        .read()
        .selectExpr("process_date", "kind", *estimates)
    )


def find_heavy_hitters(
    snapshots: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find topics and owners that account for at least ``min_share`` of the occurrences of their ``kind``.

    The estimation error is below ``tolerance`` times the total, and items with a share below
    ``min_share - tolerance`` are never returned. Each task shuffles one frequent-items sketch per kind.
    Sketches are merged in two stages so that no single task has to receive all of them.
    """
    # With m counters the error is below 3.5 / m of the total; this size keeps it under half the tolerance.
    n_counters = math.ceil(8 / tolerance)
    top_k = min(n_counters, math.ceil(1 / (min_share - tolerance)))
    topics = snapshots.selectExpr("'topic' AS kind", "explode(topics) AS item").filter(
        "item != ''"
    )
    owners = snapshots.filter(is_known("owner")).selectExpr(
        "'owner' AS kind", "owner AS item"
    )
    return (
        topics.unionByName(owners)
        .selectExpr(
            "*", f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS task_group"
        )
        .groupBy("kind", "task_group")
        .agg(
            *columns(
                total="count(*)", sketch=f"approx_top_k_accumulate(item, {n_counters})"
            )
        )
        .groupBy("kind")
        .agg(
            *columns(
                total="sum(total)", sketch=f"approx_top_k_combine(sketch, {n_counters})"
            )
        )
        .selectExpr("kind", "total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(f"count >= total * {min_share - tolerance / 2}D")
        .selectExpr("kind", "item", "count AS estimate", "total")
    )
