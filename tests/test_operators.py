"""Test the generic operators against brute-force results, covering both code paths where there are two."""

import random
import statistics

import numpy as np
import pytest

from daybook.operators import graphs
from daybook.operators.graphs import (
    to_bidirectional_edges,
    connected_components,
    page_rank,
)
from daybook.operators.layout import join_skewed
from daybook.operators.merging import ADD, MergeRule
from daybook.operators.quantiles import (
    quantile_position,
    get_values_at_positions,
    with_median,
)
from daybook.session import checkpoint
from tests.support.frames import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    return {
        "single": [4.0],
        "even": [1.0, 2.0, 4.0, 8.0],
        "copies": [0.0] * 300 + [-0.0, 1e-9, -5.0],
        "narrow": [1e6 + rng.random() for _ in range(400)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-5, 12) for _ in range(401)]
        + [float("inf"), -float("inf")],
    }


def create_groups_df(spark, groups):
    rows = [
        {"name": name, "x": x}
        for name, values in groups.items()
        for x in [*values, None]
    ]
    return create_df(spark, {"name": "string", "x": "double"}, rows).repartition(5)


@pytest.mark.parametrize("bin_width", [0.001, 5])
def test_values_at_positions_are_exact(spark, groups, bin_width):
    actual_df = get_values_at_positions(
        create_groups_df(spark, groups),
        ["name"],
        "x",
        ["1", quantile_position(9, 10), "size"],
        bin_width,
    )
    expected = [
        {"name": name, "position": position, "value": sorted(values)[position - 1]}
        for name, values in groups.items()
        for position in {1, -(-9 * len(values) // 10), len(values)}
    ]
    assert_same_rows(actual_df, expected, tolerance=0)


def test_medians_are_exact(spark, groups):
    actual_df = (
        with_median(create_groups_df(spark, groups), ["name"], "x", "middle")
        .drop("x")
        .distinct()
    )
    assert_same_rows(
        actual_df,
        [
            {"name": name, "middle": statistics.median(values)}
            for name, values in groups.items()
        ],
    )


def test_skew_join_splits_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(200_000).selectExpr(
        "id", "if(id % 50 = 0, id, -1) AS key"
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    assert len(collect_rows(joined_df)) == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_merge_rule_keeps_entire_latest_row_and_sums_totals(spark):
    schema = {"key": "int", "age": "int", "text": "string", "seen": "bigint"}

    def make_rows(*values):
        return [dict(zip(schema, row, strict=True)) for row in values]

    stored_df = create_df(
        spark,
        schema,
        make_rows((1, 5, "stored", 1), (2, 5, "stored", 1), (3, 5, "stored", 1)),
    )
    incoming_df = create_df(
        spark, schema, make_rows((2, 4, "late", 2), (3, 6, None, 2), (4, 1, "new", 2))
    )
    expected = make_rows(
        (1, 5, "stored", 1), (2, 5, "stored", 3), (3, 6, None, 3), (4, 1, "new", 2)
    )
    assert_same_rows(
        MergeRule(["key"], ["age"], {"seen": ADD})(stored_df, incoming_df), expected
    )


def create_edges_df(spark, edges):
    schema = {"a": "bigint", "b": "bigint", "weight": "bigint"}
    rows = [dict(zip(schema, edge, strict=True)) for edge in edges]
    return to_bidirectional_edges(
        create_df(spark, schema, rows), "a", "b", "weight", "1 AS copies"
    )


def test_page_rank_converges_on_stars_chains_and_cliques(spark):
    edges = [(0, leaf, 1) for leaf in range(1, 200)] + [
        (n, n + 1, 1 + n % 3) for n in range(199, 240)
    ]
    edges += [(a, b, 500) for a in range(240, 245) for b in range(a + 1, 245)] + [
        (245, 246, 1)
    ]
    weights = np.zeros((247, 247))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(247) - 0.85 * weights / weights.sum(axis=0), np.full(247, 0.15)
    )

    ranks = collect_rows(
        page_rank(create_edges_df(spark, edges), tolerance=1e-3).orderBy("node")
    )

    assert [row["rank"] for row in ranks] == pytest.approx(expected, rel=1e-3)
    assert [row["neighbours"] for row in ranks] == list(
        np.count_nonzero(weights, axis=0)
    )


def test_page_rank_does_not_broadcast_intermediate_ranks(spark, monkeypatch):
    plans = []

    def checkpoint_and_record_plan(df):
        checkpointed_df = checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_and_record_plan)
    ranks = collect_rows(
        page_rank(create_edges_df(spark, [(0, 1, 1), (1, 2, 1), (2, 0, 1)]))
    )

    assert [row["rank"] for row in ranks] == pytest.approx([1, 1, 1])
    assert any("Join" in plan for plan in plans) and not any(
        "Broadcast" in plan for plan in plans
    )


def test_connected_components_handles_long_chains(spark):
    edges = [(n, n + 1, 1) for n in range(600) if n not in (1, 499)]
    nodes_by_component = {}
    for row in collect_rows(
        connected_components(create_edges_df(spark, edges)).orderBy("node")
    ):
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    assert sorted(nodes_by_component.values()) == [
        [0, 1],
        list(range(2, 500)),
        list(range(500, 601)),
    ]
