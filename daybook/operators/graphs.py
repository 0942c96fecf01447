"""Iterative algorithms on undirected graphs, given as edge lists with each edge in both directions.

Each iteration is a join and an aggregation. Reliable checkpoints truncate the lineage, so losing an
executor only requires recomputing the iterations since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.functions.sql import array, columns, alias_exprs, struct
from daybook.operators.layout import join_skewed
from daybook.session import checkpoint

_STEPS_PER_CHECKPOINT = 5
_MAX_ITERATIONS = 500


def to_bidirectional_edges(
    pairs_df: DataFrame, one: str, other: str, *keep: str
) -> DataFrame:
    """Convert the pairs in columns ``one`` and ``other`` to (``node``, ``neighbour``) edges in both directions."""
    edge_array = array(
        [struct(node=one, neighbour=other), struct(node=other, neighbour=one)]
    )
    return pairs_df.selectExpr(f"inline({edge_array})", *keep)


def _update_ranks(
    transitions_df: DataFrame, state_df: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration: compute each node's ``target`` rank from its neighbours, then extrapolate by ``momentum``.

    A shuffle hash join keeps the ranks distributed. A broadcast would collect them on the driver every iteration.
    """
    state_aggs = {
        name: f"max({name}) FILTER (WHERE weight IS NULL)"
        for name in ("strength", "rank", "earlier", "momentum")
    }
    return (
        join_skewed(transitions_df, state_df.hint("shuffle_hash"), ["node"])
        .groupBy("receiver")
        .agg(
            *columns(
                target=f"1 - {damping}D + {damping}D * sum(rank * weight / strength)",
                **state_aggs,
            )
        )
        .selectExpr(
            *alias_exprs(node="receiver", strength="strength", target="target"),
            *alias_exprs(
                rank="earlier + momentum * (target - earlier)", earlier="rank"
            ),
            f"1 / (1 - {damping**2}D * if(momentum = 1, 2, momentum) / 4) AS momentum",
        )
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return each connected ``node`` with its degree (``neighbours``) and weighted PageRank, scaled to a mean of 1.

    Edges need a ``weight`` and a ``copies`` column, the number of equivalent nodes that ``neighbour`` represents.

    The transition matrix of an undirected graph has real eigenvalues, so the Chebyshev semi-iterative method
    (Golub and Varga, 1961) applies. At the default damping it needs under a third of the steps of power
    iteration. It stops once the residuals guarantee that every rank's relative error is within ``tolerance``.
    """
    if not (0 < damping < 1 and tolerance >= 1e-9):
        raise ValueError(
            "damping must lie between 0 and 1, and the tolerance within the reach of doubles"
        )
    edges_df = checkpoint(edges_df)
    nodes_df = checkpoint(
        edges_df.groupBy("node").agg(
            *columns(neighbours="sum(copies)", strength="sum(weight * copies)")
        )
    )
    mean_strength = nodes_df.selectExpr("nvl(avg(strength), 1)").first()[0]
    in_edges_df = edges_df.selectExpr(
        "neighbour AS node", "node AS receiver", "weight * copies AS weight"
    )
    # Self-loops carry each node's state forward, so an iteration reads the previous state only once.
    transitions_df = in_edges_df.unionByName(
        nodes_df.selectExpr("node", "node AS receiver"), allowMissingColumns=True
    )
    initial_rank = f"1 - {damping}D + {damping}D * strength / {mean_strength}D"
    state_df = nodes_df.selectExpr(
        "node",
        "strength",
        *alias_exprs(rank=initial_rank, earlier=initial_rank, momentum="1D"),
    )

    # A uniform bound on the residuals bounds the errors relative to the ranks, and a bound proportional to
    # node strength bounds them relative to the strengths. Both are valid, so use the tighter one.
    residual = "abs(target - earlier)"
    error_bound = f"least(max({residual}), max({residual} / strength) * max(strength / abs(target))) / (1 - {damping}D)"
    for _ in range(_MAX_ITERATIONS // _STEPS_PER_CHECKPOINT):
        for _ in range(_STEPS_PER_CHECKPOINT):
            state_df = _update_ranks(transitions_df, state_df, damping)
        state_df = checkpoint(state_df)
        if state_df.selectExpr(f"nvl({error_bound}, 0)").first()[0] <= tolerance:
            return nodes_df.join(state_df, "node").selectExpr(
                "node", "neighbours", "target AS rank"
            )
    raise RuntimeError(
        f"PageRank did not converge in {_MAX_ITERATIONS} steps; are the edges' weights positive and mutual?"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration rehashes the nodes and
    merges each into the lowest-hash node among itself and its neighbours. The graph shrinks by a constant
    factor on average, so even a long chain needs only a logarithmic number of iterations.
    """
    edges_df = checkpoint(edges_df.select("node", "neighbour"))
    mappings: list[DataFrame] = []
    while not edges_df.isEmpty():
        endpoints = [
            struct(turn=f"xxhash64({len(mappings)}, {column})", node=column)
            for column in ("node", "neighbour")
        ]
        mapping_df = checkpoint(
            edges_df.groupBy("node").agg(
                *columns(component=f"min(array_min({array(endpoints)})).node")
            )
        )
        mappings.append(mapping_df)
        for _ in endpoints:
            edges_df = join_skewed(edges_df, mapping_df, ["node"]).selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
        edges_df = checkpoint(edges_df.filter("node != neighbour").distinct())

    components_df = edges_df.selectExpr("node", "neighbour AS component")
    for mapping_df in reversed(mappings):
        resolved_df = components_df.selectExpr(
            "node AS component", "component AS final"
        )
        joined_df = join_skewed(mapping_df, resolved_df, ["component"], "left")
        components_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return checkpoint(components_df)
