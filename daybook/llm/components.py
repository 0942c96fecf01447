"""Connected components of document graphs, which consist mostly of shallow stars, some of them very large."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.functions.sql import columns
from daybook.llm.tasks import make_batch_builder, ship_package
from daybook.operators.layout import join_skewed
from daybook.session import checkpoint

_BATCHES_PER_CHUNK = 100
_ROOTS_SCHEMA = "node bigint, root bigint"


def _find_local_roots(edges: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Map each node to its local root: the node with the smallest hash that is reachable through ``edges``."""
    endpoints, hashes = (
        np.concatenate(
            [edges[f"{side}{suffix}"].to_numpy() for side in ("low", "high")]
        )
        for suffix in ("", "_turn")
    )
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    low, high = node_indices.reshape(2, -1)
    root = np.arange(len(first_indices))
    while (root[low] != root[high]).any():
        np.minimum.at(
            root, np.maximum(root[low], root[high]), np.minimum(root[low], root[high])
        )
        while (root != root[root]).any():
            root = root[root]
    return {"node": endpoints[first_indices], "root": endpoints[first_indices][root]}


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Return each node with its local ``roots`` from all tasks, and the one with the smallest hash as ``root``."""
    build_batch = make_batch_builder(_ROOTS_SCHEMA)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield build_batch(_find_local_roots(pa.concat_batches(chunk)))

    # xxhash64 is bijective on 64-bit integers. Rebalancing keeps a star in one task unless it is too large.
    in_hash_order = "xxhash64(one) < xxhash64(other)"
    return (
        edges_df.selectExpr(
            f"if({in_hash_order}, one, other) AS low",
            f"if({in_hash_order}, other, one) AS high",
        )
        .hint("rebalance", "low")
        .sortWithinPartitions("low", "high")
        .selectExpr("*", "xxhash64(low) AS low_turn", "xxhash64(high) AS high_turn")
        .mapInArrow(contract_partition, _ROOTS_SCHEMA)
        .groupBy("node")
        .agg(*columns(root="min_by(root, xxhash64(root))", roots="collect_set(root)"))
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``one``, ``other``) edges with the smallest connected node id as ``component``.

    Each task contracts its own edges. If a node gets several roots (at most one per task), they are connected
    by edges for the next pass. Hash ordering makes even a long chain converge in a logarithmic number of passes.
    """
    ship_package(edges_df.sparkSession)
    passes = [checkpoint(_contract_edges(edges_df))]
    while not (multi_root_df := passes[-1].filter("size(roots) > 1")).isEmpty():
        root_edges_df = multi_root_df.selectExpr(
            "root AS one", "explode(array_remove(roots, root)) AS other"
        )
        passes.append(checkpoint(_contract_edges(root_edges_df)))

    roots_df = passes.pop().select("node", "root")
    for previous_df in reversed(passes):
        joined_df = join_skewed(
            previous_df,
            roots_df.selectExpr("node AS root", "root AS final"),
            ["root"],
            "left",
        )
        roots_df = joined_df.selectExpr("node", "coalesce(final, root) AS root")
    roots_df = checkpoint(roots_df)
    return join_skewed(
        roots_df,
        roots_df.groupBy("root").agg(*columns(component="min(node)")),
        ["root"],
    ).drop("root")
