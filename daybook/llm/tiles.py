"""Exact similarity comparison within buckets, without materializing candidate pairs as rows.

Candidates are partitioned into blocks of bounded size. Each task processes one tile: the members of two blocks that
share a bucket. A ``star`` is a group of candidates already known to be connected, so pairs within it are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.functions.sql import columns, alias_exprs
from daybook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from daybook.llm.tasks import Columns, map_groups
from daybook.operators.layout import join_skewed
from daybook.session import checkpoint

_TILE_KEY = ("first_block", "second_block")
_SHINGLES_PER_BLOCK = 300_000
_MIN_WEIGHT = 200


def _with_blocks(candidates: DataFrame) -> DataFrame:
    """Partition candidates into blocks of bounded weight. Any assignment is correct; colocating a ``family`` is faster.

    A star whose centre belongs to another star is merged into that star.
    """
    pivots = candidates.selectExpr(
        "doc_id AS pivot", "pivot AS family", "star AS pivot_star"
    )
    members = (
        join_skewed(candidates, pivots, ["pivot"])
        .selectExpr(
            "doc_id",
            "family",
            "n_shingles",
            "if(star = pivot, pivot_star, star) AS star",
        )
        .selectExpr("*", "star = family AS core")
    )
    block_count_expr = (
        f"ceil(sum(greatest(n_shingles, {_MIN_WEIGHT})) / {_SHINGLES_PER_BLOCK})"
    )
    block_counts = members.groupBy("family", "core").agg(
        *columns(pieces=block_count_expr)
    )
    return join_skewed(members, block_counts, ["family", "core"]).selectExpr(
        "doc_id",
        "star",
        "xxhash64(family, core, pmod(xxhash64(doc_id), pieces)) AS block",
    )


def assign_tiles(memberships: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate once per tile in which it may share a bucket with a candidate from another star.

    ``candidates`` has ``doc_id``, ``n_shingles``, ``pivot`` and ``star`` columns. In any such pair, at least one
    candidate is outside the bucket's largest star. Blocks containing only members of that star, which can be
    very large, are therefore never compared with each other.
    """
    blocks = _with_blocks(candidates)
    members = checkpoint(
        memberships.groupBy("doc_id")
        .agg(*columns(own="collect_list(bucket)"))
        .join(blocks, "doc_id")
    )
    bucket_blocks = (
        members.selectExpr("explode(own) AS bucket", "block", "star")
        .groupBy("bucket", "block")
        .agg(
            *columns(
                size="count(*)", only_star="if(min(star) = max(star), min(star), NULL)"
            )
        )
        .repartition("bucket")
        .selectExpr(
            "*",
            "sum(nvl2(only_star, size, 0)) OVER (PARTITION BY bucket, only_star) AS star_size",
        )
        .selectExpr(
            "*",
            "max(struct(star_size, only_star)) OVER (PARTITION BY bucket) AS largest",
        )
        .selectExpr(
            "bucket",
            "block",
            "nvl(only_star != largest.only_star, true) AS has_stranger",
        )
    )
    bucket_blocks = checkpoint(bucket_blocks)
    join_key_expr = (
        "explode(if(has_stranger, array(true, false), array(true))) AS has_stranger"
    )
    block_pairs = (
        bucket_blocks.selectExpr("bucket", "block", join_key_expr)
        .join(
            bucket_blocks.withColumnRenamed("block", "host"), ["bucket", "has_stranger"]
        )
        .groupBy("block", "host")
        .agg(*columns(common="collect_list(bucket)"))
    )
    return (
        members.join(block_pairs, "block")
        .selectExpr("* EXCEPT (own, common)", "array_intersect(common, own) AS buckets")
        .filter("size(buckets) > 0")
        .selectExpr(
            "*",
            *alias_exprs(
                first_block="least(block, host)", second_block="greatest(block, host)"
            ),
        )
    )


def _dictionary_encode_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        lists.flatten().dictionary_encode().indices.to_numpy(),
        lists.value_lengths().to_numpy().astype(np.int64),
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, stars: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices, each with the earlier similar rows that share a bucket and are currently in another star."""
    blocks = tile["block"].to_numpy()
    paired_blocks = tile["host"].to_numpy()
    (shingles, sizes), (buckets, bucket_counts) = _dictionary_encode_lists(
        tile["shingles"]
    ), _dictionary_encode_lists(tile["buckets"])
    members = parent_indices(bucket_counts)[np.argsort(buckets)]
    member_counts = np.bincount(buckets)
    shingle_offsets = lengths_to_offsets(sizes)
    member_offsets = lengths_to_offsets(member_counts)
    in_current_row = np.zeros(len(shingles), bool)
    for row, row_buckets in enumerate(
        np.split(buckets, lengths_to_offsets(bucket_counts)[1:-1])
    ):
        shared_bucket_counts = np.bincount(
            members[
                concat_ranges(member_offsets[row_buckets], member_counts[row_buckets])
            ]
        )
        candidates = np.flatnonzero(shared_bucket_counts[:row])
        candidates = candidates[
            (stars[candidates] != stars[row])
            & (blocks[candidates] == paired_blocks[row])
        ]
        if not len(candidates):
            continue
        row_shingles = shingles[shingle_offsets[row] : shingle_offsets[row + 1]]
        in_current_row[row_shingles] = True
        overlaps = segment_sums(
            in_current_row[
                shingles[concat_ranges(shingle_offsets[candidates], sizes[candidates])]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        in_current_row[row_shingles] = False
        yield row, candidates[
            100 * overlaps >= percent * (sizes[row] + sizes[candidates] - overlaps)
        ]


def _find_bridges_in_tile(percent: int, tile: pa.RecordBatch) -> Columns:
    doc_ids = tile["doc_id"].to_numpy()
    stars = tile["star"].to_numpy().copy()
    edges = {"one": [], "other": []}
    for row, matches in _find_similar_pairs(tile, stars, percent):
        matched_stars, first_indices = np.unique(stars[matches], return_index=True)
        stars[np.isin(stars, matched_stars)] = stars[row]
        edges["one"] += [doc_ids[row]] * len(matched_stars)
        edges["other"] += doc_ids[matches[first_indices]].tolist()
    return edges


def find_bridge_edges(tiles: DataFrame, percent: int) -> DataFrame:
    """Given tiles with ``shingles``, return a subset of the similar pairs that preserves connectivity between stars."""
    return map_groups(
        tiles,
        _TILE_KEY,
        partial(_find_bridges_in_tile, percent),
        "one bigint, other bigint",
    )


def _count_matches_in_tile(percent: int, tile: pa.RecordBatch) -> Columns:
    copy_counts = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    for row, matches in _find_similar_pairs(tile, tile["star"].to_numpy(), percent):
        match_counts[row] += copy_counts[matches].sum()
        match_counts[matches] += copy_counts[row]
    return {"doc_id": tile["doc_id"], "partners": match_counts}


def count_matches(tiles: DataFrame, percent: int) -> DataFrame:
    """Given tiles with ``shingles`` and ``copies``, count each candidate's matches as ``partners``, including copies."""
    counts = map_groups(
        tiles,
        _TILE_KEY,
        partial(_count_matches_in_tile, percent),
        "doc_id bigint, partners bigint",
    )
    return counts.groupBy("doc_id").agg(*columns(partners="sum(partners)"))
