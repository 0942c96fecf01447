"""Exact Jaccard similarity self-join on document word shingles, using PartEnum signatures.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Bucket the representatives by signature (``signatures``, ``buckets``).
3. Compare each candidate with its pivot, the most central member of its buckets. This resolves a
   near-duplicate cluster of any size with one comparison per member.
4. Compare bucket members that are still disconnected in ``tiles`` of bounded size, emitting only the
   edges that connect separate components.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.functions.sql import columns, alias_exprs
from daybook.llm.arrays import lengths_to_offsets, to_list_array, mix64, segment_sums
from daybook.llm.buckets import assign_buckets
from daybook.llm.components import find_connected_components
from daybook.llm.corpus import (
    deduplicate_by_id,
    only,
    stored,
    select_texts,
    exclude_ids,
)
from daybook.llm.signatures import PartEnum
from daybook.llm.tasks import Columns, map_texts
from daybook.llm.tiles import find_bridge_edges, assign_tiles, count_matches
from daybook.llm.words import SPLIT_WHITESPACE_LOWER, Words
from daybook.operators.layout import join_skewed
from daybook.session import checkpoint

DEFAULT_SCHEME = PartEnum(percent=80)


class _CandidateIndex(NamedTuple):
    """All ``documents`` with their representatives, plus the candidates' buckets, pivots and shingle sets."""

    documents: DataFrame
    memberships: DataFrame
    pivots: DataFrame
    sets: DataFrame


def _compute_fingerprints(width: int, doc_ids: np.ndarray, texts: pa.Array) -> Columns:
    shingles, sizes = Words.of(texts, SPLIT_WHITESPACE_LOWER).shingle_sets(width)
    low, high = (
        segment_sums(hashes, lengths_to_offsets(sizes)).view(np.int64)
        for hashes in (shingles, mix64(shingles))
    )
    return {"doc_id": doc_ids, "n_shingles": sizes, "low": low, "high": high}


def _with_representatives(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's shingle count and representative: the smallest id with an identical shingle set.

    A document with no shingles is its own representative.
    """
    schema = "doc_id bigint, n_shingles bigint, low bigint, high bigint"
    fingerprints = checkpoint(
        map_texts(texts, partial(_compute_fingerprints, width), schema)
    )
    representatives = fingerprints.groupBy("low", "high").agg(
        *columns(first="min(doc_id)")
    )
    return join_skewed(fingerprints, representatives, ["low", "high"]).selectExpr(
        "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, first) AS representative"
    )


def _select_pivots(memberships: DataFrame) -> DataFrame:
    """Select each candidate's ``pivot``: the member of its buckets, possibly itself, with the largest total bucket size."""
    weighted_memberships = memberships.selectExpr(
        "*", "sum(size) OVER (PARTITION BY doc_id) AS mates"
    )
    bucket_centres = weighted_memberships.groupBy("bucket").agg(
        *columns(centre="max(struct(mates, doc_id))")
    )
    return (
        join_skewed(memberships, bucket_centres, ["bucket"])
        .groupBy("doc_id")
        .agg(*columns(pivot="max(centre).doc_id"))
    )


def _compute_shingle_sets(width: int, doc_ids: np.ndarray, texts: pa.Array) -> Columns:
    shingles, sizes = Words.of(texts, SPLIT_WHITESPACE_LOWER).shingle_sets(width)
    return {
        "doc_id": doc_ids,
        "shingles": to_list_array(shingles.view(np.int64), lengths_to_offsets(sizes)),
    }


def _build_candidate_index(
    docs: DataFrame, scheme: PartEnum, width: int
) -> _CandidateIndex:
    texts = select_texts(docs)
    documents = checkpoint(_with_representatives(texts, width))
    n_shingles = (
        documents.filter("doc_id = representative")
        .selectExpr("nvl(sum(n_shingles), 0)")
        .first()[0]
    )
    representative_texts = exclude_ids(
        texts, documents.filter("doc_id != representative")
    )
    memberships = checkpoint(
        assign_buckets(representative_texts, scheme, width, n_shingles)
    )
    pivots = checkpoint(_select_pivots(memberships))
    shingle_sets = map_texts(
        only(texts, pivots),
        partial(_compute_shingle_sets, width),
        "doc_id bigint, shingles array<bigint>",
    )
    return _CandidateIndex(
        documents, memberships, pivots, stored(shingle_sets, "candidate-sets")
    )


def _with_stars(
    pivots: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Add each candidate's ``star`` cluster id: its pivot if they meet the similarity threshold, otherwise itself."""
    pairs = join_skewed(
        pivots.join(shingle_sets, "doc_id"),
        shingle_sets.toDF("pivot", "pivot_shingles"),
        ["pivot"],
    )
    intersection_size = "bigint(size(array_intersect(shingles, pivot_shingles)))"
    is_similar = f"{100 + threshold_percent} * {intersection_size} >= {threshold_percent}L * (size(shingles) + size(pivot_shingles))"
    star_expr = f"if(doc_id = pivot OR {is_similar}, pivot, doc_id)"
    return pairs.selectExpr(
        "doc_id", "pivot", *alias_exprs(star=star_expr, n_shingles="size(shingles)")
    )


def find_similarity_components(
    docs: DataFrame, scheme: PartEnum = DEFAULT_SCHEME, width: int = 5
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``representative`` for each document.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct runs of
    ``width`` words, or the whole text if it is shorter. Two documents share an edge if their Jaccard similarity
    meets the scheme's threshold, 80% by default. ``component_id`` is the smallest id in the connected component,
    and ``representative`` is the smallest id with an identical shingle set.

    Null, empty and blank texts have no shingles and match nothing. Long texts are never truncated. Missing and
    duplicate ids are handled by ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns
    no rows.
    """
    documents, memberships, pivots, shingle_sets = _build_candidate_index(
        docs, scheme, width
    )
    candidates = checkpoint(_with_stars(pivots, shingle_sets, scheme.percent))
    star_edges = candidates.filter("doc_id != star").selectExpr(
        "doc_id AS one", "star AS other"
    )
    tiles = assign_tiles(memberships, candidates).join(shingle_sets, "doc_id")
    edges = star_edges.union(checkpoint(find_bridge_edges(tiles, scheme.percent)))
    components = find_connected_components(edges).withColumnRenamed(
        "node", "representative"
    )
    return join_skewed(documents, components, ["representative"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, representative) AS component_id",
        "representative",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: PartEnum = DEFAULT_SCHEME, width: int = 5
) -> DataFrame:
    """Keep the lowest-id document in each component from ``find_similarity_components``, preserving all columns."""
    return exclude_ids(
        deduplicate_by_id(docs),
        find_similarity_components(docs, scheme, width).filter(
            "doc_id != component_id"
        ),
    )


def count_similar_documents(
    docs: DataFrame, scheme: PartEnum = DEFAULT_SCHEME, width: int = 5
) -> DataFrame:
    """Count the other documents similar to each one as ``n_links``, using the ``find_similarity_components`` rules.

    Identical shingle sets are counted without comparison. Every edge between distinct sets must be checked,
    however, so the cost is quadratic in the size of a near-duplicate cluster.
    """
    documents, memberships, pivots, shingle_sets = _build_candidate_index(
        docs, scheme, width
    )
    copy_counts = documents.groupBy(
        *columns(doc_id="representative"), "n_shingles"
    ).agg(*columns(copies="count(*)"))
    candidates = checkpoint(
        pivots.join(copy_counts, "doc_id").selectExpr("*", "doc_id AS star")
    )
    tiles = assign_tiles(memberships, candidates).join(
        shingle_sets.join(copy_counts, "doc_id"), "doc_id"
    )
    edge_counts = copy_counts.join(
        count_matches(tiles, scheme.percent), "doc_id", "left"
    ).selectExpr(
        *alias_exprs(representative="doc_id", n_links="copies - 1 + nvl(partners, 0)")
    )
    return join_skewed(documents, edge_counts, ["representative"]).select(
        "doc_id", "n_links"
    )
