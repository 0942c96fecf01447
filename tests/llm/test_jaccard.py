"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from daybook.llm import queries, tiles
from daybook.llm.buckets import assign_buckets
from daybook.llm.components import find_connected_components
from daybook.llm.jaccard import (
    drop_near_duplicates,
    count_similar_documents,
    find_similarity_components,
)
from daybook.llm.signatures import PartEnum
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.frames import create_df, read_rows, collect_rows, without_coalescing


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def compute_brute_force_components(texts, threshold_percent=80, width=5):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations([doc_id for doc_id in sets if sets[doc_id]], 2):
        min_size, max_size = sorted([len(sets[left]), len(sets[right])])
        if (
            100 * min_size >= threshold_percent * max_size
            and components[left] is not components[right]
        ):
            overlap = len(sets[left] & sets[right])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                components |= dict.fromkeys(
                    merged := components[left] | components[right], merged
                )
    return {doc_id: (len(sets[doc_id]), min(components[doc_id])) for doc_id in texts}


def collect_components(df):
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in collect_by_doc_id(df).items()
    }


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicate_texts():
    """Generate near-duplicates around the threshold, a chain, a large cluster, shared boilerplate and short texts."""
    rng = random.Random(0)
    sizes = [size for size in range(6, 400, 13) for _ in range(6)]
    texts = [
        apply_random_edits(
            rng, generate_text(size, size), rng.randrange(size // 20 + 2)
        )
        for size in sizes
    ]
    texts += [
        apply_random_edits(rng, generate_text(1000, 150), rng.randrange(9))
        for _ in range(400)
    ]
    texts += [
        " ".join(generate_text(1001, 600).split()[start : start + 100])
        for start in range(0, 500, 9)
    ]
    texts += [
        f"{generate_text(1002, 60)} {generate_text(seed, rng.randrange(30))}"
        for seed in range(2000, 2150)
    ]
    texts += [generate_text(seed, rng.randrange(9), vocabulary=2) for seed in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(50, 4, 2), PartEnum(90, 1, 0), PartEnum(100, 4, 1)],
    ids=str,
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(scheme):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 200), *rng.integers(200, 9000, 60)]:
        # Worst case: evenly spaced differences affect as many PartEnum partitions as possible.
        elements = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        diff_indices = np.linspace(
            0, union_size - 1, union_size * (100 - scheme.percent) // 100
        ).astype(int)
        for split_index in (len(diff_indices) // 2, 0):
            sets = [
                np.delete(elements, removed)
                for removed in np.split(rng.permutation(diff_indices), [split_index])
            ]
            signatures = scheme.sign(
                np.concatenate(sets), np.array([len(members) for members in sets])
            )
            is_shared = np.isin(
                signatures.hashes,
                np.intersect1d(
                    *(signatures.hashes[signatures.sets == n] for n in (0, 1))
                ),
            )
            band_masks = [
                [
                    is_shared & (signatures.sets == n) & (signatures.upper == upper)
                    for upper in (0, 1)
                ]
                for n in (0, 1)
            ]
            assert all(
                any(
                    mask.sum() > signatures.spare[mask].max(initial=0) for mask in masks
                )
                for masks in band_masks
            )


def test_sample_components_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert collect_components(
        queries.near_duplicate_components(spark, sample_dir)
    ) == compute_brute_force_components(texts)


@pytest.mark.parametrize(
    ("scheme", "width"), [(PartEnum(), 5), (PartEnum(65, 4, 2), 3)], ids=str
)
def test_clusters_split_across_blocks_match_brute_force(
    spark, monkeypatch, scheme, width
):
    monkeypatch.setattr(tiles, "_SHINGLES_PER_BLOCK", 8000)
    texts = generate_near_duplicate_texts()
    actual = collect_components(
        find_similarity_components(documents(spark, texts), scheme, width)
    )
    assert actual == compute_brute_force_components(
        dict(enumerate(texts)), scheme.percent, width
    )


def test_counts_each_similar_pair_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_SHINGLES_PER_BLOCK", 20_000)
    sets = list(map(shingle_set, generate_near_duplicate_texts()))
    expected = [
        sum(5 * len(left & right) >= 4 * len(left | right) > 0 for right in sets)
        - bool(left)
        for left in sets
    ]
    actual = collect_by_doc_id(
        count_similar_documents(documents(spark, generate_near_duplicate_texts()))
    )
    assert [actual[doc_id]["n_links"] for doc_id in range(len(sets))] == expected


def test_shared_boilerplate_produces_no_candidates(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(0, 50)} {generate_text(seed, 100)}"
            for seed in range(1, 400)
        ],
    )
    assert assign_buckets(docs_df, PartEnum(), 5, n_shingles=60_000).isEmpty()


def test_connected_components_of_chain_and_star_across_partitions(spark):
    edges = [(node, node + 1) for node in range(5, 600)] + [
        (5000, leaf) for leaf in range(1000, 1500)
    ]
    edges = create_df(
        spark,
        {"one": "bigint", "other": "bigint"},
        [{"one": src, "other": dst} for src, dst in edges],
    )
    with without_coalescing(spark):
        actual = {
            row["node"]: row["component"]
            for row in collect_rows(find_connected_components(edges))
        }
    assert actual == dict.fromkeys(range(5, 601), 5) | dict.fromkeys(
        [*range(1000, 1500), 5000], 1000
    )


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(deduplicated_df).items()
    } == {doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id != 6}


def test_empty_table(spark):
    assert find_similarity_components(create_empty_documents(spark)).isEmpty()
