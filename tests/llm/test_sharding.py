"""Tests for the Feistel permutation and the shard assignment derived from it."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from daybook.llm import corpus, queries
from daybook.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents,
    create_edge_case_documents,
)
from tests.support.frames import get_physical_plan, read_rows, without_coalescing


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.inverse(permutation.forward(indices))) == list(indices)


def test_permutation_is_uncorrelated_and_supports_large_domains():
    indices = np.arange(20_000)
    shuffled_a, shuffled_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, shuffled_a, shuffled_b, np.roll(shuffled_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15, 0)
    assert list(large_permutation.inverse(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([10**15]))


def test_sample_shards_and_slots_match_permuted_doc_id_rank(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    actual = collect_by_doc_id(queries.shuffled_shards(spark, sample_dir))
    for doc, position in zip(
        docs,
        FeistelPermutation(len(docs), 0).forward(np.arange(len(actual))),
        strict=True,
    ):
        content = doc["text"].encode()
        expected = [
            doc["doc_id"],
            len(content) + 1,
            zlib.crc32(content),
            "rows",
            position % 8,
            position // 8,
            None,
        ]
        assert list(actual[doc["doc_id"]].values())[:7] == expected


def test_result_is_independent_of_partitioning_and_join_strategy(spark, monkeypatch):
    expected = collect_by_doc_id(
        assign_shards(documents(spark, ["same"] * 500, partitions=1), 7, seed=5)
    )
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 10)
    with without_coalescing(spark):
        sharded_df = assign_shards(
            documents(spark, ["same"] * 500, partitions=9), 7, seed=5
        )
        assert collect_by_doc_id(
            sharded_df
        ) == expected and "SortMergeJoin" in get_physical_plan(sharded_df)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ["text"] * 100), 3), f"{tmp_path}/shards"
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_edge_case_rows_and_empty_table(spark):
    actual = collect_by_doc_id(assign_shards(create_edge_case_documents(spark), 16))
    assert {doc_id: (row["text"], row["a.b c"]) for doc_id, row in actual.items()} == {
        doc_id: (text, "extra") for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert sorted((row["shard"], row["slot"]) for row in actual.values()) == [
        (n, 0) for n in range(len(EDGE_CASE_TEXTS))
    ]
    assert assign_shards(create_empty_documents(spark), 8).isEmpty()
