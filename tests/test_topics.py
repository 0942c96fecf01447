"""Test topic analysis on repositories with unusually long topic lists."""

import pytest

from daybook.schemas import REPOSITORY_SNAPSHOT
from daybook.topics.network import frequent_topic_sets, topic_centrality, topic_pairs
from tests.support.frames import create_df, collect_rows


def repositories(spark, *topic_lists):
    rows = [
        {"full_name": str(index), "fetched_at": "", "topics": topics}
        for index, topics in enumerate(topic_lists)
    ]
    return create_df(spark, REPOSITORY_SNAPSHOT, rows)


def test_no_frequent_topic_sets_below_min_support(spark):
    many_topics = [f"t{index}" for index in range(70)]
    assert frequent_topic_sets(repositories(spark, many_topics, many_topics)).isEmpty()


def test_topics_unique_to_one_repository_are_not_paired(spark):
    many_topics = [f"t{index}" for index in range(100_000)]
    [pair] = topic_pairs(repositories(spark, many_topics, ["t7", "t3"])).collect()
    assert pair[:3] == ("t3", "t7", 2)


def test_centrality_handles_long_topic_list_without_generating_pairs(spark):
    many_topics = [f"t{index}" for index in range(100_000)]
    centrality_df = topic_centrality(
        repositories(
            spark, many_topics, ["t7", "t3"], ["alone"], ["twin", "other twin"]
        )
    )
    rows_by_topic = {row["topic"]: row for row in collect_rows(centrality_df)}

    assert [
        rows_by_topic[topic]["neighbours"] for topic in ("t0", "t7", "alone", "twin")
    ] == [99_999, 99_999, 0, 1]
    scaled_scores = [
        rows_by_topic[topic]["score"] * 100_002.15 for topic in ("t0", "alone", "twin")
    ]
    assert scaled_scores == pytest.approx([1, 0.15, 1], rel=1e-3)
