"""Topic co-occurrence analysis. Each repository is counted once, using the topics of its latest record."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from daybook.functions.sql import columns, alias_exprs, struct
from daybook.operators.graphs import (
    to_bidirectional_edges,
    connected_components,
    page_rank,
)
from daybook.operators.layout import join_skewed
from daybook.repos.history import latest_repositories
from daybook.session import checkpoint

_TOPICS_PER_CHUNK = 32


def topic_sets(snapshots: DataFrame) -> DataFrame:
    """Return the distinct ``topics`` of each repository in ascending order, excluding repositories with none."""
    repo_topics = latest_repositories(snapshots).selectExpr(
        "full_name", "sort_array(array_except(topics, array('', NULL))) AS topics"
    )
    return checkpoint(repo_topics.filter("size(topics) > 0"))


def _explode_topics(repo_topics: DataFrame) -> DataFrame:
    return repo_topics.selectExpr("full_name", "explode(topics) AS topic")


def count_topic_usage(repo_topics: DataFrame) -> DataFrame:
    """Count the ``repositories`` that use each ``topic``."""
    return checkpoint(
        _explode_topics(repo_topics)
        .groupBy("topic")
        .agg(*columns(repositories="count(*)"))
    )


def split_rare_topics(
    repo_topics: DataFrame, usage: DataFrame, at_least: int
) -> DataFrame:
    """Split each repository's topics into sorted frequent ``topics`` and ``rare`` ones.

    A topic is frequent if it appears in ``at_least`` or more repositories.
    """
    aggregations = columns(
        topics=f"sort_array(collect_list(topic) FILTER (WHERE repositories >= {at_least:d}))",
        rare=f"collect_list(topic) FILTER (WHERE repositories < {at_least:d})",
    )
    return (
        join_skewed(_explode_topics(repo_topics), usage, ["topic"])
        .groupBy("full_name")
        .agg(*aggregations)
    )


def count_cooccurrences(repo_topics: DataFrame) -> DataFrame:
    """Count the repositories that contain each pair ``topic_a`` < ``topic_b``, as ``together``.

    Pairs are generated within each repository rather than by pairing the repositories of a topic, so very
    common topics cause no skew. Identical topic lists are expanded only once, and long lists are split
    into chunks that are distributed across tasks.
    """
    chunks = (
        repo_topics.filter("size(topics) > 1")
        .selectExpr(
            "topics",
            f"explode(sequence(1, size(topics) - 1, {_TOPICS_PER_CHUNK})) AS start",
        )
        .groupBy(expr("slice(topics, start, size(topics)) AS topics"))
        .count()
    )
    return (
        chunks.selectExpr(
            "*",
            f"posexplode(slice(topics, 1, {_TOPICS_PER_CHUNK})) AS (index, topic_a)",
        )
        .selectExpr(
            "topic_a",
            "explode(slice(topics, index + 2, size(topics))) AS topic_b",
            "count",
        )
        .groupBy("topic_a", "topic_b")
        .agg(*columns(together="sum(count)"))
    )


def _find_frequent_pairs(
    repo_topics: DataFrame, usage: DataFrame, at_least: int
) -> DataFrame:
    """Return pairs found in ``at_least`` or more repositories. Rarer topics cannot qualify and are pruned first."""
    pairs = count_cooccurrences(split_rare_topics(repo_topics, usage, at_least)).filter(
        f"together >= {at_least:d}"
    )
    for side in "ab":
        pairs = join_skewed(
            pairs, usage.toDF(f"topic_{side}", f"count_{side}"), [f"topic_{side}"]
        )
    return pairs.withColumn("either", expr("count_a + count_b - together"))


def topic_pairs(snapshots: DataFrame, at_least: int = 2) -> DataFrame:
    """Return topic pairs found in ``at_least`` or more repositories, with their Jaccard similarity and lift."""
    repo_topics = topic_sets(snapshots)
    return _find_frequent_pairs(
        repo_topics, count_topic_usage(repo_topics), at_least
    ).selectExpr(
        "topic_a",
        "topic_b",
        "together",
        "count_a",
        "count_b",
        "together / either AS jaccard",
        f"double(together) * {repo_topics.count()} / (double(count_a) * count_b) AS lift",
    )


def topic_centrality(
    snapshots: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each topic's PageRank, with edges weighted by co-occurrence count. The scores sum to 1.

    Topics unique to the same repository are interchangeable, so they are collapsed into one ``bundle``
    node. A repository with many such topics then adds one node instead of an edge for every pair. An
    isolated topic is reached only by random jumps, so its rank is known without iterating.
    """
    repo_topics = topic_sets(snapshots)
    usage = count_topic_usage(repo_topics)
    split_topics = checkpoint(split_rare_topics(repo_topics, usage, at_least=2))
    bundles = split_topics.filter("size(rare) > 0").selectExpr(
        "*", "array_min(rare) AS bundle", "size(rare) AS members"
    )

    topic_edges = to_bidirectional_edges(
        count_cooccurrences(split_topics),
        "topic_a",
        "topic_b",
        "together AS weight",
        "1 AS copies",
    )
    out_edge = struct(node="bundle", neighbour="topic", weight="1", copies="1")
    in_edge = struct(node="topic", neighbour="bundle", weight="1", copies="members")
    bundle_edges = bundles.selectExpr("*", "explode(topics) AS topic").selectExpr(
        f"inline(array({out_edge}, {in_edge}))"
    )
    self_loops = bundles.filter("members > 1").selectExpr(
        "bundle", "bundle", "1", "members - 1"
    )
    # Reserve half of the tolerance for the error in the sum used to normalize the ranks.
    node_ranks = page_rank(
        topic_edges.union(bundle_edges).union(self_loops), damping, tolerance / 2
    )

    nodes = usage.filter("repositories > 1").selectExpr("topic", "topic AS node")
    nodes = nodes.union(bundles.selectExpr("explode(rare)", "bundle"))
    ranks = join_skewed(nodes, node_ranks, ["node"], "left").fillna(
        {"neighbours": 0, "rank": 1 - damping}
    )
    return ranks.select(
        "topic",
        "neighbours",
        (col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("score"),
    )


def topic_groups(
    snapshots: DataFrame, at_least: int = 2, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each topic to a connected component, named after its lexicographically smallest topic.

    Two topics share an edge if they co-occur in ``at_least`` or more repositories and their Jaccard
    similarity is at least ``min_jaccard``.
    """
    repo_topics = topic_sets(snapshots)
    usage = count_topic_usage(repo_topics)
    similar_pairs = _find_frequent_pairs(repo_topics, usage, at_least).filter(
        f"together * {min_jaccard.denominator} >= either * {min_jaccard.numerator}"
    )
    members = connected_components(
        to_bidirectional_edges(similar_pairs, "topic_a", "topic_b")
    ).withColumnRenamed("node", "topic")
    groups = members.groupBy("component").agg(
        *columns(name="min(topic)", size="count(*)")
    )
    return usage.join(
        join_skewed(members, groups, ["component"]), "topic", "left"
    ).selectExpr(
        "topic",
        "repositories",
        "coalesce(name, topic) AS group_name",
        "coalesce(size, 1) AS group_size",
    )


def frequent_topic_sets(
    snapshots: DataFrame, at_least: int = 3, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Mine frequent topic itemsets of any size with FP-growth.

    An itemset must appear in ``at_least`` or more repositories and reach ``min_support`` among those with topics.
    """
    repo_topics = topic_sets(snapshots)
    repo_count = repo_topics.count()
    min_count = max(at_least, math.ceil(repo_count * min_support))
    num_partitions = max(
        repo_topics.rdd.getNumPartitions(),
        repo_topics.sparkSession.sparkContext.defaultParallelism,
    )
    # FP-growth uses ceil(minSupport * repo_count); subtracting 0.5 makes that exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="topics",
        minSupport=(min_count - 0.5) / max(repo_count, min_count),
        numPartitions=num_partitions,
    )
    # minSupport cannot express a threshold above the repository count, so fit on empty input in that case.
    return fp_growth.fit(
        repo_topics if repo_count >= min_count else repo_topics.limit(0)
    ).freqItemsets.selectExpr(
        *alias_exprs(
            topic_set="sort_array(items)",
            set_size="size(items)",
            repositories="freq",
            support=f"freq / {repo_count}",
        )
    )
