"""Topic graph queries over the repository snapshots in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import tables
from daybook.topics import network


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring topic pairs with their Jaccard similarity and lift."""
    return network.topic_pairs(tables.repo_snapshots(spark, data_dir))


def topic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's PageRank in the co-occurrence graph."""
    return network.topic_centrality(tables.repo_snapshots(spark, data_dir))


def topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics that frequently co-occur into connected components."""
    return network.topic_groups(tables.repo_snapshots(spark, data_dir))


def topic_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent topic itemsets of any size."""
    return network.frequent_topic_sets(tables.repo_snapshots(spark, data_dir))
