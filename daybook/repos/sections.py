"""Repository report sections as standalone tables, covering every snapshot in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.repos import rankings
from daybook.sources import tables


def repos_top_10_most_starred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most starred repositories."""
    return rankings.most_starred(tables.repo_snapshots(spark, data_dir))


def repos_top_10_most_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently updated repositories."""
    return rankings.most_recent(tables.repo_snapshots(spark, data_dir))


def repos_distribution_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project count per language."""
    return rankings.language_distribution(tables.repo_snapshots(spark, data_dir))


def repos_top_10_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent topics."""
    return rankings.top_topics(tables.repo_snapshots(spark, data_dir))


def repos_avg_stars_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average star count of each language's starred projects."""
    return rankings.stars_by_language(tables.repo_snapshots(spark, data_dir))


def repos_top_10_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending repositories, scored 40% on recency and 60% on stars."""
    return rankings.trending(tables.repo_snapshots(spark, data_dir))


def repos_top_10_prolific_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten owners with the most projects."""
    return rankings.prolific_owners(tables.repo_snapshots(spark, data_dir))


def repos_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of projects, languages, owners and topics."""
    return rankings.summary_stats(tables.repo_snapshots(spark, data_dir))
