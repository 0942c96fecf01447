"""Entry points for running repository queries on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.dates import split_backfill_and_latest
from daybook.repos import history, models, rankings, sketches, themes
from daybook.sources import tables
from daybook.sources.lake import Lake


def repos_language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project count, share and average stars per day and language."""
    return rankings.language_profile(tables.repo_snapshots(spark, data_dir))


def repos_owner_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank owners by all-time repository count, with their total stars and most starred repository."""
    return history.owner_ranking(tables.repo_snapshots(spark, data_dir))


def repos_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier snapshots, upsert the latest one, and return each repository's current state."""
    lake = Lake.fresh(spark, "catalog")
    for snapshots, _ in split_backfill_and_latest(
        tables.repo_snapshots(spark, data_dir)
    ):
        history.merge_catalog(lake, snapshots)
    return history.catalog(lake)


def repos_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's star growth between the snapshots it appears in."""
    return history.star_growth(tables.repo_snapshots(spark, data_dir))


def repos_listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each repository's streaks of consecutive snapshots."""
    return history.listing_streaks(tables.repo_snapshots(spark, data_dir))


def repos_update_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's update frequency."""
    return history.update_frequency(tables.repo_snapshots(spark, data_dir))


def repos_trending_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending repositories per day and language, with their rank in the previous snapshot."""
    return history.trending_by_language(tables.repo_snapshots(spark, data_dir))


def repos_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of repositories, owners and topics."""
    lake = Lake.fresh(spark, "distinct-sketches")
    sketches.store_distinct_sketches(lake, tables.repo_snapshots(spark, data_dir))
    return sketches.estimate_distinct_counts(lake)


def repos_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent topics and owners across all snapshots."""
    return sketches.find_heavy_hitters(tables.repo_snapshots(spark, data_dir))


def repos_language_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repository's language from its topics and description."""
    return models.predict_languages(
        Lake.fresh(spark, "language-model"), tables.repo_snapshots(spark, data_dir)
    )


def repos_star_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest star forecasts on the last week of data, returning predicted and actual counts."""
    return models.backtest_stars(
        Lake.fresh(spark, "star-forecast"), tables.repo_snapshots(spark, data_dir)
    )


def repos_description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster descriptions into themes and return each theme's daily share of repositories."""
    return themes.theme_shares(tables.repo_snapshots(spark, data_dir))
