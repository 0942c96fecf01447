"""Extraction queries over the listing pages table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import tables
from daybook.web import extraction


def web_article_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every card on every page, with its links and paragraphs."""
    return extraction.article_cards(tables.listing_pages(spark, data_dir))


def web_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's repository and the reason the card is kept or dropped."""
    return extraction.card_links(tables.listing_pages(spark, data_dir))


def web_card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's description, language, topics, stars and update time."""
    return extraction.card_fields(tables.listing_pages(spark, data_dir))


def web_extraction_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily extraction quality metrics for pages, cards and fields."""
    return extraction.extraction_yield(tables.listing_pages(spark, data_dir))
