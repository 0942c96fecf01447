"""Extract repository records from fetched pages and report on extraction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from daybook.functions.sql import Sql, columns, literal, alias_exprs
from daybook.functions.times import format_utc_timestamp
from daybook.operators.ranking import first_per_key
from daybook.schemas import REPOSITORY_SNAPSHOT
from daybook.web import cards

SITE_URL = "https://code.example.com"
OPTIONAL_FIELDS = ("description", "language", "stars", "updated_at")

_FETCH_SUCCEEDED = "http_status BETWEEN 200 AND 299"
_IS_FIRST_ON_PAGE = "card_pos = min(card_pos) OVER (PARTITION BY page_id, href)"


def with_process_date(pages: DataFrame) -> DataFrame:
    """Add ``process_date``, the date on which the page was fetched."""
    return pages.withColumn("process_date", expr("date(fetched_at)"))


def validate_fetches(pages: DataFrame) -> DataFrame:
    """Drop ``html`` and add ``process_date`` and a failure ``reason``, which is null for successful fetches."""
    reason = f"CASE WHEN http_status IS NULL THEN 'no_response' WHEN NOT {_FETCH_SUCCEEDED} THEN 'error_status' END"
    return with_process_date(pages).selectExpr("* EXCEPT (html)", f"{reason} AS reason")


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Return fetches with no response or an error status. Any cards on these pages are unreliable."""
    return validate_fetches(pages).filter("reason IS NOT NULL")


def extract_cards(pages: DataFrame) -> DataFrame:
    """Extract every card from successfully fetched pages, with its repository and fields."""
    successful_pages = pages.filter(_FETCH_SUCCEEDED).select(
        "page_id", "fetched_at", "html"
    )
    return with_process_date(
        cards.with_fields(cards.with_repository(cards.explode_cards(successful_pages)))
    )


def sightings(pages: DataFrame) -> DataFrame:
    """Return each repository's first card on each successfully fetched page."""
    return first_per_key(
        extract_cards(pages).filter("href IS NOT NULL"),
        ["page_id", "full_name"],
        "card_pos",
    )


def enforce_schema(records: DataFrame) -> DataFrame:
    """Cast records to the snapshot schema. A null in a required field raises an error at execution time."""

    def cast_column(name: str, data_type: str) -> Sql:
        non_null_expr = (
            f"coalesce({name}, raise_error('a repository record has no {name}'))"
        )
        return f"cast({name if name in OPTIONAL_FIELDS else non_null_expr} AS {data_type}) AS {name}"

    return records.selectExpr(
        *[
            cast_column(name, data_type)
            for name, data_type in REPOSITORY_SNAPSHOT.items()
        ]
    )


def extract_repositories(pages: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """Extract one raw record per repository and day, using its first card on the page with the lowest ID."""
    repo_cards = extract_cards(pages).filter("href IS NOT NULL")
    deduplicated = first_per_key(
        repo_cards, ["full_name", "process_date"], "page_id, card_pos"
    )
    output_exprs = alias_exprs(
        url=f"concat({literal(site_url)}, '/', full_name)",
        fetched_at=format_utc_timestamp("fetched_at"),
    )
    return enforce_schema(
        deduplicated.selectExpr("* EXCEPT (fetched_at)", *output_exprs)
    )


def _explode_all_cards(pages: DataFrame) -> DataFrame:
    return cards.explode_cards(pages.select("page_id", "html"))


def article_cards(pages: DataFrame) -> DataFrame:
    """Return the links and paragraphs of every card, regardless of HTTP status."""
    array_exprs = alias_exprs(
        link_hrefs="links.attribute",
        link_texts="links.text",
        paragraphs=f"{cards.PARAGRAPHS}.text",
    )
    return (
        _explode_all_cards(pages)
        .selectExpr("*", f"{cards.LINKS} AS links")
        .selectExpr("page_id", "card_pos", *array_exprs)
    )


def card_fields(pages: DataFrame) -> DataFrame:
    """Return the description, language, topics, stars and update time of every card, regardless of HTTP status."""
    return cards.with_fields(_explode_all_cards(pages)).drop("elements")


def card_links(pages: DataFrame) -> DataFrame:
    """Return each card's repository and the reason the card is kept or dropped within its page."""
    drop_reason = "CASE WHEN size(candidates) = 0 THEN 'no_link' WHEN href IS NULL THEN 'excluded' END"
    outcome = f"coalesce(why_none, if({_IS_FIRST_ON_PAGE}, 'kept', 'duplicate'))"
    return (
        cards.with_repository(_explode_all_cards(pages))
        .selectExpr(
            "page_id", "card_pos", "href", "owner", "name", f"{drop_reason} AS why_none"
        )
        .selectExpr("* EXCEPT (why_none)", f"{outcome} AS outcome")
    )


def extraction_yield(pages: DataFrame) -> DataFrame:
    """Compute daily metrics on failed fetches, pages without a repository, dropped cards and field completeness.

    A sudden drop in yield is the first sign that the site has changed its markup.
    """
    fetch_stats = (
        with_process_date(pages)
        .groupBy("process_date")
        .agg(*columns(pages="count(*)", fetched=f"count_if({_FETCH_SUCCEEDED})"))
    )
    presence_flags = {
        f"with_{name}": f"{name} IS NOT NULL" for name in cards.FIELDS
    } | {"with_topics": "size(topics) > 0"}
    aggregations = columns(
        cards="count(*)",
        kept_cards="count_if(kept)",
        repositories="count(DISTINCT href)",
        fruitful="count(DISTINCT if(kept, page_id, NULL))",
        **{name: f"count_if(kept AND {name})" for name in presence_flags},
    )
    card_stats = (
        extract_cards(pages)
        .selectExpr(
            "process_date",
            "page_id",
            "card_pos",
            "href",
            *alias_exprs(**presence_flags),
        )
        .selectExpr("*", f"href IS NOT NULL AND {_IS_FIRST_ON_PAGE} AS kept")
        .groupBy("process_date")
        .agg(*aggregations)
    )
    # Both sides have one row per day, so a broadcast join is safe.
    daily_stats = fetch_stats.join(
        broadcast(card_stats), "process_date", "left"
    ).fillna(0)
    failure_exprs = alias_exprs(
        failed_pages="pages - fetched", barren_pages="fetched - fruitful"
    )
    return daily_stats.selectExpr(
        "process_date",
        "pages",
        *failure_exprs,
        "cards",
        "kept_cards",
        "repositories",
        *presence_flags,
    )
