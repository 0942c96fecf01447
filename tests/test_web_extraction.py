"""Test listing page extraction against a tree-walking reference implementation and worked examples."""

from datetime import datetime
from importlib.resources import files

import pytest

from daybook.plans.queries import repos_daily_report
from daybook.schemas import PAGE, REPOSITORY_SNAPSHOT
from daybook.sources.html_reader import read_articles
from daybook.web import cards, extraction, queries
from tests.support import plain
from tests.support.awkward import card
from tests.support.frames import (
    apply_column_function,
    assert_same_rows,
    create_df,
    read_rows,
    collect_rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.web_article_cards, ["link_hrefs", "link_texts", "paragraphs"]),
        (queries.web_card_links, ["href", "owner", "name", "outcome"]),
        (
            queries.web_card_fields,
            ["description", "language", "topics", "stars", "updated_at"],
        ),
    ],
)
def test_card_views(spark, data_dir, query, columns):
    parsed_cards = plain.cards(read_rows(data_dir, "listing_pages"))
    expected = [
        {name: row[name] for name in ["page_id", "card_pos", *columns]}
        for row in parsed_cards
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_report_from_pages(spark, data_dir):
    records = plain.extract_page_repositories(read_rows(data_dir, "listing_pages"))
    sql = files("daybook.plans").joinpath("sql/repos_silver_rebuild.sql").read_text()
    expected = run_sql(
        sql, repo_snapshots=[{**record, "fetched_at": ""} for record in records]
    )
    assert_same_rows(repos_daily_report(spark, data_dir), expected)


def test_extraction_yield(spark, data_dir):
    all_pages = read_rows(data_dir, "listing_pages")
    expected = []
    for day in {page["fetched_at"].date() for page in all_pages}:
        pages = [page for page in all_pages if page["fetched_at"].date() == day]
        successful_pages = list(filter(plain.succeeded, pages))
        parsed_cards = list(plain.cards(successful_pages))
        valid_cards = [row for row in parsed_cards if row["outcome"] == "kept"]
        expected.append(
            {
                "process_date": day,
                "pages": len(pages),
                "failed_pages": len(pages) - len(successful_pages),
                "barren_pages": len(successful_pages)
                - len({row["page_id"] for row in valid_cards}),
                "cards": len(parsed_cards),
                "kept_cards": len(valid_cards),
                "repositories": len({row["href"] for row in valid_cards}),
                **{
                    f"with_{name}": sum(
                        row[name] not in (None, []) for row in valid_cards
                    )
                    for name in cards.FIELDS
                },
            }
        )
    assert_same_rows(queries.web_extraction_yield(spark, data_dir), expected)


def test_star_counts(spark):
    counts = {"1,234": 1234, "1 234": 1234, "1.5K": 1500, "32.3k": 32299, "-7": -7}
    counts |= dict.fromkeys(["12.5", "1.2m", "k", "", "1dk", "9" * 19, None])
    assert apply_column_function(spark, cards.star_count, counts) == list(
        counts.values()
    )


@pytest.mark.parametrize(
    ("html", "paragraphs"),
    [
        ("<article><p>a <b>b</b></p></article>", [["ab"]]),
        ("<article><p>1 < 2 &amp; 3&nbsp;</p>", [["1 < 2 & 3"]]),
        ("<article><p>one<p>two</article><p>outside", [["onetwo", "two"]]),
        ("<article><p>a<script>x</script> <!-- c --> b</i> c", [["abc"]]),
        (
            "<article><p>out</p><article><p>in</p></article></article>",
            [["out", "in"], ["in"]],
        ),
        ("<div><article></div><p>after</p><article/><p>after</p>", [[], []]),
    ],
)
def test_element_boundaries(html, paragraphs):
    assert [
        [text for _, _, text in elements] for _, elements in read_articles(html)
    ] == paragraphs


def test_fetch_time_is_stored_as_utc_string(spark):
    page = {
        "page_id": 1,
        "fetched_at": datetime(2024, 3, 10, 2, 30),
        "http_status": 200,
        "html": card("/a/b"),
    }
    [record] = collect_rows(
        extraction.extract_repositories(
            create_df(spark, PAGE, [page]), site_url="https://host.example"
        )
    )
    assert (record["url"], record["fetched_at"]) == (
        "https://host.example/a/b",
        "2024-03-10T02:30:00.000000+00:00",
    )


def test_missing_required_field_fails_job(spark):
    with pytest.raises(Exception, match="has no owner"):
        extraction.enforce_schema(
            create_df(spark, REPOSITORY_SNAPSHOT, [{"name": "b"}])
        ).collect()
