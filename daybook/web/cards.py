"""Parse cards (the ``article`` elements of a listing page) and extract their fields.

Python only splits a page into cards and their elements. All extraction rules run in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.numbers import full_match, parse_double, parse_integer
from daybook.functions.sql import Sql, literal, alias_exprs
from daybook.operators.documents import expand_documents, register_pickle_by_value
from daybook.operators.layout import block_filter_pushdown
from daybook.sources import html_reader

# A repository link is /owner/name. Paths containing a reserved word point to the site's own pages.
REPOSITORY_PATH_PATTERN = r"/[\p{L}\p{N}_.\-]++/[\p{L}\p{N}_.\-]++"
RESERVED_PATH_WORDS = ("marketplace", "topics", "trending", "collections")

# Markers that identify the other card fields in the listing's HTML.
TOPIC_PREFIX = "/topics/"
STARS_LINK_MARKER = "/stargazers"
LANGUAGE_PROPERTY = "programmingLanguage"
LOGIN_PROMPT = "sign in"

_CARD_SCHEMA = (
    "card_pos int, elements array<struct<tag string, attribute string, text string>>"
)

register_pickle_by_value(html_reader)


def star_count(text: Sql) -> Sql:
    """Build an expression that parses a star count such as '1,234' or '1.5k'. Invalid input yields null.

    Values with a 'k' suffix are multiplied in double precision and truncated, so '32.3k' becomes 32299.
    """
    normalized = f"translate({text}, 'K, ', 'k')"
    thousands = parse_double(f"left({normalized}, length({normalized}) - 1)")
    return f"if(endswith({normalized}, 'k'), try_cast({thousands} * 1000 AS bigint), {parse_integer(normalized)})"


def _filter_elements(tag: str, condition: Sql = "true") -> Sql:
    """Build an expression that filters a card's elements by tag and an optional condition on ``element``."""
    return f"filter(elements, element -> element.tag = '{tag}' AND {condition})"


# For links, the attribute field holds the href.
LINKS = _filter_elements("a", "element.attribute IS NOT NULL")
PARAGRAPHS = _filter_elements("p")

_DESCRIPTIONS = _filter_elements(
    "p", f"element.text != '' AND NOT contains(lower(element.text), '{LOGIN_PROMPT}')"
)
_LANGUAGES = _filter_elements("span", f"element.attribute = '{LANGUAGE_PROPERTY}'")
_TOPIC_LINKS = _filter_elements("a", f"startswith(element.attribute, '{TOPIC_PREFIX}')")
_STAR_LINKS = _filter_elements(
    "a", f"contains(element.attribute, '{STARS_LINK_MARKER}')"
)
_TIMES = f"concat({_filter_elements('relative-time')}, {_filter_elements('time')})"

FIELDS = {
    "description": f"get({_DESCRIPTIONS}, 0).text",
    "language": f"get({_LANGUAGES}, 0).text",
    "topics": f"{_TOPIC_LINKS}.text",
    # Use the first non-null, non-zero count, falling back to the last link's value.
    "stars": f"aggregate({_STAR_LINKS}.text, bigint(NULL), (n, text) -> if(n != 0, n, {star_count('text')}))",
    "updated_at": f"get(transform({_TIMES}, shown -> if(shown.attribute != '', shown.attribute, shown.text)), 0)",
}


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per card, replacing ``html`` with ``card_pos`` and ``elements``.

    Nested articles are cards too, and their elements also belong to the enclosing card.
    """
    return expand_documents(
        pages.filter("html IS NOT NULL"),
        "html",
        html_reader.read_articles,
        _CARD_SCHEMA,
        batch_rows=2000,
    )


def with_fields(cards: DataFrame) -> DataFrame:
    """Add the raw ``FIELDS`` columns. Missing fields are null, except ``topics``, which is an empty array."""
    return cards.selectExpr("*", *alias_exprs(**FIELDS))


def with_repository(
    cards: DataFrame, reserved_words: Sequence[str] = RESERVED_PATH_WORDS
) -> DataFrame:
    """Add the card's repository as ``href``, ``owner``, ``name`` and ``full_name``, all null if it has none.

    ``candidates`` holds the links that match the repository path pattern; the first without a reserved word is used.
    """
    candidates = _filter_elements(
        "a", full_match("element.attribute", REPOSITORY_PATH_PATTERN)
    )
    has_reserved_word = (
        " OR ".join(f"contains(path, {literal(word)})" for word in reserved_words)
        or "false"
    )
    cards_with_href = cards.selectExpr(
        "*", f"{candidates}.attribute AS candidates"
    ).selectExpr(
        "*", f"get(filter(candidates, path -> NOT ({has_reserved_word})), 0) AS href"
    )
    name_exprs = alias_exprs(
        owner="split_part(href, '/', 2)",
        name="split_part(href, '/', 3)",
        full_name="substring(href, 2)",
    )
    return block_filter_pushdown(cards_with_href, ["candidates", "href"]).selectExpr(
        "*", *name_exprs
    )
