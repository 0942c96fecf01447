"""Clean and normalize repository records from any stored format."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.functions.json_values import as_text, as_text_array
from daybook.functions.numbers import full_match, parse_decimal
from daybook.functions.sql import Sql, literal, alias_exprs
from daybook.schemas import REPOSITORY
from daybook.sources.stored_files import INDEX_COLUMN_PATTERN, field

# Missing-value markers written by earlier exports, and the columns where they are replaced with ''.
MISSING_MARKERS = "'None', 'nan'"
FILL_BLANK_COLUMNS = (
    "owner",
    "full_name",
    "url",
    "description",
    "language",
    "updated_at",
)

_QUOTED_STRING_PATTERN = r"'(?:[^'\\]++|\\.)*+'|" + r'"(?:[^"\\]++|\\.)*+"'
_QUOTED_LIST_PATTERN = (
    rf"\[\s*+(?:(?:{_QUOTED_STRING_PATTERN})\s*+(?:,\s*+|(?=\])))*+\]\s*+"
)
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x"
_AS_JSON_ESCAPE = r"$1\\u00"
_LENIENT_JSON_OPTIONS = "map('allowBackslashEscapingAnyCharacter', 'true', 'allowUnquotedControlChars', 'true')"


def blank_if_missing(text: Sql) -> Sql:
    """Replace nulls and missing-value markers with an empty string."""
    return f"if({text} NOT IN ({MISSING_MARKERS}), {text}, '')"


def is_known(text: Sql) -> Sql:
    """Check that the text is neither empty nor a missing-value marker. Null input yields null."""
    return f"{text} NOT IN ('', {MISSING_MARKERS})"


def drop_empty_topics(topics: Sql) -> Sql:
    """Remove null and empty topics, preserving order and duplicates. Null input yields an empty array."""
    return f"coalesce(filter({topics}, topic -> topic != ''), array())"


def parse_topics(text: Sql) -> Sql:
    """Parse a list of single- or double-quoted strings without evaluating it. Malformed input yields null."""
    items = f"array_join(regexp_extract_all({text}, {literal(_QUOTED_STRING_PATTERN)}, 0), ',')"
    json_array = f"concat('[', regexp_replace({items}, {literal(_HEX_ESCAPE)}, {literal(_AS_JSON_ESCAPE)}), ']')"
    return f"if({full_match(text, _QUOTED_LIST_PATTERN)}, from_json({json_array}, 'array<string>', {_LENIENT_JSON_OPTIONS}), NULL)"


def parse_stars(text: Sql) -> Sql:
    """Parse a decimal string to bigint, truncating toward zero. Invalid or out-of-range input yields null."""
    return f"try_cast({parse_decimal(text, 'decimal(38, 18)')} AS bigint)"


def drop_index_columns(records: DataFrame) -> DataFrame:
    """Drop columns whose names are all digits."""
    return records.drop(
        *[name for name in records.columns if re.fullmatch(INDEX_COLUMN_PATTERN, name)]
    )


def clean_repositories(records: DataFrame) -> DataFrame:
    """Fill missing text with '' and missing stars with 0, and drop empty topics and index columns.

    Topics and stars may be typed values or raw strings. Missing columns are not added.
    """
    dtypes = dict(records.dtypes)
    topics = parse_topics("topics") if dtypes.get("topics") == "string" else "topics"
    stars = "stars" if dtypes.get("stars") == "bigint" else parse_stars("string(stars)")
    clean_exprs = {name: blank_if_missing(name) for name in FILL_BLANK_COLUMNS}
    clean_exprs.update(topics=drop_empty_topics(topics), stars=f"coalesce({stars}, 0)")
    return drop_index_columns(records).withColumns(
        {name: expr(clean_exprs[name]) for name in clean_exprs if name in dtypes}
    )


def typed_repositories(records: DataFrame) -> DataFrame:
    """Replace the ``record`` column of stored files with typed, cleaned repository columns.

    Only fields in the schema are extracted, so index columns are excluded.
    """
    fields = {name: as_text(field(name)) for name in REPOSITORY}
    fields["topics"] = (
        f"coalesce({as_text_array(field('topics'))}, {parse_topics(fields['topics'])})"
    )
    return clean_repositories(
        records.selectExpr("* EXCEPT (record)", *alias_exprs(**fields))
    )
