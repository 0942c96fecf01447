"""Expressions for splitting a column of delimited text with an unknown number of fields.

A field that starts with a double quote may contain separators, line breaks and doubled quotes. All regex
quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

from daybook.functions.sql import Sql, literal

_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def split_rows(text: Sql, separator: str) -> Sql:
    """Split a file's contents into rows, dropping blank ones."""
    field_pattern = rf'(?:"{_QUOTED_TEXT})?+[^{separator}\r\n]*+'
    row_pattern = literal(f"{field_pattern}(?:{separator}{field_pattern})*+")
    return rf"filter(regexp_extract_all({text}, {row_pattern}, 0), row_text -> row_text RLIKE '[^ \t]')"


def split_fields(row: Sql, separator: str, padded: bool = False) -> Sql:
    """Split a row into fields, preserving quotes. With ``padded``, spaces may precede an opening quote."""
    opening_quote = ' *+"' if padded else '"'
    field_pattern = literal(
        f"{separator}((?:{opening_quote}{_QUOTED_TEXT})?+[^{separator}]*+)"
    )
    quote_aware_split = (
        f"regexp_extract_all(concat({literal(separator)}, {row}), {field_pattern}, 1)"
    )
    return f"""if(contains({row}, '"'), {quote_aware_split}, split({row}, {literal(separator)}))"""


def unquote(field: Sql) -> Sql:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    quoted_pattern = literal(f'^"({_QUOTED_TEXT})"?')
    return f"""if(startswith({field}, '"'), replace(regexp_replace({field}, {quoted_pattern}, '$1'), '""', '"'), {field})"""
