"""Strict parsing of JSON whose keys and value types are not known in advance."""

from __future__ import annotations

import uuid

from daybook.functions.numbers import is_finite
from daybook.functions.sql import Sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
_END_SENTINEL = f"seal{uuid.uuid4().hex}"


def parse_strict_json(text: Sql, is_list: bool) -> Sql:
    """Parse ``text`` as one JSON record (a map of variants) or an array of records. Return null if malformed.

    ``from_json`` alone stops after the first value and returns partial results for malformed input. Wrapping
    the input in an envelope makes trailing text an error and surfaces every error. The envelope's key and last
    element use a random sentinel, so the input can neither close the envelope nor inject another.
    """
    record_type = "map<string, variant>"
    sentinel = f'{{"{_END_SENTINEL}":0}}'
    data_type, last_element = (
        (f"array<{record_type}>", f"[{sentinel}]")
        if is_list
        else (record_type, sentinel)
    )
    envelope = f"""concat('{{"{_END_SENTINEL}":[', {text}, ',{last_element}]}}')"""
    parsed = f"from_json({envelope}, '{_END_SENTINEL} array<{data_type}>, broken string', {_STRICT_JSON_OPTIONS})"
    parsed_sentinel = (
        f"get(get(parsed.{_END_SENTINEL}, 1), 0)"
        if is_list
        else f"get(parsed.{_END_SENTINEL}, 1)"
    )
    payload = f"if(parsed.broken IS NULL AND map_contains_key({parsed_sentinel}, '{_END_SENTINEL}'), parsed.{_END_SENTINEL}[0], NULL)"
    # Binding the result to a lambda variable parses the text once rather than once per use.
    return f"transform(array({parsed}), parsed -> {payload})[0]"


def as_text(value: Sql) -> Sql:
    """Cast a variant to a string: strings are unescaped, JSON null becomes null, and other values become JSON."""
    return f"try_variant_get({value}, '$', 'string')"


def as_text_array(value: Sql) -> Sql:
    """Cast a variant to an array of strings, or return null if it is not an array."""
    return f"try_variant_get({value}, '$', 'array<string>')"


def as_integer(value: Sql) -> Sql:
    """Cast a variant to bigint. Return null unless it is a 64-bit JSON integer with no fraction or exponent."""
    return f"if(schema_of_variant({value}) = 'BIGINT', try_variant_get({value}, '$', 'bigint'), NULL)"


def as_double(value: Sql) -> Sql:
    """Cast a variant to double. Return null unless it is a finite JSON number."""
    number = f"try_variant_get({value}, '$', 'double')"
    return f"if(schema_of_variant({value}) NOT IN ('STRING', 'BOOLEAN') AND {is_finite(number)}, {number}, NULL)"
