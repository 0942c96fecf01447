"""Expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. The expressions here do not.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import timedelta

from daybook.functions.numbers import full_match
from daybook.functions.sql import Sql, literal

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

ISO_LOCAL_TIME_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]+)?"
ISO_UTC_TIME_PATTERN = f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SQL_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time(text: Sql, pattern: str) -> Sql:
    """Parse ``text`` as a timestamp. Return null unless it matches the regex ``pattern`` and is a valid datetime."""
    return f"if({full_match(text, pattern)}, try_cast({text} AS timestamp_ntz), NULL)"


def _parse_format(text: Sql, time_format: str) -> Sql:
    pattern, groups = "", {}
    for field, quoted_text, char in re.findall(
        r"(yyyy|MM?|dd?|HH?|mm|ss)|'([^']*)'|(.)", time_format
    ):
        if char.isalpha() or field[:1] in groups:
            raise ValueError(
                f"{time_format!r} repeats a field, or has one other than yyyy, M, d, H, mm and ss"
            )
        if field:
            groups[field[0]] = f"${len(groups) + 1}"
        digit_patterns = {1: "([0-9]{1,2})", 2: "([0-9]{2})", 4: "(?!0000)([0-9]{4})"}
        pattern += (
            digit_patterns[len(field)] if field else re.escape(quoted_text + char)
        )
    if not groups.keys() >= set("yMd"):
        raise ValueError(f"{time_format!r} lacks a part of the date")
    replacement = "{y}-{M}-{d} {H}:{m}:{s}".format(
        **dict.fromkeys("Hms", "00") | groups
    )
    normalized = (
        f"regexp_replace({text}, {literal(f'^{pattern}$')}, {literal(replacement)})"
    )
    return f"if({full_match(text, pattern)}, try_cast({normalized} AS timestamp_ntz), NULL)"


def parse_formatted_time(text: Sql, time_formats: Sequence[str]) -> Sql:
    """Parse ``text`` with the first format that yields a valid timestamp, or return null if none does.

    Formats use the Spark pattern fields yyyy, MM, dd, HH, mm and ss; M, d and H also accept unpadded numbers.
    """
    return f"coalesce({', '.join(_parse_format(text, time_format) for time_format in time_formats)})"


def interval(duration: timedelta) -> Sql:
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return f"bigint({end} - {start})"


def epoch_second(time: Sql) -> Sql:
    """Convert ``time`` to whole seconds since the Unix epoch."""
    return seconds_between(_EPOCH, time)


def epoch_day(time: Sql) -> Sql:
    """Convert ``time`` to days since the Unix epoch, rounded down."""
    return f"unix_date(date({time}))"


def epoch_hour(time: Sql) -> Sql:
    """Convert ``time`` to hours since the Unix epoch, rounded down."""
    return f"({epoch_day(time)} * 24L + hour({time}))"


def epoch_to_timestamp(unit: str, offset: Sql) -> Sql:
    """Convert an offset from the Unix epoch, in ``HOUR`` or ``SECOND`` units, to a timestamp."""
    return f"timestampadd({unit}, {offset}, {_EPOCH})"


def month_start(time: Sql) -> Sql:
    """Return the first day of the calendar month."""
    return f"trunc(date({time}), 'month')"


def clock_text(time: Sql) -> Sql:
    """``yyyy-MM-dd HH:mm:ss``, without any fraction of a second."""
    return f"substring_index(string({time}), '.', 1)"


def format_utc_timestamp(time: Sql) -> Sql:
    """Format a UTC timestamp as a fixed-width ISO 8601 string, so that the strings sort chronologically."""
    return f"concat(to_csv(struct({time}), map('timestampNTZFormat', {literal(ISO_FORMAT)})), '+00:00')"
