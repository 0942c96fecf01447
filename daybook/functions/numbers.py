"""Expressions for exact rounding and strict numeric parsing."""

from __future__ import annotations

from daybook.functions.sql import Sql, literal

# Spark's casts also accept padding, 'NaN' and Java suffixes such as '12d', so validate with a regex first.
INTEGER_PATTERN = r"[+-]?[0-9]++"
PLAIN_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DECIMAL_NUMBER_PATTERN = PLAIN_DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"


def full_match(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    anchored = rf"^(?:{pattern})\z"
    return f"rlike({text}, {literal(anchored)})"


def is_finite(number: Sql) -> Sql:
    """Check that a number is neither NaN nor infinite. Return null for null input."""
    return f"(abs(double({number})) < double('inf'))"


def parse_integer(text: Sql) -> Sql:
    """Parse an optionally signed 64-bit integer, or return null if invalid."""
    return f"if({full_match(text, INTEGER_PATTERN)}, try_cast({text} AS bigint), NULL)"


def parse_double(text: Sql) -> Sql:
    """Parse a finite double with optional sign, fraction and exponent, or return null if invalid."""
    number = f"try_cast({text} AS double)"
    return f"if({full_match(text, DECIMAL_NUMBER_PATTERN)} AND {is_finite(number)}, {number}, NULL)"


def parse_decimal(text: Sql, data_type: str) -> Sql:
    """Parse a decimal as ``data_type``, rounding half away from zero. Return null on invalid input or overflow."""
    # Check the magnitude first: an exponent in the millions would make the cast expand that many digits.
    magnitude = f"abs(try_cast({text} AS double))"
    number = f"try_cast(CASE WHEN {magnitude} < 1e-39 THEN '0' WHEN {magnitude} < 1e39 THEN {text} END AS {data_type})"
    return f"if({full_match(text, DECIMAL_NUMBER_PATTERN)}, {number}, NULL)"


def rounded(number: Sql, scale: int) -> Sql:
    """Round an exact numeric value half away from zero and cast it to double."""
    return f"double(round({number}, {scale:d}))"


def rounded_ratio(numerator: Sql, denominator: Sql, scale: int) -> Sql:
    """Divide two exact numeric values, rounding once, half away from zero. Return null for a zero denominator.

    Decimal division already rounds its result, and double rounding can turn 0.00499... into 0.01.
    Truncating the quotient to ``scale + 1`` places preserves the digit that determines the rounding.
    """
    unit = f"0.{'0' * scale}1BD"
    remainder = f"try_mod({numerator}, ({denominator}) * {unit})"
    return rounded(f"(({numerator}) - {remainder}) / nullif({denominator}, 0)", scale)


def rounded_percent(part: Sql, total: Sql) -> Sql:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(f"({part}) * 100", total, 2)
