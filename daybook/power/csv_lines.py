"""Validate raw CSV lines against the constraints of the readings table.

Each line after the header holds a timestamp and the eight measures, by position. Quotes around a field and
spaces around a value are ignored, and an empty measure is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.delimited import split_fields
from daybook.functions.numbers import PLAIN_DECIMAL_PATTERN, full_match
from daybook.functions.sql import Sql, array, columns, literal, struct
from daybook.functions.times import (
    SQL_TIMESTAMP_FORMAT,
    month_start,
    parse_formatted_time,
)
from daybook.operators.layout import block_filter_pushdown
from daybook.schemas import CSV_LINE, MEASURES
from daybook.session import checkpoint

_FIELDS = ["datetime", *MEASURES]

# The violation condition of each row-level rule. A line with the wrong field count has only null values.
_LINE_RULES = {
    "field_count": "fields IS NULL",
    "datetime_missing": "datetime_text = ''",
    "datetime_invalid": "datetime_text != '' AND datetime IS NULL",
    "measure_not_numeric": " OR ".join(
        f"{name}_text != '' AND NOT {name}_numeric" for name in MEASURES
    ),
    "measure_out_of_range": " OR ".join(
        f"{name}_numeric AND {name} IS NULL" for name in MEASURES
    ),
}
RULES = [*_LINE_RULES, "datetime_repeated"]


def _extract_field(position: int) -> Sql:
    field = f"trim(fields[{position}])"
    return f"""if({field} LIKE '"%"', trim(substring({field}, 2, length({field}) - 2)), {field})"""


def validate_lines(
    lines: DataFrame, time_formats: Sequence[str] = (SQL_TIMESTAMP_FORMAT,)
) -> DataFrame:
    """Parse non-header lines into typed columns and add a violation flag for each row-level rule.

    ``reason`` names the first violated rule and is null for a valid line. Also supports streaming DataFrames.
    """
    cast_exprs = [
        f"if({name}_numeric, try_cast({name}_text AS {dtype}), NULL) AS {name}"
        for name, dtype in MEASURES.items()
    ]
    flag_exprs = [
        f"({condition}) IS TRUE AS {rule}" for rule, condition in _LINE_RULES.items()
    ]
    flagged_df = (
        lines.filter("line_no != 1")
        .selectExpr("*", f"{split_fields('line', ',', padded=True)} AS found")
        .selectExpr("*", f"if(size(found) = {len(_FIELDS)}, found, NULL) AS fields")
        .selectExpr(
            "*",
            *[
                f"{_extract_field(position)} AS {name}_text"
                for position, name in enumerate(_FIELDS)
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{full_match(f'{name}_text', PLAIN_DECIMAL_PATTERN)} AS {name}_numeric"
                for name in MEASURES
            ],
        )
        .selectExpr(
            "*",
            f"{parse_formatted_time('datetime_text', time_formats)} AS datetime",
            *cast_exprs,
        )
        .selectExpr(*CSV_LINE, "datetime_text AS time_text", *_FIELDS, *flag_exprs)
    )
    when_clauses = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in _LINE_RULES)
    return block_filter_pushdown(flagged_df, [*_FIELDS, *_LINE_RULES]).selectExpr(
        "*", f"CASE {when_clauses} END AS reason"
    )


def flag_duplicate_timestamps(validated_df: DataFrame) -> DataFrame:
    """Flag a valid line as ``datetime_repeated`` if a valid line with a lower id has the same timestamp.

    First occurrences are joined back on ``line_id``, so a heavily duplicated timestamp does not skew the join.
    """
    first_lines = (
        validated_df.filter("reason IS NULL")
        .groupBy("datetime")
        .agg(*columns(line_id="min(line_id)"))
    )
    is_duplicate = "reason IS NULL AND is_first IS NULL"
    return validated_df.join(
        first_lines.selectExpr("line_id", "true AS is_first"), "line_id", "left"
    ).selectExpr(
        "* EXCEPT (reason, is_first)",
        f"{is_duplicate} AS datetime_repeated",
        f"if({is_duplicate}, 'datetime_repeated', reason) AS reason",
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their ``reason`` and ``received_month``."""
    received_month = f"{month_start('received_at')} AS received_month"
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        *CSV_LINE, "reason", received_month
    )


def summarize_rule_violations(lines: DataFrame) -> DataFrame:
    """Return the violation count and first failing line number per file and rule, including clean files."""
    # Duplicate detection scans the validation results twice, and checkpointing them is cheaper than reparsing.
    validated_df = validate_lines(lines).selectExpr(
        "line_id", "file_name", "line_no", "datetime", "reason", *_LINE_RULES
    )
    flagged_df = flag_duplicate_timestamps(checkpoint(validated_df))
    headers = lines.filter("line_no = 1").select("file_name")
    rule_stats = array(
        struct(
            rule=literal(rule),
            violations=f"count_if({rule})",
            first_line_no=f"min(line_no) FILTER (WHERE {rule})",
        )
        for rule in RULES
    )
    return (
        flagged_df.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*columns(rules=rule_stats))
        .selectExpr("file_name", "inline(rules)")
    )
