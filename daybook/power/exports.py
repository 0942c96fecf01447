"""Parse readings from stored JSON exports of the database table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.functions.json_values import as_text
from daybook.functions.numbers import parse_decimal, parse_integer
from daybook.functions.times import ISO_LOCAL_TIME_PATTERN, parse_time
from daybook.schemas import MEASURES, READING
from daybook.sources.stored_files import field


def typed_readings(records: DataFrame) -> DataFrame:
    """Parse the ``record`` column of stored files into typed reading columns.

    Missing, non-numeric and overflowing values become null. Records without a valid timestamp
    get a rejection ``reason`` and are serialized to JSON in ``content``.
    """
    text_exprs = [f"{as_text(field(name))} AS {name}_text" for name in READING]
    is_datetime_invalid = "reason IS NULL AND datetime IS NULL"
    return (
        records.selectExpr("*", *text_exprs)
        .selectExpr(
            "*",
            f"{parse_integer('id_text')} AS id",
            f"{parse_time('datetime_text', ISO_LOCAL_TIME_PATTERN)} AS datetime",
            *[
                f"{parse_decimal(f'{name}_text', data_type)} AS {name}"
                for name, data_type in MEASURES.items()
            ],
        )
        .selectExpr(
            *[
                name
                for name in records.columns
                if name not in ("record", "content", "reason")
            ],
            f"if({is_datetime_invalid}, to_json(record), content) AS content",
            f"if({is_datetime_invalid}, 'datetime_invalid', reason) AS reason",
            *READING,
        )
    )
