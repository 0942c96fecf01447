"""Parse typed customer records from the bank's source formats: zipped CSV and JSON arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.functions.json_values import as_double, as_integer, as_text
from daybook.functions.numbers import parse_double, parse_integer
from daybook.functions.sql import Sql, array, literal
from daybook.schemas import CUSTOMER
from daybook.sources.stored_files import field

# The name of the customer file inside the bank's archives.
CSV_MEMBER = "Bank_Churn.csv"


def to_source_column_name(col_name: str) -> str:
    """Convert a column name to the source's PascalCase, e.g. ``num_of_products`` to ``NumOfProducts``."""
    return col_name.title().replace("_", "")


def _null_if_empty(text: Sql) -> Sql:
    return f"nullif({text}, '')"


_CSV_PARSERS = {
    "string": _null_if_empty,
    "bigint": parse_integer,
    "double": parse_double,
}
_JSON_PARSERS = {"string": as_text, "bigint": as_integer, "double": as_double}


def parse_customer_csv(chunks: DataFrame) -> DataFrame:
    """Parse CSV chunks into typed records, plus a status row per archive (``record_no`` 0) with its ``reason``.

    Columns are matched by header name, in any order; for duplicate names the first is used. Missing columns,
    empty fields and unparseable values become null. Strings are not trimmed. Unrecognised columns are
    preserved as strings in the ``extra_columns`` map.
    """
    index_exprs = [
        f"int(array_position(header, '{to_source_column_name(name)}')) - 1 AS {name}_at"
        for name in CUSTOMER
    ]
    extra_names_expr = f"array_except(header, {array(literal(to_source_column_name(name)) for name in CUSTOMER)})"
    extra_values_expr = f"transform(unknown, name -> {_null_if_empty('get(record, int(array_position(header, name)) - 1)')})"
    return (
        chunks.selectExpr("*", *index_exprs, f"{extra_names_expr} AS unknown")
        .selectExpr(
            "*", "posexplode(coalesce(records, array(NULL))) AS (position, record)"
        )
        .selectExpr(
            "archive_id",
            "nvl(records_before + position + 1, 0) AS record_no",
            "process_date",
            "file_name",
            "reason",
            *[
                f"{_CSV_PARSERS[dtype](f'get(record, {name}_at)')} AS {name}"
                for name, dtype in CUSTOMER.items()
            ],
            f"if(size(unknown) > 0, map_from_arrays(unknown, {extra_values_expr}), NULL) AS extra_columns",
        )
    )


def split_records_and_archives(parsed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_customer_csv`` into customer records and archive status rows."""
    archives = parsed_rows.filter("record_no = 0").select(
        "archive_id", "process_date", "file_name", "reason"
    )
    return parsed_rows.filter("record_no > 0"), archives


def typed_customers(records: DataFrame) -> DataFrame:
    """Replace the JSON ``record`` column read from stored files with typed customer columns.

    A numeric column is null unless its value is a JSON number of that type.
    """
    typed_exprs = [
        f"{_JSON_PARSERS[dtype](field(to_source_column_name(name)))} AS {name}"
        for name, dtype in CUSTOMER.items()
    ]
    return records.selectExpr("* EXCEPT (record)", *typed_exprs)


def with_record_id(bronze_records: DataFrame) -> DataFrame:
    """Convert bronze records to snapshots for the history jobs, with ``record_id`` ordered by archive, then position."""
    return bronze_records.selectExpr(
        "cast(archive_id AS decimal(20, 0)) * 1000000000000 + record_no AS record_id",
        "process_date",
        *CUSTOMER,
    )
