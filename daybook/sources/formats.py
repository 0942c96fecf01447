"""Preconfigured Spark readers and writers for data exchange formats.

The readers expect trusted input: a malformed record or a missing path fails the job. For directories
with mixed formats or possibly corrupt files, see ``daybook.sources.stored_files``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import ISO_FORMAT
from daybook.schemas import Schema, to_ddl

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": ISO_FORMAT}

# Quotes inside a field are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {"header": True, "escape": '"', "mode": "FAILFAST"}


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    time_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Read CSV with an explicit schema, matching columns by position and ignoring header names."""
    return (
        spark.read.schema(to_ddl(schema))
        .options(timestampNTZFormat=time_format, **_CSV_OPTIONS)
        .csv(path)
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with column names from the header and types inferred from all values."""
    return spark.read.options(inferSchema=True, multiLine=True, **_CSV_OPTIONS).csv(
        path
    )


def read_indexed_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV with a header as string columns and drop the leading index column."""
    df = spark.read.options(sep="\t", multiLine=True, **_CSV_OPTIONS).csv(path)
    return df.drop(*df.columns[:1])


def read_json_arrays(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read files that each contain one JSON array of records, compact or pretty-printed."""
    return spark.read.schema(to_ddl(schema)).json(path, multiLine=True, mode="FAILFAST")


def read_json_lines(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines, skipping blank lines. Large files are split across tasks."""
    return spark.read.schema(to_ddl(schema)).json(path, mode="FAILFAST")


def write_json_records(df: DataFrame, path: str) -> None:
    """Write JSON Lines with ISO timestamps and explicit nulls to a folder that does not exist yet."""
    df.write.options(**JSON_WRITE_OPTIONS).json(path)


# Readers keyed by format name. The last two ignore the schema and take their columns from the header.
READERS: dict[str, Callable[[SparkSession, str, Schema], DataFrame]] = {
    "json-lines": read_json_lines,
    "json-array": read_json_arrays,
    "positional-csv": read_typed_csv,
    "csv": lambda spark, path, _: read_inferred_csv(spark, path),
    "indexed-tsv": lambda spark, path, _: read_indexed_tsv(spark, path),
}
