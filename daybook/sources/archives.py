"""Read and validate CSV files inside ZIP archives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.numbers import DECIMAL_NUMBER_PATTERN, full_match, parse_integer
from daybook.functions.sql import columns, alias_exprs
from daybook.operators.documents import expand_documents, register_pickle_by_value
from daybook.sources import zip_reader
from daybook.sources.listing import (
    FILE_NAME,
    FOLDER_DATE,
    list_date_folders,
    list_files,
)

_CHUNK_SCHEMA = "reason string, header array<string>, records_before bigint, records array<array<string>>"

register_pickle_by_value(zip_reader)


def read_archives(
    spark: SparkSession, folder: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read the archives in ``<folder>/<date>/``, hashing each date and file name into an ``archive_id``.

    Empty or hidden files, which Spark skips, get null ``content`` and are therefore quarantined downstream.
    """
    folders = list_date_folders(spark, folder, dates)
    skipped_df = list_files(spark, folders).filter("reason IS NOT NULL").select("path")
    files_df = spark.read.load(folders, "binaryFile").unionByName(
        skipped_df, allowMissingColumns=True
    )
    metadata_exprs = alias_exprs(
        archive_id=f"xxhash64({FOLDER_DATE}, {FILE_NAME})",
        process_date=FOLDER_DATE,
        file_name=FILE_NAME,
    )
    return files_df.selectExpr(*metadata_exprs, "content")


def validate_archives(archives_df: DataFrame, member: str) -> DataFrame:
    """Validate each archive, replacing ``content`` with a failure ``reason`` (null if ``member`` is readable)."""
    validator = partial(zip_reader.check_member, member=member)
    return expand_documents(
        archives_df, "content", validator, "reason string", batch_rows=10_000
    )


def unpack_csv(archives_df: DataFrame, member: str) -> DataFrame:
    """Extract the CSV named exactly ``member``, replacing ``content`` with its ``header`` and string ``records``.

    Every archive yields one status row with no records and the same ``reason`` as ``validate_archives``. Valid
    archives also yield one row per chunk of up to 1,000 records. Python only decompresses and splits the text.
    """
    return expand_documents(
        archives_df,
        "content",
        partial(zip_reader.read_member, member=member),
        _CHUNK_SCHEMA,
        batch_rows=64,
    )


def infer_column_types(archives_df: DataFrame, member: str) -> DataFrame:
    """Infer the narrowest type ('bigint', 'double' or 'string') that fits all values, per archive and column."""
    type_rank = f"""CASE WHEN {parse_integer("value")} IS NOT NULL THEN 1
        WHEN {full_match("value", DECIMAL_NUMBER_PATTERN)} THEN 2 WHEN value != '' THEN 3 END"""
    return (
        unpack_csv(archives_df.select("archive_id", "content"), member)
        .selectExpr(
            "archive_id", "records", "posexplode(header) AS (position, column_name)"
        )
        .selectExpr(
            "archive_id",
            "position + 1 AS column_no",
            "column_name",
            "explode_outer(transform(records, record -> coalesce(get(record, position), ''))) AS value",
        )
        .groupBy("archive_id", "column_no", "column_name")
        .agg(
            *columns(
                inferred_type=f"CASE max({type_rank}) WHEN 1 THEN 'bigint' WHEN 2 THEN 'double' ELSE 'string' END",
                filled="count_if(value != '')",
                empty="count_if(value = '')",
            )
        )
    )
