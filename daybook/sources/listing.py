"""List date directories and their files, including files that Spark's readers silently skip."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.functions.sql import Sql, literal
from daybook.sources.filesystem import Folder

_DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"

# URI of a row's source file. Filtering on it prunes the other files from the scan.
FILE_URI = "_metadata.file_path"
FILE_PATH = f"url_decode(replace({FILE_URI}, '+', '%2B'))"
FILE_NAME = "split_part(path, '/', -1)"
FOLDER_DATE = "date(split_part(path, '/', -2))"


def list_folder_dates(spark: SparkSession, folder: str) -> list[date]:
    """Return the dates with a subdirectory in ``folder``, in ascending order. Raises if ``folder`` is missing."""
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"{root.path} does not exist")
    return sorted(
        date.fromisoformat(path.rpartition("/")[2])
        for path in root.glob(_DATE_FOLDER_GLOB)
    )


def list_date_folders(
    spark: SparkSession, folder: str, dates: Sequence[date] | None = None
) -> list[str]:
    """Return ``<folder>/<date>`` paths for ``dates`` (default: all). Raises if ``folder`` or a date is missing."""
    available_dates = set(list_folder_dates(spark, folder))
    requested_dates = available_dates if dates is None else set(dates)
    if requested_dates - available_dates:
        raise FileNotFoundError(
            f"{folder} has no snapshot of {min(requested_dates - available_dates)}"
        )
    return [f"{folder}/{day}" for day in sorted(requested_dates)]


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the ``path`` of every entry in ``folders``, with either its ``uri`` or the ``reason`` Spark skips it."""
    paths = [path for folder in folders for path in Folder(spark, folder).glob("*")]
    subfolders = {
        path.rpartition("/")[0]
        for folder in folders
        for path in Folder(spark, folder).glob("*/*")
    }
    is_folder = [path in subfolders for path in paths]
    entries = pa.table(
        {"path": pa.array(paths, "string"), "is_folder": pa.array(is_folder, "bool")}
    )
    readable_df = spark.read.load(list(folders), "binaryFile").selectExpr(
        "path", f"{FILE_URI} AS uri"
    )
    reason_expr = f"""CASE WHEN uri IS NOT NULL THEN NULL WHEN is_folder THEN 'nested_folder'
        WHEN {FILE_NAME} RLIKE '^[._]|[.]_COPYING_$' THEN 'hidden_name' ELSE 'empty_file' END"""
    return (
        spark.createDataFrame(entries)
        .join(readable_df, "path", "full")
        .selectExpr("path", "uri", f"{reason_expr} AS reason")
    )


def file_uri_filter(uris: Sequence[str], uri_expr: Sql = FILE_URI) -> Sql:
    """Build a SQL predicate that restricts a scan to the given files."""
    return f"{uri_expr} IN ({', '.join(map(literal, ['', *uris]))})"
