"""Queries that profile the unlabelled files in the ``bronze_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import stored_files, tables


def bronze_format_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's detected format, whether it is readable, and its record count."""
    return stored_files.summarize_file_formats(tables.bronze_files(spark, data_dir))


def bronze_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed in the files, per source and date."""
    return stored_files.profile_fields(tables.bronze_files(spark, data_dir))
