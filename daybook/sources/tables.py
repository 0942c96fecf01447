"""Read the input tables from ``<data_dir>/<name>.parquet`` with their declared schemas.

Small raw tables are repartitioned for parallelism, because parsing them costs far more than reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.operators.layout import repartition_if_small

TABLE_SCHEMAS = {
    "power_consumption": schemas.READING,
    "power_csv_lines": schemas.CSV_LINE,
    "bank_archives": schemas.ARCHIVE,
    "bank_snapshots": schemas.CUSTOMER_SNAPSHOT,
    "listing_pages": schemas.PAGE,
    "repo_snapshots": schemas.REPOSITORY_SNAPSHOT,
    "bronze_files": schemas.STORED_FILE,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a single Parquet file or a directory of files, without repartitioning."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def power_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load meter readings, with weather data and power consumption for three zones."""
    return read_table(spark, data_dir, "power_consumption")


def bank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily full snapshots of the customer file."""
    return read_table(spark, data_dir, "bank_snapshots")


def repo_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load repository snapshots, one row per repository per listing fetch."""
    return read_table(spark, data_dir, "repo_snapshots")


def power_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw meter CSV files, one row per line."""
    return repartition_if_small(read_table(spark, data_dir, "power_csv_lines"))


def bank_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded ZIP archives of the customer file."""
    return repartition_if_small(read_table(spark, data_dir, "bank_archives"))


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the HTML pages fetched from a code host's repository listing."""
    return repartition_if_small(read_table(spark, data_dir, "listing_pages"))


def bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy snapshots stored as text files with no declared schema or format."""
    return repartition_if_small(read_table(spark, data_dir, "bronze_files"))
