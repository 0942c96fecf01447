"""Readers for the corpus tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (1 for prose, 0 for junk)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages: ``conv_id`` (thread id), ``turn`` (chronological order), ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
