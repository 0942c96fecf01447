"""Data lake layout: a root directory with one subdirectory for each type of output."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import BRONZE, Schema
from daybook.session import run_in_parallel, new_workspace_path
from daybook.sources.filesystem import Folder
from daybook.sources.stored_table import StoredTable

REPORT_DOCUMENT_SCHEMA = {"process_date": "date", "report": "string"}


class SnapshotTable(StoredTable):
    """A table partitioned by ``process_date``."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: Schema | None = None,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(
            lake.spark,
            lake.path(name),
            partition_by="process_date",
            schema=schema,
            file_format=file_format,
            run_id=lake.run_id,
        )

    def dates(self) -> list[date]:
        """Return the dates of all committed snapshots, including empty ones, in ascending order."""
        return sorted(map(date.fromisoformat, self.last_commit().versions))

    def landings(self, dates: Sequence[date]) -> dict[str, int]:
        """Return the write count for each stored date in ``dates``, including identical and empty writes."""
        write_counts = self.last_commit().writes
        return {
            day: write_counts[day] for day in map(str, dates) if day in write_counts
        }


@dataclass(frozen=True)
class Lake:
    """Access to the data lake at ``root`` for a single run. Every write is tagged with ``run_id``.

    New bronze tables use ``bronze_format``: JSON Lines for interoperability with other tools, or Parquet,
    which is smaller and faster.
    """

    spark: SparkSession
    root: str
    bronze_format: str = "json"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def fresh(
        cls, spark: SparkSession, job_name: str, bronze_format: str = "json"
    ) -> Lake:
        """Return a new, empty lake under the cluster's shared directory."""
        return cls(spark, new_workspace_path(spark, job_name), bronze_format)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def create_areas(self) -> None:
        """Create the bronze and silver layer directories if they do not exist."""
        for layer in ("bronze", "silver"):
            Folder(self.spark, self.path(layer)).create()

    def bronze(self, source: str, schema: Schema | None = None) -> SnapshotTable:
        """Return the source's bronze table, which holds the records as extracted on each date."""
        return SnapshotTable(
            self, f"bronze/{source}", schema or BRONZE[source], self.bronze_format
        )

    def silver(self, source: str) -> SnapshotTable:
        """Return the source's silver table, which holds one JSON report per date."""
        return SnapshotTable(self, f"silver/{source}", REPORT_DOCUMENT_SCHEMA, "text")

    def quarantine(self, name: str, partition_by: str = "process_date") -> StoredTable:
        """Return a quarantine table, which holds rejected input with a ``reason`` column."""
        return StoredTable(
            self.spark,
            self.path(f"quarantine/{name}"),
            partition_by=partition_by,
            run_id=self.run_id,
        )

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a job-maintained Parquet table under ``tables/``."""
        return StoredTable(
            self.spark,
            self.path(f"tables/{name}"),
            partition_by=partition_by,
            run_id=self.run_id,
        )

    def new_model_path(self, name: str) -> str:
        """Return a unique path for a newly fitted model, so earlier models are not overwritten."""
        return self.path(f"models/{name}/{uuid.uuid4().hex}")

    def store(
        self,
        table: StoredTable,
        valid_df: DataFrame,
        dates: Sequence[date],
        *,
        quarantine: str,
        rejected: DataFrame,
    ) -> None:
        """Overwrite the partitions for ``dates`` in a table and its quarantine table.

        Both writes are staged in parallel. The quarantine commits first, so it exists for every committed date.
        """
        quarantine_table = self.quarantine(quarantine)
        writes = [
            partial(
                quarantine_table.draft, quarantine_table.clustered(rejected), dates
            ),
            partial(table.draft, valid_df, dates),
        ]
        for staged_write in run_in_parallel(self.spark, writes):
            staged_write.commit()
