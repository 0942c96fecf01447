"""Versioned tables with atomic commits, which never expose partial writes or destroy the last committed state.

Spark's overwrite mode deletes the old files first, so an interrupted write loses data. Here every
write goes to new version directories and becomes visible only once a small commit file references them::

    <table>/process_date=2024-03-28/table_version=v2-1f0c9a7e/part-*.json
    <table>/_commits/2.json

Nothing is deleted; ``superseded_folders`` lists what a retention job can safely remove. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.schemas import Schema, to_ddl
from daybook.session import cached
from daybook.sources.filesystem import Folder
from daybook.sources.formats import JSON_WRITE_OPTIONS

_VERSION_COLUMN = "table_version"
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class DataNotFoundError(LookupError):
    """Raised when a requested table or partition has never been committed."""


@dataclass
class Commit:
    """Table state at a commit, including each partition's current versions, last writer and write count."""

    number: int = 0
    file_format: str = ""
    schema: dict[str, str] = field(default_factory=dict)
    versions: dict[str, list[str]] = field(default_factory=dict)
    written_by: dict[str, str] = field(default_factory=dict)
    writes: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int | str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.writes = dict.fromkeys(self.versions, 1) | self.writes


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write whose files exist but are not yet visible to readers."""

    folder: Folder
    state: Commit

    def commit(self, **progress: int | str) -> None:
        """Atomically commit the data and ``progress``. Fails if another write has committed in the meantime."""
        self.state.progress.update(progress)
        self.folder.publish_text(
            f"_commits/{self.state.number}.json", json.dumps(asdict(self.state))
        )


class StoredTable:
    """A versioned table of Parquet, JSON or text files, optionally partitioned by a date or integer column.

    The first write determines the file format and, unless one is declared, the schema. Extra keyword arguments
    to the write methods are saved as progress metadata and committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        schema: Schema | None = None,
        file_format: str = "parquet",
        run_id: str = "",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self.schema = schema
        self.file_format = file_format
        self.run_id = run_id

    def last_commit(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 before the first write."""

        def is_commit_missing(commit_number: int) -> bool:
            return not self.folder.exists(f"_commits/{commit_number}.json")

        # Commit numbers are contiguous, so exponential search avoids listing a streaming job's long commit log.
        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        commit_number = bisect_left(range(1, upper_bound), True, key=is_commit_missing)
        return (
            Commit(
                **json.loads(self.folder.read_text(f"_commits/{commit_number}.json"))
            )
            if commit_number
            else Commit()
        )

    def exists(self) -> bool:
        return self.last_commit().number > 0

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all), listing and scanning only their directories.

        The result is a snapshot that is unaffected by later writes.
        """
        commit = self.last_commit()
        partition_names = list(
            commit.versions
            if partitions is None
            else dict.fromkeys(map(str, partitions))
        )
        missing = [name for name in partition_names if name not in commit.versions]
        schema = self.schema or commit.schema
        if missing or not schema:
            raise DataNotFoundError(
                f"{self.folder.path} holds no {', '.join(missing) or 'data'}"
            )
        folders = [
            self._path(name, version)
            for name in partition_names
            for version in commit.versions[name]
        ]
        reader = self.spark.read.schema(to_ddl(schema))
        if not folders:
            return reader.parquet()
        return reader.load(
            folders, commit.file_format, basePath=self.folder.path, mode="FAILFAST"
        ).selectExpr(*schema)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        **progress: int | str,
    ) -> None:
        """Overwrite exactly ``partitions``, emptying any with no rows in ``df``. Defaults to those present in ``df``."""
        self.draft(df, partitions).commit(**progress)

    def append(self, df: DataFrame, **progress: int | str) -> None:
        """Append the rows of ``df`` to their partitions."""
        self.draft(df, append=True).commit(**progress)

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **progress: int | str,
    ) -> None:
        """Upsert with ``merge_fn(existing_df, updates_df)``, reading and rewriting only the affected partitions."""
        if not self.exists():
            self.replace(self.clustered(updates_df), **progress)
        elif self.partition_by is None:
            self.replace(merge_fn(self.read(), updates_df), **progress)
        else:
            with cached(updates_df):
                affected_partitions = {
                    str(row[0])
                    for row in updates_df.select(self.partition_by).distinct().collect()
                }
                existing_df = self.read(
                    affected_partitions & self.last_commit().versions.keys()
                )
                self.replace(
                    self.clustered(merge_fn(existing_df, updates_df)), **progress
                )

    def compact(
        self, transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact each partition with multiple appended versions into one version, applying ``transform_fn``."""
        fragmented_partitions = [
            name
            for name, versions in self.last_commit().versions.items()
            if len(versions) > 1
        ]
        if fragmented_partitions:
            self.replace(self.clustered(transform_fn(self.read(fragmented_partitions))))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions are written as one file and large ones as evenly sized files."""
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )

    def draft(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        append: bool = False,
    ) -> StagedWrite:
        """Stage the files for a ``replace`` or ``append``, leaving the commit to the caller."""
        state = self.last_commit()
        state.number += 1
        state.file_format = state.file_format or self.file_format
        state.schema = dict(self.schema or state.schema or df.dtypes)
        version = f"v{state.number}-{uuid.uuid4().hex[:8]}"
        target_partitions = list(dict.fromkeys(partitions or ()))
        if partitions is not None:
            df = df.filter(col(self.partition_by).isin(target_partitions))
        written_partitions = self._write(
            df.selectExpr(*state.schema),
            state.file_format,
            version,
            list(map(str, target_partitions)),
        )
        for name in written_partitions.union(map(str, target_partitions)):
            retained_versions = state.versions.get(name, []) if append else []
            state.versions[name] = (
                [*retained_versions, version]
                if name in written_partitions
                else retained_versions
            )
            state.written_by[name] = self.run_id
            state.writes[name] = state.writes.get(name, 0) + 1
        return StagedWrite(self.folder, state)

    def _write(
        self,
        df: DataFrame,
        file_format: str,
        version: str,
        target_partitions: list[str],
    ) -> set[str]:
        """Write a version's files and return the partitions written ('' for an unpartitioned table)."""
        options = {
            **_NO_SUCCESS_FILE_OPTIONS,
            **(JSON_WRITE_OPTIONS if file_format == "json" else {}),
        }
        if self.partition_by is None:
            df.write.save(self._path("", version), file_format, **options)
            return {""}
        if len(target_partitions) == 1:
            # Write a single target partition directly, so tasks do not have to sort by the partition column.
            df.drop(self.partition_by).write.save(
                self._path(target_partitions[0], version), file_format, **options
            )
            return set(target_partitions)
        versioned_df = df.selectExpr("*", f"'{version}' AS {_VERSION_COLUMN}")
        versioned_df.write.save(
            self.folder.path,
            file_format,
            "append",
            [self.partition_by, _VERSION_COLUMN],
            **options,
        )
        for name in target_partitions:
            self.folder.create(f"{self.partition_by}={name}")
        written_paths = self.folder.glob(
            f"{self.partition_by}=*/{_VERSION_COLUMN}={version}"
        )
        return {path.split("/")[-2].partition("=")[2] for path in written_paths}

    def superseded_folders(self) -> list[str]:
        """List version directories that were superseded or never committed. Call only when no write is in progress."""
        versions = self.last_commit().versions

        def is_current(path: str) -> bool:
            partition, version = (
                segment.partition("=")[2] for segment in path.split("/")[-2:]
            )
            return version in versions.get(partition if self.partition_by else "", ())

        pattern = (
            f"{self.partition_by}=*/{_VERSION_COLUMN}=*"
            if self.partition_by
            else f"{_VERSION_COLUMN}=*"
        )
        return [path for path in self.folder.glob(pattern) if not is_current(path)]

    def _path(self, partition: str, version: str) -> str:
        parent = (
            f"{self.folder.path}/{self.partition_by}={partition}"
            if self.partition_by
            else self.folder.path
        )
        return f"{parent}/{_VERSION_COLUMN}={version}"
