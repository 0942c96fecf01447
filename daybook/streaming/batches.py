"""Helpers for streaming from a landing directory and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.schemas import Schema, to_ddl
from daybook.sources.lake import Lake
from daybook.sources.stored_table import StoredTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


@contextmanager
def keeping_state(
    spark: SparkSession, num_partitions: int, on_disk: bool = False
) -> Iterator[None]:
    """Temporarily apply state store settings for a stateful query started in this block.

    The settings cannot be changed after the query's first start. With ``on_disk``, state is stored in
    RocksDB and can exceed executor memory.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        **(_ROCKSDB_SETTINGS if on_disk else {}),
    }
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes.

    After a restart, Spark can replay the last batch with the same batch ID (``number``). The ID is committed
    with every write, so tables that already contain the batch are skipped.
    """

    rows: DataFrame
    stream: str
    number: int

    def _is_new_to(self, table: StoredTable) -> bool:
        last_batch_id = table.last_commit().progress.get(self.stream, -1)
        if self.number < last_batch_id:
            raise RuntimeError(
                f"{table.folder.path} is ahead of stream {self.stream}; was its progress lost?"
            )
        if self.number == last_batch_id:
            # A stateful query only saves its state when the batch is computed, so force it with a no-op write.
            self.rows.write.save(format="noop", mode="append")
        return self.number > last_batch_id

    def append(self, table: StoredTable, df: DataFrame) -> None:
        if self._is_new_to(table):
            table.append(df, **{self.stream: self.number})

    def upsert(
        self,
        table: StoredTable,
        df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        if self._is_new_to(table):
            table.upsert(df, merge, **{self.stream: self.number})


@dataclass(frozen=True)
class ChangeLog:
    """A keyed merge-on-read table. Batches only append, so write cost is independent of table size.

    ``fold`` reduces the rows for each key to one row with the same columns. It must be associative and commutative.
    """

    table: StoredTable
    fold: Callable[[DataFrame], DataFrame]

    def add(self, batch: MicroBatch, df: DataFrame) -> None:
        batch.append(self.table, self.fold(df))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.fold(self.table.read())

    def compact(self) -> None:
        """Merge the accumulated changes to speed up reads. Only call this while the stream is stopped."""
        self.table.compact(self.fold)


def start_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``stream``, resuming from the lake's checkpoint for ``name``.

    If ``every`` is a trigger interval such as '1 minute', the query runs indefinitely. Otherwise it processes
    all available data and stops.
    """
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", lake.path(f"streams/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                MicroBatch(batch_df, name, batch_id)
            )
        )
        .start()
    )
