"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import daybook
from daybook.session import new_workspace_path
from daybook.sources.filesystem import Folder

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

# A slice's intermediate arrays use tens of times as much memory as its text.
SLICE_BYTES = 2 << 20

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make Daybook importable on the executors, unless it was already submitted as an archive."""
    context = spark.sparkContext
    package_dir = Path(daybook.__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    archive_dir, archive_name = f"{new_workspace_path(spark, 'library')}.zip".rsplit(
        "/", 1
    )
    Folder(spark, archive_dir).publish(archive_name, buffer.getvalue())
    context.addPyFile(f"{archive_dir}/{archive_name}")
    _shipped_contexts.add(context)


def repair_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark does not reject, with U+FFFD. Arrow validates much faster than Spark."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


def _raise_malloc_thresholds() -> None:
    """Raise glibc's malloc thresholds so that slices reuse memory instead of having the OS map and zero it again.

    glibc retains twice the size of the largest freed block under 32 MB; see mallopt(3).
    This allocation is never accessed, so it costs nothing with other allocators either.
    """
    np.empty(31 << 20, np.uint8)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``SLICE_BYTES`` of ``text`` plus one document."""
    _raise_malloc_thresholds()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts.tolist(), counts.tolist())
    # The worker is reused for other tasks, whose NumPy arrays cannot use memory retained by Arrow's allocator.
    pa.default_memory_pool().release_unused()


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a record batch from named columns, ordered and cast to match a Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return lambda columns: pa.record_batch(
        [to_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def map_texts(
    texts: DataFrame, func: Callable[[np.ndarray, pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply ``func(doc_ids, texts)`` to each slice of a DataFrame with ``doc_id`` and non-null ``text`` columns."""
    ship_package(texts.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield build_batch(
                func(batch["doc_id"].to_numpy(), repair_utf8(batch["text"]))
            )

    return texts.select("doc_id", "text").mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must choose keys that bound the group size."""
    ship_package(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_group(group):
        _raise_malloc_thresholds()
        return pa.Table.from_batches(
            [build_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)
