"""Store a tokenized corpus as flat binary files that a training job can memory-map.

Documents are range-partitioned by ``doc_id``. Each part consists of three headerless little-endian files:

    <name>.ids       concatenated token ids, as uint16 if the vocabulary fits, otherwise uint32
    <name>.offsets   uint64: the start offset of each document in tokens, plus the final end offset
    <name>.docs      int64: the doc_id of each document, ascending

The Parquet table ``manifest`` lists the parts. Its ``token_base`` and ``doc_base`` are prefix sums of the
part sizes, so base plus offset gives a document's global position in the corpus. A folder can be any local
path or URI accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.arrays import to_binary_array, find_runs
from daybook.llm.corpus import select_texts
from daybook.llm.tasks import (
    make_batch_builder,
    repair_utf8,
    ship_package,
    slice_text_batches,
)
from daybook.llm.tokens import TOKEN_ID_DTYPE, encoder
from daybook.sources.filesystem import Folder

_PART_SCHEMA = "part int, name string, id_bytes int, n_docs bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, position bigint, start bigint, n_tokens bigint, ids binary"
)
_IDS_PER_BATCH = 1 << 20


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer_path: str, end_id: int
) -> dict:
    """Tokenize a partition, stream it to files unique to this task attempt, and return its manifest entry."""
    tokenizer = encoder(tokenizer_path)
    partition_id = TaskContext.get().partitionId()
    id_bytes = 2 if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else 4
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}"
    entry = {
        "part": partition_id,
        "name": name,
        "id_bytes": id_bytes,
        "n_docs": 0,
        "n_tokens": 0,
    }
    file_system, path = _resolve_file_system(folder)
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("ids", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8").tobytes())
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            token_ids, offsets = tokenizer.encode(repair_utf8(batch["text"]), end_id)
            ids_file.write(token_ids.astype(f"<u{id_bytes}").tobytes())
            offsets_file.write(
                (offsets[1:] + entry["n_tokens"]).astype("<u8").tobytes()
            )
            docs_file.write(doc_ids.astype("<i8").tobytes())
            entry.setdefault("first_doc_id", doc_ids[0])
            entry["last_doc_id"] = doc_ids[-1]
            entry["n_docs"] += len(doc_ids)
            entry["n_tokens"] += len(token_ids)
    return entry


def write_token_files(
    docs_df: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize all documents into a new ``folder``, in ascending ``doc_id`` order, and return the manifest.

    ``end_id`` is appended to every document, so a null or empty text produces only that token. Missing and
    duplicate document ids are handled by ``corpus.deduplicate_by_id``, and extra columns are ignored. Empty
    input produces an empty manifest. The manifest is written last and lists only files from successful tasks,
    so orphaned files from a lost executor are never read. One part is written per shuffle partition.
    """
    spark = docs_df.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.exists("manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    output_folder.create()
    ship_package(spark)
    uri = output_folder.uri()
    build_batch = make_batch_builder(_PART_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if (first_slice := next(slices, None)) is not None:
            entry = _write_part(
                chain([first_slice], slices), uri, tokenizer_path, end_id
            )
            yield build_batch({name: [value] for name, value in entry.items()})

    parts_df = (
        select_texts(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_partition, _PART_SCHEMA)
    )
    parts_df.selectExpr(
        "*",
        "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS token_base",
        "sum(n_docs) OVER (ORDER BY part) - n_docs AS doc_base",
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the token files in ``folder``, with one row per part."""
    return spark.read.schema(
        f"{_PART_SCHEMA}, token_base bigint, doc_base bigint"
    ).parquet(f"{folder}/manifest")


class TokenPart:
    """Random-access reader for one part. Uses memory mapping for local files and range reads otherwise."""

    def __init__(self, folder_uri: str, name: str, id_bytes: int) -> None:
        file_system, path = _resolve_file_system(folder_uri)
        self.doc_ids = np.frombuffer(
            file_system.open_input_file(f"{path}/{name}.docs").read_buffer(), "<i8"
        )
        self.offsets = np.frombuffer(
            file_system.open_input_file(f"{path}/{name}.offsets").read_buffer(), "<i8"
        )
        self._ids = file_system.open_input_file(f"{path}/{name}.ids")
        self._id_bytes = id_bytes

    def ids(self, doc_index: int, count: int = 1) -> np.ndarray:
        """Return the concatenated token ids of ``count`` documents, starting at ``doc_index`` in this part."""
        start, end = (
            self.offsets[[doc_index, doc_index + count]] * self._id_bytes
        ).tolist()
        self._ids.seek(start)
        return np.frombuffer(self._ids.read_buffer(end - start), f"<u{self._id_bytes}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with its global index (``position``), token offset (``start``) and ``ids``.

    Token ids are packed as little-endian uint32, regardless of their width on disk.
    """
    ship_package(spark)
    uri = Folder(spark, folder).uri()
    build_batch = make_batch_builder(_DOCUMENT_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            part = TokenPart(uri, entry["name"], entry["id_bytes"])
            for doc_index, count in zip(
                *find_runs(part.offsets[:-1] // _IDS_PER_BATCH), strict=True
            ):
                offsets = part.offsets[doc_index : doc_index + count + 1]
                documents = {
                    "doc_id": part.doc_ids[doc_index : doc_index + count],
                    "position": entry["doc_base"]
                    + np.arange(doc_index, doc_index + count),
                    "start": entry["token_base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        part.ids(doc_index, count).astype(TOKEN_ID_DTYPE),
                        offsets - offsets[0],
                    ),
                }
                yield build_batch(documents)

    manifest_df = read_manifest(spark, folder)
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )
