"""Parse a column of documents into rows using a lightweight Python parser.

Used for ZIP and HTML, the two input formats that Spark cannot read natively.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a self-contained module with the tasks, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(module)


def expand_documents(
    docs_df: DataFrame,
    column: str,
    parse: Callable[[Any], Iterable[tuple]],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Explode ``column`` into the rows of ``schema`` that ``parse`` yields, repeating the other columns.

    Output Arrow batches hold at most ``batch_rows`` rows, regardless of how many a document produces.
    """
    parsed_schema = StructType.fromDDL(schema)
    passthrough_schema = docs_df.drop(column).schema
    row_type = to_arrow_type(parsed_schema)
    passthrough_cols = passthrough_schema.names
    output_cols = passthrough_schema.names + parsed_schema.names

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_rows = (
                (index, row)
                for index, value in enumerate(batch[column])
                for row in parse(value.as_py())
            )
            while chunk := list(islice(indexed_rows, batch_rows)):
                indices, rows = zip(*chunk, strict=True)
                passthrough_arrays = (
                    batch.select(passthrough_cols).take(list(indices)).columns
                )
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + pa.array(rows, row_type).flatten(), output_cols
                )

    return docs_df.mapInArrow(
        parse_partition, StructType(passthrough_schema.fields + parsed_schema.fields)
    )
