"""Deterministically shuffle a corpus into shards, with positions that can be computed without a lookup table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from daybook.llm.arrays import mix64
from daybook.llm.corpus import broadcast_if_small, deduplicate_by_id, with_running_total
from daybook.llm.tasks import ship_package

_SHARD_COLUMNS = ("position", "shard", "slot")


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers 0 to ``size`` - 1 (Black and Rogaway, 2002).

    A Feistel network permutes the smallest power-of-four domain that covers the range. Out-of-range results
    are re-encrypted until they are in range (cycle walking), which takes at most four iterations on average.
    """

    size: int
    seed: int
    passes: int = 6

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> list[np.uint64]:
        return [
            np.uint64(xxhash.xxh64_intdigest(f"{self.seed}:{round_index}".encode()))
            for round_index in range(self.passes)
        ]

    def _walk(self, numbers: np.ndarray, round_keys: list[np.uint64]) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"a permutation of {self.size} rows takes only the numbers from 0 to {self.size - 1}"
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> shift
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            # Swap the halves back so that the same network computes the inverse when the round keys are reversed.
            values[pending] = (right << shift) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add a shuffled ``position`` to each document, along with the ``shard`` and ``slot`` derived from it.

    Documents are numbered in ``doc_id`` order, so the result depends only on the ids and ``seed``, not on file
    layout or partitioning. Position p maps to slot ``p // shards`` of shard ``p % shards``. Slots are contiguous,
    shard sizes differ by at most one row, and reading round-robin gives the same order for any number of shards.

    Text is not inspected, so null, long and duplicate texts get no special treatment. Missing and duplicate ids
    are handled by ``corpus.deduplicate_by_id``. The three new columns overwrite existing columns of the same
    name; all others are preserved. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(docs.sparkSession)
    docs = deduplicate_by_id(docs.drop(*_SHARD_COLUMNS))
    ids = docs.select("doc_id")
    permutation = FeistelPermutation(ids.count(), seed)
    permute_udf = arrow_udf(
        lambda row_numbers: pa.array(permutation.forward(row_numbers.to_numpy())),
        "bigint",
    )
    numbered = with_running_total(ids, ["doc_id"], "1", "row_no")
    positions = broadcast_if_small(
        numbered.select("doc_id", permute_udf("row_no").alias("position"))
    )
    return docs.join(positions, "doc_id").selectExpr(
        "*", f"int(position % {shards}) AS shard", f"position DIV {shards} AS slot"
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to ``shard=<n>`` partitions whose file names sort in slot order.

    Large shards are written by multiple tasks, according to their size.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
