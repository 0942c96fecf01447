"""Candidate generation for the Jaccard join: bucket documents by shared PartEnum signature.

There are about as many signatures as words, and nearly all occur in only one document. They are therefore
shuffled in packed form, and only shared signatures are expanded into rows. Each document then drops as many of
its most frequent signatures as it safely can, so boilerplate generates no candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.functions.sql import columns
from daybook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    mix64,
    concat_ranges,
    find_runs,
)
from daybook.llm.corpus import stored
from daybook.llm.signatures import PartEnum
from daybook.llm.tasks import Columns, map_groups, map_texts
from daybook.llm.words import SPLIT_WHITESPACE_LOWER, Words

_SHINGLES_PER_SHARD = 1_000_000

# A (signature, document) posting. ``one_of_several`` is set if its task saw the signature in another document.
_POSTING_DTYPE = np.dtype(
    [
        ("tag", "<u4"),
        ("doc_id", "<i8"),
        ("spare", "<i4"),
        ("upper", "?"),
        ("one_of_several", "?"),
    ]
)


class _SignaturePacker:
    """Packs the signatures of a task's batches into one row per shard. A signature is a shard id plus a 32-bit tag.

    Each shard detects which of its signatures are shared. Once a task detects that locally, it routes further
    postings with a salt that changes per batch, so even a very frequent signature cannot skew a shard.
    """

    def __init__(self, scheme: PartEnum, width: int, shards: int) -> None:
        self.scheme = scheme
        self.width = width
        self.shards = shards
        self._repeated = np.array([shards << 32])

    def __call__(self, doc_ids: np.ndarray, texts: pa.Array) -> Columns:
        signed = self.scheme.sign(
            *Words.of(texts, SPLIT_WHITESPACE_LOWER).shingle_sets(self.width)
        )
        signatures = (signed.hashes % np.uint64(self.shards << 32)).astype(np.int64)
        order = np.argsort(signatures)
        signatures = signatures[order]
        run_starts, counts = find_runs(signatures)
        known_shared = (
            self._repeated[np.searchsorted(self._repeated, signatures[run_starts])]
            == signatures[run_starts]
        )
        self._repeated = np.sort(
            np.concatenate(
                [self._repeated, signatures[run_starts[~known_shared & (counts > 1)]]]
            )
        )
        is_salted = order != np.repeat(
            np.where(known_shared, -1, np.minimum.reduceat(order, run_starts)), counts
        )

        doc_fields = [
            field[order] for field in (doc_ids[signed.sets], signed.spare, signed.upper)
        ]
        fields = [
            signatures.astype(np.uint32),
            *doc_fields,
            np.repeat(known_shared | (counts > 1), counts),
        ]
        route_order = np.argsort(is_salted, kind="stable")
        postings = np.rec.fromarrays(
            [field[route_order] for field in fields], dtype=_POSTING_DTYPE
        )
        shard_ids = signatures[route_order] >> 32
        is_salted = is_salted[route_order]
        starts, lengths = find_runs(is_salted, shard_ids)
        salt = int(mix64(doc_ids[:1].astype(np.uint64))[0]) % self.shards
        routes = (shard_ids[starts] + is_salted[starts] * salt) % self.shards
        return {
            "route": routes,
            "shard": shard_ids[starts],
            "holders": to_binary_array(postings, lengths_to_offsets(lengths)),
        }


def _find_shared_signatures(batch: pa.RecordBatch) -> Columns:
    """Return the postings of each shared signature on one ``route``, and whether other routes may have ``more``."""
    data, offsets = to_bytes_and_offsets(batch["holders"])
    postings = data.view(_POSTING_DTYPE)
    signatures = (
        np.repeat(
            batch["shard"].to_numpy(), np.diff(offsets) // _POSTING_DTYPE.itemsize
        )
        << 32
        | postings["tag"]
    )
    order = np.argsort(signatures)
    run_starts, counts = find_runs(signatures[order])
    may_span_routes = np.logical_or.reduceat(
        postings["one_of_several"][order], run_starts
    )
    is_shared = may_span_routes | (counts > 1)
    shared_postings = postings[
        order[concat_ranges(run_starts[is_shared], counts[is_shared])]
    ]
    names = ["doc_id", "upper", "spare"]
    posting_lists = to_list_array(
        pa.StructArray.from_arrays([shared_postings[name] for name in names], names),
        lengths_to_offsets(counts[is_shared]),
    )
    return {
        "signature": signatures[order[run_starts[is_shared]]],
        "more": may_span_routes[is_shared],
        "holders": posting_lists,
    }


def _select_probe_signatures(
    texts_df: DataFrame, scheme: PartEnum, width: int, shards: int
) -> DataFrame:
    """Return each document's shared signatures, excluding the most frequent ones that are safe to drop."""
    # Routing depends on row order, so sort to keep it deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions("doc_id")
    packed_df = map_texts(
        sorted_df,
        _SignaturePacker(scheme, width, shards),
        "route bigint, shard bigint, holders binary",
    )
    schema = "signature bigint, more boolean, holders array<struct<doc_id: bigint, upper: boolean, spare: int>>"
    shared_df = stored(
        map_groups(packed_df, ["route"], _find_shared_signatures, schema),
        "shared-signatures",
    )
    single_route_df = shared_df.filter("NOT more").selectExpr(
        "*", "size(holders) AS frequency"
    )
    multi_route_df = shared_df.filter("more").selectExpr(
        "*", "sum(size(holders)) OVER (PARTITION BY signature) AS frequency"
    )
    return (
        single_route_df.union(multi_route_df)
        .selectExpr("signature", "frequency", "inline(holders)")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY doc_id, upper ORDER BY frequency DESC, signature) AS place",
        )
        .filter("place > spare")
        .selectExpr("doc_id", "signature AS bucket")
    )


def assign_buckets(
    texts_df: DataFrame, scheme: PartEnum, width: int, n_shingles: int
) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and bucket ``size``, such that any two similar texts share at least one bucket.

    Buckets with identical members are deduplicated. ``n_shingles``, the total across all texts, sizes the shuffle.
    """
    shards = max(
        n_shingles // _SHINGLES_PER_SHARD + 1,
        4 * texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    probes_df = stored(
        _select_probe_signatures(texts_df, scheme, width, shards), "probes"
    )
    buckets_df = (
        probes_df.groupBy("bucket")
        .agg(
            *columns(
                size="count(*)",
                parity="bit_xor(xxhash64(doc_id))",
                total="sum(hash(doc_id))",
            )
        )
        .filter("size > 1")
        .groupBy("size", "parity", "total")
        .agg(*columns(bucket="min(bucket)"))
    )
    return probes_df.join(buckets_df.select("bucket", "size"), "bucket")
