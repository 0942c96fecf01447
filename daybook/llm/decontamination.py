"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

Each window of a benchmark item is a set of (shingle, offset) pairs. With the shingles sorted by ascending
corpus frequency, any document span that meets the containment threshold must contain one of the first few,
known as the window's prefix. Only prefixes are joined, so common phrases in a window generate no candidates.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from daybook.functions.sql import columns, literal, alias_exprs
from daybook.llm.arrays import lengths_to_offsets, to_list_array, mix64, concat_ranges
from daybook.llm.corpus import deduplicate_by_id, stored, select_texts, exclude_ids
from daybook.llm.tasks import Columns, map_texts
from daybook.llm.words import SPLIT_NON_ALPHANUMERIC_LOWER, Words
from daybook.operators.layout import join_skewed
from daybook.session import checkpoint

_WORD_PATTERN = literal(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORDS_EXPR = f"regexp_extract_all(translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), {_WORD_PATTERN}, 0)"

# The Bloom filter uses 128 kB to 32 MB. An undersized filter adds false positives to the join, but no false negatives.
_BLOOM_WORD_LIMITS = (1 << 14, 1 << 22)
_BLOOM_NUM_HASHES = 3


def _bloom_positions(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    word_indices = (hashes >> np.uint64(6)).view(np.int64) & (n_words - 1)
    return word_indices, np.uint64(1) << (hashes & np.uint64(63))


def _compute_bloom_bits(
    width: int, n_words: int, _: np.ndarray, shingles: pa.Array
) -> Columns:
    probes = [Words.of(shingles, SPLIT_NON_ALPHANUMERIC_LOWER).shingle_sets(width)[0]]
    while len(probes) < _BLOOM_NUM_HASHES:
        probes.append(mix64(probes[-1]))
    word_indices, bit_masks = _bloom_positions(np.concatenate(probes), n_words)
    return {"word": word_indices, "bit": bit_masks.view(np.int64)}


def _find_candidates_in_slice(
    bloom: Broadcast,
    widths: list[int],
    margin: int,
    doc_ids: np.ndarray,
    texts: pa.Array,
) -> Columns:
    words = Words.of(texts, SPLIT_NON_ALPHANUMERIC_LOWER)
    candidates = [(np.arange(len(texts)), words.bounds[:-1], words.bounds[:-1])]
    for width in widths:
        starts, hashes = words.shingles(width)
        for _ in range(_BLOOM_NUM_HASHES):
            word_indices, bit_masks = _bloom_positions(hashes, len(bloom.value))
            hit_indices = np.flatnonzero(bloom.value[word_indices] & bit_masks)
            starts = starts[hit_indices]
            hashes = mix64(hashes[hit_indices])
        candidates.append((words.owners[starts], starts, starts + width))
    doc_indices, starts, ends = np.concatenate(candidates, axis=1)

    def slice_words(range_starts: np.ndarray, range_ends: np.ndarray) -> pa.Array:
        return to_list_array(
            words.spelled(concat_ranges(range_starts, range_ends - range_starts)),
            lengths_to_offsets(range_ends - range_starts),
        )

    margins = margin * (ends > starts)
    doc_starts = words.bounds[doc_indices]
    context_starts = np.maximum(starts - margins, doc_starts)
    return {
        "doc_id": doc_ids[doc_indices],
        "n_words": words.counts[doc_indices],
        "position": starts - doc_starts,
        "shingle": pc.binary_join(slice_words(starts, ends), " "),
        "context_start": context_starts - doc_starts,
        "context": slice_words(
            context_starts, np.minimum(ends + margins, words.bounds[doc_indices + 1])
        ),
    }


def _find_candidate_positions(
    texts: DataFrame, target_shingles: DataFrame, margin: int
) -> DataFrame:
    """Return positions in ``texts`` that may match ``target_shingles``, with ``margin`` context words on each side.

    A Bloom filter drops all other shingles before any shuffle. Each document also gets one empty-shingle row.
    """
    target_shingles = target_shingles.selectExpr(
        "0L AS doc_id", "shingle AS text", "width"
    ).distinct()
    n_shingles, widths = target_shingles.selectExpr(
        "count(*)", "collect_set(width)"
    ).first()
    bloom = np.zeros(
        np.clip(1 << n_shingles.bit_length(), *_BLOOM_WORD_LIMITS), np.uint64
    )
    bits = map_texts(
        target_shingles,
        partial(_compute_bloom_bits, max(widths, default=1), len(bloom)),
        "word bigint, bit bigint",
    )
    bits = bits.groupBy("word").agg(*columns(bits="bit_or(bit)")).toArrow()
    bloom[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    find_candidates = partial(
        _find_candidates_in_slice,
        texts.sparkSession.sparkContext.broadcast(bloom),
        widths,
        margin,
    )
    schema = "doc_id bigint, n_words bigint, position int, shingle string, context_start int, context array<string>"
    return map_texts(texts, find_candidates, schema)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    return (
        benchmark.selectExpr("string(item_id) AS item_id", f"{_WORDS_EXPR} AS words")
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {window}) AS passage")
        .distinct()
    )


def _select_prefix_shingles(
    texts: DataFrame, windows: DataFrame, width: int, containment_percent: int
) -> DataFrame:
    """Select the k + 1 rarest shingles of each distinct window, where k is the number of mismatches allowed."""
    shingles = (
        windows.selectExpr("passage", f"least(size(passage), {width}) AS width")
        .distinct()
        .selectExpr("*", "size(passage) - width + 1 AS n_shingles")
        .selectExpr("*", "explode(sequence(0, n_shingles - 1)) AS offset")
        .selectExpr("*", "concat_ws(' ', slice(passage, offset + 1, width)) AS shingle")
        .selectExpr(
            "*", f"(n_shingles * {containment_percent}L + 99) DIV 100 AS needed"
        )
    )
    shingles = checkpoint(shingles)
    frequencies = (
        _find_candidate_positions(texts, shingles, margin=0).groupBy("shingle").count()
    )
    return (
        join_skewed(shingles, frequencies, ["shingle"], "left")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY passage ORDER BY count NULLS FIRST, offset) AS place",
        )
        .filter("place <= n_shingles - needed + 1 AND count > 0")
        .drop("count", "place")
    )


def _match_windows(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join candidates to prefixes, align each window with the document, and keep those with enough matching shingles."""
    has_enough_words = "n_words >= size(passage)"
    in_bounds = "start >= 0 AND start + size(passage) <= n_words"
    shingle_matches = "slice(context, start - context_start + first, width) = slice(passage, first, width)"
    return (
        join_skewed(candidates, prefixes, ["shingle"])
        .selectExpr("*", "position - offset AS start")
        .filter(f"{has_enough_words} AND {in_bounds}")
        .filter(
            f"size(filter(sequence(1, n_shingles), first -> start >= 0 AND {shingle_matches})) >= needed"
        )
        .selectExpr("doc_id", "passage", "start", "start + size(passage) AS end")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec_prefix = (
        "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        matches.selectExpr(
            "doc_id",
            "start",
            "end",
            f"start > max(end) OVER ({window_spec_prefix} 1 PRECEDING) AS fresh",
        )
        .selectExpr(
            "*", f"count_if(fresh) OVER ({window_spec_prefix} CURRENT ROW) AS span_no"
        )
        .groupBy("doc_id", "span_no")
        .agg(*columns(start="min(start)", end="max(end)"))
        .groupBy("doc_id")
        .agg(
            *columns(
                n_hit="sum(end - start)",
                spans="array_sort(collect_list(struct(start, end)))",
            )
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    width: int = 5,
    containment_percent: int = 100,
    contaminated_percent: int = 5,
) -> DataFrame:
    """Return ``n_words``, matched word ``spans``, ``n_hit``, ``item_ids`` and ``contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Benchmark items are
    split into sliding windows of ``window`` words; a shorter item forms a single window. A window matches a
    document span of equal length that contains at least ``containment_percent`` of its ``width``-word shingles
    at the same offsets, so the default requires an exact match. A document is contaminated if it has a match
    and matches cover at least ``contaminated_percent`` of its words.

    Null and empty texts have no words, and long texts are never truncated. ``item_ids`` are deduplicated and
    sorted as strings; an item with a null id still matches but is not listed. Missing and duplicate document
    ids are handled by ``corpus.deduplicate_by_id``, and other columns are ignored. An empty benchmark matches
    nothing, and an empty corpus returns no rows.
    """
    if not (0 < containment_percent <= 100 and min(window, width) > 0):
        raise ValueError(
            "windows and shingles need a word, and the containment must be 1 to 100 percent"
        )
    texts = select_texts(docs)
    windows = checkpoint(_build_benchmark_windows(benchmark, window))
    prefixes = checkpoint(
        _select_prefix_shingles(texts, windows, width, containment_percent)
    )
    margin = prefixes.selectExpr("nvl(max(n_shingles), 1) - 1").first()[0]
    candidates = stored(
        _find_candidate_positions(texts, prefixes, margin), "benchmark-sites"
    )
    matches = checkpoint(_match_windows(candidates.filter("shingle != ''"), prefixes))
    matched_items = join_skewed(
        matches.select("doc_id", "passage").distinct(), windows, ["passage"]
    )
    return (
        candidates.filter("shingle = ''")
        .select("doc_id", "n_words")
        .join(_merge_spans(matches), "doc_id", "left")
        .join(
            matched_items.groupBy("doc_id").agg(
                *columns(item_ids="array_sort(collect_set(item_id))")
            ),
            "doc_id",
            "left",
        )
        .selectExpr(
            *alias_exprs(doc_id="doc_id", n_words="n_words", n_hit="nvl(n_hit, 0)"),
            *alias_exprs(
                spans="nvl(spans, array())", item_ids="nvl(item_ids, array())"
            ),
            f"nvl(100 * n_hit >= {contaminated_percent} * n_words, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving all columns."""
    return exclude_ids(
        deduplicate_by_id(docs),
        find_contamination(docs, benchmark, **options).filter("contaminated"),
    )
