"""Text quality filtering with two fixed rules and an interpretable decision list learned from labels."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.functions.sql import columns, alias_exprs
from daybook.llm.arrays import to_bytes_and_offsets, mix64, segment_sums
from daybook.llm.corpus import deduplicate_by_id, select_texts, exclude_ids
from daybook.llm.decision_lists import DecisionList, learn_decision_list
from daybook.llm.tasks import Columns, map_texts
from daybook.llm.words import SPLIT_WHITESPACE, Words
from daybook.session import checkpoint

_REPEAT_SHINGLE_WIDTH = 5

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_sentence_ends": ".!?",
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)

STATISTICS = {
    "word_count": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "sentence_ends_per_word": "n_sentence_ends / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}

_TOO_SHORT_OR_REPETITIVE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def _count_bytes(data: bytes, offsets: np.ndarray, target_bytes: bytes) -> np.ndarray:
    is_match = np.frombuffer(
        data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))


def _count_lines(texts: pa.Array) -> Columns:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonblank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    text_indices = pc.list_parent_indices(lines).to_numpy()[is_nonblank]
    line_keys = np.sort(text_indices << 32 | codes[is_nonblank])
    dup_text_indices = line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(dup_text_indices, minlength=len(texts)),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by shingles that occur more than once in the same text."""
    starts, hashes = words.shingles(_REPEAT_SHINGLE_WIDTH)
    shingle_keys = (
        hashes
        + mix64(np.arange(len(words.counts), dtype=np.uint64))[words.owners[starts]]
    )
    sorted_keys = np.sort(shingle_keys)
    is_repeated = pc.is_in(
        pa.array(shingle_keys),
        pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]),
    )
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[
        starts[is_repeated.to_numpy(zero_copy_only=False), None]
        + np.arange(_REPEAT_SHINGLE_WIDTH)
    ] = True
    return segment_sums(is_covered, words.bounds)


def _count(doc_ids: np.ndarray, texts: pa.Array) -> Columns:
    words = Words.of(texts, SPLIT_WHITESPACE)
    data, offsets = to_bytes_and_offsets(texts)
    data = data.tobytes()
    # Every byte other than whitespace and UTF-8 continuation bytes starts a code point in a word.
    excluded_byte_counts = _count_bytes(
        data, offsets, string.whitespace.encode() + bytes(range(0x80, 0xC0))
    )
    return {
        "doc_id": doc_ids,
        "n_words": words.counts,
        "word_chars": np.diff(offsets) - excluded_byte_counts,
        "n_repeat_words": _count_repeated_words(words),
        **_count_lines(texts),
        **{
            name: _count_bytes(data, offsets, chars.encode())
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` over each document's full text, plus the ``STATISTICS`` used as rule features."""
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *COUNT_COLUMNS))
    return checkpoint(map_texts(select_texts(docs), _count, schema)).selectExpr(
        "*", *alias_exprs(**STATISTICS)
    )


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DecisionList:
    """Learn rules that flag documents whose ``quality`` in ``labels`` is 0.

    Trains on at most ``max_examples`` labelled documents, sampled by id hash. Documents already rejected by the
    fixed rules are excluded. Null labels are ignored, and if a document has several labels the lowest is used.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*columns(is_junk="min(quality) = 0"))
    )
    labelled = statistics.filter(f"NOT ({_TOO_SHORT_OR_REPETITIVE})").join(
        doc_labels, "doc_id"
    )
    labelled = checkpoint(labelled.select("doc_id", "is_junk", *STATISTICS))
    # Filter by hash before the limit; otherwise every task would send a full-size sample.
    hashed = labelled.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {labelled.count() + 1}) AS lot"
    )
    examples = (
        hashed.filter(f"lot <= {max_examples:d}")
        .orderBy("lot", "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    return learn_decision_list(
        {name: examples[name].to_numpy() for name in STATISTICS},
        examples["is_junk"].to_numpy(),
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed`` for the fixed rules, ``rejected_by`` for the first matching learned rule, and ``kept``."""
    return statistics.selectExpr(
        "*", *alias_exprs(base_failed=_TOO_SHORT_OR_REPETITIVE, rejected_by=rules.sql())
    ).selectExpr("*", "NOT base_failed AND rejected_by IS NULL AS kept")


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Learn rules from the labelled documents and classify the whole corpus, returning one row per document.

    A document fails the fixed rules if it has fewer than ten words (including null or empty text), or if more
    than 20% of its words are in repeated five-word shingles. Long texts are not truncated. Without usable labels,
    only the fixed rules apply. Missing and duplicate ids are handled by ``corpus.deduplicate_by_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    statistics = compute_text_statistics(docs)
    return apply_quality_rules(
        statistics, fit_quality_rules(statistics, labels, max_examples)
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that pass ``classify_quality``, with all their columns."""
    return exclude_ids(
        deduplicate_by_id(docs), classify_quality(docs, labels).filter("NOT kept")
    )
