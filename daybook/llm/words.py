"""Split batches of text into words and word shingles, stored as NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from daybook.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    hash_spans,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
)


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


_WHITE_SPACE = b" \t\n\v\f\r"
SPLIT_WHITESPACE = _build_translation_table(_WHITE_SPACE, fold_case=False)
SPLIT_WHITESPACE_LOWER = _build_translation_table(_WHITE_SPACE, fold_case=True)
SPLIT_NON_ALPHANUMERIC_LOWER = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


@dataclass
class Words:
    """The words of a text batch, in order, as spans of ``data``. ``bounds`` holds each text's first word index."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        data, text_offsets = to_bytes_and_offsets(texts)
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        in_word = data != ord(" ")
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:])
        return cls(
            data, starts, ends - starts + 1, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        lengths = self.lengths[indices]
        return to_binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).cast(pa.string())

    def _run_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` words, including windows that cross text boundaries."""
        num_windows = max(len(self.hashes) - width + 1, 0)
        window_hashes = self.hashes[:num_windows].copy()
        for offset in range(1, width):
            window_hashes *= ODD_MULTIPLIER
            window_hashes += self.hashes[offset : offset + num_windows]
        return window_hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of every ``width``-word shingle within a single text."""
        end_text_indices = self.owners[width - 1 :]
        starts = np.flatnonzero(
            self.owners[: len(end_text_indices)] == end_text_indices
        )
        return starts, mix64(self._run_hashes(width)[starts])

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the number of hashes per text.

        A non-empty text with fewer than ``width`` words counts as a single shingle.
        """
        starts, hashes = self.shingles(width)
        text_indices = self.owners[starts]
        for length in np.intersect1d(self.counts, range(1, width)).tolist():
            short_text_indices = np.flatnonzero(self.counts == length)
            insert_at = np.searchsorted(text_indices, short_text_indices)
            hashes = np.insert(
                hashes,
                insert_at,
                mix64(self._run_hashes(length)[self.bounds[short_text_indices]]),
            )
            text_indices = np.insert(text_indices, insert_at, short_text_indices)
        for text_hashes in np.split(hashes, find_runs(text_indices)[0]):
            text_hashes.sort()
        unique_indices, _ = find_runs(text_indices, hashes)
        return hashes[unique_indices], np.bincount(
            text_indices[unique_indices], minlength=len(self.counts)
        )
