"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Sets are grouped into size bands, within which a Jaccard threshold bounds the Hamming distance between similar
sets. Each band's hash domain is split into enough partitions that at least one must contain few differences.
Partitions are subdivided into cells, and a signature is a set's projection onto all but a few of a partition's
cells. Enumerating every combination of cells guarantees that one excludes all the differences.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from daybook.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    segment_sums,
)

# Using more partitions than the minimum lets a set drop its most frequent signatures.
_PARTITION_FACTOR = 1.2
_EXTRA_PARTITIONS = 16
_MIN_BAND_SIZE = 16


class Signatures(NamedTuple):
    """Parallel arrays of each signature's hash, set index, ``upper`` flag and ``spare`` count.

    ``upper`` marks signatures from the band above the set's own. A set can drop its last ``spare`` signatures
    in a band, under any ordering common to all sets, and still share a signature with every similar set.
    """

    hashes: np.ndarray
    sets: np.ndarray
    upper: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a similarity of at least ``percent``; each signature omits ``omitted`` of ``cells`` cells."""

    percent: int = 80
    cells: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 <= self.omitted < self.cells):
            raise ValueError(
                "the similarity must be 1 to 100 percent, and a signature must keep a cell"
            )

    def sign(self, elements: np.ndarray, sizes: np.ndarray) -> Signatures:
        """Compute signatures for sets of 64-bit hashes concatenated in ``elements``. Empty sets have no signatures."""
        set_indices, is_upper, band_limits = self._bands(sizes)
        min_partitions = (self._most_differences(band_limits, band_limits) + 1) / (
            self.omitted + 1
        )
        partition_counts = (
            np.ceil(min_partitions * _PARTITION_FACTOR).astype(np.int64)
            + _EXTRA_PARTITIONS
        )
        offsets = lengths_to_offsets(partition_counts)
        entry_by_partition = parent_indices(partition_counts)

        entry_elements = elements[
            concat_ranges(lengths_to_offsets(sizes)[set_indices], sizes[set_indices])
        ]
        cell_indices = (entry_elements >> np.uint64(33)).astype(np.int64) * np.repeat(
            partition_counts * self.cells, sizes[set_indices]
        ) >> 31
        cell_sums = np.zeros((offsets[-1], self.cells), np.uint64)
        np.add.at(
            cell_sums.reshape(-1),
            np.repeat(offsets[:-1] * self.cells, sizes[set_indices]) + cell_indices,
            entry_elements,
        )

        cell_subsets = list(combinations(range(self.cells), self.cells - self.omitted))
        projections = np.stack(
            [sum(cell_sums[:, cell] for cell in subset) for subset in cell_subsets]
        )
        is_nonempty = projections != 0
        spare_counts = self._spare(
            is_nonempty,
            offsets,
            self._most_differences(sizes[set_indices], band_limits),
        )
        # Unrelated sets share empty projections, so use them only if the non-empty ones cannot guarantee a match.
        subset_indices, partition_indices = np.nonzero(
            is_nonempty | (spare_counts < 0)[entry_by_partition]
        )
        entry_indices = entry_by_partition[partition_indices]
        salts = (
            (band_limits[entry_indices] << 32)
            + (partition_indices - offsets[entry_indices]) * len(cell_subsets)
            + subset_indices
        )
        hashes = mix64(
            projections[subset_indices, partition_indices] + salts.astype(np.uint64)
        )
        return Signatures(
            hashes,
            set_indices[entry_indices],
            is_upper[entry_indices],
            np.maximum(spare_counts, 0)[entry_indices],
        )

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each set to its size band, and to the next if a match could be there. Bands are keyed by max size."""
        max_match_sizes = sizes * 100 // self.percent
        band_limits = [_MIN_BAND_SIZE]
        while band_limits[-1] < max_match_sizes.max(initial=0):
            band_limits.append(
                math.ceil(band_limits[-1] * max(100 / self.percent, 1.25) ** 2)
            )
        own_bands = np.searchsorted(band_limits, sizes)
        max_bands = np.searchsorted(band_limits, max_match_sizes)
        nonempty_sets = np.flatnonzero(sizes)
        upper_sets = np.flatnonzero(max_bands > own_bands)
        is_upper = np.arange(len(nonempty_sets) + len(upper_sets)) >= len(nonempty_sets)
        return (
            np.concatenate([nonempty_sets, upper_sets]),
            is_upper,
            np.array(band_limits)[
                np.concatenate([own_bands[nonempty_sets], max_bands[upper_sets]])
            ],
        )

    def _most_differences(
        self, sizes: np.ndarray, band_limits: np.ndarray
    ) -> np.ndarray:
        max_match_sizes = np.minimum(sizes * 100 // self.percent, band_limits)
        return (sizes + max_match_sizes) * (100 - self.percent) // (100 + self.percent)

    def _spare(
        self, is_nonempty: np.ndarray, offsets: np.ndarray, max_differences: np.ndarray
    ) -> np.ndarray:
        """Count the non-empty signatures that can be dropped while guaranteeing a match within ``max_differences``."""
        # Changing every signature of a partition requires differences in at least ``omitted`` + 1 cells.
        required_differences = segment_sums(
            is_nonempty.any(axis=0) + self.omitted * is_nonempty.all(axis=0), offsets
        )
        # A single difference changes only the signatures that include its cell.
        max_changed = max_differences * math.comb(self.cells - 1, self.omitted)
        return np.maximum(
            (required_differences - max_differences - 1) // max(self.omitted, 1),
            segment_sums(is_nonempty.sum(axis=0), offsets) - max_changed - 1,
        )
