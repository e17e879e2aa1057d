"""Pigeonhole filtering for set similarity joins, based on partitioning the token universe.

Follows Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins"
(2015). Sets in the same size band have their tokens hashed into the same number of segments. An
exact probe finds the sets that are identical in a segment, and counts as one unit of the probe
budget. Also probing the segment's one-deletion neighbourhood finds sets that differ by one token,
and counts as a second unit. A set that no probe finds differs by at least one token per unit, so a
budget of the maximum allowed difference plus one finds every match, however it is allocated.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stowline.llm.arrays import (
    counts_to_offsets,
    run_indices,
    positions_within_runs,
    sum_runs,
)
from stowline.llm.shingles import splitmix64_mix


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if their ``width``-word shingle sets reach a Jaccard index of ``percent``."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                "The percentage must be from 1 to 100, and shingles need a word"
            )

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (overlap > 0) & (
            100 * overlap >= self.percent * (size + other_size - overlap)
        )

    def units(self, size: np.ndarray, max_match_size: np.ndarray) -> np.ndarray:
        """Return the probe budget: the maximum symmetric difference from any match, plus one."""
        return (100 - self.percent) * (size + max_match_size) // (
            100 + self.percent
        ) + 1

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return 100 * size // self.percent

    def band_tops(self) -> np.ndarray:
        """Return each band's maximum set size. Matching sets are in the same or adjacent bands."""
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, self.largest_partner(upper_bounds[-1]))
                + 1
            )
        return np.array(upper_bounds)


class Segments(NamedTuple):
    """Sets partitioned into segments. Two sets are compared in the smaller set's size band.

    Each set therefore has one *segmentation* for its own band, and another for the band below if it
    may have matches there. For each segmentation, ``sets`` holds the set index, ``lower`` whether it
    is for the band below, ``units`` the probe budget, and ``counts`` the number of segments. For
    each segment, ``sizes`` holds the token count and ``sums`` a hash of its band, position and
    content. ``tokens`` holds the concatenated tokens of all segments.
    """

    sets: np.ndarray
    lower: np.ndarray
    units: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    tokens: np.ndarray

    def whole_keys(self) -> np.ndarray:
        """Return the exact-match key of each segment."""
        return splitmix64_mix(self.sums)

    def deletion_keys(self) -> np.ndarray:
        """Return, for each token, the key of its segment with that token removed."""
        return splitmix64_mix(np.repeat(self.sums, self.sizes) - self.tokens)


def segment_sets(
    hashes: np.ndarray, sizes: np.ndarray, similarity: SimilaritySettings
) -> Segments:
    """Segment sets given as concatenated runs of ascending hashes. Empty sets are skipped."""
    upper_bounds = similarity.band_tops()
    bands = np.searchsorted(upper_bounds, sizes)
    may_match_lower_band = similarity.largest_partner(upper_bounds[bands - 1]) >= sizes
    set_idx, is_lower_band = np.nonzero(
        np.column_stack([sizes > 0, (sizes > 0) & may_match_lower_band])
    )
    set_sizes = sizes[set_idx]
    band_max = upper_bounds[bands[set_idx] - is_lower_band]
    budgets = similarity.units(
        set_sizes,
        np.where(is_lower_band, band_max, similarity.largest_partner(set_sizes)),
    )
    # Use 25% more segments than the probe budget so empty and very frequent ones can be skipped.
    segment_counts = (
        similarity.units(band_max, similarity.largest_partner(band_max)) * 5 // 4 + 1
    )

    tokens = hashes[
        np.repeat(counts_to_offsets(sizes)[set_idx], set_sizes)
        + positions_within_runs(set_sizes)
    ]
    segment_idx = (tokens >> 33).view(np.int64) * np.repeat(
        segment_counts, set_sizes
    ) >> 31
    segment_sizes = np.bincount(
        segment_idx + np.repeat(counts_to_offsets(segment_counts)[:-1], set_sizes),
        minlength=segment_counts.sum(),
    )
    band_salts = np.repeat(splitmix64_mix(band_max.view(np.uint64)), segment_counts)
    salts = splitmix64_mix(
        band_salts + positions_within_runs(segment_counts).view(np.uint64)
    )
    sums = sum_runs(tokens, counts_to_offsets(segment_sizes)) + salts
    return Segments(
        set_idx, is_lower_band, budgets, segment_counts, segment_sizes, sums, tokens
    )


def allocate_probe_budget(
    segments: Segments, exact_costs: np.ndarray, deletion_costs: np.ndarray
) -> np.ndarray:
    """Allocate each segmentation's budget at minimum cost. Return 0, 1 or 2 units per segment."""
    # A deletion probe requires the exact probe, so if it is cheaper, both take the mean cost.
    mean_costs = (exact_costs + deletion_costs) / 2
    unit_costs = np.column_stack(
        [np.minimum(exact_costs, mean_costs), np.maximum(deletion_costs, mean_costs)]
    )
    segmentation_idx = run_indices(2 * segments.counts)
    cost_order = np.lexsort([unit_costs.ravel(), segmentation_idx])
    selected_units = cost_order[
        positions_within_runs(2 * segments.counts) < segments.units[segmentation_idx]
    ]
    return np.bincount(selected_units // 2, minlength=len(exact_costs))


def shorten_keys(keys: np.ndarray, owners: int) -> np.ndarray:
    """Compress keys to an owner index plus 32 bits. Collisions only inflate frequency estimates."""
    return ((keys >> 33).view(np.int64) * owners >> 31) << 32 | keys.astype(np.uint32)
