"""Weighted shingle sets and their DartMinHash signatures, vectorized over batches of texts.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element's hash seeds
random points ("darts") in a (weight, rank) plane, at a density of one per unit area. A dart hits a set
if it lies within the set's weight for that element. Each dart is assigned to one signature
coordinate, which keeps the hit with the lowest rank. Two sets then match in a coordinate with
probability equal to their weighted Jaccard similarity.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from offerrank.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    mix,
    run_offsets,
    run_indices,
    run_sums,
)
from offerrank.llm.words import TokenizedTexts, non_blanks

# Inverse CDF table for sampling Poisson(1), indexed by 16 random bits.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """Sets stored as runs of distinct 64-bit `elements` with positive `weights`; `lengths` holds each set's size."""

    elements: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[str], shingle_size: int) -> "WeightedSets":
        """Build count-weighted sets of lowercased word shingles. A text under `shingle_size` words forms one shingle."""
        words = TokenizedTexts(texts, non_blanks())
        # Zero-pad each text so that a short text's shingle cannot extend into the next one.
        offsets = run_offsets(words.per_text + shingle_size)
        padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded[concat_ranges(offsets[:-1], words.per_text)] = words.hashes()
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(shingle_size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + offsets[-1]]
            )

        counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
        shingles = mix(rolling_hashes[concat_ranges(offsets[:-1], counts)])
        text_idx = run_indices(counts)
        codes, uniques = pd.factorize(_child_hashes(shingles, text_idx))
        unique_idx = np.empty(len(uniques), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        return cls(
            shingles[unique_idx],
            np.bincount(codes),
            np.bincount(text_idx[unique_idx], minlength=len(texts)),
        )

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return run_sums(self.weights, self.lengths)

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit values per set. Equal sets have equal digests."""
        weights = self.weights.astype(np.uint64)
        return run_sums(
            np.column_stack([self.elements * weights, mix(self.elements) * weights]),
            self.lengths,
        )

    def units(self) -> np.ndarray:
        """Return one hash per unit of integer weight, reducing weighted Jaccard similarity to the unweighted case."""
        return _child_hashes(
            np.repeat(self.elements, self.weights), concat_ranges(0, self.weights)
        )

    def similarities(self, other: "WeightedSets") -> np.ndarray:
        """Return the weighted Jaccard similarity of each pair of corresponding sets, or 0 if both are empty."""
        index = pd.Index(_child_hashes(self.elements, run_indices(self.lengths)))
        matches = index.get_indexer(
            _child_hashes(other.elements, run_indices(other.lengths))
        )
        # Unmatched elements get index -1, which selects the appended zero weight.
        intersection = run_sums(
            np.minimum(np.append(self.weights, 0)[matches], other.weights),
            other.lengths,
        )
        union = self.totals() + other.totals() - intersection
        return np.divide(intersection, union, out=np.zeros(len(union)), where=union > 0)

    def signatures(self, n_hashes: int, seed: int = 0) -> np.ndarray:
        """Return each set's minimum dart rank in each of `n_hashes` coordinates, or infinity for an empty set.

        Ranks are random real numbers, so a rank identifies its dart. The cost is linear in the set size,
        plus the number of darts needed to fill every coordinate.
        """
        ranks = np.full((len(self.lengths), n_hashes), np.inf)
        target_hits = n_hashes * (math.log(n_hashes) + 2)
        while (incomplete := (self.lengths > 0) & np.isinf(ranks).any(axis=1)).any():
            mask = np.repeat(incomplete, self.lengths)
            set_idx = run_indices(self.lengths)[mask]
            element_hashes = self.elements[mask] ^ np.uint64(seed)
            element_idx, hit_ranks, random_bits = _generate_darts(
                element_hashes, self.weights[mask], target_hits / self.totals()[set_idx]
            )
            np.minimum.at(
                ranks.reshape(-1),
                set_idx[element_idx] * n_hashes + (random_bits * n_hashes >> 32),
                hit_ranks,
            )
            target_hits *= 2
        return ranks


def _child_hashes(hashes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return mix(hashes + (indices + 1).view(np.uint64) * GOLDEN_GAMMA)


def _generate_darts(
    element_hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and 32 random bits of each dart within its element's weight and rank limit.

    Each element's plane is split into strips of doubling width, and each strip into unit-area cells,
    so the cost of an element is only logarithmic in its weight.
    """
    n_strips = np.ceil(np.log2(1.0 + weights)).astype(np.int64)
    element_idx = run_indices(n_strips)
    strip_no = concat_ranges(0, n_strips)
    width = np.exp2(strip_no)
    coverage = (weights[element_idx] + 1) / width - 1
    height = rank_limits[element_idx] * width

    n_cells = np.ceil(height).astype(np.int64)
    strip_idx = run_indices(n_cells)
    cell_no = concat_ranges(0, n_cells)
    cell_hashes = _child_hashes(
        _child_hashes(element_hashes[element_idx], strip_no)[strip_idx], cell_no
    )

    n_darts = _POISSON_LOOKUP[cell_hashes >> np.uint64(48)]
    cell_idx = run_indices(n_darts)
    dart_hashes = _child_hashes(cell_hashes[cell_idx], concat_ranges(0, n_darts))
    strip_idx = strip_idx[cell_idx]
    random_bits = mix(dart_hashes)
    rank_pos = cell_no[cell_idx] + dart_hashes / 2.0**64
    weight_pos = random_bits / 2.0**64

    hits = np.flatnonzero(
        (weight_pos < coverage[strip_idx]) & (rank_pos < height[strip_idx])
    )
    strip_idx = strip_idx[hits]
    return (
        element_idx[strip_idx],
        rank_pos[hits] / width[strip_idx],
        random_bits[hits].view(np.int64) & 0xFFFFFFFF,
    )


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per set and band. Keys match when all coordinates in the band match."""
    coordinate_hashes = _child_hashes(
        signatures.view(np.uint64), np.arange(signatures.shape[1])
    )
    return (
        coordinate_hashes.reshape(
            len(signatures), n_bands, signatures.shape[1] // n_bands
        )
        .sum(axis=2)
        .view(np.int64)
    )
