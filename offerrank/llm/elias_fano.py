"""Compressed integer sequences that support vectorised random access without decompression.

Each sequence is stored as a single array of 64-bit words, so it can be memory-mapped. The encoding of
monotone sequences follows Vigna, "Quasi-succinct indices" (2013).
"""

import numpy as np

from offerrank.llm.arrays import run_offsets

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    (np.arange(256)[:, None] >> np.arange(8) & 1) == 0, axis=1, kind="stable"
)


class PackedInts:
    """A bit-packed integer array whose fixed bit width is determined by the range of its values."""

    def __init__(self, words: np.ndarray):
        self._floor, self._width = words[:2].view(np.int64).tolist()
        self._bits = words[2:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        base = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - base).bit_length()
        offsets = np.arange(len(values)) * width
        deltas = (values - base).view(np.uint64)
        shifts = (offsets & 63).view(np.uint64)
        bits = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(bits, offsets >> 6, deltas << shifts)
        np.add.at(bits[1:], offsets >> 6, deltas >> 64 - shifts)
        return np.concatenate([np.array([base, width]).view(np.uint64), bits])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        offsets = places * self._width
        word_indices = offsets >> 6
        shifts = (offsets & 63).view(np.uint64)
        aligned_bits = (
            self._bits[word_indices] >> shifts
            | self._bits[word_indices + 1] << 64 - shifts
        )
        return (aligned_bits.view(np.int64) & (1 << self._width) - 1) + self._floor


class EliasFano:
    """A non-decreasing sequence of non-negative integers, encoded in about 2 + log2(mean gap) bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded as the number of zeros before
    the value's set bit in a bit vector, so values with equal high bits lie between two consecutive zeros.
    """

    def __init__(self, words: np.ndarray):
        self._low_bits, self._top, n_high_words = words[:3].view(np.int64).tolist()
        self._high = words[3 : 3 + n_high_words]
        self._low = PackedInts(words[3 + n_high_words :])
        self._ones_before = run_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(n_high_words + 1) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        n_low_bits = max(0, (max_value // max(len(values), 1)).bit_length() - 1)
        max_high = max_value >> n_low_bits
        # Reserve one leading zero and two more after the last value.
        bit_vector = np.zeros((max_high + len(values) + 3 + 63) // 64 * 64, bool)
        bit_vector[(values >> n_low_bits) + np.arange(1, len(values) + 1)] = True
        high_words = np.packbits(bit_vector, bitorder="little").view(np.uint64)
        header = np.array([n_low_bits, max_high, len(high_words)], np.uint64)
        return np.concatenate(
            [header, high_words, PackedInts.encode(values & (1 << n_low_bits) - 1)]
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (
            self._select(places, ones=True) - places - 1
        ) << self._low_bits | self._low[places]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        highs = np.minimum(targets >> self._low_bits, self._top + 1)
        lows = targets & (1 << self._low_bits) - 1
        begin, end = (
            self._select(ranks, ones=False) - ranks for ranks in (highs, highs + 1)
        )
        # Binary search on the low bits, removing each target from the active set once its search ends.
        active = np.flatnonzero(begin < end)
        first = begin[active]
        size = (end - begin)[active]
        keys = lows[active]
        while len(active):
            half = size >> 1
            is_below = self._low[first + half] < keys
            first = first + is_below * (half + 1)
            size = size - is_below >> 1
            begin[active] = first
            pending = np.flatnonzero(size)
            active = active[pending]
            first = first[pending]
            size = size[pending]
            keys = keys[pending]
        return begin, (begin < end) & (self._low[begin] == lows)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the set bits (unset bits if `ones` is false) with the given zero-based `ranks`."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._high[word_indices] if ones else ~self._high[word_indices]
        local_ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(words & (1 << half_width) - 1)
            in_upper_half = local_ranks >= lower_popcount
            shift = in_upper_half * np.uint8(half_width)
            local_ranks -= lower_popcount * in_upper_half
            offsets += shift
            words >>= shift
        return (
            64 * word_indices
            + offsets
            + _SET_BIT_POSITIONS[words.astype(np.uint8), local_ranks]
        )
