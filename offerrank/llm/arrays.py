"""NumPy helpers for hashing and for ragged arrays, stored flat with one contiguous run of values per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio. It is odd, and its multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(values, run_offsets(lengths)[:-1][non_empty])
    return sums


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most `max_size`. An oversized row gets its own slice."""
    offsets, start = run_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by the given columns of integers below 2^31.

    Packing the row index into the sort key is several times faster than `numpy.lexsort`.
    Each pass packs as many columns as fit, starting from the last.
    """
    order = row_indices = np.arange(len(columns[0]))
    row_bits = len(row_indices).bit_length()
    remaining = [
        (column, int(column.max(initial=0)).bit_length()) for column in columns
    ]
    while remaining:
        keys = np.zeros_like(row_indices)
        used_bits = row_bits
        while remaining and used_bits + remaining[-1][1] < 64:
            column, bits = remaining.pop()
            keys = keys | column << used_bits
            used_bits = used_bits + bits
        order = order[np.sort(keys[order] | row_indices) & (1 << row_bits) - 1]
    return order


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)
