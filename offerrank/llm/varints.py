"""Varint encoding (seven bits per byte) for sequences of small non-negative integers, to shrink token id shuffles."""

import numpy as np
import pyarrow as pa

from offerrank.llm.arrays import run_offsets

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split `values` into sequences of the given `lengths` and varint-encode each as one binary value."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    value_offsets = run_offsets(sizes)
    data = np.empty(value_offsets[-1], np.uint8)
    positions = value_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | _CONTINUATION_BIT
        pending = np.flatnonzero(values >= _CONTINUATION_BIT)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    data[value_offsets[1:] - 1] ^= _CONTINUATION_BIT
    row_offsets = pa.array(value_offsets[run_offsets(lengths)], pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, row_offsets.buffers()[1], pa.py_buffer(data)]
    )


def unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array without nulls into its flattened values and the number of values per row."""
    encoded = encoded.cast(pa.large_binary())
    row_offsets = np.frombuffer(encoded.buffers()[1], np.int64)[
        encoded.offset : encoded.offset + len(encoded) + 1
    ]
    data = np.frombuffer(encoded.buffers()[2] or b"", np.uint8)[
        row_offsets[0] : row_offsets[-1]
    ]
    last_byte_idx = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[last_byte_idx].astype(np.int64)
    sizes = np.diff(last_byte_idx, prepend=-1)
    pending = np.flatnonzero(sizes > 1)
    for i in range(1, sizes.max(initial=0)):
        values[pending] = (
            values[pending] << 7 | data[last_byte_idx[pending] - i] ^ _CONTINUATION_BIT
        )
        pending = pending[sizes[pending] > i + 1]
    return values, np.diff(np.searchsorted(last_byte_idx, row_offsets - row_offsets[0]))


def pack_pairs(
    left: np.ndarray, right: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Pack sequences of signed 63-bit integer pairs, using ZigZag encoding to keep small magnitudes short."""
    values = np.column_stack([left, right]).astype(np.int64).ravel()
    return pack((values << 1) ^ (values >> 63), 2 * lengths)


def unpack_pairs(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the output of `pack_pairs` into `(left, right, lengths)`."""
    zigzag, lengths = unpack(encoded)
    values = (zigzag >> 1) ^ -(zigzag & 1)
    return values[::2], values[1::2], lengths // 2
