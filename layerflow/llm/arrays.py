"""Vectorized NumPy helpers for processing batches of texts within a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LIMB_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_LIMB_BYTES + 1)], np.uint64
)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte array and value offsets for non-null strings or binaries."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting the values at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the values' bytes, split at the given element offsets."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def read_limbs(data: np.ndarray, dtype: str, padding: int = 0) -> np.ndarray:
    """Read an eight-byte integer at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(padding + _LIMB_BYTES, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers in place. The mapping is bijective."""
    for multiplier in MIX_MULTIPLIERS:
        values ^= values >> np.uint64(31)
        values *= multiplier
    values ^= values >> np.uint64(29)
    return values


def hash_multiplier(seed: int) -> np.uint64:
    """Return a distinct odd 64-bit multiplier for each seed."""
    return np.uint64(pow(int(GOLDEN_GAMMA), seed, 2**64))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lanes: int
) -> np.ndarray:
    """Compute independent 64-bit hashes of each non-empty slice of ``data``, one row per lane."""
    hashes = np.zeros((lanes, len(starts)), np.uint64)
    if not len(starts):
        return hashes
    counts = (ends - starts + _LIMB_BYTES - 1) // _LIMB_BYTES
    offsets = sizes_to_offsets(counts)
    positions = np.arange(offsets[-1]) * _LIMB_BYTES + np.repeat(
        starts - offsets[:-1] * _LIMB_BYTES, counts
    )
    # The remaining byte counts encode both each limb's position and the slice length.
    remaining = np.repeat(ends, counts) - positions
    limbs = (
        read_limbs(data, "<u8")[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining, _LIMB_BYTES)]
    )
    for lane in range(lanes):
        salt = (remaining * lanes + lane).view(np.uint64) * GOLDEN_GAMMA
        hashes[lane] = np.add.reduceat(mix64(limbs ^ salt), offsets[:-1])
    return hashes


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Aggregate each sliding window of ``width`` values by repeatedly doubling the window size.

    ``combine`` takes the aggregates of two possibly overlapping windows and their union's width.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        values = combine(values[:-step], values[step:], current_width)
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a well-mixed hash of each sliding window of ``width`` 64-bit values."""
    return reduce_windows(
        values, width, lambda left, right, n: mix64(left * hash_multiplier(n) + right)
    )


def hash_words(texts: pa.ChunkedArray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, one row per lane, and each text's offsets into them."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_space(data)
    boundary = np.ones(len(data) + 1, bool)
    boundary[1:-1] = in_word[1:] != in_word[:-1]
    boundary[offsets] = True
    starts = np.flatnonzero(in_word & boundary[:-1])
    ends = np.flatnonzero(in_word & boundary[1:]) + 1
    return hash_slices(data, starts, ends, lanes), np.searchsorted(starts, offsets)
