"""NumPy and Arrow helpers for ragged arrays: variable-length texts or lists stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 * 1024 * 1024


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, and the count of each pair."""
    right_bits = int(right.max(initial=0)).bit_length()
    # 32-bit integers sort twice as fast as 64-bit ones.
    dtype = (
        np.uint32
        if int(left.max(initial=0)).bit_length() + right_bits < 32
        else np.uint64
    )
    pairs, counts = np.unique(
        (left.astype(dtype) << right_bits) | right.astype(dtype), return_counts=True
    )
    return (
        (pairs >> right_bits).astype(np.int64),
        (pairs & (1 << right_bits) - 1).astype(np.int64),
        counts,
    )


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit hashes and their original indices. The low bits are dropped for the index, which breaks ties."""
    index_mask = np.uint64((1 << max(len(hashes).bit_length(), 24)) - 1)
    packed = np.sort((hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64))
    return packed & ~index_mask, (packed & index_mask).astype(np.int64)


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the position of each index in the permutation."""
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(items: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    items = combine_chunks(items.cast(pa.large_binary())).fill_null(b"")
    if not len(items):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = items.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(items) + 1, 8 * items.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each element holds the bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_matrix_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a single binary value."""
    return to_binary_array(matrix, matrix.shape[1] * np.arange(len(matrix) + 1)).cast(
        pa.binary()
    )


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the UTF-8 bytes between consecutive offsets."""
    return to_binary_array(data, offsets).view(pa.large_string())


def distinct(items: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct items in order of first appearance, and each item's index into them."""
    encoded = items.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `slice_bytes`, so memory use is independent of Spark's batch size."""
    _, offsets = flatten_bytes(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
