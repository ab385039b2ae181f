"""Helpers for ragged NumPy arrays, stored as flat values plus ``offsets`` (each row's start and the last row's end)."""

import numpy as np
import pyarrow as pa

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, given by start and size, into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(sizes)
    range_indices = offsets_to_row_indices(offsets)
    return (
        range_indices,
        np.arange(len(range_indices)) + (starts - offsets[:-1])[range_indices],
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(
        (len(is_nonempty), *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def factorize(*columns: np.ndarray) -> np.ndarray:
    """Encode each distinct combination of 32-bit integers as an integer code, in order of first appearance."""
    packed = np.stack(columns, axis=1, dtype=np.int32, casting="same_kind")
    keys = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(packed), [None, pa.py_buffer(packed.ravel())]
    )
    return keys.dictionary_encode().indices.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
