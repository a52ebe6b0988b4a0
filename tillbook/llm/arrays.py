"""NumPy helpers for ragged arrays, stored as flat values plus ``offsets`` (each row's start, then the final end)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array with one list per row. ``offsets`` may be omitted for a matrix."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_row_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values`` as (codes, unique values). Hashing is faster here than sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False)


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def slice_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    """Return the bytes in each range. Ranges may overlap."""
    buffer = data.tobytes()
    return [buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
