"""Vectorized XXH64 over byte ranges. The overhead of one library call per word would exceed the hashing cost."""

from __future__ import annotations

import numpy as np
import xxhash

from tillbook.llm.arrays import lengths_to_offsets, slice_bytes

# Primes and stripe length from the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _hash_short(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), seed + length, np.uint64) + _P5
    offset = 0
    while offset < length:
        lane = lanes[offset:][starts]
        if length - offset >= 8:
            state = (
                _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27) * _P1 + _P4
            )
            offset = offset + 8
        elif length - offset >= 4:
            state = _rotate_left(state ^ (lane & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
            offset = offset + 4
        else:
            state = _rotate_left(state ^ (lane & 0xFF) * _P5, 11) * _P1
            offset = offset + 1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the unsigned hash of each byte range. Short ranges are batched by length; long ones use ``xxhash``."""
    lengths = np.minimum(stops - starts, _STRIPE_BYTES).astype(np.uint8)
    group_sizes = np.bincount(lengths, minlength=_STRIPE_BYTES + 1)
    *short_groups, long_group = np.split(
        np.argsort(lengths, kind="stable"), lengths_to_offsets(group_sizes)[1:-1]
    )
    hashes = np.empty(len(starts), np.uint64)
    lanes = sliding_uint64(data)
    for length, indices in enumerate(short_groups):
        if len(indices):
            hashes[indices] = _hash_short(lanes, starts[indices], length, seed)
    digests = [
        xxhash.xxh64_intdigest(item, seed)
        for item in slice_bytes(data, starts[long_group], stops[long_group])
    ]
    hashes[long_group] = np.array(digests, np.uint64)
    return hashes
