"""Vectorized hashing and index arithmetic on NumPy arrays."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range ``data[start:end]``, in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    key = mix64(np.array([seed + 1], np.uint64) * _GOLDEN_GAMMA)
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ key
    )
    hashes += lengths.astype(np.uint64) * _GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    chunk_ids = concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    offsets = starts[span_ids] + 8 * chunk_ids
    chunks = (
        uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(chunks ^ mix64(chunk_ids.astype(np.uint64) + key))
    )
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window ``hashes[i:i + width]``."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full sliding window ``values[i:i + width]``."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to a group ID for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal key tuples."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign group IDs to the distinct key tuples in sorted order.

    Return one representative index per group, and the group ID of each element.
    """
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    is_run_start = run_start_mask(*(key[order] for key in keys))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], group_ids


def group_minima(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum of the 64-bit ``values`` per group, given zero-based ``group_ids``."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def hash_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal-width buckets, preserving sort order."""
    return ((hashes >> 32) * np.asarray(num_buckets, np.uint64) >> 32).astype(np.int64)


def _doubling_steps(width: int) -> list[int]:
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
