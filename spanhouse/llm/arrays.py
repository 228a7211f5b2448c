"""Small NumPy utilities shared by several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer, and its increment, which serves as a hash base.
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_BASE = 0x9E3779B97F4A7C15


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For integers, sorting is faster than NumPy's hash table."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_start], max_stops[np.roll(is_start, -1)]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()).astype(
        np.int64
    )


def hash_keys(*keys: np.ndarray) -> np.ndarray:
    """Compute a well-distributed unsigned hash of one or more 64-bit keys."""
    state = np.uint64(_BASE)
    for key in keys:
        state = state + key.view(np.uint64)
        state ^= state >> 30
        state *= _FIRST
        state ^= state >> 27
        state *= _SECOND
        state ^= state >> 31
    return state


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash, modulo 2**64, of each window of ``width`` unsigned hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(num_windows, pow(_BASE, -1, 1 << 64), np.uint64).cumprod()
    return (
        prefix_sums[width : width + num_windows] - prefix_sums[:num_windows]
    ) * inverse_powers
