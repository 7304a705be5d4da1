"""NumPy utilities for ragged arrays and hashing, shared by the batch kernels."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective and well distributed."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of `values` independently of the others. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, stop) into a single array."""
    lengths = stops - starts
    shifts = np.repeat(stops - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all rows into slices whose total weight, excluding the last row of each, is below `limit`."""
    starts = np.flatnonzero(
        differs_from_previous(lengths_to_offsets(weights)[:-1] // limit)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray, limit: int = 2**19
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (range index, value) pairs in chunks of about `limit`. Reversed ranges are treated as empty."""
    stops = np.maximum(starts, stops)
    for chunk in slices_by_weight(stops - starts, limit):
        yield np.repeat(
            np.arange(chunk.start, chunk.stop), stops[chunk] - starts[chunk]
        ), concat_ranges(starts[chunk], stops[chunk])


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted `keys`, returning a mask of the `queries` found and their indices in `keys`."""
    if not len(keys):
        return np.zeros(len(queries), bool), np.zeros(0, np.intp)
    indices = keys.searchsorted(queries)
    found = keys.take(indices, mode="clip") == queries
    return found, indices[found]


def time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Arrange sequences in time-major order for batch processing: all first items, then all second items, and so on.

    Returns the item indices in that order and one slice of them per time step. Sequences are sorted by descending
    length, so those active at each step are a prefix of those active at the previous step.
    """
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    indices = starts[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    return indices, [
        slice(start, stop)
        for start, stop in pairwise(lengths_to_offsets(batch_sizes).tolist())
    ]
