"""Vectorized NumPy helpers for batches of texts concatenated into flat arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the hashes in ``first`` with the integers in ``second`` element-wise into order-sensitive hashes."""
    return mix64(first * GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flat array, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's parent list index, given the list sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position within that list, given the list sizes."""
    parents = parent_indices(counts)
    return parents, np.arange(len(parents)) - counts_to_offsets(counts)[parents]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of every run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def rolling_reduce(
    values: np.ndarray, width: int, reducer: Callable[..., np.ndarray] = combine
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by merging progressively wider subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def find_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent index and flat start offset of every window of ``width`` elements that fits within one list."""
    parents, positions = explode_indices(np.maximum(np.diff(offsets) - width + 1, 0))
    return parents, offsets[parents] + positions


def merge_spans(
    parents: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans with the same parent. Spans must use flat offsets and be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = run_start_mask(parents)
    is_span_start[1:] |= starts[1:] > running_max_end[:-1]
    return (
        parents[is_span_start],
        starts[is_span_start],
        running_max_end[np.roll(is_span_start, -1)],
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, group_count: int
) -> np.ndarray:
    """Return the integer sum of ``values`` for each of ``group_count`` groups."""
    return np.bincount(group_ids, values, group_count).astype(np.int64)


def build_span_lists(
    parents: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted flat spans into one ``SPANS_SCHEMA`` list per parent, relative to that parent's start offset."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[parents], ends - offsets[parents]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(parents, np.arange(len(offsets))).astype(np.int32), spans
    )
