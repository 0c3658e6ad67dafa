"""Best-two-fit bin packing (Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991).

Operates on a histogram of item lengths. Each bin pattern is repeated while enough items remain, which produces
the same bins as filling them one at a time, with a running time that depends only on the bin capacity.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np


def generate_bin_patterns(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[n]`` items of each length ``n`` from 1 to the bin capacity, ``len(counts) - 1``.

    Yields each bin pattern (item counts by length) and the number of bins that use it.
    """
    remaining_counts = np.array(counts, np.int64)
    while remaining_counts[1:].any():
        lengths, replaced_length = fill_bin(remaining_counts)
        pattern = Counter(lengths)
        bin_count = min(
            (int(remaining_counts[length]) - (length == replaced_length)) // item_count
            for length, item_count in pattern.items()
        )
        for length, item_count in pattern.items():
            remaining_counts[length] -= bin_count * item_count
        yield pattern, bin_count


def fill_bin(counts: np.ndarray) -> tuple[list[int], int | None]:
    """Fill the next bin greedily with the longest items that fit, then try one swap.

    If the bin has multiple items, the smallest is replaced by the best-fitting pair of remaining items, provided
    that this leaves less free space. Returns the item lengths in the bin and the replaced length, if any.
    """
    remaining_counts = counts.copy()
    free_space = len(counts) - 1
    lengths = []
    while len(candidates := np.flatnonzero(remaining_counts[1 : free_space + 1])):
        lengths.append(int(candidates[-1]) + 1)
        remaining_counts[lengths[-1]] -= 1
        free_space -= lengths[-1]
    if (
        free_space
        and len(lengths) > 1
        and sum(pair := _find_best_fit_pair(remaining_counts, free_space + lengths[-1]))
        > lengths[-1]
    ):
        return lengths[:-1] + pair, lengths[-1]
    return lengths, None


def _find_best_fit_pair(counts: np.ndarray, capacity: int) -> list[int]:
    """Return the pair with the largest sum within ``capacity``. Ties favor the most even pair, to save small items."""
    available_lengths = np.flatnonzero(counts[1:]) + 1
    smaller = available_lengths[2 * available_lengths <= capacity][::-1]
    larger = available_lengths[
        np.searchsorted(available_lengths, capacity - smaller, "right") - 1
    ]
    totals = np.where((larger > smaller) | (counts[smaller] > 1), smaller + larger, 0)
    return (
        [int(larger[totals.argmax()]), int(smaller[totals.argmax()])]
        if totals.any()
        else []
    )
