"""Word-level suffix arrays over batches of short texts."""

import numpy as np

from doorpin.llm.arrays import parent_indices, run_start_mask
from doorpin.llm.words import Words


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each suffix's longest common prefix length with its predecessor).

    The last symbol must be a unique sentinel. Uses prefix doubling, re-sorting only the suffixes that are still tied
    after each pass (Larsson and Sadakane, "Faster suffix sorting", 2007). The ranks from all passes are then used to
    compute each LCP as a sum of powers of two.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    rank_levels = []
    while len(tied):
        is_run_start = run_start_mask(keys)
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + (1 << len(rank_levels))]
        key_order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[key_order], keys[key_order]
        rank_levels.append(ranks.astype(np.int32))

    match_indices = np.flatnonzero(~run_start_mask(symbols[suffix_array]))
    left = suffix_array[match_indices - 1]
    right = suffix_array[match_indices]
    for level in reversed(range(len(rank_levels) - 1)):
        equal_indices = np.flatnonzero(
            rank_levels[level][left] == rank_levels[level][right]
        )
        left[equal_indices] += 1 << level
        right[equal_indices] += 1 << level
    lcp = np.zeros(size, np.int64)
    lcp[match_indices] = right - suffix_array[match_indices]
    return suffix_array, lcp


def find_longest_matches(
    words: Words, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each word position, return the length and source position of its longest match starting elsewhere.

    Matches do not cross text boundaries, and only texts with the same value in ``group_ids`` are compared. The length
    is the depth of the innermost LCP interval containing the suffix, and the source is its neighbour in that interval.
    """
    encoded_words = words.strings.dictionary_encode()
    text_indices = parent_indices(np.diff(words.bounds))
    positions = np.arange(len(text_indices)) + text_indices
    # A unique negative sentinel follows each text, so matches cannot cross text boundaries.
    symbols = -1 - np.arange(len(text_indices) + len(group_ids))
    symbols[positions] = (
        group_ids[text_indices] * len(encoded_words.dictionary)
        + encoded_words.indices.to_numpy()
    )
    word_indices = np.cumsum(symbols >= 0) - 1

    suffix_array, lcp_prev = build_suffix_array(symbols)
    lcp_next = np.roll(lcp_prev, -1)
    lengths = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(lcp_prev, lcp_next)
    sources[suffix_array] = np.where(
        lcp_prev >= lcp_next, np.roll(suffix_array, 1), np.roll(suffix_array, -1)
    )
    return lengths[positions], word_indices[sources[positions]]
