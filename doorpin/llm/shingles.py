"""Weighted word shingle sets and exact weighted Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorpin.llm.arrays import (
    counts_to_offsets,
    combine,
    explode_indices,
    parent_indices,
    find_runs,
    rolling_reduce,
    find_window_starts,
)
from doorpin.llm.words import hash_strings, split_words

_MATRIX_CELLS = 1 << 21


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all lowercased word shingles, and per-text offsets. Short texts are padded to one shingle."""
    words = split_words(pc.utf8_lower(texts))
    pad_counts = np.maximum(shingle_size - np.diff(words.bounds), 0)
    padded_hashes = np.insert(
        hash_strings(words.strings), np.repeat(words.bounds[1:], pad_counts), 0
    )
    text_indices, starts = find_window_starts(
        words.bounds + counts_to_offsets(pad_counts), shingle_size
    )
    return rolling_reduce(padded_hashes, shingle_size)[starts], counts_to_offsets(
        np.bincount(text_indices)
    )


def shingle_weight(counts: np.ndarray) -> np.ndarray:
    """Return sublinear term frequency weights, so a frequently repeated line cannot dominate a text."""
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


def build_weighted_sets(
    shingles: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and weight of each distinct shingle in each text."""
    text_indices = parent_indices(np.diff(bounds))
    keys = combine(shingles, text_indices)
    order = np.argsort(keys)
    run_starts, counts = find_runs(keys[order])
    return (
        text_indices[order[run_starts]],
        shingles[order[run_starts]],
        shingle_weight(counts),
    )


def weighted_jaccard_similarities(
    fingerprints: np.ndarray, shingle_counts: np.ndarray
) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarities of a few texts from their concatenated 32-bit shingle hashes.

    Each occurrence of a shingle in a text is treated as a separate element with its marginal weight. The sum of
    minimum weights then reduces to a matrix product over the elements shared by multiple texts.
    """
    keys = np.sort(fingerprints.astype(np.int64) << 32 | parent_indices(shingle_counts))
    text_indices, (_, occurrence) = keys & 0xFFFFFFFF, explode_indices(
        find_runs(keys)[1]
    )
    marginal_weights = np.diff(shingle_weight(np.arange(occurrence.max() + 2)))[
        occurrence
    ]
    total_weights = np.bincount(text_indices, marginal_weights)

    elements = keys - text_indices + occurrence
    order = np.argsort(elements, kind="stable")
    _, doc_freqs = find_runs(elements[order])
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    columns = parent_indices(doc_freqs[doc_freqs > 1])
    intersection = np.diag(total_weights)
    chunk_width = max(_MATRIX_CELLS // len(shingle_counts), 1)
    for start, count in zip(*find_runs(columns // chunk_width)):
        entry_indices = order[start : start + count]
        chunk_columns = columns[start : start + count] % chunk_width
        matrix = np.zeros((len(shingle_counts), chunk_columns[-1] + 1))
        matrix[text_indices[entry_indices], chunk_columns] = marginal_weights[
            entry_indices
        ]
        shared_weights = matrix @ (matrix > 0).T.astype(float)
        intersection += shared_weights - np.diag(shared_weights.diagonal())
    return intersection / (total_weights[:, None] + total_weights - intersection)
