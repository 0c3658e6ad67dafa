"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a weight-by-rank plane containing random points ("darts") at a density of one per unit area. Dart
positions are derived only from hashes, so they are the same for all sets. A dart hits a set if it lies below the
set's weight for that element. Each dart maps to one signature coordinate, which stores the minimum rank of its hits.
Two sets therefore agree in a coordinate with a probability equal to their weighted Jaccard similarity.

Only the lowest-ranked darts are generated: about ``k ln k`` for ``k`` coordinates, and at least one per
element. Hashing every element for every coordinate would cost ``k`` per element.
"""

import math

import numpy as np

from doorpin.llm.arrays import GOLDEN_GAMMA, combine, explode_indices, mix64

# Poisson CDF of the number of darts in a unit cell, scaled to the range of 53-bit hashes.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)]) * 2**53
).astype(np.uint64)
_LAYER_BITS = 20
_EMPTY_RANK = np.iinfo(np.uint64).max


def compute_signatures(
    set_ids: np.ndarray, element_hashes: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` coordinates for each weighted set from its element hashes and positive weights.

    ``set_ids`` holds each element's zero-based set index, and no set may be empty. Signatures store dart ranks,
    which are precise enough to identify the darts.
    """
    total_weights = np.bincount(set_ids, weights)
    layers_per_pass = np.ceil(size * (math.log(size) + 2) / total_weights).astype(
        np.int64
    )
    min_ranks = np.full((len(total_weights), size), _EMPTY_RANK, np.uint64)

    # Split each plane into strips one unit of weight wide; the weight may cover only part of the last strip.
    element_idx, strip_idx = explode_indices(np.ceil(weights).astype(np.int64))
    set_ids = set_ids[element_idx]
    strip_hashes = combine(element_hashes[element_idx], strip_idx)
    coverage = weights[element_idx] - strip_idx
    passes = 0
    while len(set_ids):
        strip_idx, layers = explode_indices(layers_per_pass[set_ids])
        layers += (passes * layers_per_pass[set_ids])[strip_idx]
        cell_idx, weight_offsets, coordinates, ranks = _generate_darts(
            strip_hashes[strip_idx], layers.astype(np.uint64)
        )
        strip_idx = strip_idx[cell_idx]
        ranks[weight_offsets >= coverage[strip_idx]] = _EMPTY_RANK
        np.minimum.at(
            min_ranks.ravel(),
            set_ids[strip_idx] * size + (coordinates * size >> 32),
            ranks,
        )

        incomplete = (min_ranks == _EMPTY_RANK).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        strip_hashes = strip_hashes[incomplete]
        coverage = coverage[incomplete]
        passes += 1
    return min_ranks


def _generate_darts(
    strip_hashes: np.ndarray, layers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the cell index, weight offset, 32-bit coordinate hash and rank of each dart in the given unit cells."""
    cell_hashes = combine(strip_hashes, layers)
    cell_idx, dart_idx = explode_indices(
        np.searchsorted(_POISSON_CDF, cell_hashes >> 11)
    )
    dart_hashes = combine(cell_hashes[cell_idx], dart_idx)
    ranks = (
        layers[cell_idx] << 64 - _LAYER_BITS
        | mix64(dart_hashes + GOLDEN_GAMMA) >> _LAYER_BITS
    )
    return (
        cell_idx,
        (dart_hashes >> 32).view(np.int64) * 2.0**-32,
        (dart_hashes & 0xFFFFFFFF).view(np.int64),
        ranks,
    )


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Two sets get the same key if they agree in all coordinates of that band."""
    coordinate_hashes = combine(signatures, np.arange(signatures.shape[1]))
    return coordinate_hashes.reshape(len(signatures), bands, -1).sum(axis=2)
