"""Weighted k-means on planar latitude/longitude coordinates, run to convergence."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    desc,
    expr,
    lit,
    percentile_approx,
    width_bucket,
)

_FINE_CELLS_PER_AXIS = 192
_COARSE_CELLS_PER_AXIS = 32
_MAX_SUMMARY_ITERATIONS = 500


def find_centers(
    sites: DataFrame, k: int, tolerance: float, seed: int = 0
) -> np.ndarray:
    """Return ``k`` cluster centers ``(lat, lng)``, or fewer if there are fewer sites.

    ``sites`` must be materialized, distinct and have a ``weight`` column.

    Every cluster is non-empty and its center is within ``tolerance`` of the weighted mean of its sites.
    MLlib's k-means guarantees neither: it stops after a fixed number of iterations and may leave a
    cluster empty. Each iteration is one aggregation that returns ``k`` rows.
    """
    centers = _initialize_centers(sites, k, seed)
    while len(centers):
        assigned = sites.withColumn("region", nearest_center(centers))
        clusters = np.array(
            sorted(assigned.groupBy("region").agg(*_weighted_means()).collect())
        )
        centers = centers[clusters[:, 0].astype(int)]
        means = clusters[:, 1:]
        if len(centers) < k:
            extra_centers = _farthest_sites(sites, centers, k - len(centers))
            if extra_centers:
                centers = np.vstack([centers, extra_centers])
                continue
        if np.linalg.norm(means - centers, axis=1).max() <= tolerance:
            break
        centers = means
    return centers


def nearest_center(centers: np.ndarray) -> Column:
    """Return the 0-based index of the center nearest to a row's ``lat`` and ``lng``. Ties go to the lowest index."""
    distances = _squared_distances(centers)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(centers: np.ndarray) -> Column:
    distance_exprs = (
        f"(lat - {lat!r}D) * (lat - {lat!r}D) + (lng - {lng!r}D) * (lng - {lng!r}D)"
        for lat, lng in centers.tolist()
    )
    return expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")


def _weighted_means() -> list[Column]:
    return [expr(f"sum({axis} * weight) / sum(weight)") for axis in ("lat", "lng")]


def _farthest_sites(sites: DataFrame, centers: np.ndarray, count: int) -> list:
    candidates = sites.withColumn(
        "distance", array_min(_squared_distances(centers))
    ).filter("distance > 0")
    return (
        candidates.orderBy(desc("distance"), "lat", "lng")
        .limit(count)
        .select("lat", "lng")
        .collect()
    )


def _initialize_centers(sites: DataFrame, k: int, seed: int) -> np.ndarray:
    """Initialize centers by clustering a fixed-size grid summary, so few passes over the full data are needed.

    The grid is fine between the 1st and 99th percentiles of each axis and coarse over the outliers.
    """
    quantiles = sites.agg(
        *(
            percentile_approx(axis, [0.0, 0.01, 0.99, 1.0], 1_000)
            for axis in ("lat", "lng")
        )
    ).first()
    if quantiles[0] is None:
        return np.empty((0, 2))
    grid = [
        width_bucket(axis, lit(low), lit(high), num_cells)
        for axis, (minimum, p01, p99, maximum) in zip(("lat", "lng"), quantiles)
        for low, high, num_cells in (
            (p01, p99, _FINE_CELLS_PER_AXIS),
            (minimum, maximum, _COARSE_CELLS_PER_AXIS),
        )
    ]
    summary = sites.groupBy(*grid).agg(*_weighted_means(), F.sum("weight")).collect()
    cells = np.array(sorted(cell[len(grid) :] for cell in summary))
    return _cluster_grid_summary(
        cells[:, :2], cells[:, 2], k, np.random.default_rng(seed)
    )


def _cluster_grid_summary(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed centers with k-means++, then run Lloyd's algorithm until convergence or the iteration limit."""
    centers = np.empty((0, 2))
    sampling_weights = weights
    while len(centers) < k and sampling_weights.any():
        centers = np.vstack(
            [
                centers,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * ((points[:, None] - centers) ** 2).sum(axis=2).min(
            axis=1
        )
    for _ in range(_MAX_SUMMARY_ITERATIONS):
        previous, labels = centers, ((points[:, None] - centers) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        centers = np.array(
            [
                np.average(points[labels == i], 0, weights[labels == i])
                for i in np.unique(labels)
            ]
        )
        if np.array_equal(centers, previous):
            break
    return centers
