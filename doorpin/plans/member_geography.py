"""Geographic distribution of members.

``positions`` has one row per member, with ``member_id``, ``place_id``, ``lat`` and ``lng``. Spatial searches run on
distinct points weighted by member count, so an address shared by millions is processed as a single point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from doorpin.operators.graph import label_components
from doorpin.operators.joins import lookup
from doorpin.operators.kmeans import find_centers, nearest_center
from doorpin.operators.spatial import (
    PointIndex,
    distinct_sites,
    build_representative_edges,
    with_cell_representatives,
)
from doorpin.sources.scratch import checkpoint, materialize


def _prepare_members_and_sites(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    members = checkpoint(positions.select("member_id", "lat", "lng"))
    return members, materialize(distinct_sites(members, "member_id"))


def build_density_grid(
    positions: DataFrame, cells_per_degree: Sequence[int] = (1, 16, 256)
) -> DataFrame:
    """Compute member count, distinct places and mean member position per non-empty grid cell at each resolution."""
    place_counts = positions.groupBy("place_id", "lat", "lng").agg(
        count("*").alias("residents")
    )
    return (
        place_counts.withColumn(
            "cells_per_degree", explode(lit(list(cells_per_degree)))
        )
        .groupBy(
            "cells_per_degree",
            expr("int(floor(lat * cells_per_degree)) AS cell_row"),
            expr("int(floor(lng * cells_per_degree)) AS cell_col"),
        )
        .agg(
            F.sum("residents").alias("members"),
            count("*").alias("places"),
            expr("sum(lat * residents) / sum(residents) AS mean_lat"),
            expr("sum(lng * residents) / sum(residents) AS mean_lng"),
        )
    )


def count_nearby(
    positions: DataFrame, radii_m: Sequence[int] = (100, 1000)
) -> DataFrame:
    """For each member, count the other members within each radius, as ``within_<radius>m``."""
    members, sites = _prepare_members_and_sites(positions)
    index = PointIndex(sites, max(radii_m))
    site_counts = sites.drop("weight")
    for radius in radii_m:
        neighbor_counts = index.within(sites, radius).select(
            "label", (col("weight") - 1).alias(f"within_{radius}m")
        )
        site_counts = site_counts.join(neighbor_counts, "label")
    return lookup(members, site_counts, ["lat", "lng"]).drop("lat", "lng", "label")


def cluster_by_density(
    positions: DataFrame, radius_m: float = 100.0, min_members: int = 10
) -> DataFrame:
    """Assign each member a ``kind`` and ``cluster_id`` using density-based clustering (DBSCAN).

    A ``core`` member has at least ``min_members`` within the radius, including itself. Core members that are
    connected through core neighbors form a cluster, identified by their lowest ID. A non-core member within the
    radius of a core member is ``border`` and takes the lowest cluster ID in range. All others are ``noise``.
    """
    members, sites = _prepare_members_and_sites(positions)
    density = PointIndex(sites, radius_m).within(sites, radius_m)
    sites = materialize(
        sites.join(
            density.select("label", (col("weight") >= min_members).alias("is_core")),
            "label",
        )
    )

    cores = checkpoint(
        with_cell_representatives(sites.filter("is_core"), "label", radius_m)
    )
    components = label_components(
        cores, "hub", build_representative_edges(cores, radius_m), "component"
    )
    cluster_ids = components.groupBy("component").agg(
        F.min("label").alias("cluster_id")
    )
    cores = materialize(
        lookup(components, cluster_ids, "component").selectExpr(
            "lat", "lng", "weight", "cluster_id AS label"
        )
    )

    non_cores = sites.filter("NOT is_core")
    borders = non_cores.join(
        PointIndex(cores, radius_m).within(non_cores, radius_m), "label"
    )
    clustered = cores.selectExpr(
        "lat", "lng", "'core' AS kind", "label AS cluster_id"
    ).union(borders.selectExpr("lat", "lng", "'border'", "lowest"))
    return lookup(members, clustered, ["lat", "lng"]).selectExpr(
        "member_id", "coalesce(kind, 'noise') AS kind", "cluster_id"
    )


def assign_region_centers(
    positions: DataFrame, num_regions: int = 12, tolerance_degrees: float = 0.0009
) -> DataFrame:
    """Assign each member to the nearest k-means center. No region is empty."""
    members, sites = _prepare_members_and_sites(positions)
    centers = find_centers(sites, num_regions, tolerance_degrees)
    return members.withColumn("region_id", nearest_center(centers)).withColumns(
        {
            name: lit(centers[:, axis])[col("region_id")]
            for axis, name in enumerate(("center_lat", "center_lng"))
        }
    )
