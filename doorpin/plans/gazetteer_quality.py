"""Data quality checks for a gazetteer: invalid places, postal area mismatches and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    greatest,
    isnan,
    lit,
    log2,
    size,
    when,
)

from doorpin.functions.address import match_key
from doorpin.functions.evaluation import evaluate_once
from doorpin.functions.geo import is_valid_coordinate, polygon_contains
from doorpin.functions.text import strip_line
from doorpin.operators.graph import label_components
from doorpin.operators.joins import lookup
from doorpin.operators.spatial import (
    build_representative_edges,
    with_cell_representatives,
)
from doorpin.plans.geocoding import build_index, filter_usable_places, with_match_key
from doorpin.plans.tolerant import with_street_components
from doorpin.sources.scratch import checkpoint, materialize

_CELLS_ACROSS_AREA = 4
_MIN_AREA_DEGREES = 1e-6


def _is_null_island() -> Column:
    """Return whether the point is (0, 0), which some exports use as a placeholder for unknown coordinates."""
    return (col("lat") == 0) & (col("lng") == 0)


def find_quality_issues(gazetteer: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Return one row per ``place_id`` and ``problem``. A place is ``shadowed`` if its key resolves to a lower ID."""
    indexed_places = build_index(gazetteer).select(
        "match_key", col("place_id").alias("winner")
    )
    places = with_match_key(gazetteer).withColumn(
        "zip", when(col("zip").isNotNull(), strip_line("zip"))
    )
    known_zips = postal_areas.select("zip", lit(True).alias("known_zip"))
    enriched = lookup(lookup(places, indexed_places, "match_key"), known_zips, "zip")
    checks = {
        "no_street": match_key("address1") == "",
        "bad_coordinates": ~is_valid_coordinate(),
        "zero_coordinates": _is_null_island(),
        "unknown_zip": col("known_zip").isNull(),
        "shadowed": is_valid_coordinate() & (col("winner") < col("place_id")),
    }
    issues = explode(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return enriched.select("place_id", issues.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def _explode_area_cells(postal_areas: DataFrame) -> DataFrame:
    """Explode each valid polygon into one row per grid cell that its bounding box intersects.

    The cell size, ``side``, is a power of two proportional to the box, so each area covers only a few cells
    regardless of its size, and no cell contains many areas.
    """
    has_invalid_vertex = exists(
        "boundary",
        lambda c: c["lat"].isNull()
        | c["lng"].isNull()
        | isnan(c["lat"])
        | isnan(c["lng"]),
    )
    bounding_boxes = (
        postal_areas.filter((size("boundary") >= 3) & ~has_invalid_vertex)
        .selectExpr(
            "zip AS area_zip",
            "boundary",
            "greatest(array_min(boundary.lat), -90) AS south",
            "least(array_max(boundary.lat), 90) AS north",
            "greatest(array_min(boundary.lng), -180) AS west",
            "least(array_max(boundary.lng), 180) AS east",
        )
        .filter("south <= north AND west <= east")
    )
    extent = greatest(
        expr("north - south"), expr("east - west"), lit(_MIN_AREA_DEGREES)
    )
    return (
        bounding_boxes.withColumn(
            "side", F.pow(2.0, ceil(log2(extent / _CELLS_ACROSS_AREA)))
        )
        .withColumn(
            "cell_row",
            expr("explode(sequence(floor(south / side), floor(north / side)))"),
        )
        .withColumn(
            "cell_col",
            expr("explode(sequence(floor(west / side), floor(east / side)))"),
        )
    )


def locate_in_areas(gazetteer: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Find the lowest ZIP code whose polygon contains each usable place, and compare it with the listed ZIP code."""
    cells = _explode_area_cells(postal_areas)
    # Safe to collect: cell sizes are powers of two, so only about thirty distinct values are possible.
    cell_sizes = cells.agg(collect_set("side")).first()[0]
    probes = (
        filter_usable_places(gazetteer)
        .select(
            "place_id",
            strip_line("zip").alias("listed_zip"),
            "lat",
            "lng",
            explode(lit(cell_sizes or [1.0])).alias("side"),
        )
        .selectExpr(
            "*", "floor(lat / side) AS cell_row", "floor(lng / side) AS cell_col"
        )
    )
    in_bounding_box = expr("lat BETWEEN south AND north AND lng BETWEEN west AND east")
    in_polygon = in_bounding_box & polygon_contains(
        col("boundary"), col("lat"), col("lng")
    )
    return (
        lookup(probes, cells, ["side", "cell_row", "cell_col"])
        .select(
            "place_id",
            "listed_zip",
            evaluate_once(when(in_polygon, col("area_zip"))).alias("found_zip"),
        )
        .groupBy("place_id", "listed_zip")
        .agg(F.min("found_zip").alias("found_zip"))
        .withColumn("agrees", col("listed_zip").eqNullSafe(col("found_zip")))
    )


def cluster_duplicates(gazetteer: DataFrame, radius_m: float = 25.0) -> DataFrame:
    """Cluster duplicate places, returning each usable place with its cluster's lowest place ID and size.

    Places with the same house number are linked if their keys are equal or they lie within the radius.
    Places at (0, 0) are never linked by distance. Clusters are the connected components of these links.
    """
    parsed_places = with_street_components(
        with_match_key(filter_usable_places(gazetteer))
    )
    places = checkpoint(
        parsed_places.select("place_id", "match_key", "house_number", "lat", "lng")
    )
    is_spatial_candidate = (col("house_number") != "") & ~_is_null_island()
    spatial_candidates = materialize(
        with_cell_representatives(
            places.filter(is_spatial_candidate), "place_id", radius_m, ["house_number"]
        )
    )
    places = spatial_candidates.unionByName(
        places.filter(~is_spatial_candidate).withColumn("hub", col("place_id"))
    )

    with_house_number = places.filter("house_number <> ''")
    key_representatives = with_house_number.groupBy("match_key", "house_number").agg(
        F.min("hub").alias("dst")
    )
    same_key_edges = lookup(
        with_house_number, key_representatives, ["match_key", "house_number"]
    ).selectExpr("hub AS src", "dst")
    edges = same_key_edges.union(
        build_representative_edges(spatial_candidates, radius_m, ["house_number"])
    )

    labelled = checkpoint(
        label_components(places.select("place_id", "hub"), "hub", edges, "component")
    )
    clusters = labelled.groupBy("component").agg(
        F.min("place_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup(labelled, clusters, "component").select(
        "place_id", "cluster_id", "cluster_size"
    )
