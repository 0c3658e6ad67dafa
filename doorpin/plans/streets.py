"""Street segments derived from gazetteer points, for interpolation where no street table is available."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from doorpin.functions.geo import distance_m
from doorpin.operators.joins import lookup
from doorpin.operators.ordering import (
    with_sequence_columns,
    median_point,
    add_global_row_number,
)
from doorpin.plans.tolerant import parse_place_addresses, with_street_and_number
from doorpin.sources.scratch import checkpoint

_HOUSE_KEYS = ["zip", "street", "number"]


def _compute_house_points(gazetteer: DataFrame) -> DataFrame:
    """Compute the median point per house number. Most have one or two places, where the median equals the mean."""
    addresses = with_street_and_number(
        parse_place_addresses(gazetteer.filter("lat <> 0 OR lng <> 0"))
    )
    places = checkpoint(addresses.select(*_HOUSE_KEYS, "lat", "lng"))
    houses = places.groupBy(*_HOUSE_KEYS).agg(
        avg("lat").alias("lat"), avg("lng").alias("lng"), count("*").alias("n")
    )
    median_input = checkpoint(
        lookup(
            places,
            houses.filter("n > 2").select(*_HOUSE_KEYS),
            _HOUSE_KEYS,
            "left_semi",
        )
    )
    return (
        houses.filter("n <= 2")
        .drop("n")
        .unionByName(median_point(median_input, _HOUSE_KEYS))
    )


def derive_segments(gazetteer: DataFrame, max_length_m: float = 1000.0) -> DataFrame:
    """Build a segment, with its ``length_m``, from each gazetteer house number to the next higher one on its street.

    The output follows the ``street_segments`` schema. Places at (0, 0) are ignored, and segments longer
    than ``max_length_m`` are dropped, since one endpoint probably has incorrect coordinates.
    """
    ordered = with_sequence_columns(
        _compute_house_points(gazetteer),
        ["zip", "street"],
        ["number"],
        ["number", "lat", "lng"],
    )
    segments = ordered.selectExpr(
        "street",
        "zip",
        "int(number) AS from_number",
        "int(following.number) AS to_number",
        "lat AS from_lat",
        "lng AS from_lng",
        "following.lat AS to_lat",
        "following.lng AS to_lng",
    ).withColumn("length_m", distance_m("from_lat", "from_lng", "to_lat", "to_lng"))
    valid_segments = segments.filter(col("length_m") <= max_length_m)
    numbered = add_global_row_number(
        valid_segments, ["zip", "street", "from_number"], "segment_id", start=1
    )
    return numbered.select("segment_id", *segments.columns)
