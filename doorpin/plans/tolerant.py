"""Rescuing addresses that have no exact match: repairs, lost suffixes, typing errors and unlisted numbers.

Addresses are compared as *doors*: house number, street name, suffix and ZIP code, each empty if absent. Anything
costlier than a lookup runs on distinct doors, so an address that is submitted a billion times is searched for once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    expr,
    greatest,
    least,
    lit,
    lpad,
    min_by,
    regexp_extract,
    rtrim,
    struct,
    substring,
    upper,
    when,
)

from doorpin.functions.address import (
    STREET_COMPONENTS,
    SUFFIXES,
    address_key,
    match_key,
    parse_street_components,
)
from doorpin.functions.evaluation import evaluate_once
from doorpin.functions.geo import distance_m, is_valid_coordinate
from doorpin.functions.text import or_empty, strip_line
from doorpin.operators.edit_distance import join_by_edit_distance
from doorpin.operators.joins import lookup
from doorpin.operators.ordering import median_point
from doorpin.operators.ranges import range_join, range_join_min
from doorpin.plans.geocoding import (
    build_index,
    lookup_coordinates,
    find_unmatched,
    filter_usable_places,
)
from doorpin.schemas import LOCATION_FIELDS
from doorpin.sources.scratch import checkpoint_all

ADDRESS_KEYS = ("house_number", "street_name", "suffix", "zip")
MAX_EDIT_DISTANCE = 2
RULE_SETS = ("exact", "suffix", "spelling")

_STREET_KEYS = ["street", "zip"]


def with_street_components(
    addresses: DataFrame, address1: Column | str = "address1"
) -> DataFrame:
    """Add ``house_number``, ``street_name``, ``suffix`` and ``unit``, each empty if absent."""
    components = {
        name: col("_pieces")[position]
        for position, name in enumerate(STREET_COMPONENTS)
    }
    return (
        addresses.withColumn(
            "_pieces", evaluate_once(parse_street_components(address1))
        )
        .withColumns(components)
        .drop("_pieces")
    )


def street() -> Column:
    """Return the street name followed by its suffix, if it has one."""
    return rtrim(concat_ws(" ", "street_name", "suffix"))


def _with_address_keys(
    addresses: DataFrame, address1: Column | str = "address1"
) -> DataFrame:
    return with_street_components(addresses, address1).withColumn(
        "zip", strip_line("zip")
    )


def _filter_searchable(addresses: DataFrame) -> DataFrame:
    return addresses.filter("house_number <> '' AND zip <> ''")


def _get_unmatched_address_keys(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return _filter_searchable(
        _with_address_keys(find_unmatched(records, gazetteer))
    ).select("record_id", *ADDRESS_KEYS)


def _match_or_parse_street(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Join each record to its exact match, parsing the street line only for unmatched records."""
    geocoded = lookup_coordinates(records, build_index(gazetteer))
    return _with_address_keys(geocoded, when(col("lat").isNull(), col("address1")))


def parse_place_addresses(gazetteer: DataFrame) -> DataFrame:
    """Return the usable places that have a house number and a ZIP code, with their parsed address components."""
    return _filter_searchable(_with_address_keys(filter_usable_places(gazetteer)))


def _build_address_index(gazetteer: DataFrame) -> DataFrame:
    """Deduplicate usable places on ``ADDRESS_KEYS``, keeping the lowest ``place_id``."""
    return (
        parse_place_addresses(gazetteer)
        .groupBy(*ADDRESS_KEYS)
        .agg(*_lowest_place_aggs())
    )


def _lowest_place_aggs() -> list[Column]:
    return [min_by(name, "place_id").alias(name) for name in ("place_id", "lat", "lng")]


def _build_suffixless_index(places: DataFrame) -> DataFrame:
    """Index addresses without their suffix, with the number of candidate ``suffixes`` and the place if unambiguous."""
    abbreviations = lit(list(SUFFIXES.values()))
    candidates = (
        places.filter("suffix <> ''")
        .withColumn(
            "suffix_no", array_position(abbreviations, col("suffix")).cast("int")
        )
        .groupBy("house_number", "street_name", "zip")
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, suffix_no)))").alias("suffixes"),
            element_at(abbreviations, F.min("suffix_no")).alias("listed_suffix"),
            *_lowest_place_aggs(),
        )
    )
    unambiguous_cols = {
        name: when(col("suffixes") == 1, col(name))
        for name in ("listed_suffix", "place_id", "lat", "lng")
    }
    return candidates.withColumns(unambiguous_cols | {"suffix": lit("")})


def _match_by_spelling(addresses: DataFrame, address_index: DataFrame) -> DataFrame:
    """Match each address by smallest street name edit distance, breaking ties by lowest ``place_id``."""
    candidates = join_by_edit_distance(
        addresses,
        address_index,
        ["house_number", "suffix", "zip"],
        "street_name",
        MAX_EDIT_DISTANCE,
    )
    best_matches = candidates.groupBy(*ADDRESS_KEYS).agg(
        F.min(struct("edits", "place_id", "lat", "lng")).alias("best")
    )
    return best_matches.select(*ADDRESS_KEYS, "best.*")


def with_street_and_number(addresses: DataFrame) -> DataFrame:
    """Add ``street`` and ``number``, the numeric part of the house number."""
    number = regexp_extract("house_number", "[0-9]+", 0).try_cast("bigint")
    return addresses.withColumns({"street": street(), "number": number})


def _get_house_number_ranges(segments: DataFrame) -> DataFrame:
    endpoint_cols = [
        "from_number",
        "to_number",
        "from_lat",
        "from_lng",
        "to_lat",
        "to_lng",
    ]
    return (
        segments.dropna(subset=endpoint_cols)
        .filter(
            is_valid_coordinate("from_lat", "from_lng")
            & is_valid_coordinate("to_lat", "to_lng")
        )
        .select(
            match_key("street").alias("street"),
            strip_line("zip").alias("zip"),
            least("from_number", "to_number").alias("low"),
            greatest("from_number", "to_number").alias("high"),
            struct("segment_id", *endpoint_cols).alias("segment"),
        )
    )


def _interpolate_along_segment(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Interpolate each row's ``number`` along its ``segment``, keeping ``passthrough_cols`` and ``segment_id``."""
    fraction = "coalesce(try_divide(number - from_number, bigint(to_number) - from_number), 0.5D)"
    return df.select(*passthrough_cols, "number", "segment.*").selectExpr(
        *passthrough_cols,
        "segment_id",
        f"from_lat + {fraction} * (to_lat - from_lat) AS lat",
        f"from_lng + {fraction} * (to_lng - from_lng) AS lng",
    )


def _match_by_interpolation(addresses: DataFrame, segments: DataFrame) -> DataFrame:
    """Interpolate coordinates for the addresses on a street segment, using the lowest matching ``segment_id``."""
    joined = range_join_min(
        with_street_and_number(addresses),
        _get_house_number_ranges(segments),
        _STREET_KEYS,
        "number",
        "segment",
    )
    return _interpolate_along_segment(
        joined.filter("segment IS NOT NULL"), *addresses.columns
    )


def compute_zip_centers(gazetteer: DataFrame) -> DataFrame:
    """Compute the median ``lat`` and ``lng`` of the usable places in each ``zip``. The median is robust to outliers."""
    places = (
        filter_usable_places(gazetteer)
        .select(strip_line("zip").alias("zip"), "lat", "lng")
        .filter("zip <> ''")
    )
    return median_point(places, ["zip"])


def match_missing_suffix(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Join unmatched records that lack a suffix to places that have one. The place is null if several suffixes fit."""
    matches = lookup(
        _get_unmatched_address_keys(records, gazetteer),
        _build_suffixless_index(parse_place_addresses(gazetteer)),
        ADDRESS_KEYS,
        "inner",
    )
    return matches.select(
        "record_id",
        "suffixes",
        col("listed_suffix").alias("suffix"),
        "place_id",
        "lat",
        "lng",
    )


def match_misspelled_streets(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Fuzzy-match unmatched records to places, allowing up to ``MAX_EDIT_DISTANCE`` edits in the street name."""
    unmatched, address_index = checkpoint_all(
        _get_unmatched_address_keys(records, gazetteer), _build_address_index(gazetteer)
    )
    matches = _match_by_spelling(
        unmatched.select(*ADDRESS_KEYS).distinct(), address_index
    )
    return lookup(unmatched, matches, ADDRESS_KEYS, "inner").select(
        "record_id", "place_id", "lat", "lng", "edits"
    )


def interpolate_unmatched(
    records: DataFrame, gazetteer: DataFrame, segments: DataFrame
) -> DataFrame:
    """Interpolate unmatched records along the street segment whose range contains their house number."""
    return _match_by_interpolation(
        _get_unmatched_address_keys(records, gazetteer), segments
    ).drop(*ADDRESS_KEYS)


def misplaced_places(
    gazetteer: DataFrame, segments: DataFrame, tolerance_m: float = 250.0
) -> DataFrame:
    """Find usable places more than ``tolerance_m`` from their interpolated point on every matching segment.

    The nearest interpolated point is reported. Most places are within tolerance on the segment with the lowest id,
    so only the remainder are joined to all their matching segments.
    """
    distance = distance_m("listed.lat", "listed.lng", "lat", "lng")
    places = parse_place_addresses(gazetteer).selectExpr(
        "place_id", *ADDRESS_KEYS, "struct(lat, lng) AS listed"
    )
    outlier_candidates = (
        _match_by_interpolation(places, segments)
        .filter(distance > tolerance_m)
        .select(*places.columns)
    )
    segment_matches = range_join(
        with_street_and_number(outlier_candidates),
        _get_house_number_ranges(segments),
        _STREET_KEYS,
        "number",
    )
    nearest = (
        _interpolate_along_segment(segment_matches, "place_id", "listed")
        .groupBy("place_id")
        .agg(
            F.min(
                struct(distance.alias("distance_m"), "segment_id", "lat", "lng")
            ).alias("point")
        )
    )
    return nearest.filter(col("point.distance_m") > tolerance_m).selectExpr(
        "place_id",
        "point.segment_id",
        "point.lat AS expected_lat",
        "point.lng AS expected_lng",
        "point.distance_m",
    )


def match_by_rule_set(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each record's place, or null, under each of the ``RULE_SETS``. Each set adds a rule to the previous one."""
    geocoded = _match_or_parse_street(records, gazetteer).selectExpr(
        "record_id", *ADDRESS_KEYS, "place_id AS exact"
    )
    keyed_records, address_index = checkpoint_all(
        geocoded, _build_address_index(gazetteer)
    )
    addresses = _filter_searchable(keyed_records).select(*ADDRESS_KEYS).distinct()
    suffix_matches = _build_suffixless_index(address_index).selectExpr(
        *ADDRESS_KEYS, "place_id AS by_suffix"
    )
    spelling_matches = _match_by_spelling(addresses, address_index).selectExpr(
        *ADDRESS_KEYS, "place_id AS by_spelling"
    )
    fallback_matches = addresses.join(suffix_matches, list(ADDRESS_KEYS), "left").join(
        spelling_matches, list(ADDRESS_KEYS), "left"
    )
    return lookup(keyed_records, fallback_matches, ADDRESS_KEYS).selectExpr(
        "record_id",
        "exact",
        "coalesce(exact, by_suffix) AS suffix",
        "coalesce(exact, by_suffix, by_spelling) AS spelling",
    )


def geocode_best_effort(
    records: DataFrame, gazetteer: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return every record with the best available coordinates and their ``match_level``.

    The levels, best first, are ``exact``, ``suffix``, ``spelling``, ``interpolated``, ``zip`` and ``none``.
    """

    def build_match_struct(precedence: int, level: str) -> Column:
        point = struct(
            lit(precedence).alias("precedence"),
            lit(level).alias("match_level"),
            "lat",
            "lng",
        )
        return when(col("lat").isNotNull(), point)

    geocoded = _match_or_parse_street(records, gazetteer)
    keyed_records, address_index = checkpoint_all(
        geocoded.select(
            "record_id", *ADDRESS_KEYS, build_match_struct(0, "exact").alias("exact")
        ),
        _build_address_index(gazetteer),
    )
    addresses = _filter_searchable(keyed_records).select(*ADDRESS_KEYS).distinct()
    matches_by_level = {
        "suffix": addresses.join(
            _build_suffixless_index(address_index), list(ADDRESS_KEYS)
        ),
        "spelling": _match_by_spelling(addresses, address_index),
        "interpolated": _match_by_interpolation(addresses, segments),
    }
    candidates = (
        matches.select(
            *ADDRESS_KEYS, build_match_struct(precedence, level).alias("rescued")
        )
        for precedence, (level, matches) in enumerate(matches_by_level.items(), start=1)
    )
    fallback_matches = (
        reduce(DataFrame.union, candidates)
        .groupBy(*ADDRESS_KEYS)
        .agg(F.min("rescued").alias("rescued"))
    )
    zip_centers = compute_zip_centers(gazetteer).select(
        "zip", build_match_struct(len(matches_by_level) + 1, "zip").alias("center")
    )

    inexact_records = lookup(
        lookup(keyed_records.filter("exact IS NULL"), fallback_matches, ADDRESS_KEYS),
        zip_centers,
        "zip",
    )
    best_matches = (
        keyed_records.filter("exact IS NOT NULL")
        .selectExpr("record_id", "exact AS best")
        .union(inexact_records.select("record_id", coalesce("rescued", "center")))
    )
    return best_matches.selectExpr(
        "record_id",
        "coalesce(best.match_level, 'none') AS match_level",
        "best.lat",
        "best.lng",
    )


def repair_fields(records: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Strip and repair ``address2``, ``city``, ``state``, ``zip`` and ``country``; other columns pass through.

    ZIP codes have missing leading zeros restored and any ZIP+4 extension removed. An empty city, state or country
    is filled from the postal area. If the filled city matches ``address2``, that field is cleared.
    """
    locality_fields = ("city", "state", "country")
    stripped = records.withColumns(
        {field: strip_line(field) for field in ("address2", "zip", *locality_fields)}
    )
    zip_code = col("zip")
    normalized_zip = (
        when(zip_code.rlike(r"^[0-9]{3,4}\z"), lpad(zip_code, 5, "0"))
        .when(zip_code.rlike(r"^[0-9]{5}-?[0-9]{4}\z"), substring(zip_code, 1, 5))
        .otherwise(zip_code)
    )
    areas = postal_areas.select("zip", struct(*locality_fields).alias("_area"))
    filled_cols = {
        field: when(col(field) == "", or_empty(f"_area.{field}")).otherwise(col(field))
        for field in locality_fields
    }
    address2_is_city = (col("city") == "") & (upper("address2") == upper("_area.city"))
    return (
        lookup(stripped.withColumn("zip", normalized_zip), areas, "zip")
        .withColumns(
            filled_cols
            | {"address2": when(address2_is_city, "").otherwise(col("address2"))}
        )
        .select(*records.columns)
    )


def build_repair_report(
    records: DataFrame, postal_areas: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return each record's repaired fields and whether it matched before and after the repair."""
    known_keys = build_index(gazetteer).select("match_key", lit(True).alias("known"))
    location_text = concat_ws(" ", *LOCATION_FIELDS)
    original = records.select(
        "*",
        location_text.alias("given"),
        evaluate_once(address_key()).alias("key_before"),
    )
    key_after = when(location_text == col("given"), col("key_before")).otherwise(
        address_key()
    )
    report = repair_fields(original, postal_areas).withColumn(
        "key_after", evaluate_once(key_after)
    )
    for phase in ("before", "after"):
        report = lookup(
            report, known_keys.toDF(f"key_{phase}", f"matched_{phase}"), f"key_{phase}"
        )
    flag_cols = ["matched_before", "matched_after"]
    return report.select(
        "record_id", "address2", "city", "state", "zip", "country", *flag_cols
    ).fillna(False, flag_cols)
