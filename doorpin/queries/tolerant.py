"""Queries for fuzzy matching and fallback geocoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from doorpin.functions.address import STREET_COMPONENTS
from doorpin.plans import reviews, streets, suggestions, tolerant
from doorpin.plans.lookups import (
    RESOLVED,
    compute_error_by_level,
    build_lookup_cache,
    parse_responses,
)
from doorpin.queries import sql
from doorpin.sources.scratch import new_scratch_path
from doorpin.sources.sinks import make_overwrite_writer
from doorpin.sources.tables import read_table, read_tables

_UNMATCHED = f"""(SELECT * REPLACE (nullif({sql.strip("zip")}, '') AS zip)
    FROM {sql.with_street_pieces(f"(SELECT * FROM {sql.RECORDS} WHERE place_id IS NULL)")})"""
_PARSED_PLACES = f"(SELECT * REPLACE (nullif({sql.strip('zip')}, '') AS zip) FROM {sql.with_street_pieces(sql.PLACES)})"


def split_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each street line into house number, street name, suffix and unit. Missing components are null."""
    parsed_records = tolerant.with_street_components(
        read_table(spark, data_dir, "address_records")
    )
    return parsed_records.select(
        "record_id", *(nullif(name, lit("")).alias(name) for name in STREET_COMPONENTS)
    )


STREET_COMPONENTS_SQL = f"SELECT record_id, house_number, street_name, suffix, unit FROM {sql.with_street_pieces('address_records')}"


def repair_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each record's ZIP code and locality, and report whether it matched before and after."""
    return tolerant.build_repair_report(
        *read_tables(spark, data_dir, "address_records", "postal_areas", "gazetteer")
    )


REPAIRED_FIELDS_SQL = f"""
WITH stripped AS (
    SELECT record_id, address1, place_id IS NOT NULL AS matched_before,
           {", ".join(f"{sql.strip(field)} AS {field}" for field in ("address2", "city", "state", "zip", "country"))}
    FROM {sql.RECORDS}),
coded AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(zip, '[0-9]{{3,4}}') THEN right('00' || zip, 5)
                           WHEN regexp_full_match(zip, '[0-9]{{5}}-?[0-9]{{4}}') THEN left(zip, 5) ELSE zip END AS zip)
    FROM stripped),
repaired AS (
    SELECT record_id, address1, zip, matched_before,
           IF(r.city = '' AND upper(r.address2) = upper(a.city), '', r.address2) AS address2,
           coalesce(nullif(r.city, ''), a.city, '') AS city, coalesce(nullif(r.state, ''), a.state, '') AS state,
           coalesce(nullif(r.country, ''), a.country, '') AS country
    FROM coded r LEFT JOIN postal_areas a USING (zip))
SELECT record_id, address2, city, state, zip, country, matched_before, place_id IS NOT NULL AS matched_after
FROM {sql.lookup_coordinates("repaired")}
"""


def geocode_misspelled_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode unmatched records by fuzzy matching on street name, with a maximum edit distance of two."""
    return tolerant.match_misspelled_streets(
        *read_tables(spark, data_dir, "address_records", "gazetteer")
    )


MISSPELLED_STREETS_SQL = f"""
SELECT record_id, p.place_id, p.lat, p.lng, CAST({sql.edit_distance("r.street_name", "p.street_name")} AS INTEGER) AS edits
FROM {_UNMATCHED} r JOIN {_PARSED_PLACES} p
       ON r.house_number = p.house_number AND r.zip = p.zip AND r.suffix IS NOT DISTINCT FROM p.suffix
WHERE edits <= 2 QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY edits, p.place_id) = 1
"""


def geocode_missing_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode unmatched records that omit the street suffix, unless the street is ambiguous."""
    return tolerant.match_missing_suffix(
        *read_tables(spark, data_dir, "address_records", "gazetteer")
    )


MISSING_SUFFIX_SQL = f"""
SELECT record_id, CAST(count(DISTINCT p.suffix) AS INTEGER) AS suffixes,
       IF(suffixes = 1, min(p.suffix), NULL) AS suffix, IF(suffixes = 1, min(p.place_id), NULL) AS place_id,
       IF(suffixes = 1, arg_min(p.lat, p.place_id), NULL) AS lat,
       IF(suffixes = 1, arg_min(p.lng, p.place_id), NULL) AS lng
FROM {_UNMATCHED} r JOIN {_PARSED_PLACES} p USING (house_number, street_name, zip)
WHERE r.suffix IS NULL AND p.suffix IS NOT NULL GROUP BY record_id
"""


def geocode_by_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate coordinates for unmatched records whose house number falls in a street segment's range."""
    return tolerant.interpolate_unmatched(
        *read_tables(spark, data_dir, "address_records", "gazetteer", "street_segments")
    )


def _interpolated_sql(addresses: str, id_column: str) -> str:
    return f"""
    SELECT {id_column}, segment_id,
           from_lat + share * (to_lat - from_lat) AS lat, from_lng + share * (to_lng - from_lng) AS lng
    FROM (
        SELECT {id_column}, s.*,
               IF(from_number = to_number, 0.5, (n - from_number) / (to_number::BIGINT - from_number)) AS share
        FROM (SELECT *, regexp_extract(house_number, '[0-9]+')::BIGINT AS n FROM {addresses}) a
        JOIN street_segments s
          ON {sql.clean("s.street")} = concat_ws(' ', street_name, suffix) AND {sql.strip("s.zip")} = a.zip
        WHERE (n BETWEEN from_number AND to_number OR n BETWEEN to_number AND from_number)
          AND abs(from_lat) <= 90 AND abs(from_lng) <= 180 AND abs(to_lat) <= 90 AND abs(to_lng) <= 180)
    """


INTERPOLATED_SQL = f"""
{_interpolated_sql(_UNMATCHED, "record_id")} QUALIFY segment_id = min(segment_id) OVER (PARTITION BY record_id)
"""


def derive_street_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return street segments between adjacent gazetteer house numbers, for use in interpolation."""
    segments = streets.derive_segments(read_table(spark, data_dir, "gazetteer"))
    output = output or new_scratch_path(spark, "segments")
    make_overwrite_writer(segments.drop("length_m"), output).parquet(output)
    return segments.select("zip", *segments.drop("segment_id", "zip").columns)


DERIVED_SEGMENTS_SQL = f"""
WITH houses AS (
    SELECT zip, concat_ws(' ', street_name, suffix) AS street, regexp_extract(house_number, '[0-9]+')::INTEGER AS n,
           median(lat) AS lat, median(lng) AS lng
    FROM {_PARSED_PLACES} WHERE house_number IS NOT NULL AND zip IS NOT NULL AND NOT (lat = 0 AND lng = 0) GROUP BY ALL)
SELECT a.zip, a.street, a.n AS from_number, b.n AS to_number, a.lat AS from_lat, a.lng AS from_lng,
       b.lat AS to_lat, b.lng AS to_lng, {sql.distance_m("a", "b")} AS length_m
FROM houses a ASOF JOIN houses b ON a.zip = b.zip AND a.street = b.street AND a.n < b.n WHERE length_m <= 1000
"""


def geocode_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's best coordinates and match level, falling back from an exact match to the ZIP code."""
    return tolerant.geocode_best_effort(
        *read_tables(spark, data_dir, "address_records", "gazetteer", "street_segments")
    )


BEST_COORDINATES_SQL = f"""
SELECT record_id, match_level, lat, lng FROM (
    SELECT 1 AS precedence, 'exact' AS match_level, record_id, lat, lng FROM {sql.RECORDS} WHERE place_id IS NOT NULL
    UNION ALL SELECT 2, 'suffix', record_id, lat, lng FROM ({MISSING_SUFFIX_SQL}) WHERE suffixes = 1
    UNION ALL SELECT 3, 'spelling', record_id, lat, lng FROM ({MISSPELLED_STREETS_SQL})
    UNION ALL SELECT 4, 'interpolated', record_id, lat, lng FROM ({INTERPOLATED_SQL})
    UNION ALL SELECT 5, 'zip', record_id, z.lat, z.lng
        FROM {_UNMATCHED} JOIN (SELECT zip, median(lat) AS lat, median(lng) AS lng
            FROM {_PARSED_PLACES} GROUP BY zip) z USING (zip)
    UNION ALL SELECT 6, 'none', record_id, NULL, NULL FROM address_records)
QUALIFY precedence = min(precedence) OVER (PARTITION BY record_id)
"""


def measure_fallback_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each match level's positional error against the lookup service, to assess which levels are reliable."""
    records, responses = read_tables(
        spark, data_dir, "address_records", "lookup_responses"
    )
    return compute_error_by_level(
        geocode_with_fallback(spark, data_dir), records, build_lookup_cache(responses)
    )


FALLBACK_ERROR_SQL = f"""
SELECT match_level, count(*) AS records, count(metres) AS compared, max(metres) AS max_m, median(metres) AS median_m
FROM (SELECT match_level, IF(b.lat + c.lat IS NULL, NULL, {sql.distance_m("b", "c")}) AS metres
      FROM ({BEST_COORDINATES_SQL}) b JOIN {sql.RECORDS} r USING (record_id) LEFT JOIN {sql.CACHE} c USING (match_key))
GROUP BY match_level
"""


def find_misplaced_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places over 250 metres from the nearest interpolated position of their address, with that position."""
    return tolerant.misplaced_places(
        *read_tables(spark, data_dir, "gazetteer", "street_segments")
    )


MISPLACED_PLACES_SQL = f"""
SELECT place_id, segment_id, e.lat AS expected_lat, e.lng AS expected_lng, {sql.distance_m("g", "e")} AS distance_m
FROM ({_interpolated_sql(_PARSED_PLACES, "place_id")}) e JOIN gazetteer g USING (place_id)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_m, segment_id) = 1 AND distance_m > 250
"""


def evaluate_matches_against_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against manual reviews, for exact matching and as each fuzzy rule is added."""
    return reviews.evaluate_rules(
        *read_tables(spark, data_dir, "match_reviews", "address_records", "gazetteer")
    )


RULE_ACCURACY_SQL = f"""
WITH answers AS (
    SELECT record_id, min(step) AS step, arg_min(place_id, step) AS place_id FROM (
        SELECT record_id, 1 AS step, place_id FROM {sql.RECORDS}
        UNION ALL SELECT record_id, 2, place_id FROM ({MISSING_SUFFIX_SQL})
        UNION ALL SELECT record_id, 3, place_id FROM ({MISSPELLED_STREETS_SQL}))
    WHERE place_id IS NOT NULL GROUP BY record_id),
judged AS (
    SELECT record_id, place_id, avg(is_match::INTEGER) AS agreement
    FROM match_reviews SEMI JOIN address_records USING (record_id) SEMI JOIN gazetteer USING (place_id) GROUP BY ALL),
pairs AS (SELECT agreement, coalesce(step, 4) AS step FROM judged LEFT JOIN answers USING (record_id, place_id))
SELECT rule_set, count(*) FILTER (step <= last_step AND agreement > 0.5) AS true_matches,
       count(*) FILTER (step <= last_step AND agreement < 0.5) AS false_matches,
       count(*) FILTER (step > last_step AND agreement > 0.5) AS missed,
       true_matches / nullif(true_matches + false_matches, 0) AS match_precision,
       true_matches / nullif(true_matches + missed, 0) AS match_recall
FROM (VALUES ('exact', 1), ('suffix', 2), ('spelling', 3)) AS rule_sets(rule_set, last_step) LEFT JOIN pairs ON true
GROUP BY rule_set
"""


def mine_word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abbreviations and misspellings in confirmed matches that the match key does not yet normalize."""
    return reviews.find_word_variants(
        *read_tables(
            spark,
            data_dir,
            "match_reviews",
            "address_records",
            "gazetteer",
            spread=False,
        )
    )


WORD_VARIANTS_SQL = f"""
SELECT typed[differing[1]] AS typed_word, listed[differing[1]] AS listed_word, count(*) AS pairs,
       count(DISTINCT place_id) AS places
FROM (SELECT *, list_filter(range(1, len(typed) + 1), lambda i: typed[i] <> listed[i]) AS differing FROM (
    SELECT place_id, {sql.clean_words("r.address1")} AS typed, {sql.clean_words("g.address1")} AS listed
    FROM (SELECT record_id, place_id FROM match_reviews GROUP BY ALL HAVING avg(is_match::INTEGER) > 0.5)
    JOIN address_records r USING (record_id) JOIN gazetteer g USING (place_id)))
WHERE len(typed) = len(listed) AND len(differing) = 1 GROUP BY ALL
"""


def rank_free_text_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three candidate places per location in the request log, ranked by token Jaccard similarity."""
    return suggestions.rank_by_words(
        *read_tables(spark, data_dir, "lookup_responses", "gazetteer")
    )


RANKED_CANDIDATES_SQL = f"""
WITH asked AS (SELECT match_key, list_distinct(string_split(match_key, ' ')) AS words
               FROM (SELECT DISTINCT {sql.clean("location_text")} AS match_key FROM lookup_responses)
               WHERE match_key <> ''),
listed AS (SELECT place_id, list_distinct(string_split(match_key, ' ')) AS words FROM {sql.PLACES}),
pairs AS (
    SELECT match_key, place_id, count(*) AS shared, min(a.size + p.size) - count(*) AS either
    FROM (SELECT match_key, len(words) AS size, unnest(words) AS word FROM asked) a
    JOIN (SELECT place_id, len(words) AS size, unnest(words) AS word FROM listed) p USING (word) GROUP BY ALL)
SELECT match_key, CAST(row_number() OVER (PARTITION BY match_key ORDER BY shared / either DESC,
       place_id) AS INTEGER) AS candidate_rank,
       place_id, shared / either AS similarity
FROM pairs WHERE 10 * shared >= 7 * either QUALIFY candidate_rank <= 3
"""


def approx_closest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest place by string similarity for each unmatched address, regardless of which field is wrong."""
    return suggestions.find_closest_by_spelling(
        *read_tables(spark, data_dir, "address_records", "gazetteer")
    )


def reverse_geocode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gazetteer place within 250 metres of each point returned by the lookup service."""
    responses, gazetteer = read_tables(spark, data_dir, "lookup_responses", "gazetteer")
    points = (
        parse_responses(responses)
        .filter(col("outcome") == RESOLVED)
        .select("request_id", "lat", "lng")
        .distinct()
    )
    return suggestions.find_nearest_places(points, "request_id", gazetteer)


NEAREST_PLACES_SQL = f"""
WITH answers AS MATERIALIZED (SELECT request_id, lat, lng FROM {sql.REQUESTS} WHERE outcome = 'resolved')
SELECT request_id, place_id, distance_m FROM answers LEFT JOIN (
    SELECT request_id, place_id, {sql.distance_m("a", "p")} AS distance_m FROM answers a
    JOIN {sql.PLACES} p ON {sql.within_distance("a", "p", 250)}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance_m, place_id) = 1) USING (request_id)
"""
