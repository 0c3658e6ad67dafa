"""Queries on the remote lookup service's request log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorpin.jobs.lookups import cache_table, update_cache
from doorpin.plans import lookups
from doorpin.queries import sql
from doorpin.queries.geocoding import DEFAULT_CUT
from doorpin.sources.scratch import new_scratch_path
from doorpin.sources.sinks import make_overwrite_writer
from doorpin.sources.tables import read_table, read_tables


def _load_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.build_lookup_cache(read_table(spark, data_dir, "lookup_responses"))


def parse_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome, with the place and coordinates for resolved requests."""
    request_log = read_table(spark, data_dir, "lookup_responses")
    return lookups.deduplicate_requests(
        request_log, "match_key", "outcome", "place", "lat", "lng"
    )


PARSED_RESPONSES_SQL = (
    f"SELECT request_id, match_key, outcome, place, lat, lng FROM {sql.REQUESTS}"
)


def upsert_lookup_cache(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Upsert the latest responses into the cache table in two batches, split at ``cut``, and return the cache."""
    request_log = read_table(spark, data_dir, "lookup_responses")
    cache = cache_table(spark, output or new_scratch_path(spark, "lookups"))
    update_cache(cache, request_log.filter(col("requested_at") < cut))
    update_cache(cache, request_log.filter(col("requested_at") >= cut))
    return cache.read()


LOOKUP_CACHE_SQL = f"SELECT * FROM {sql.CACHE}"


def geocode_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode records against the gazetteer, falling back to cached service responses."""
    return lookups.geocode_with_cache(
        *read_tables(spark, data_dir, "address_records", "gazetteer"),
        _load_cache(spark, data_dir),
    )


CACHED_COORDINATES_SQL = f"""
SELECT record_id, CASE WHEN place_id IS NOT NULL THEN 'gazetteer' WHEN outcome = 'resolved' THEN 'cache'
                       WHEN outcome = 'not_found' THEN 'known_miss' ELSE 'unknown' END AS origin,
       coalesce(r.lat, c.lat) AS lat, coalesce(r.lng, c.lng) AS lng
FROM {sql.RECORDS} r LEFT JOIN {sql.CACHE} c USING (match_key)
"""


def plan_pending_lookups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the queue of locations that still need a lookup, most frequent first. No requests are sent."""
    queue = lookups.find_pending_lookups(
        *read_tables(spark, data_dir, "address_records", "gazetteer"),
        _load_cache(spark, data_dir),
    )
    output = output or new_scratch_path(spark, "queue")
    make_overwrite_writer(queue, output).parquet(output)
    return queue


PENDING_LOOKUPS_SQL = f"""
SELECT match_key, arg_min(concat(address1, ', ', city, ' ', state, ' ', zip, ' ', country), record_id) AS location_text,
       count(*) AS records, row_number() OVER (ORDER BY count(*) DESC, min(record_id)) AS queue_position,
       50 * (queue_position - 1) AS earliest_send_ms
FROM {sql.RECORDS} WHERE place_id IS NULL AND match_key <> '' AND match_key NOT IN (SELECT match_key FROM {sql.CACHE})
GROUP BY match_key
"""


def propose_gazetteer_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new places from cached service responses, with the number of rejected records each would match."""
    tables = read_tables(
        spark, data_dir, "address_records", "gazetteer", "postal_areas"
    )
    return lookups.propose_places(*tables, _load_cache(spark, data_dir))


PROPOSED_PLACES_SQL = f"""
WITH rejects AS (SELECT * EXCLUDE (place_id, lat, lng) FROM {sql.RECORDS} WHERE place_id IS NULL),
proposed AS (
    SELECT coalesce((SELECT max(place_id) FROM gazetteer), 0)
               + row_number() OVER (ORDER BY length(match_key), match_key) AS place_id,
           address1, city, state, zip, country, lat, lng, match_key AS own_key
    FROM (SELECT * FROM rejects QUALIFY record_id = min(record_id) OVER (PARTITION BY match_key))
    JOIN {sql.CACHE} USING (match_key) WHERE outcome = 'resolved'),
rescued AS (
    SELECT place_id, count(*) AS records FROM rejects JOIN {sql.build_index("proposed")} USING (match_key) GROUP BY ALL)
SELECT * RENAME (own_key AS match_key), {sql.strip("zip")} IN (SELECT zip FROM postal_areas) AS known_zip
FROM proposed JOIN rescued USING (place_id)
"""


def compare_cache_with_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and distance by state, to assess how well the gazetteer could replace the service."""
    return lookups.compare_with_gazetteer(
        _load_cache(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )


CACHE_COMPARISON_SQL = f"""
SELECT in_gazetteer, state, count(*) AS locations, count(*) FILTER (outcome = 'resolved') AS resolved,
       count(*) FILTER (metres > 100) AS far_apart, median(metres) AS median_m, max(metres) AS max_m
FROM (SELECT place_id IS NOT NULL AS in_gazetteer, {sql.clean("g.state")} AS state, outcome,
             IF(c.lat + i.lat IS NULL, NULL, {sql.distance_m("c", "i")}) AS metres
      FROM {sql.CACHE} c LEFT JOIN {sql.INDEX} i USING (match_key) LEFT JOIN gazetteer g USING (place_id))
GROUP BY ALL
"""


def lookup_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each caller's daily requests, including failures, potential cache hits and rate limit violations."""
    return lookups.summarize_daily_usage(
        read_table(spark, data_dir, "lookup_responses")
    )


DAILY_USAGE_SQL = f"""
SELECT caller_id, {sql.utc_date("requested_at")} AS request_day, count(*) AS requests,
       count(*) FILTER (outcome = 'resolved') AS resolved, count(*) FILTER (outcome = 'not_found') AS not_found,
       count(*) FILTER (outcome NOT IN ('resolved', 'not_found')) AS errors,
       count(*) FILTER (known AND match_key <> '') AS avoidable,
       count(*) FILTER (epoch_us(requested_at) < pause_end) AS too_soon
FROM (
    SELECT *, bool_or(outcome = 'resolved') OVER (by_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known,
           lag(IF(outcome = 'resolved', epoch_us(requested_at) + 1000 * (coalesce(latency_ms, 0)::BIGINT + 50), NULL))
               OVER by_caller AS pause_end
    FROM {sql.REQUESTS}
    WINDOW by_key AS (PARTITION BY match_key ORDER BY requested_at, request_id),
           by_caller AS (PARTITION BY caller_id ORDER BY requested_at, request_id))
GROUP BY ALL
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the service's daily median and tail latencies, which limit remote geocoding throughput."""
    return lookups.compute_latency_quantiles(
        read_table(spark, data_dir, "lookup_responses", spread=False)
    )
