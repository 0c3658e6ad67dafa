"""Transformations of the remote lookup service's request log: outcomes, result cache, and pending lookups.

Log rows with the same ``request_id`` are duplicates of one request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    length,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from doorpin.functions.address import format_location, match_key
from doorpin.functions.evaluation import evaluate_once
from doorpin.functions.geo import distance_m, is_valid_coordinate
from doorpin.functions.replies import (
    is_valid_json,
    parse_response,
    get_response_number,
    get_response_string,
)
from doorpin.functions.text import strip_line
from doorpin.functions.times import MILLISECOND, micros_between, utc_date
from doorpin.operators.joins import latest_per_key, lookup
from doorpin.operators.ordering import (
    with_sequence_columns,
    median_per_key,
    add_global_row_number,
)
from doorpin.plans.geocoding import build_index, find_unmatched, with_match_key
from doorpin.schemas import LOCATION_FIELDS
from doorpin.sources.scratch import checkpoint

RESOLVED = "resolved"
NOT_FOUND = "not_found"

# The service's rate limit: the minimum delay between requests from the same caller.
PAUSE_MS = 50

REQUEST_ORDER = ("requested_at", "request_id")
CACHE_COLUMNS = ("match_key", "request_id", "requested_at", "outcome", "lat", "lng")


def parse_responses(log: DataFrame) -> DataFrame:
    """Replace ``body`` with ``match_key``, ``outcome``, ``place``, ``lat`` and ``lng``, keeping duplicate rows.

    The outcome is ``timeout`` (no body), ``malformed``, ``not_found``, ``refused`` (any other status except
    ``ok``), ``no_point`` or ``resolved``. Only resolved requests have a place and coordinates, taken from the
    first result.
    """
    status = col("_status")
    outcome = (
        when(col("body").isNull(), "timeout")
        .when(status.isNull(), "malformed")
        .when(status == NOT_FOUND, NOT_FOUND)
        .when(status != "ok", "refused")
        .when(~is_valid_coordinate(), "no_point")
        .otherwise(RESOLVED)
    )
    parsed_fields = struct(
        when(
            is_valid_json("_reply", "body"), get_response_string("_reply", "status")
        ).alias("_status"),
        get_response_number("_reply", "results[0].point.lat").alias("lat"),
        get_response_number("_reply", "results[0].point.lng").alias("lng"),
    )
    result_cols = {
        "place": get_response_string("_reply", "results[0].place"),
        "lat": col("lat"),
        "lng": col("lng"),
    }
    return (
        log.withColumn("_reply", evaluate_once(parse_response("body")))
        .select("*", inline(array(parsed_fields)))
        .withColumns({"match_key": match_key("location_text"), "outcome": outcome})
        .withColumns(
            {
                name: when(col("outcome") == RESOLVED, value)
                for name, value in result_cols.items()
            }
        )
        .drop("body", "_reply", "_status")
    )


def deduplicate_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``request_id``, with the given columns from ``parse_responses``."""
    return parse_responses(log).select("request_id", *columns).distinct()


def build_lookup_cache(log: DataFrame) -> DataFrame:
    """Return the latest result for each non-empty match key.

    Not-found results are cached too. Errors are ignored, so they never overwrite an earlier result.
    """
    responses = parse_responses(log).filter(col("outcome").isin(RESOLVED, NOT_FOUND))
    keyed = responses.withColumn("match_key", evaluate_once(col("match_key"))).filter(
        "match_key <> ''"
    )
    return latest_per_key(keyed.select(*CACHE_COLUMNS), ["match_key"], REQUEST_ORDER)


def geocode_with_cache(
    records: DataFrame, gazetteer: DataFrame, cache: DataFrame
) -> DataFrame:
    """Return each record's coordinates and their ``origin``: gazetteer, cache, known_miss or unknown."""
    gazetteer_result = struct(lit("gazetteer").alias("origin"), "lat", "lng")
    origin = when(col("outcome") == RESOLVED, "cache").otherwise("known_miss")
    cache_result = struct(origin.alias("origin"), "lat", "lng")
    results_by_key = (
        build_index(gazetteer)
        .select("match_key", gazetteer_result.alias("listed"))
        .join(
            cache.select("match_key", cache_result.alias("cached")), "match_key", "full"
        )
        .select("match_key", coalesce("listed", "cached").alias("answer"))
    )
    return lookup(with_match_key(records), results_by_key, "match_key").selectExpr(
        "record_id",
        "coalesce(answer.origin, 'unknown') AS origin",
        "answer.lat",
        "answer.lng",
    )


def find_pending_lookups(
    records: DataFrame, gazetteer: DataFrame, cache: DataFrame, pause_ms: int = PAUSE_MS
) -> DataFrame:
    """Return a queue of distinct locations missing from both the gazetteer and the cache, most frequent first."""
    pending = (
        find_unmatched(records, gazetteer)
        .filter("match_key <> ''")
        .groupBy("match_key")
        .agg(
            min_by(format_location(), "record_id").alias("location_text"),
            count("*").alias("records"),
            F.min("record_id").alias("first_record"),
        )
        .join(cache, "match_key", "left_anti")
    )
    queue = add_global_row_number(
        pending, [desc("records"), "first_record"], "queue_position", start=1
    )
    return queue.withColumn(
        "earliest_send_ms", (col("queue_position") - 1) * pause_ms
    ).drop("first_record")


def propose_places(
    records: DataFrame, gazetteer: DataFrame, postal_areas: DataFrame, cache: DataFrame
) -> DataFrame:
    """Propose gazetteer rows for unmatched keys the service resolved, counting the ``records`` each would match.

    Address fields come from the key's first record, and IDs start after the gazetteer's maximum. A new place is
    also indexed without its city, so each record counts only toward the place it would match once all are added.
    Shorter keys get lower IDs, which ensures that each place's own key resolves to it. ``known_zip`` is false if
    the ZIP code is not in ``postal_areas``; such places should be reviewed before being added.
    """
    unmatched = checkpoint(
        find_unmatched(records, gazetteer)
        .groupBy("match_key")
        .agg(
            min_by(struct(*LOCATION_FIELDS), "record_id").alias("first"),
            count("*").alias("records"),
        )
    )
    resolved = unmatched.join(cache.filter(col("outcome") == RESOLVED), "match_key")
    first_id = (gazetteer.agg(F.max("place_id")).first()[0] or 0) + 1
    order = [length("match_key"), "match_key"]
    places = add_global_row_number(
        resolved.select("match_key", "first.*", "lat", "lng"),
        order,
        "place_id",
        first_id,
    )
    counts = (
        unmatched.join(build_index(places), "match_key")
        .groupBy("place_id")
        .agg(F.sum("records").alias("records"))
    )
    known_zips = postal_areas.selectExpr("zip AS area", "true AS known_zip")
    flagged = lookup(
        places.join(counts, "place_id").withColumn("area", strip_line("zip")),
        known_zips,
        "area",
    )
    return flagged.select(
        "place_id", *LOCATION_FIELDS, "lat", "lng", "match_key", "records", "known_zip"
    ).fillna(False)


def compute_error_by_level(
    estimates: DataFrame, records: DataFrame, cache: DataFrame
) -> DataFrame:
    """Summarize the distance between estimated and cached service coordinates for each ``match_level``."""
    cached_points = cache.select("match_key", struct("lat", "lng").alias("answer"))
    reference_points = lookup(
        with_match_key(records), cached_points, "match_key"
    ).select("record_id", "answer")
    distance = distance_m("lat", "lng", "answer.lat", "answer.lng").alias("distance")
    distances = checkpoint(
        estimates.join(reference_points, "record_id").select("match_level", distance)
    )
    totals = distances.groupBy("match_level").agg(
        count("*").alias("records"),
        count("distance").alias("compared"),
        F.max("distance").alias("max_m"),
    )
    return totals.join(
        median_per_key(distances, ["match_level"], "distance", "median_m"),
        "match_level",
        "left",
    )


def compare_with_gazetteer(
    cache: DataFrame, gazetteer: DataFrame, threshold_m: float = 100.0
) -> DataFrame:
    """Summarize, by state, gazetteer coverage of cached locations and the distance between the two sources' points."""
    index = build_index(gazetteer).withColumnsRenamed(
        {"lat": "place_lat", "lng": "place_lng"}
    )
    joined = lookup(
        cache.join(index, "match_key", "left"),
        gazetteer.select("place_id", "state"),
        "place_id",
    )
    comparisons = checkpoint(
        joined.select(
            col("place_id").isNotNull().alias("in_gazetteer"),
            match_key("state").alias("state"),
            "lat",
            distance_m("lat", "lng", "place_lat", "place_lng").alias("distance"),
        )
    )
    group_keys = ["in_gazetteer", "state"]
    totals = comparisons.groupBy(*group_keys).agg(
        count("*").alias("locations"),
        count("lat").alias("resolved"),
        count_if(col("distance") > threshold_m).alias("far_apart"),
        F.max("distance").alias("max_m"),
    )
    return totals.join(
        median_per_key(comparisons, group_keys, "distance", "median_m"),
        group_keys,
        "left",
    ).select(*group_keys, "locations", "resolved", "far_apart", "median_m", "max_m")


def summarize_daily_usage(log: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Count each caller's requests per UTC day, by outcome.

    ``avoidable`` counts requests for a key that any caller had already resolved. ``too_soon`` counts requests
    sent before the rate-limit delay after the caller's previous request had elapsed, if that request was resolved.
    """
    requests = checkpoint(
        deduplicate_requests(
            log, "caller_id", "requested_at", "latency_ms", "match_key", "outcome"
        )
    )
    outcome = col("outcome")
    sort_key = struct(*REQUEST_ORDER)
    first_resolved = (
        requests.filter((outcome == RESOLVED) & (col("match_key") != ""))
        .groupBy("match_key")
        .agg(F.min(sort_key).alias("first_resolved"))
    )
    wait_ms = coalesce(col("latency_ms").cast("bigint"), lit(0)) + pause_ms
    flagged = lookup(requests, first_resolved, "match_key").select(
        "caller_id",
        *REQUEST_ORDER,
        "outcome",
        (sort_key > col("first_resolved")).alias("avoidable"),
        when(outcome == RESOLVED, wait_ms).alias("wait_ms"),
    )
    ordered = with_sequence_columns(
        flagged, ["caller_id"], REQUEST_ORDER, ["requested_at", "wait_ms"]
    )
    too_soon = (
        micros_between("previous.requested_at", "requested_at")
        < col("previous.wait_ms") * MILLISECOND
    )
    return ordered.groupBy(
        "caller_id", utc_date("requested_at").alias("request_day")
    ).agg(
        count("*").alias("requests"),
        count_if(outcome == RESOLVED).alias("resolved"),
        count_if(outcome == NOT_FOUND).alias("not_found"),
        count_if(~outcome.isin(RESOLVED, NOT_FOUND)).alias("errors"),
        count_if("avoidable").alias("avoidable"),
        count_if(too_soon).alias("too_soon"),
    )


def compute_latency_quantiles(log: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute the request count and approximate p50, p95 and p99 latency per UTC day.

    Requests with a null latency are excluded. The relative rank error is at most ``1 / accuracy``.
    """
    requests = (
        log.select("request_id", "requested_at", "latency_ms")
        .filter("latency_ms IS NOT NULL")
        .distinct()
    )
    daily_stats = requests.groupBy(utc_date("requested_at").alias("request_day")).agg(
        count("*").alias("requests"),
        percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("at"),
    )
    return daily_stats.selectExpr(
        "request_day",
        "requests",
        "at[0] AS p50_ms",
        "at[1] AS p95_ms",
        "at[2] AS p99_ms",
    )
