"""Geocode addresses through a remote lookup service and cache its responses."""

import time
import urllib.parse
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from doorpin.functions.address import format_location
from doorpin.jobs.address_files import GeocodedFiles
from doorpin.operators.joins import filter_newer_records
from doorpin.plans.address_files import project_address
from doorpin.plans.geocoding import stops_on_failure, with_match_key
from doorpin.plans.lookups import PAUSE_MS, REQUEST_ORDER, RESOLVED, build_lookup_cache
from doorpin.sources.filesystem import validate_paths
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import materialize
from doorpin.sources.text_files import TextFiles

GeocodingService = Callable[[str], str]


def cache_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return the table that caches the latest service response for each match key."""
    schema = "match_key string, request_id bigint, requested_at timestamp, outcome string, lat double, lng double"
    return KeyedTable(spark, f"{base_path}/cache", ["match_key"], schema)


def update_cache(cache: KeyedTable, request_log: DataFrame) -> None:
    """Upsert a batch of the request log into the cache. Batches may overlap, be replayed or arrive out of order."""
    cache.upsert(
        filter_newer_records(
            build_lookup_cache(request_log), cache.read(), cache.key, REQUEST_ORDER
        )
    )


def http_service(url_template: str, timeout_s: float = 10.0) -> GeocodingService:
    """Return a client that fetches ``url_template`` with ``{location}`` replaced by the URL-encoded location."""

    def fetch(location_text: str) -> str:
        url = url_template.replace(
            "{location}", urllib.parse.quote(location_text, safe="")
        )
        with urllib.request.urlopen(url, timeout=timeout_s) as response:
            return response.read().decode("utf-8", errors="replace")

    return fetch


def send_lookups(
    locations: DataFrame,
    service: GeocodingService,
    callers: int,
    pause_ms: int = PAUSE_MS,
) -> DataFrame:
    """Call the service for each ``location_text`` and return the materialized request log.

    Throughput is bounded by the service's rate limit, not the cluster: each of the ``callers`` is one task that
    sleeps after every request. A request that raises ``OSError`` is logged with a null body. If an executor is
    lost, its task's requests are sent again.
    """

    def send_requests(batches):
        for batch in batches:
            sent_at_us, latencies, bodies = [], [], []
            for location_text in batch["location_text"].to_pylist():
                sent_at_us.append(time.time_ns() // 1_000)
                try:
                    bodies.append(service(location_text))
                    latencies.append(
                        (time.time_ns() // 1_000 - sent_at_us[-1]) // 1_000
                    )
                except OSError:
                    bodies.append(None)
                    latencies.append(None)
                time.sleep(pause_ms / 1_000)
            response_columns = [
                pa.array(sent_at_us, pa.int64()),
                pa.array(latencies, pa.int32()),
                pa.array(bodies, pa.string()),
            ]
            yield pa.record_batch(
                [*batch.columns, *response_columns],
                [*batch.column_names, "sent", "latency_ms", "body"],
            )

    partitioned = locations.repartition(callers, "location_text").selectExpr(
        "bigint(spark_partition_id()) AS caller_id", "location_text"
    )
    responses = partitioned.mapInArrow(
        send_requests,
        "caller_id bigint, location_text string, sent bigint, latency_ms int, body string",
    )
    return materialize(responses).selectExpr(
        "xxhash64(location_text, sent) AS request_id",
        "caller_id",
        "bigint(NULL) AS record_id",
        "location_text",
        "timestamp_micros(sent) AS requested_at",
        "latency_ms",
        "body",
    )


def geocode_files_remotely(
    spark: SparkSession,
    input_path: str,
    service: GeocodingService,
    output: str,
    callers: int,
    pause_ms: int = PAUSE_MS,
    on_failure: str = "skip",
) -> GeocodedFiles:
    """Geocode address files like ``geocode_files``, using a remote service instead of the gazetteer.

    Only distinct keys missing from ``<output>/cache`` are requested, so a rerun retries only the keys that
    ended in an error. Requests are appended to ``<output>/requests``.
    """
    stops_on_failure(on_failure)
    validate_paths(spark, [input_path], output)
    cache = cache_table(spark, output)
    records = project_address(
        TextFiles(spark, input_path).scan_csv().select("line")
    ).filter("error IS NULL")
    distinct_locations = (
        with_match_key(records)
        .filter("match_key <> ''")
        .groupBy("match_key")
        .agg(F.min(format_location()).alias("location_text"))
    )
    request_log = send_lookups(
        distinct_locations.join(cache.read(), "match_key", "left_anti"),
        service,
        callers,
        pause_ms,
    )
    request_log.write.mode("append").parquet(f"{output}/requests")
    update_cache(cache, request_log)

    result = GeocodedFiles(spark, output)
    resolved = (
        cache.read()
        .filter(col("outcome") == RESOLVED)
        .withColumn("place_id", lit(None).cast("bigint"))
    )
    result.start(input_path, resolved, on_failure)
    return result
