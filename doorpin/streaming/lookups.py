"""Streaming jobs that join lookup service responses to their records and sessionize requests by caller.

Events may arrive arbitrarily late, so neither job uses a watermark and both retain state for every request.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from doorpin.functions.times import (
    DAY,
    MILLISECOND,
    SECOND,
    micros_between,
    period_start,
)
from doorpin.operators.joins import lookup
from doorpin.plans.lookups import RESOLVED, parse_responses
from doorpin.sources.filesystem import exists, escape_glob
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.sinks import make_overwrite_writer
from doorpin.streaming.batches import (
    SMALL_BATCH_ROWS,
    append_batch,
    cached,
    deduplicate_stream,
    read_batches,
    start,
)

_EVENT_SCHEMA = "record_id bigint, micros bigint, username string, request_id bigint, lat double, lng double"
_SESSION_SCHEMA = (
    "caller_id bigint, started_at timestamp, ended_at timestamp, requests bigint, failures bigint, "
    "ended_on_failure boolean, last_request_id bigint"
)


def join_lookup_responses(
    records: DataFrame,
    request_log: DataFrame,
    output: str,
    interval: str | None = None,
    max_wait_us: int = DAY,
) -> StreamingQuery:
    """Append each resolved request once, joined to its record, if sent within ``max_wait_us`` after the record arrived.

    Both sides are stored in a Parquet table because a stream-stream join would keep every record in executor
    state and send all responses for a record to one task. The table is partitioned by day, and each batch
    reads only the partitions that its rows can join to, so a late row adds only the days around it to the scan.
    """
    spark = records.sparkSession
    responses = parse_responses(request_log.filter("record_id IS NOT NULL")).filter(
        col("outcome") == RESOLVED
    )
    events = records.selectExpr(
        "record_id", "unix_micros(received_at) AS micros", "username"
    ).unionByName(
        responses.selectExpr(
            "record_id",
            "unix_micros(requested_at) AS micros",
            "request_id",
            "lat",
            "lng",
        ),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_num: int) -> None:
        with cached(
            batch_df.withColumns(
                {"day": floor(col("micros") / DAY), "batch": lit(batch_num)}
            )
        ) as new_events:
            make_overwrite_writer(
                new_events, f"{output}/arrivals", ["day", "batch"], keep_others=True
            ).parquet(f"{output}/arrivals")
            candidates = _read_join_candidates(
                new_events, f"{output}/arrivals", max_wait_us
            )
            append_batch(
                _find_new_pairs(candidates, batch_num, max_wait_us),
                f"{output}/answers",
                batch_num,
            )

    return start(events, process_batch, output, interval)


def _read_join_candidates(
    new_events: DataFrame, path: str, max_wait_us: int
) -> DataFrame:
    """Read the stored events that could join to or duplicate ``new_events``. Assumes few distinct days per batch."""
    spark = new_events.sparkSession
    counts_by_day = dict(new_events.groupBy("day").count().collect())
    if not counts_by_day:
        return new_events
    max_days = -(-max_wait_us // DAY)
    partition_dirs = {
        f"{path}/day={day + offset}"
        for day in counts_by_day
        for offset in range(-max_days, max_days + 1)
    }
    existing_dirs = [
        escape_glob(directory)
        for directory in sorted(partition_dirs)
        if exists(spark, directory)
    ]
    candidates = (
        spark.read.schema(f"{_EVENT_SCHEMA}, day bigint, batch bigint")
        .option("basePath", path)
        .parquet(*existing_dirs)
    )
    if sum(counts_by_day.values()) > SMALL_BATCH_ROWS:
        return candidates
    return candidates.join(
        broadcast(new_events.select("record_id")), "record_id", "left_semi"
    )


def _find_new_pairs(events: DataFrame, batch_num: int, max_wait_us: int) -> DataFrame:
    """Return the record-response pairs whose later side first arrived in this batch."""
    responses = (
        events.filter("request_id IS NOT NULL")
        .groupBy("request_id", "record_id", "micros", "lat", "lng")
        .agg(F.min("batch").alias("answer_batch"))
    )
    records = events.filter("request_id IS NULL").selectExpr(
        "record_id", "username", "micros AS received", "batch"
    )
    return (
        lookup(responses, records, "record_id", "inner")
        .withColumn("wait", col("micros") - col("received"))
        .filter(
            f"greatest(batch, answer_batch) = {batch_num} AND wait BETWEEN 0 AND {max_wait_us}"
        )
        .selectExpr(
            "request_id",
            "record_id",
            "username",
            "lat",
            "lng",
            f"wait DIV {MILLISECOND} AS wait_ms",
        )
    )


def read_joined_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the record-response pairs written by ``join_lookup_responses``."""
    schema = "request_id bigint, record_id bigint, username string, lat double, lng double, wait_ms bigint"
    return read_batches(spark, f"{output}/answers", schema)


def get_sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sessions table maintained by ``sessionize_requests``."""
    return KeyedTable(
        spark, f"{output}/runs", ["caller_id", "started_at"], _SESSION_SCHEMA
    )


def sessionize_requests(
    request_log: DataFrame,
    output: str,
    interval: str | None = None,
    gap_us: int = 60 * SECOND,
) -> StreamingQuery:
    """Maintain each caller's sessions in ``get_sessions_table``, grouping requests less than ``gap_us`` apart.

    A late request can extend a stored session or merge two. Requests in one tumbling window of length ``gap_us`` always
    share a session and are pre-aggregated, so even the busiest caller contributes one row per window to the merge.
    """
    spark = request_log.sparkSession
    sessions = get_sessions_table(spark, output)
    requests = parse_responses(request_log).select(
        "request_id",
        "caller_id",
        "requested_at",
        (col("outcome") != RESOLVED).alias("failed"),
    )

    def process_batch(batch_df: DataFrame, batch_num: int) -> None:
        single_request_sessions = batch_df.selectExpr(
            "caller_id",
            "requested_at AS started_at",
            "requested_at AS ended_at",
            "1 AS requests",
            "int(failed) AS failures",
            "failed AS ended_on_failure",
            "request_id AS last_request_id",
        )
        aggregated = _combine(
            single_request_sessions.withColumn(
                "run", period_start("started_at", gap_us)
            )
        )
        append_batch(aggregated, f"{output}/periods", batch_num)
        partial_sessions = spark.read.schema(_SESSION_SCHEMA).parquet(
            f"{output}/periods/batch={batch_num}"
        )
        sessions.upsert(
            _merge_sessions(sessions.read(before=batch_num), partial_sessions, gap_us),
            batch_num,
            removed="absorbed",
        )

    return start(
        deduplicate_stream(requests, ["request_id"]),
        process_batch,
        output,
        interval,
        "update",
    )


def _combine(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per caller and session key (``run``)."""
    aggregated = partial_sessions.groupBy("caller_id", "run").agg(
        F.min("started_at").alias("started_at"),
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
        F.max(struct("ended_at", "last_request_id", "ended_on_failure")).alias("last"),
    )
    return aggregated.select(
        "caller_id", "started_at", "requests", "failures", "last.*"
    )


def _merge_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap_us: int
) -> DataFrame:
    """Merge partial and nearby stored sessions. Stored sessions merged into an earlier one are marked ``absorbed``."""
    bounds = partial_sessions.groupBy("caller_id").agg(
        F.min("started_at").alias("earliest"), F.max("ended_at").alias("latest")
    )
    is_within_gap = (micros_between("ended_at", "earliest") < gap_us) & (
        micros_between("latest", "started_at") < gap_us
    )
    candidates = (
        lookup(stored_sessions, bounds, "caller_id", "inner")
        .filter(is_within_gap)
        .select(*partial_sessions.columns)
    )
    sessions = candidates.withColumn("stored", lit(True)).union(
        partial_sessions.withColumn("stored", lit(False))
    )

    caller_window = Window.partitionBy("caller_id").orderBy("started_at", "stored")
    idle_us = micros_between(
        F.max("ended_at").over(
            caller_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "started_at",
    )
    with_start_flag = sessions.withColumn(
        "begins", coalesce(idle_us >= gap_us, lit(True))
    )
    sessionized = with_start_flag.withColumn(
        "run", F.max(when(col("begins"), col("started_at"))).over(caller_window)
    )
    tombstones = sessionized.filter("stored AND started_at <> run").selectExpr(
        "caller_id", "started_at", "true AS absorbed"
    )
    return (
        _combine(sessionized)
        .withColumn("absorbed", lit(False))
        .unionByName(tombstones, allowMissingColumns=True)
    )
