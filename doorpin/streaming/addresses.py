"""Streaming jobs that geocode addresses, monitor the match rate and queue unmatched locations.

``index`` is joined to every micro-batch, so it should be a materialized table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from doorpin.functions.times import DAY, HOUR, micros_between, period_start
from doorpin.plans.address_files import match_lines, project_address
from doorpin.plans.geocoding import lookup_coordinates, project_geocoded, with_match_key
from doorpin.sources import filesystem
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.text_files import (
    TextFiles,
    attach_line_numbers,
    to_csv_lines,
    input_split_columns,
    summarize_splits,
)
from doorpin.sources.together import run_concurrently
from doorpin.streaming.batches import (
    SMALL_BATCH_ROWS,
    append_batch,
    cached,
    read_batches,
    start,
)

_INDEX_ROWS_PER_KEY = 20


def _prune_index(
    index: DataFrame, batch_df: DataFrame, add_keys: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter the index to the batch's match keys if the batch is much smaller; otherwise return the full index.

    Broadcasting a small batch's keys lets a large index be scanned without being shuffled on every batch.
    """
    batch_count, index_count = run_concurrently(
        index.sparkSession, batch_df.count, index.count
    )
    if batch_count > min(SMALL_BATCH_ROWS, index_count // _INDEX_ROWS_PER_KEY):
        return index
    return index.join(
        broadcast(add_keys(batch_df).select("match_key")), "match_key", "left_semi"
    )


def _write_geocoded_batch(
    lines: DataFrame, index: DataFrame, output: str, batch_num: int
) -> None:
    index = _prune_index(index, lines, lambda df: with_match_key(project_address(df)))
    with cached(
        match_lines(lines.select("file_id", "line_no", "line"), index)
    ) as match_results:
        geocoded = project_geocoded(
            match_results.filter("lat IS NOT NULL"), ["file_id", "line_no"]
        )
        rejects = match_results.filter("error IS NOT NULL").select(
            "file_id", "line_no", "username", "line", "error"
        )
        append_batch(geocoded, f"{output}/geocoded", batch_num)
        append_batch(rejects, f"{output}/rejects", batch_num)


def geocode_lines(
    lines: DataFrame, index: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Geocode each non-empty line and append it to ``<output>/geocoded``, or to ``<output>/rejects`` with its error."""
    return start(
        lines,
        lambda df, batch_num: _write_geocoded_batch(df, index, output, batch_num),
        output,
        interval,
    )


def geocode_landing_files(
    spark: SparkSession,
    landing_dir: str,
    index: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Geocode complete CSV files as they arrive in ``landing_dir``, like ``geocode_lines``. ``file_id`` is the URI.

    Every file, even an empty one, is recorded in ``get_landed_files_table`` once its rows are written. Spark's file
    source ignores names that start with an underscore or a dot. To avoid silently dropping such a file, the job fails
    at startup or on the next batch until it is renamed. Upload files to a staging location and then move them in.
    """
    landed_table = get_landed_files_table(spark, output)
    checked_paths = set()

    def validate_and_list_paths() -> set[str]:
        files = TextFiles(spark, landing_dir)
        if files.hidden_paths:
            raise ValueError(
                f"a stream cannot read {files.hidden_paths[0]}: rename it, or geocode it as a batch"
            )
        return {f"{landing_dir}/{name}" for name in files.names}

    def process_batch(batch_df: DataFrame, batch_num: int) -> None:
        new_paths = validate_and_list_paths() - checked_paths
        empty_file_uris = [
            filesystem.to_uri(spark, path)
            for path in new_paths
            if filesystem.is_empty_file(spark, path)
        ]
        with cached(to_csv_lines(batch_df)) as lines, cached(
            summarize_splits(lines, col("_part"))
        ) as splits:
            _write_geocoded_batch(
                attach_line_numbers(lines, splits), index, output, batch_num
            )
            line_counts = lines.groupBy("_part").count().toDF("file_id", "lines")
            empty_files = spark.range(1).select(
                explode(lit(empty_file_uris).cast("array<string>")), lit(0)
            )
            if (landed_table.version() or 0) < batch_num:
                landed_table.upsert(line_counts.union(empty_files), batch_num)
                checked_paths.update(new_paths)

    validate_and_list_paths()
    text_stream = spark.readStream.text(landing_dir, lineSep="\n").select(
        "value", *input_split_columns()
    )
    return start(text_stream, process_batch, output, interval)


def get_landed_files_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of files processed by ``geocode_landing_files``, with their line counts."""
    return KeyedTable(
        spark, f"{output}/landed", ["file_id"], "file_id string, lines bigint"
    )


def get_hourly_match_rate_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of hourly metrics maintained by ``monitor_match_rate``."""
    schema = "hour_start timestamp, records bigint, matched bigint, match_rate double"
    return KeyedTable(spark, f"{output}/hourly", ["hour_start"], schema)


def monitor_match_rate(
    records: DataFrame,
    index: DataFrame,
    output: str,
    interval: str | None = None,
    max_delay_us: int = DAY,
) -> StreamingQuery:
    """Maintain record count, match count and match rate per UTC submission hour in ``get_hourly_match_rate_table``.

    Records received more than ``max_delay_us`` after submission go to ``<output>/too_late`` and are not counted.
    Lateness is based on each record's own timestamps, because a watermark would make it depend on batch boundaries.
    """
    spark = records.sparkSession
    hourly_table = get_hourly_match_rate_table(spark, output)
    is_late = micros_between("submitted_at", "received_at") > max_delay_us

    def process_batch(batch_df: DataFrame, batch_num: int) -> None:
        increments = lookup_coordinates(
            batch_df.filter(~is_late), _prune_index(index, batch_df, with_match_key)
        ).select(
            period_start("submitted_at", HOUR),
            lit(1),
            col("error").isNull().cast("int"),
        )
        totals = (
            hourly_table.read(before=batch_num)
            .drop("match_rate")
            .union(increments)
            .groupBy("hour_start")
            .agg(F.sum("records").alias("records"), F.sum("matched").alias("matched"))
            .withColumn("match_rate", col("matched") / col("records"))
        )
        run_concurrently(
            spark,
            lambda: hourly_table.replace(totals, batch_num),
            lambda: append_batch(
                batch_df.filter(is_late), f"{output}/too_late", batch_num
            ),
        )

    return start(records, process_batch, output, interval)


def queue_new_locations(
    records: DataFrame, index: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Queue each non-empty match key missing from the index exactly once, with an example record ID.

    The only state is a sorted table of queued keys, from which each batch reads just the matching pages.
    """
    spark = records.sparkSession
    queued_table = KeyedTable(
        spark,
        f"{output}/queued",
        ["match_key"],
        "match_key string",
        sorted_by="match_key",
    )

    def process_batch(batch_df: DataFrame, batch_num: int) -> None:
        with cached(
            batch_df.groupBy("match_key").agg(F.min("record_id").alias("record_id"))
        ) as batch_keys:
            with cached(
                batch_keys.join(
                    _prune_index(index, batch_keys, lambda df: df),
                    "match_key",
                    "left_anti",
                )
            ) as unmatched:
                new_keys = unmatched.join(
                    queued_table.read_matching(unmatched, before=batch_num),
                    "match_key",
                    "left_anti",
                )
                run_concurrently(
                    spark,
                    lambda: append_batch(new_keys, f"{output}/queue", batch_num),
                    lambda: queued_table.upsert(new_keys, batch_num),
                )

    keys = (
        with_match_key(records)
        .select("match_key", "record_id")
        .filter("match_key <> ''")
    )
    return start(keys, process_batch, output, interval)


def read_location_queue(spark: SparkSession, output: str) -> DataFrame:
    """Read the queue written by ``queue_new_locations``."""
    return read_batches(spark, f"{output}/queue", "match_key string, record_id bigint")
