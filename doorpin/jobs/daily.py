"""Scheduled incremental geocoding, partitioned by UTC arrival date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from doorpin.functions.times import utc_date
from doorpin.plans.geocoding import lookup_coordinates, project_geocoded, split_rejects
from doorpin.schemas import RECORD_FIELDS
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import checkpoint
from doorpin.sources.sinks import make_overwrite_writer
from doorpin.sources.together import run_concurrently


def ledger_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ledger of processed days, with each day's run number and record counts."""
    schema = (
        "received_day date, run_no int, records bigint, matched bigint, rejected bigint"
    )
    return KeyedTable(spark, f"{output_dir}/ledger", ["received_day"], schema)


def geocode_new_days(
    records_df: DataFrame, index_df: DataFrame, output_dir: str
) -> None:
    """Geocode unprocessed days into ``<output_dir>/geocoded`` and ``<output_dir>/rejects``, then update the ledger.

    Days in the ledger are never read or written again, so ``records_df`` should contain only days that have ended.
    A day partially written by a previous run is not in the ledger and is overwritten.
    """
    spark = records_df.sparkSession
    ledger = ledger_table(spark, output_dir)
    # This job collects only one row per calendar day to the driver.
    processed_days = {day for (day,) in ledger.read().select("received_day").collect()}
    pending_df = records_df.filter(_exclude_days_predicate(processed_days)).select(
        "record_id", *RECORD_FIELDS, utc_date("received_at").alias("received_day")
    )
    results_df = checkpoint(
        lookup_coordinates(pending_df, index_df)
        .drop("match_key")
        .hint("rebalance", "received_day")
    )
    counts_df = checkpoint(
        results_df.groupBy("received_day").agg(
            count("*").alias("records"),
            count("place_id").alias("matched"),
            count("error").alias("rejected"),
        )
    )
    daily_counts = counts_df.collect()
    if not daily_counts:
        return

    matched_df, failed_df = split_rejects(results_df)
    geocoded_df = project_geocoded(matched_df, ["received_day", "record_id"])
    rejects_df = failed_df.drop("place_id", "lat", "lng")
    run_concurrently(
        spark,
        lambda: _overwrite_day_partitions(
            geocoded_df,
            f"{output_dir}/geocoded",
            [row.received_day for row in daily_counts if not row.matched],
        ),
        lambda: _overwrite_day_partitions(
            rejects_df,
            f"{output_dir}/rejects",
            [row.received_day for row in daily_counts if not row.rejected],
        ),
    )
    run_no = (ledger.version() or 0) + 1
    ledger.upsert(counts_df.withColumn("run_no", lit(run_no)), run_no)


def _exclude_days_predicate(days: set[date]) -> Column:
    """Build a predicate that excludes ``days``, using ``received_at`` ranges to allow Parquet predicate pushdown."""
    one_day = timedelta(days=1)
    range_starts = sorted(day for day in days if day - one_day not in days)
    range_ends = sorted(day + one_day for day in days if day + one_day not in days)
    predicates = (
        f"(received_at < TIMESTAMP '{start} 00:00:00Z' OR received_at >= TIMESTAMP '{end} 00:00:00Z')"
        for start, end in zip(range_starts, range_ends)
    )
    return expr(" AND ".join(predicates) or "true")


def _overwrite_day_partitions(df: DataFrame, path: str, empty_days: list[date]) -> None:
    """Overwrite this run's day partitions. Empty days are written separately because a partitioned write skips them."""
    make_overwrite_writer(df, path, ["received_day"], keep_others=True).parquet(path)
    for day in empty_days:
        partition_path = f"{path}/received_day={day}"
        make_overwrite_writer(df.drop("received_day").limit(0), partition_path).parquet(
            partition_path
        )
