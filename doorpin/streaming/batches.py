"""Shared micro-batch helpers for the streaming jobs.

Every job takes a streaming DataFrame and an ``output`` directory, and returns the started query. Without a trigger
``interval`` it processes all available data and stops. When restarted on the same directory, it resumes from its
checkpoint. An interrupted batch is replayed, and every write is keyed by batch number so replays are idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from doorpin.schemas import TABLE_SCHEMAS
from doorpin.sources import filesystem
from doorpin.sources.tables import empty_table

# Maximum batch size, in rows, for broadcasting the batch's keys to filter a large stored table.
SMALL_BATCH_ROWS = 1_000_000


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files for a table in ``TABLE_SCHEMAS`` from ``landing_dir``, up to ``max_files`` per batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(landing_dir)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its 1-based batch number."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/stream_progress"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .foreachBatch(lambda rows, batch_id: process_batch(rows, batch_id + 1))
        .start()
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the first batch that contains the key. The query must run in ``update`` mode.

    ``dropDuplicates`` would send all rows of a hot key to one task, whereas an aggregation reduces them before the
    shuffle. A key is new if its earliest and latest batch timestamps are equal.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    aggregated = (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(struct(*value_columns)).alias("_row"),
            (F.min("_batch") == F.max("_batch")).alias("_new"),
        )
    )
    return aggregated.filter("_new").select(*keys, "_row.*")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a batch and unpersist on exit. Unlike checkpointing, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_batch(rows: DataFrame, path: str, batch_num: int) -> None:
    """Write a batch partition to an append-only table, overwriting any earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_num}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only table with its ``batch`` partition column. Empty if no batch has been written yet."""
    schema = f"{schema}, batch bigint"
    return (
        spark.read.schema(schema).parquet(path)
        if filesystem.exists(spark, path)
        else empty_table(spark, schema)
    )
