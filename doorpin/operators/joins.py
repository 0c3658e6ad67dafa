"""Skew-tolerant joins and aggregations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from doorpin.sources.scratch import checkpoint

_HOT_KEY_SAMPLE_FRACTION = 0.01
_HOT_KEY_COUNT_THRESHOLD = 16


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a lookup ``table`` with few rows per join key.

    Spark broadcasts the table if it is small enough. Otherwise hot keys are split across tasks, either by adaptive
    query execution (AQE), which needs no extra pass, or by salting if the session config rules out AQE skew handling.

    AQE splits a key only if both sides come directly from a shuffle, which is not the case for a table just grouped
    by the same key. Adding a hash of the key to the join keys forces a separate shuffle on that side, and lets the
    sort compare integers instead of long strings.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = rows.schema, table.schema
    for key in keys:
        if left[key].dataType.simpleString() != right[key].dataType.simpleString():
            raise TypeError(
                f"{key} is {left[key].dataType} on one side and {right[key].dataType} on the other"
            )
    key_hash = xxhash64(*keys).alias("_digest")
    rows = rows.select("*", key_hash)
    table = table.select("*", key_hash)
    temp_cols = ["_digest"]
    if (
        not _aqe_handles_skew(rows.sparkSession)
        and (num_salts := _hot_key_salt_count(rows)) is not None
    ):
        rows = rows.withColumn("_salt", spark_partition_id() % num_salts)
        table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        temp_cols.append("_salt")
    return rows.join(table, [*temp_cols, *keys], how).drop(*temp_cols)


def _aqe_handles_skew(spark: SparkSession) -> bool:
    """Return whether AQE will detect and split a skewed join key.

    With very many partitions, map tasks report only their average shuffle block size unless configured otherwise.
    """
    get_conf = spark.conf.get
    aqe_flags = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    detects_skewed_blocks = (
        int(get_conf("spark.sql.shuffle.partitions")) <= compression_threshold
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return detects_skewed_blocks and all(
        get_conf(flag).lower() == "true" for flag in aqe_flags
    )


def _hot_key_salt_count(rows: DataFrame) -> Column | None:
    """Return the salt count for a row's ``_digest``, proportional to key frequency, or None if no key needs salting.

    The collect is bounded by the task count, since fewer keys than that can exceed one task's share of the rows.
    """
    counts = checkpoint(
        rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy("_digest").count()
    )
    num_tasks = ceil(
        col("count")
        * get_parallelism(rows.sparkSession)
        / counts.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        counts.select(num_tasks.alias("tasks"), "_digest").filter("tasks > 1").collect()
    )
    if not hot_keys:
        return None
    salt_counts, key_hashes = np.array(sorted(hot_keys, reverse=True)).T
    salt_count_by_hash = map_from_arrays(lit(key_hashes), lit(salt_counts))
    return when(
        col("_digest").isin(key_hashes.tolist()), salt_count_by_hash[col("_digest")]
    ).otherwise(1)


def find_hot_keys(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Estimate which ``key`` values have more than ``limit`` rows, accurately enough to pick a strategy per key."""
    fraction = min(1.0, _HOT_KEY_COUNT_THRESHOLD / limit)
    return (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(col("count") > fraction * limit)
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join, as Spark's size estimates ignore the rows added by ``explode``."""
    return rows.hint("merge")


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_parallelism(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition compute-heavy rows across all tasks. Based on data size alone, Spark might use a single task."""
    return rows.repartition(get_parallelism(rows.sparkSession), *by)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in rows.columns)
    )


def filter_newer_records(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose key is missing from ``stored`` or is stored with lower ``order_by`` values.

    Stored columns listed in ``keep`` are included as ``stored_<name>``.
    """
    stored_cols = [col(name).alias(f"stored_{name}") for name in keep]
    joined = lookup(
        rows,
        stored.select(*keys, struct(*order_by).alias("_stored"), *stored_cols),
        keys,
    )
    return joined.filter(
        col("_stored").isNull() | (struct(*order_by) > col("_stored"))
    ).drop("_stored")


def top_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in ``rank_col``.

    Spark pushes a small row-number limit below the shuffle, so a hot key shuffles only ``k`` rows per
    task instead of all its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
