"""Row numbers, lag/lead and medians computed without moving an entire group into one task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from doorpin.operators.joins import lookup
from doorpin.sources.scratch import checkpoint

_QUANTILE_ACCURACY = 10_000


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must have no ties.

    The rows are range-partitioned and sorted, and only one summary row per partition is collected. The result is
    checkpointed in sorted order, so it can be written without another sort.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    for partition_id, first_row_id, count in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += count
    return sorted_df.withColumn(
        output_col, col("_row") + lit(offsets)[col("_range")]
    ).drop("_range", "_row")


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_lead_cols: Sequence[str] = (),
    counted: Column | None = None,
) -> DataFrame:
    """Add a running count and optional lag/lead columns per key, like a window but tolerant of skewed keys.

    Adds ``position``, the number of rows up to and including the current one (only those matching
    ``counted``, if given). If ``lag_lead_cols`` is given, also adds ``previous`` and ``following``: structs
    of those columns from the adjacent rows, null where there is no such row.

    The rows are range-partitioned by key and sort order, so a hot key spans many partitions. The window runs
    within each partition, and each partition's first and last rows supply the values across partition boundaries.
    """
    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    increment = lit(1) if counted is None else when(counted, 1).otherwise(0)
    payload = struct(*lag_lead_cols) if lag_lead_cols else lit(None).cast("boolean")
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    windowed_df = checkpoint(
        partitioned_df.select(
            "*",
            F.sum(increment)
            .over(local_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("position"),
            lag(payload).over(local_window).alias("previous"),
            lead(payload).over(local_window).alias("following"),
        )
    ).withColumn("_key", struct(*keys))

    # Safe to broadcast: at most two rows per partition, regardless of data size.
    boundary_context = broadcast(
        _get_partition_boundary_context(windowed_df, order_by, payload)
    )
    result = windowed_df.join(boundary_context, ["_range", "_key"], "left").select(
        *df.columns,
        (col("position") + coalesce("_earlier", lit(0))).alias("position"),
        coalesce("previous", "_previous").alias("previous"),
        coalesce("following", "_following").alias("following"),
    )
    return result if lag_lead_cols else result.drop("previous", "following")


def _get_partition_boundary_context(
    windowed_df: DataFrame, order_by: Sequence[str], payload: Column
) -> DataFrame:
    """Return the count from earlier partitions and cross-partition lag/lead for each partition's first and last key."""
    row = struct(
        "_key", struct(*order_by).alias("_order"), payload.alias("shown"), "position"
    )
    boundary_rows = (
        windowed_df.groupBy("_range")
        .agg(array(F.min(row), F.max(row)).alias("ends"))
        .select("_range", posexplode("ends").alias("is_last", "row"))
        .select("_range", (col("is_last") == 1).alias("is_last"), "row.*")
    )
    key_window = Window.partitionBy("_key").orderBy("_range", "is_last")
    is_last = col("is_last")
    context = boundary_rows.select(
        "_key",
        "_range",
        when(~is_last, F.sum(when(is_last, col("position"))).over(key_window)).alias(
            "_earlier"
        ),
        when(~is_last, lag("shown").over(key_window)).alias("_previous"),
        when(is_last, lead("shown").over(key_window)).alias("_following"),
    )
    return context.groupBy("_key", "_range").agg(
        *(F.max(name).alias(name) for name in context.columns[2:])
    )


def median_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a finite ``value_col`` per key, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all of a key's values in one task's memory. Here a quantile sketch first
    bounds the median. Values outside the bounds are only counted, which leaves well under 0.1% of a large
    group to sort. ``df`` is read twice. Null keys and values are excluded.
    """
    df = df.select(*keys, col(value_col).cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    margin = 3 / _QUANTILE_ACCURACY
    bounds_df = df.groupBy(*keys).agg(
        percentile_approx(
            "_value", [0.5 - margin, 0.5 + margin], _QUANTILE_ACCURACY
        ).alias("_bracket")
    )
    value, bounds = col("_value"), col("_bracket")
    clamped = (
        when(value < bounds[0], float("-inf"))
        .when(value > bounds[1], float("inf"))
        .otherwise(value)
    )
    counts = (
        lookup(df, bounds_df, keys, "inner")
        .groupBy(*keys, clamped.alias("_value"))
        .count()
    )

    window = Window.partitionBy(*keys)
    cumulative_counts = counts.select(
        "*",
        F.sum("count").over(window.orderBy("_value")).alias("up_to"),
        F.sum("count").over(window).alias("total"),
    )
    middle_values = cumulative_counts.filter(
        "2 * up_to >= total AND 2 * (up_to - count) <= total"
    )
    return middle_values.groupBy(*keys).agg(avg("_value").alias(output_col))


def median_point(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median ``lat`` and the median ``lng`` per key."""
    values = points.unpivot(list(keys), ["lat", "lng"], "axis", "value")
    medians = median_per_key(values, [*keys, "axis"], "value", "median").groupBy(*keys)
    return medians.agg(
        *(
            expr(f"max(IF(axis = '{axis}', median, NULL)) AS {axis}")
            for axis in ("lat", "lng")
        )
    )
