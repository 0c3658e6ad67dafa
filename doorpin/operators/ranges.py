"""Range joins that scale linearly even when one key has many points and many ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
)

from doorpin.operators.joins import lookup, disable_broadcast, top_k_per_key
from doorpin.sources.scratch import checkpoint

UNBOUNDED_END = 2**61
_BITS_PER_LEVEL = 3
_MAX_LEVEL = 60


def range_join_min(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point_col: str,
    value_col: str,
    top_k: int = 32,
) -> DataFrame:
    """Add to each point the minimum ``value_col`` of the same-key ranges that contain it, or null if there are none.

    ``points`` has the join keys and the integer ``point_col``. ``ranges`` has the join keys, ``value_col`` and the
    inclusive bounds ``low`` and ``high``, within plus or minus ``UNBOUNDED_END``.

    Each key's ``top_k`` lowest-valued ranges are collected into an array, which resolves nearly all points in a
    single join. Unmatched points whose key may have more ranges fall back to a segment tree.
    """
    ranked = top_k_per_key(ranges, keys, [value_col], top_k, "_rank")
    top_k_df = checkpoint(
        ranked.groupBy(*keys).agg(
            collect_list(struct(value_col, "low", "high")).alias("_ranges")
        )
    )
    covering = F.filter(
        "_ranges",
        lambda candidate: col(point_col).between(candidate["low"], candidate["high"]),
    )
    first_pass = lookup(points, top_k_df, keys).withColumn(
        value_col, array_min(covering)[value_col]
    )

    is_full = size("_ranges") == top_k
    hot_keys = top_k_df.filter(is_full).select(*keys)
    if hot_keys.isEmpty():
        return first_pass.drop("_ranges")
    is_unresolved = (is_full & col(value_col).isNull()).eqNullSafe(True)
    unresolved = first_pass.filter(is_unresolved).drop("_ranges", value_col)
    hot_key_ranges = lookup(ranges, hot_keys, keys, "left_semi")
    minima = _segment_tree_min(
        unresolved.select(*keys, point_col).distinct(),
        hot_key_ranges,
        keys,
        point_col,
        value_col,
    )
    return (
        first_pass.filter(~is_unresolved)
        .drop("_ranges")
        .unionByName(lookup(unresolved, minima, [*keys, point_col]))
    )


def range_join(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], point_col: str
) -> DataFrame:
    """Inner join each point to every same-key range that contains it.

    Each range is binned into the one or two aligned blocks it overlaps, with a block size of the next power of two.
    A point probes one block for each size its key uses, so it is only compared with ranges that are nearby relative
    to their length.
    """
    binned_ranges = ranges.withColumn(
        "_level", expr("length(bin(bigint(high) - low))")
    ).withColumn(
        "_block",
        expr(
            "explode(sequence(shiftright(bigint(low), _level), shiftright(bigint(high), _level)))"
        ),
    )
    probes = lookup(
        points, binned_ranges.select(*keys, "_level").distinct(), keys, "inner"
    )
    probes = probes.withColumn(
        "_block", expr(f"shiftright(bigint({point_col}), _level)")
    )
    candidates = lookup(probes, binned_ranges, [*keys, "_level", "_block"], "inner")
    return candidates.filter(col(point_col).between(col("low"), col("high"))).drop(
        "_level", "_block"
    )


def _segment_tree_min(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point_col: str,
    value_col: str,
) -> DataFrame:
    """Find the minimum value of the ranges containing each point, using a segment tree stored as a table.

    Each range is decomposed into its outermost aligned blocks of size 1, 8, 64 and so on. Each block keeps only
    its minimum value, and a point probes the one block of each size that contains it.
    """
    level = explode(sequence(lit(0), lit(_MAX_LEVEL), lit(_BITS_PER_LEVEL)))
    first = expr("shiftright(bigint(low) - 1, _level) + 1")
    last = expr("shiftright(bigint(high) + 1, _level) - 1")
    max_offset = 2**_BITS_PER_LEVEL - 2
    boundary_blocks = array_union(
        sequence(first, least(first + max_offset, last)),
        sequence(greatest(last - max_offset, first), last),
    )
    blocks = (
        ranges.withColumn("_level", level)
        .filter(first <= last)
        .select(*keys, value_col, "_level", explode(boundary_blocks).alias("_block"))
        .groupBy(*keys, "_level", "_block")
        .agg(F.min(value_col).alias(value_col))
    )
    probes = points.withColumn("_level", level).withColumn(
        "_block", expr(f"shiftright(bigint({point_col}), _level)")
    )
    matches = lookup(
        disable_broadcast(probes), blocks, [*keys, "_level", "_block"], "inner"
    )
    return matches.groupBy(*keys, point_col).agg(F.min(value_col).alias(value_col))
