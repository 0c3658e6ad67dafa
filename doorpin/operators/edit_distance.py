"""Fuzzy join on Levenshtein edit distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein, xxhash64

from doorpin.operators.joins import (
    find_hot_keys,
    lookup,
    disable_broadcast,
    repartition_for_parallelism,
)
from doorpin.sources.scratch import checkpoint


def join_by_edit_distance(
    query_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
    bucket_size: int = 256,
) -> DataFrame:
    """Join rows with equal ``keys`` whose ``text_col`` values are at most ``max_edits`` apart, adding ``edits``.

    The result keeps the query row's text and may contain duplicate pairs. ``reference_df`` should be materialized.

    Each reference text is split into ``max_edits + 1`` segments, so at least one must appear unchanged at a
    nearby position in a matching query text (Li, Deng, Wang and Feng, "Pass-Join", 2011). Blocking on these
    segments avoids comparing all rows that share a join key, and works for texts of any length.

    Where more than about ``bucket_size`` texts share a segment, they are joined instead on their deletion variants:
    the full text with up to ``max_edits`` characters removed. That generates more rows, but pairs only similar texts.
    """
    reference_df = reference_df.withColumnRenamed(text_col, "_listed")
    probes = _explode_probes(query_df, keys, text_col, max_edits)
    segments = _explode_segments(reference_df, keys, max_edits)
    hot_buckets = checkpoint(find_hot_keys(segments, "_bucket", bucket_size))
    if not hot_buckets.isEmpty():
        probes = _split_hot_buckets(hot_buckets, probes, text_col, max_edits)
        segments = _split_hot_buckets(hot_buckets, segments, "_listed", max_edits)
    candidates = lookup(
        disable_broadcast(probes), segments, [*keys, "_bucket"], "inner"
    )
    scored = candidates.withColumn("edits", levenshtein(text_col, "_listed", max_edits))
    return scored.filter("edits >= 0").drop("_bucket", "_listed")


def _blocking_key_sql(keys: Sequence[str], text_col: str, max_edits: int) -> str:
    """Build SQL that hashes the join keys with segment ``_piece`` of a text of ``_length``, offset by ``_shift``."""
    start, end = (
        f"int({segment} * _length DIV {max_edits + 1})"
        for segment in ("_piece", "(_piece + 1)")
    )
    segment_sql = f"substring({text_col}, {start} + _shift + 1, {end} - {start})"
    return (
        f"xxhash64({', '.join([*keys, '_length', '_piece', segment_sql])}) AS _bucket"
    )


def _explode_segments(
    reference_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Explode each reference row into one row per segment of its text."""
    segments = reference_df.selectExpr(
        "*",
        "length(_listed) AS _length",
        "0 AS _shift",
        f"explode(sequence(0, {max_edits})) AS _piece",
    )
    return segments.selectExpr(
        *reference_df.columns, _blocking_key_sql(keys, "_listed", max_edits)
    )


def _explode_probes(
    query_df: DataFrame, keys: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Explode each query row into one probe per reference length, segment and shift that could match."""
    probes_sql = ", ".join(
        f"struct(length({text_col}) - {length_diff} AS _length, {segment} AS _piece, {shift} AS _shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    return query_df.selectExpr("*", f"inline(array({probes_sql}))").selectExpr(
        *query_df.columns, _blocking_key_sql(keys, text_col, max_edits)
    )


def _split_hot_buckets(
    hot_buckets: DataFrame, df: DataFrame, text_col: str, max_edits: int
) -> DataFrame:
    """Reassign the rows of hot buckets to one bucket per deletion variant of their text."""
    hot_rows = (
        lookup(df, hot_buckets, "_bucket", "left_semi").drop("_bucket").distinct()
    )
    variants = repartition_for_parallelism(hot_rows, *hot_rows.columns).withColumns(
        {"_rest": col(text_col), "_at": length(text_col) + 1}
    )
    for _ in range(max_edits):
        # Characters are deleted from right to left; position 0 means no deletion.
        with_positions = variants.withColumn(
            "_at", expr("explode(sequence(0, greatest(_at - 1, 0)))")
        )
        variants = with_positions.withColumn(
            "_rest", expr("IF(_at = 0, _rest, overlay(_rest, '', _at, 1))")
        )
    rebucketed = variants.select(*hot_rows.columns, xxhash64("_rest").alias("_bucket"))
    return lookup(df, hot_buckets, "_bucket", "left_anti").unionByName(rebucketed)
