"""Exact top-k Jaccard similarity search over word sets.

Addresses in the same town share most of their words, so joining on single words would pair all of them. Texts are
first joined on hashes of their word subsets, which finds every pair in which neither text has more than a few words
that the other lacks. For short texts no other pair can reach the threshold. Longer texts are then joined on their
rarest words (prefix filtering), but only where an unseen pair could still outrank the query's current matches.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from doorpin.functions.text import words
from doorpin.operators.joins import (
    lookup,
    disable_broadcast,
    repartition_for_parallelism,
    top_k_per_key,
)
from doorpin.sources.scratch import checkpoint, checkpoint_all

# Maximum word count of a text for which subsets may drop one, two and three words, respectively.
_MAX_WORDS_BY_DROP_COUNT = (math.inf, 27, 13)
_BUCKET_KEYS = ["word", "item_size", "item_rest"]


def find_top_k_similar(
    queries: DataFrame, items: DataFrame, threshold: Fraction, k: int
) -> DataFrame:
    """Find the ``k`` most similar items (``item``, ``text``) for each distinct query ``text``.

    Similarity is the Jaccard index of the two texts' word sets. Returns ``text``, ``rank``, ``item`` and
    ``similarity`` for items that meet the ``threshold``; ties are broken by the lowest item ID.
    """
    queries_with_ids = repartition_for_parallelism(
        queries.select("text"), "text"
    ).withColumn("query", monotonically_increasing_id())
    tokenized_items = _with_words(items.select("item", "text")).drop("text")
    queries, items = checkpoint_all(_with_words(queries_with_ids), tokenized_items)
    candidates = _find_subset_candidates(queries, items, threshold, k)

    size = col("size")
    long_texts = (
        queries.select(size)
        .union(items.select(size))
        .filter(_meets_threshold(threshold, _max_uncovered_overlap(size), size))
    )
    (min_long_size,) = long_texts.agg(F.min(size)).first()
    if min_long_size:
        may_match_long = _meets_threshold(threshold, size, lit(min_long_size))
        probes, bucketed_items = _build_bucket_probes(
            queries.filter(may_match_long), items.filter(may_match_long), threshold, k
        )
        seed_candidates = probes.select("query", explode("lowest").alias("item"))
        current_top_k = checkpoint(
            _best(candidates.union(seed_candidates), queries, items, threshold, k)
        )
        remaining_candidates = lookup(
            disable_broadcast(_prune_probes(probes, current_top_k, k)),
            bucketed_items,
            _BUCKET_KEYS,
            "inner",
        )
        candidates = current_top_k.select("query", "item").union(
            remaining_candidates.select("query", "item")
        )
    return _best(candidates, queries, items, threshold, k).drop("query")


def _with_words(texts: DataFrame) -> DataFrame:
    """Add the distinct ``words``, their count (``size``), their ``hashes``, and a hash of the set (``whole``)."""
    return (
        texts.filter("trim(text) <> ''")
        .withColumn("words", array_distinct(words("text")))
        .withColumns(
            {
                "size": F.size("words"),
                "hashes": transform("words", lambda word: xxhash64(word)),
            }
        )
        .withColumn(
            "whole", expr("aggregate(hashes, 0L, (total, hash) -> total ^ hash)")
        )
    )


def _meets_threshold(
    threshold: Fraction, intersection_size: Column, union_size: Column
) -> Column:
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _best(
    candidates: DataFrame,
    queries: DataFrame,
    items: DataFrame,
    threshold: Fraction,
    k: int,
) -> DataFrame:
    pairs = lookup(
        candidates.distinct(),
        items.select("item", col("words").alias("item_words")),
        "item",
    )
    scored = (
        lookup(pairs, queries, "query")
        .withColumn("shared", F.size(array_intersect("words", "item_words")))
        .withColumn("either", col("size") + F.size("item_words") - col("shared"))
        .filter(_meets_threshold(threshold, col("shared"), col("either")))
        .select(
            "query", "text", "item", (col("shared") / col("either")).alias("similarity")
        )
    )
    return top_k_per_key(scored, ["query"], [desc("similarity"), "item"], k, "rank")


def _explode_subsets(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode texts into the subsets that drop at most a few words and still meet the threshold.

    ``subset`` is the hash of the remaining words and ``kept`` is their count.
    """
    subsets = texts.withColumns(
        {"subset": col("whole"), "kept": col("size"), "last": lit(0)}
    )
    for drop_count, max_words in enumerate(_MAX_WORDS_BY_DROP_COUNT):
        size, subset_size = col("size"), col("kept")
        can_drop = (
            (size <= max_words)
            & (size - subset_size == drop_count)
            & _meets_threshold(threshold, subset_size - 1, size)
        )
        subsets = subsets.withColumn(
            "next",
            explode(sequence("last", when(can_drop, size).otherwise(col("last")))),
        )
        subsets = subsets.withColumns(
            {
                "subset": expr("IF(next > last, subset ^ hashes[next - 1], subset)"),
                "kept": expr("IF(next > last, kept - 1, kept)"),
                "last": col("next"),
            }
        )
    return subsets


def _max_uncovered_overlap(size: Column) -> Column:
    """Return the largest word overlap that ``_explode_subsets`` does not cover for a text of this size."""
    return (
        size
        - 1
        - sum((size <= max_words).cast("int") for max_words in _MAX_WORDS_BY_DROP_COUNT)
    )


def _find_subset_candidates(
    queries: DataFrame, items: DataFrame, threshold: Fraction, k: int
) -> DataFrame:
    """Find candidate pairs by joining queries and items on the hashes from ``_explode_subsets``.

    Items of equal size that contain the same subset are all at least as similar as one that shares only that
    subset with a query. So an item outside the ``k`` lowest IDs can only reach the top k through a larger subset.
    """
    query_subsets = _explode_subsets(queries, threshold).select(
        "query", "subset", "kept", "size"
    )
    item_subsets = _explode_subsets(items, threshold).select(
        "item", "subset", col("size").alias("item_size")
    )
    item_subsets = lookup(
        disable_broadcast(item_subsets),
        query_subsets.select("subset").distinct(),
        "subset",
        "left_semi",
    )
    top_items = top_k_per_key(
        item_subsets, ["subset", "item_size"], ["item"], k, "_rank"
    )
    is_similar = _meets_threshold(
        threshold, col("kept"), col("size") + col("item_size") - col("kept")
    )
    return (
        lookup(disable_broadcast(query_subsets), top_items, "subset", "inner")
        .filter(is_similar)
        .select("query", "item")
    )


def _explode_rare_words(
    texts: DataFrame, name: str, word_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per ``word`` that could be the rarest one a text shares with a match.

    ``rest`` is the number of words from this one onward, in order of increasing frequency.
    """
    with_counts = lookup(
        texts.select(name, "size", explode("words").alias("word")), word_counts, "word"
    )
    by_frequency = with_counts.groupBy(name, "size").agg(
        sort_array(collect_list(struct("count", "word"))).alias("all")
    )
    exploded = by_frequency.select(
        name, "size", posexplode("all.word").alias("rarer", "word")
    )
    with_suffix_size = exploded.selectExpr(name, "size", "word", "size - rarer AS rest")
    return with_suffix_size.filter(
        _meets_threshold(threshold, col("rest"), col("size"))
    )


def _build_bucket_probes(
    queries: DataFrame, items: DataFrame, threshold: Fraction, k: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket items by rare word, size and suffix size. Return the probes (query-bucket pairs) and bucketed items.

    Each probe has the bucket's ``k`` ``lowest`` item IDs and ``ceiling``, an upper bound on the similarity of any
    item in the bucket that is not already paired with the query through a subset or a rarer word.
    """
    items = checkpoint(
        top_k_per_key(items, ["whole"], ["item"], k, "_rank").select(
            "item", "size", "words"
        )
    )
    word_counts = items.select(explode("words").alias("word")).groupBy("word").count()
    bucketed_items = checkpoint(
        _explode_rare_words(items, "item", word_counts, threshold).toDF(
            "item", "item_size", "word", "item_rest"
        )
    )
    top_items = top_k_per_key(bucketed_items, _BUCKET_KEYS, ["item"], k, "_rank")
    buckets = top_items.groupBy(_BUCKET_KEYS).agg(collect_list("item").alias("lowest"))

    uncovered_overlap = greatest(
        _max_uncovered_overlap(col("size")), _max_uncovered_overlap(col("item_size"))
    )
    max_overlap = least("rest", "item_rest", uncovered_overlap)
    union_size = col("size") + col("item_size") - max_overlap
    probes = lookup(
        disable_broadcast(
            _explode_rare_words(queries, "query", word_counts, threshold)
        ),
        buckets,
        "word",
        "inner",
    )
    probes = probes.filter(
        _meets_threshold(threshold, max_overlap, union_size)
    ).withColumn("ceiling", max_overlap / union_size)
    return (
        checkpoint(probes.select("query", *_BUCKET_KEYS, "lowest", "ceiling")),
        bucketed_items,
    )


def _prune_probes(probes: DataFrame, current_top_k: DataFrame, k: int) -> DataFrame:
    """Keep the probes where an item outside ``lowest`` could still outrank the query's ``k``-th best match."""
    kth_match = current_top_k.filter(col("rank") == k).select(
        "query", "similarity", "item"
    )
    may_outrank = "item IS NULL OR ceiling > similarity OR ceiling = similarity AND array_max(lowest) < item"
    return (
        lookup(probes.filter(F.size("lowest") == k), kth_match, "query")
        .filter(may_outrank)
        .select("query", *_BUCKET_KEYS)
    )
