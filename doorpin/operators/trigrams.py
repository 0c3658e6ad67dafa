"""Exact best-match search by trigram Jaccard similarity, using prefix filtering.

With trigrams sorted rarest first, the overlap of two texts is bounded by the number of trigrams left in either from
their first shared one onward. Items are therefore indexed in the *buckets* (the ``shelf`` column) of their rarest
trigrams, and a query probes the buckets of its own. Candidate pairs exist only within the task that holds the bucket,
and each probe emits only its best match, so shuffle size grows with the number of texts rather than pairs.

Items that differ only in their first word, such as addresses on one street, are stored as a *stem group*: one shared
``stem`` and a short ``head`` per item. One comparison with the stem can prune the entire group. These are only
optimizations: the result does not depend on how items are grouped or how rows are partitioned.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    pmod,
    struct,
    substr,
    substring_index,
    xxhash64,
)

from doorpin.operators.joins import lookup, repartition_for_parallelism, get_parallelism
from doorpin.sources.scratch import checkpoint, checkpoint_all, materialize

_NUM_TRIGRAM_COUNTERS = 1_000_003
_MIN_ITEMS_PER_BUCKET = 200
_INITIAL_PROBES = 2
_MAX_STEM_GROUP_SIZE = 256
_QUERY_BATCH_SIZE = 256
_FAMILIES_AT_ONCE = 1024
_HEAD_TRIGRAMS_AT_ONCE = 2**17
_TILE_KEYS = ["shelf", "query_slice", "item_slice"]


def find_best_trigram_match(
    queries: DataFrame, items: DataFrame, threshold: float, tile_size: int = 200_000
) -> DataFrame:
    """Find the most similar item (``item``, ``text``) for each distinct query ``text``. Ties go to the lowest item.

    Returns ``text``, ``item`` and ``similarity``, the exact Jaccard similarity of the two trigram sets. Pairs below
    ``threshold`` and texts shorter than three characters are excluded.

    The first pass probes a query's first few buckets for a lower bound on its score, which is usually already the
    best. The second pass probes every other bucket that could still reach that bound. A bucket with more than about
    ``tile_size`` items or queries is split into tiles, one for each combination of query slice and item slice.
    """
    has_trigrams = length("text") >= 3
    first_word_len = length(substring_index("text", " ", 1))
    stem = substr("text", first_word_len + 1).alias("stem")
    head = left("text", first_word_len + 2).alias("head")
    queries, items = checkpoint_all(
        repartition_for_parallelism(
            queries.select("text").filter(has_trigrams), "text"
        ).distinct(),
        items.filter(has_trigrams & col("item").isNotNull()).select("item", stem, head),
    )
    assign_buckets = _make_bucket_assigner(
        _rank_trigrams_by_rarity(items),
        items.count() // _MIN_ITEMS_PER_BUCKET + 1,
        threshold,
    )
    stem_groups = materialize(_bucket_items(items, assign_buckets))
    routes = checkpoint(
        queries.withColumn("route", _make_routing_udf(assign_buckets)("text")).select(
            "text", "route.*"
        )
    )

    initial_buckets = F.slice("shelves", 1, _INITIAL_PROBES)
    initial_routes = routes.withColumns(
        {"bar": lit(float(threshold)), "shelves": array_distinct(initial_buckets)}
    )
    first_pass = checkpoint(
        _best(_probe_buckets(initial_routes, stem_groups, tile_size))
    )

    scored = lookup(routes, first_pass, "text").withColumn(
        "bar", coalesce("similarity", lit(threshold))
    )
    candidate_buckets = F.filter(
        "shelves", lambda _, i: (col("known") - i) / col("size") >= col("bar")
    )
    pending = scored.select(
        "text", "bar", array_except(candidate_buckets, initial_buckets).alias("shelves")
    )
    return _best(
        _probe_buckets(
            checkpoint(pending.filter("size(shelves) > 0")), stem_groups, tile_size
        ).union(first_pass)
    )


def _probe_buckets(
    routes: DataFrame, stem_groups: DataFrame, tile_size: int
) -> DataFrame:
    """Return the best item for each ``text`` in each tile of its buckets, if it meets the minimum score ``bar``."""
    probes = routes.select("text", "bar", explode("shelves").alias("shelf"))

    def count_slices(df: DataFrame, texts_per_row: Column, slice_col: str) -> DataFrame:
        return df.groupBy("shelf").agg(
            ceil(F.sum(texts_per_row) / tile_size).alias(f"{slice_col}s")
        )

    # Safe to broadcast: at most one row per trigram counter.
    slice_counts = checkpoint(
        count_slices(probes, lit(1), "query_slice").join(
            count_slices(stem_groups, col("members"), "item_slice"), "shelf"
        )
    )

    def assign_tiles(
        df: DataFrame, hash_col: str, replica_col: str, *cols: str
    ) -> DataFrame:
        sliced = df.join(broadcast(slice_counts), "shelf").withColumn(
            hash_col, pmod(xxhash64(*cols), f"{hash_col}s")
        )
        replicated = sliced.withColumn(
            replica_col, expr(f"explode(sequence(0L, {replica_col}s - 1))")
        )
        return repartition_for_parallelism(
            replicated.select(*_TILE_KEYS, *cols), *_TILE_KEYS
        )

    query_tiles = assign_tiles(
        probes, "query_slice", "item_slice", "text", "bar"
    ).groupBy(_TILE_KEYS)
    item_tiles = assign_tiles(
        stem_groups, "item_slice", "query_slice", "stem", "heads", "items"
    ).groupBy(_TILE_KEYS)
    item_type = stem_groups.schema["items"].dataType.elementType.simpleString()
    return query_tiles.cogroup(item_tiles).applyInArrow(
        _make_tile_searcher(), f"text string, item {item_type}, similarity double"
    )


def _best(pairs: DataFrame) -> DataFrame:
    """Return the most similar item for each text. Ties go to the lowest item."""
    best = pairs.groupBy("text").agg(
        F.min(struct(-col("similarity"), "item")).alias("best")
    )
    return best.selectExpr("text", "best.item", "-best.col1 AS similarity")


def _make_trigram_extractor() -> (
    Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
):
    """Build a function that extracts the distinct trigrams of each text.

    It returns the trigram vocabulary, followed by parallel arrays of trigram IDs and text indices.
    """

    def extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())), ""
        )[0].as_py()
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(
            np.int64
        )
        text_idx = np.repeat(np.arange(len(texts)), pc.utf8_length(texts))
        in_same_text = text_idx[:-2] == text_idx[2:]
        trigrams = pa.array(
            (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[in_same_text]
        ).dictionary_encode()
        packed = np.sort(text_idx[2:][in_same_text] << 32 | trigrams.indices.to_numpy())
        distinct = packed[np.diff(packed, prepend=-1) != 0]
        return trigrams.dictionary.to_numpy(), distinct & 0xFFFFFFFF, distinct >> 32

    return extract_trigrams


def _rank_trigrams_by_rarity(items: DataFrame) -> np.ndarray:
    """Rank a fixed number of hashed trigram counters from 1, rarest first. Counters that no item uses get 0.

    Each distinct stem is counted once. Hash collisions only make trigrams appear more frequent.
    """
    extract_trigrams = _make_trigram_extractor()

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vocab, gram_ids, _ = extract_trigrams(batch[0])
            yield pa.record_batch(
                {
                    "counter": vocab % _NUM_TRIGRAM_COUNTERS,
                    "texts": np.bincount(gram_ids),
                }
            )

    texts = items.select("stem").distinct().union(items.select("head"))
    totals = (
        texts.mapInArrow(count_trigrams, "counter bigint, texts bigint")
        .groupBy("counter")
        .sum("texts")
        .toArrow()
    )
    counters = totals[0].to_numpy()
    counts = totals[1].to_numpy()
    ranks = np.zeros(_NUM_TRIGRAM_COUNTERS, np.int32)
    ranks[counters[np.lexsort((counters, counts))]] = np.arange(len(counters)) + 1
    return ranks


def _make_bucket_assigner(
    ranks: np.ndarray, shelves: int, threshold: float
) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """Build a function that assigns texts to buckets, where ``shelves`` is the number of buckets.

    It returns parallel arrays of bucket IDs and text indices, followed by each text's total and known trigram counts.

    A text's buckets are ordered rarest trigram first and stop once the remaining trigrams cannot reach the threshold.
    A trigram that appears in no item is unknown and has no bucket. With few items, several trigrams share a bucket.
    """
    extract_trigrams = _make_trigram_extractor()

    def assign_buckets(texts: pa.Array) -> tuple[np.ndarray, ...]:
        vocab, gram_ids, text_idx = extract_trigrams(texts)
        sorted_ranks = (
            np.sort(text_idx << 32 | ranks[vocab % _NUM_TRIGRAM_COUNTERS][gram_ids])
            & 0xFFFFFFFF
        )
        sizes = np.bincount(text_idx)
        remaining = np.cumsum(sizes)[text_idx] - np.arange(len(text_idx))
        is_known = sorted_ranks > 0
        in_prefix = is_known & (remaining / sizes[text_idx] >= threshold)
        known_counts = np.bincount(text_idx[is_known], minlength=len(texts))
        return (
            (sorted_ranks[in_prefix] % shelves).astype(np.int32),
            text_idx[in_prefix],
            sizes,
            known_counts,
        )

    return assign_buckets


def _make_routing_udf(assign_buckets: Callable) -> Callable[[str], Column]:
    """Build an Arrow UDF that returns a text's buckets (``shelves``), trigram set ``size`` and ``known`` count."""

    @arrow_udf("shelves array<int>, size bigint, known bigint")
    def route(texts: pa.Array) -> pa.Array:
        buckets, text_idx, sizes, known_counts = assign_buckets(texts)
        bucket_lists = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), buckets
        )
        return pa.StructArray.from_arrays(
            [bucket_lists, sizes, known_counts], ["shelves", "size", "known"]
        )

    return route


def _bucket_items(items: DataFrame, assign_buckets: Callable) -> DataFrame:
    """Return one row per stem group and bucket, with its ``stem``, ``heads``, ``items`` and count of ``members``."""

    def build_stem_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets, text_idx, _, _ = assign_buckets(batch["text"])
            packed = np.sort(buckets.astype(np.int64) << 32 | text_idx)
            buckets, rows = np.divmod(packed[np.diff(packed, prepend=-1) != 0], 1 << 32)
            keys = [
                buckets,
                batch["stem"].dictionary_encode().indices.to_numpy()[rows],
                rows // _MAX_STEM_GROUP_SIZE,
            ]
            starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
            offsets = np.append(starts, len(rows))
            columns = {
                "shelf": buckets[starts].astype(np.int32),
                "stem": batch["stem"].take(rows[starts]),
            }
            lists = {
                f"{name}s": pa.ListArray.from_arrays(offsets, batch[name].take(rows))
                for name in ("head", "item")
            }
            yield pa.record_batch(columns | lists | {"members": np.diff(offsets)})

    num_partitions = get_parallelism(items.sparkSession)
    item_type = items.schema["item"].dataType.simpleString()
    sorted_items = items.repartitionByRange(
        num_partitions, "stem", "head"
    ).sortWithinPartitions("stem", "head")
    return sorted_items.withColumn(
        "text", concat(substring_index("head", " ", 1), "stem")
    ).mapInArrow(
        build_stem_groups,
        f"shelf int, stem string, heads array<string>, items array<{item_type}>, members bigint",
    )


def _make_tile_searcher() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that finds each query's best item in a tile, if any meets the query's minimum score."""
    score_groups = _make_stem_group_scorer()

    def search_tile(queries: pa.Table, groups: pa.Table) -> pa.Table:
        texts = queries["text"].combine_chunks()
        min_scores = queries["bar"].to_numpy().copy()
        items = groups["items"].combine_chunks()
        item_order = pc.sort_indices(items.flatten()).to_numpy()
        item_ranks = np.argsort(item_order)
        best_ranks = np.full(len(texts), len(item_order))
        for start in range(0, len(groups), _FAMILIES_AT_ONCE):
            for query, member, scores in score_groups(
                texts, min_scores, groups.slice(start, _FAMILIES_AT_ONCE)
            ):
                best_ranks[query[scores > min_scores[query]]] = len(item_order)
                np.maximum.at(min_scores, query, scores)
                is_best = scores == min_scores[query]
                np.minimum.at(
                    best_ranks,
                    query[is_best],
                    item_ranks[items.offsets[start].as_py() + member[is_best]],
                )
        matched = np.flatnonzero(best_ranks < len(item_order))
        best_items = items.flatten().take(item_order[best_ranks[matched]])
        return pa.table(
            {
                "text": texts.take(matched),
                "item": best_items,
                "similarity": min_scores[matched],
            }
        )

    return search_tile


def _make_stem_group_scorer() -> (
    Callable[[pa.Array, np.ndarray, pa.Table], Iterator[tuple[np.ndarray, ...]]]
):
    """Build a function that yields query indices, member indices and similarities for all potential best matches.

    A group's members are scored only if its upper bound (the stem plus the most a head could add) reaches both the
    query's minimum score and the best lower bound of any group.
    """
    extract_trigrams = _make_trigram_extractor()

    def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )

    def count_overlap(
        membership: np.ndarray,
        gram_ids: np.ndarray,
        text_idx: np.ndarray,
        num_texts: int,
    ) -> np.ndarray:
        """Count the trigrams each text shares with each group. The last row of ``membership`` is all-zero padding."""
        positions = (
            np.arange(len(text_idx))
            - np.searchsorted(text_idx, np.arange(num_texts))[text_idx]
        )
        padded_ids = np.full((positions.max(initial=0) + 1, num_texts), -1)
        padded_ids[positions, text_idx] = gram_ids
        overlap = np.zeros(
            (num_texts, membership.shape[1]), np.min_scalar_type(len(padded_ids))
        )
        for ids in padded_ids:
            overlap += membership.take(ids, axis=0)
        return overlap

    def score_groups(
        texts: pa.Array, min_scores: np.ndarray, groups: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        stems = groups["stem"].combine_chunks()
        heads = groups["heads"].combine_chunks()
        group_sizes = heads.value_lengths().to_numpy()
        offsets = np.cumsum(group_sizes) - group_sizes
        member_groups = np.repeat(np.arange(len(stems)), group_sizes)
        vocab, gram_ids, text_idx = extract_trigrams(
            pa.concat_arrays([stems, heads.flatten()])
        )
        heads_start = np.searchsorted(text_idx, len(stems))
        in_stem, in_heads = np.zeros((2, len(vocab) + 1, len(stems)), np.uint8)
        in_stem[gram_ids[:heads_start], text_idx[:heads_start]] = 1
        stem_sizes = np.bincount(text_idx[:heads_start], minlength=len(stems)).astype(
            np.float32
        )

        gram_ids = gram_ids[heads_start:]
        text_idx = text_idx[heads_start:] - len(stems)
        is_head_only = in_stem[gram_ids, member_groups[text_idx]] == 0
        head_grams = gram_ids[is_head_only]
        head_idx = text_idx[is_head_only]
        in_heads[head_grams, member_groups[head_idx]] = 1
        in_any_head = np.bincount(head_grams, minlength=len(in_heads)) > 0
        head_sizes = np.bincount(head_idx, minlength=len(member_groups))
        min_head, max_head = (
            op.reduceat(head_sizes, offsets).astype(np.float32)
            for op in (np.minimum, np.maximum)
        )
        gram_offsets = np.searchsorted(head_idx, offsets)
        gram_counts = np.add.reduceat(head_sizes, offsets)

        for start in range(0, len(texts), _QUERY_BATCH_SIZE):
            query_vocab, gram_ids, text_idx = extract_trigrams(
                texts.slice(start, _QUERY_BATCH_SIZE)
            )
            sizes = np.bincount(text_idx)
            gram_ids = (
                pc.index_in(query_vocab, pa.array(vocab))
                .fill_null(-1)
                .to_numpy()[gram_ids]
            )
            gram_ids, text_idx = gram_ids[gram_ids >= 0], text_idx[gram_ids >= 0]
            stem_overlap = count_overlap(
                in_stem, gram_ids, text_idx, len(sizes)
            ).astype(np.float32)
            stem_union = sizes.astype(np.float32)[:, None] + stem_sizes - stem_overlap
            lower_bound = (stem_overlap / (stem_union + min_head)).max(axis=1)
            cutoff = np.maximum(
                lower_bound, min_scores[start : start + len(sizes)].astype(np.float32)
            )

            gram_ids, text_idx = (
                gram_ids[in_any_head[gram_ids]],
                text_idx[in_any_head[gram_ids]],
            )
            upper_bound = (
                stem_overlap
                + np.minimum(
                    count_overlap(in_heads, gram_ids, text_idx, len(sizes)), max_head
                )
            ) / stem_union
            candidates = np.array(
                np.divmod(np.flatnonzero(upper_bound >= cutoff[:, None]), len(stems))
            )
            in_query = np.zeros((len(sizes), len(vocab)), bool)
            in_query[text_idx, gram_ids] = True
            batch_ids = (
                np.cumsum(gram_counts[candidates[1]] + group_sizes[candidates[1]])
                // _HEAD_TRIGRAMS_AT_ONCE
            )
            for query, group in np.split(
                candidates, np.flatnonzero(np.diff(batch_ids)) + 1, axis=1
            ):
                pair = np.repeat(np.arange(len(query)), group_sizes[group])
                member = expand_ranges(offsets[group], group_sizes[group])
                hits = in_query[
                    np.repeat(query, gram_counts[group]),
                    head_grams[expand_ranges(gram_offsets[group], gram_counts[group])],
                ]
                hit_members = np.searchsorted(
                    np.cumsum(head_sizes[member]), np.flatnonzero(hits), "right"
                )
                head_overlap = np.bincount(hit_members, minlength=len(member))
                union = stem_union[query, group][pair] + (
                    head_sizes[member] - head_overlap
                )
                similarity = (stem_overlap[query, group][pair] + head_overlap) / union
                matched = np.flatnonzero(similarity >= min_scores[start + query][pair])
                yield start + query[pair[matched]], member[matched], similarity[matched]

    return score_groups
