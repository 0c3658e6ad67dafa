"""Cluster near-duplicate documents using LSH on DartMinHash signatures, verifying every link by exact similarity.

Exact duplicates are merged first. Texts that agree in a band then share a bucket, and a bucket's texts are compared
in *tiles* of bounded size, each of which emits at most one link per text. Candidate pairs are never materialized.

Most buckets fit in one tile. A larger one is split into several, each including the bucket's most central text as a
pivot, which clusters a group of near duplicates in linear time. A second pass compares any texts still outside the
bucket's largest cluster with all texts in the bucket, so no link is missed because of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    ln,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from doorpin.llm import dartminhash, shingles
from doorpin.llm.arrays import counts_to_offsets, mix64
from doorpin.llm.tables import select_texts_with_id, filter_by_ids
from doorpin.llm.tasks import map_batches, map_texts
from doorpin.operators.graph import label_components
from doorpin.operators.joins import lookup, disable_broadcast, top_k_per_key
from doorpin.sources.scratch import materialize

_SIGNATURE_SCHEMA = "doc_id bigint, digest struct<high: bigint, low: bigint>, size bigint, buckets array<bigint>"
_FINGERPRINT_SCHEMA = "text_id bigint, shingles array<int>"
_FIRST_PASS_HOT_BUCKETS = 4
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_size) ** bands``. By default that is
    6 in 100,000 at 0.8 and 3 in 10 million at 0.85. Tile sizes only bound the work per task and do not affect recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    tile_texts: int = 256
    tile_shingles: int = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the minimum id in the document's connected component. Two texts are linked if the weighted Jaccard
    similarity of their shingles is at least the threshold. Shingles are built from lower-cased words, and one that
    occurs ``n`` times in a text has weight ``1 + ln n``.

    A text shorter than a shingle is linked only to texts with the same words, so null, empty and blank texts form one
    cluster. Long texts are not truncated. Rows with a null id are dropped. Duplicate rows are preserved, and an id
    shared by several texts represents all of them. Extra columns are ignored, and empty input gives an empty result.
    """
    docs = select_texts_with_id(docs)
    signatures = materialize(map_texts(docs, _sign, _SIGNATURE_SCHEMA, settings))
    unique_texts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"),
        first("size").alias("size"),
        first("buckets").alias("buckets"),
    )
    members = materialize(_find_candidate_buckets(unique_texts, settings))
    candidates = filter_by_ids(docs, members.select("text_id"), "left_semi")
    fingerprints = materialize(
        map_texts(candidates, _fingerprint, _FINGERPRINT_SCHEMA, settings).distinct()
    )

    labels = members.select("text_id").distinct().withColumn("label", col("text_id"))
    labels = _merge_labels(labels, _build_pivot_tiles(members), fingerprints, settings)
    unresolved = _find_multi_cluster_buckets(
        lookup(members.filter("tiles > 1"), labels, "text_id"), settings
    )
    if not unresolved.filter("outsider_tiles > 1").isEmpty():
        unresolved = _find_multi_cluster_buckets(
            _prune_unlinkable_members(unresolved, fingerprints, settings.threshold),
            settings,
        )
    if not unresolved.isEmpty():
        labels = _merge_labels(
            labels,
            _build_cross_cluster_tiles(
                _merge_overlapping_buckets(unresolved, settings)
            ),
            fingerprints,
            settings,
        )

    clusters = lookup(
        labels, labels.groupBy("label").agg(F.min("text_id").alias("class_id")), "label"
    )
    text_clusters = lookup(
        unique_texts.select("digest", "text_id"), clusters, "text_id"
    )
    doc_clusters = lookup(
        signatures.select("doc_id", "digest"), text_clusters, "digest"
    )
    return doc_clusters.select(
        "doc_id", coalesce("class_id", "text_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the row with the lowest id in each cluster, unchanged, breaking ties by ascending text."""
    clusters = cluster_near_duplicates(docs, settings)
    id_stats = materialize(
        clusters.groupBy("doc_id").agg(
            F.max("class_id").alias("class_id"), count("*").alias("rows")
        )
    )
    duplicates = id_stats.filter("class_id <> doc_id OR rows > 1")
    unique_docs = filter_by_ids(
        docs.filter("doc_id IS NOT NULL"), duplicates.select("doc_id"), "left_anti"
    )
    tied_ids = duplicates.filter("class_id = doc_id").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    tied_rows = filter_by_ids(docs, tied_ids, "left_semi").select(
        struct("*").alias("row")
    )
    return unique_docs.union(
        top_k_per_key(tied_rows, ["row.doc_id"], ["row.text"], 1, "place").select(
            "row.*"
        )
    )


def _sign(docs: pa.RecordBatch, settings: NearDuplicateSettings) -> dict:
    hashes, offsets = shingles.shingle_hashes(docs["text"], settings.shingle_words)
    signatures = dartminhash.compute_signatures(
        *shingles.build_weighted_sets(hashes, offsets),
        settings.bands * settings.band_size,
    )
    buckets = dartminhash.band_keys(signatures, settings.bands).view(np.int64)
    digest = [
        np.add.reduceat(hash_values, offsets[:-1]).view(np.int64)
        for hash_values in (hashes, mix64(hashes))
    ]
    return {
        "doc_id": docs["doc_id"],
        "digest": pa.StructArray.from_arrays(digest, ["high", "low"]),
        "size": np.diff(offsets),
        "buckets": pa.FixedSizeListArray.from_arrays(buckets.ravel(), settings.bands),
    }


def _fingerprint(docs: pa.RecordBatch, settings: NearDuplicateSettings) -> dict:
    hashes, offsets = shingles.shingle_hashes(docs["text"], settings.shingle_words)
    return {
        "text_id": docs["doc_id"],
        "shingles": pa.LargeListArray.from_arrays(offsets, hashes.astype(np.int32)),
    }


def _tile_count(
    num_texts: Column, num_shingles: Column, settings: NearDuplicateSettings
) -> Column:
    return least(
        num_texts,
        ceil(
            greatest(
                num_texts / settings.tile_texts, num_shingles / settings.tile_shingles
            )
        ),
    )


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("bucket", "text_id"), tile_count_col)


def _explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0), col(tile_count_col) - 1))


def _find_candidate_buckets(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members of buckets with more than one text, deduplicating buckets that have identical members."""
    members = texts.select("text_id", "size", explode("buckets").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("texts"),
            F.sum("size").alias("size"),
            bit_xor(xxhash64("text_id")).alias("roster"),
        )
        .filter("texts > 1")
        .groupBy("roster", "texts", "size")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket", _tile_count(col("texts"), col("size"), settings).alias("tiles")
        )
    )
    return lookup(members, buckets, "bucket", "inner")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into tiles and replicate its pivot, the text in the hottest buckets, to every tile.

    A large group of near duplicates creates a hot bucket in every band, and a few of these are enough to connect it.
    This pass therefore assigns a text to only the largest of its hot buckets; the second pass still covers them all.
    """
    text_window = Window.partitionBy("text_id")
    hot_members = members.filter("tiles > 1").withColumn(
        "crowding", F.sum("tiles").over(text_window)
    )
    top_hot_members = top_k_per_key(
        hot_members,
        ["text_id"],
        [desc("tiles"), "bucket"],
        _FIRST_PASS_HOT_BUCKETS,
        "choice",
    )
    pivots = top_hot_members.groupBy("bucket", "tiles").agg(
        F.max(struct("crowding", "text_id"))["text_id"].alias("text_id")
    )
    selected_members = members.filter("tiles = 1").union(
        top_hot_members.select(*members.columns)
    )
    assignments = selected_members.select(
        "bucket", "text_id", _assign_tile("tiles").alias("tile")
    )
    return assignments.union(
        pivots.select("bucket", "text_id", _explode_tiles("tiles"))
    ).withColumn("label", col("text_id"))


def _find_multi_cluster_buckets(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members of buckets with multiple clusters, flagging those outside the largest cluster as ``outsider``."""
    members = members.select("bucket", "text_id", "size", "label")
    cluster_sizes = members.groupBy("bucket", "label").agg(
        count("*").alias("texts"), F.sum("size").alias("size")
    )
    largest_cluster = F.max(struct("texts", "size", "label"))
    num_texts = F.sum("texts")
    num_shingles = F.sum("size")
    buckets = cluster_sizes.groupBy("bucket").agg(
        largest_cluster["label"].alias("largest"),
        _tile_count(num_texts, num_shingles, settings).alias("tiles"),
        _tile_count(
            num_texts - largest_cluster["texts"],
            num_shingles - largest_cluster["size"],
            settings,
        ).alias("outsider_tiles"),
    )
    multi_cluster_members = lookup(
        members, buckets.filter("outsider_tiles > 0"), "bucket", "inner"
    )
    return materialize(
        multi_cluster_members.withColumn("outsider", col("label") != col("largest"))
    )


def _prune_unlinkable_members(
    members: DataFrame, fingerprints: DataFrame, threshold: float
) -> DataFrame:
    """In buckets with multiple ``outsider_tiles``, drop members that provably have no link to another cluster there.

    A link needs an overlap of ``threshold`` times a text's weight, and of ``threshold / (1 + threshold)`` times the
    weight of both texts. A text's overlap with all other clusters combined is an upper bound on its overlap with any
    one of their texts. This prunes, in linear time, a bucket of unrelated documents that merely quote the same
    passage. Buckets with the same largest cluster contain mostly the same texts, so they are checked together.
    """
    text_keys = ["largest", "text_id"]
    shingle_weights = (
        lookup(
            members.filter("outsider_tiles > 1").select(*text_keys, "label").distinct(),
            fingerprints,
            "text_id",
            "inner",
        )
        .select(
            *text_keys,
            "label",
            F.hash("shingles").alias("version"),
            explode("shingles").alias("shingle"),
        )
        .groupBy(*text_keys, "label", "version", "shingle")
        .agg((1 + ln(count("*"))).alias("weight"))
    )
    cross_cluster_flags = shingle_weights.groupBy("largest", "shingle").agg(
        (F.min("label") != F.max("label")).alias("in_several")
    )
    text_weights = materialize(
        lookup(
            disable_broadcast(shingle_weights),
            cross_cluster_flags.filter("in_several"),
            ["largest", "shingle"],
        )
        .groupBy(*text_keys, "version")
        .agg(
            F.sum("weight").alias("own"),
            F.sum(when(col("in_several"), col("weight"))).alias("shared"),
        )
        .filter(col("shared") / col("own") >= threshold - _EPSILON)
    )
    candidates = lookup(
        text_weights,
        text_weights.groupBy("largest").agg(F.min("own").alias("lightest")),
        "largest",
    ).filter(
        col("shared") / (col("own") + col("lightest"))
        >= threshold / (1 + threshold) - _EPSILON
    )
    remaining = lookup(
        members.filter("outsider_tiles > 1"),
        candidates.select(*text_keys),
        text_keys,
        "left_semi",
    )
    return members.filter("outsider_tiles = 1").unionByName(remaining)


def _merge_overlapping_buckets(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Merge buckets with the same largest cluster when they overlap enough to reduce the number of tile assignments."""
    assignment_counts = members.groupBy("largest", "text_id", "size", "outsider").agg(
        F.sum("outsider_tiles").alias("seats")
    )
    merged_tile_count = _tile_count(
        count_if("outsider"), expr("sum(IF(outsider, size, 0))"), settings
    )
    merge_flags = assignment_counts.groupBy("largest").agg(
        (merged_tile_count * count("*") < F.sum("seats")).alias("pool")
    )
    merged = lookup(members, merge_flags, "largest").withColumn(
        "bucket", expr("IF(pool, largest, bucket)")
    )
    return _find_multi_cluster_buckets(
        merged.select("bucket", "text_id", "size", "label").distinct(), settings
    )


def _build_cross_cluster_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a bucket's ``outsider`` rows with each block of all its members."""
    outsider_assignments = members.filter("outsider").select(
        "*", _assign_tile("outsider_tiles").alias("row"), _explode_tiles("tiles")
    )
    member_assignments = members.select(
        "*", _explode_tiles("outsider_tiles"), _assign_tile("tiles")
    )
    return outsider_assignments.union(member_assignments).select(
        "bucket", "text_id", "label", struct("row", "col").alias("tile")
    )


def _merge_labels(
    labels: DataFrame,
    assignments: DataFrame,
    fingerprints: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Compare the texts assigned to each tile, and merge linked labels into one label per connected component."""
    threshold = settings.threshold - _EPSILON

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _link_tiles(batch["texts"], threshold)

    grouped_by_tile = lookup(assignments, fingerprints, "text_id", "inner").groupBy(
        "bucket", "tile"
    )
    tiles = grouped_by_tile.agg(
        collect_set(struct("label", "shingles")).alias("texts")
    ).select("texts")
    merged = label_components(
        labels,
        "label",
        map_batches(tiles, link_tiles, "src bigint, dst bigint"),
        "merged",
    )
    return materialize(merged.select("text_id", col("merged").alias("label")))


def _link_tiles(tiles: pa.ListArray, threshold: float) -> pa.RecordBatch:
    """Link each text's label to the label of the first text in its connected component within the tile."""
    labels, fingerprint_lists = tiles.flatten().flatten()
    sizes = fingerprint_lists.value_lengths().to_numpy()
    fingerprints = fingerprint_lists.flatten().to_numpy()
    offsets = counts_to_offsets(sizes)
    roots = np.arange(len(labels))
    for start, end in pairwise(counts_to_offsets(tiles.value_lengths().to_numpy())):
        adjacency = (
            shingles.weighted_jaccard_similarities(
                fingerprints[offsets[start] : offsets[end]], sizes[start:end]
            )
            >= threshold
        )
        parents = np.arange(end - start)
        while not np.array_equal(
            parents,
            next_parents := np.where(adjacency, parents, len(parents)).min(axis=1),
        ):
            parents = next_parents[next_parents]
        roots[start:end] = start + parents
    return pa.record_batch({"src": labels, "dst": labels.take(roots)}).filter(
        roots != np.arange(len(roots))
    )
