"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are split into verbatim and template windows (see ``templates``) and joined on the window hashes.
A bounded-size Bloom filter of the benchmark windows drops nearly all other windows before the join. It is only an
optimization: the join removes any false positives.

Two lossless steps prevent a many-to-many join explosion on phrases shared by many documents and items. Documents
are deduplicated by *excerpt* (the ``quote`` column): the same benchmark windows at the same relative positions.
And an item's most frequent windows, as long as they cover too few words to count as contamination on their own,
are compared only with excerpts that contain another of its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from doorpin.llm import templates
from doorpin.llm.tables import select_texts_with_id, filter_by_ids
from doorpin.llm.tasks import map_texts
from doorpin.operators.joins import lookup, disable_broadcast, top_k_per_key
from doorpin.sources.scratch import materialize

_WINDOWS_SCHEMA = "id bigint, key bigint, verbatim boolean, place int, slots array<bigint>, first int, last int, words int"
_FILTER_BITS_PER_WINDOW = 256
_MOST_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for how much of a benchmark item a document must contain to be contaminated.

    Matching windows of ``window`` tokens count if, at one alignment, they cover ``min_words`` of the item's words,
    or all of a shorter item. Where insertions have shifted them, they must also cover ``min_share`` of the item.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return a row for each ``benchmark`` item (``item_id``, ``text``) found in each of ``docs`` (``doc_id``, ``text``).

    Each row has both ids, the item's word count (``item_words``), the number of those that match (``matched_words``),
    and the number that match exactly, ignoring case and punctuation (``verbatim_words``).

    A template window counts only if the slots are consistent across all windows at its alignment: equal item values
    map to equal values, and distinct names stay distinct. Each alignment is checked independently, so one document
    may contain several versions of a question. Where placeholders are dense, a window is extended until it has half
    a ``window`` of literal words; an item with fewer in total can only match verbatim.

    Null and empty texts match nothing, and neither do texts shorter than a window; long ones are not truncated.
    Documents with a null id are dropped, while items with a null id are grouped as one item. Duplicate rows
    count once. Extra columns are ignored, and an empty input on either side gives an empty result.
    """
    doc_excerpts, matches = _match_benchmark(docs, benchmark, settings)
    return lookup(doc_excerpts, matches, "quote", "inner").select(
        "doc_id", "item.*", "matched_words", "verbatim_words"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return a ``contaminated`` flag and counts of matched and altered items for each document with an id.

    Applies the same rules as ``find_contamination``, but without enumerating document-item pairs.
    """
    doc_excerpts, matches = _match_benchmark(docs, benchmark, settings)
    excerpt_counts = matches.groupBy("quote").agg(
        count("*").alias("n_items"),
        expr("count_if(matched_words > verbatim_words)").alias("n_altered"),
    )
    doc_counts = lookup(
        select_texts_with_id(docs).select("doc_id"),
        lookup(doc_excerpts, excerpt_counts, "quote", "inner"),
        "doc_id",
    )
    return doc_counts.fillna(0).select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "n_altered"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have an id and contain no benchmark item."""
    doc_excerpts, matches = _match_benchmark(docs, benchmark, settings)
    contaminated = lookup(
        doc_excerpts, matches.select("quote").distinct(), "quote", "left_semi"
    )
    return filter_by_ids(
        docs.filter("doc_id IS NOT NULL"), contaminated.select("doc_id"), "left_anti"
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpt hash (``quote``) of each ``doc_id`` that has one, and the ``item`` matches for each excerpt."""
    items = benchmark.select(
        col("item_id").cast("bigint").alias("id"), "text"
    ).distinct()
    item_windows = materialize(
        map_texts(items, _cut_windows, _WINDOWS_SCHEMA, settings.window, np.inf, None)
    )
    bloom_filter = _build_bloom_filter(item_windows)
    longest = (
        item_windows.agg(F.max(col("last") - col("first") + 1)).first()[0]
        or settings.window
    )
    texts = select_texts_with_id(docs).toDF("id", "text")
    doc_windows = map_texts(
        texts, _cut_windows, _WINDOWS_SCHEMA, settings.window, longest, bloom_filter
    )
    excerpts = materialize(
        _build_excerpts(
            lookup(
                doc_windows, item_windows.select("key").distinct(), "key", "left_semi"
            )
        )
    )
    excerpt_windows = materialize(
        excerpts.dropDuplicates(["quote"]).select("quote", inline("windows"))
    )

    item = struct(col("id").alias("item_id"), col("words").alias("item_words"))
    required_words = least("item.item_words", lit(settings.min_words))
    alignments = (
        _find_matching_windows(
            excerpt_windows,
            item_windows.withColumn("item", item).drop("id", "words"),
            required_words,
            settings,
        )
        .groupBy("quote", "item", "verbatim", col("doc_place") - col("place"))
        .agg(
            _collect_array_union(sequence("first", "last")).alias("covered"),
            _collect_array_union(arrays_zip("slots", "doc_slots")).alias("bindings"),
        )
        .filter(_is_consistent_mapping(col("bindings")))
    )
    matches = alignments.groupBy("quote", "item").agg(
        size(_collect_array_union(col("covered"))).alias("matched_words"),
        size(_collect_array_union(when(col("verbatim"), col("covered")))).alias(
            "verbatim_words"
        ),
        F.max(size("covered")).alias("aligned_words"),
    )
    meets_total_coverage = col("matched_words") >= greatest(
        required_words, settings.min_share * col("item.item_words")
    )
    return excerpts.select("doc_id", "quote"), matches.filter(
        (col("aligned_words") >= required_words) | meets_total_coverage
    )


def _build_excerpts(doc_windows: DataFrame) -> DataFrame:
    """Collect each document's ``windows``, positioned relative to the first, and add their 96-bit hash as ``quote``."""
    window = struct(
        col("place").alias("doc_place"), "key", col("slots").alias("doc_slots")
    )
    windows_by_doc = doc_windows.groupBy(col("id").alias("doc_id")).agg(
        sort_array(collect_set(window)).alias("windows"), F.min("place").alias("origin")
    )
    relative_windows = transform(
        "windows", lambda w: w.withField("doc_place", w["doc_place"] - col("origin"))
    )
    digest = struct(xxhash64("windows").alias("high"), F.hash("windows").alias("low"))
    return windows_by_doc.select(
        "doc_id", relative_windows.alias("windows")
    ).withColumn("quote", digest)


def _find_matching_windows(
    excerpt_windows: DataFrame,
    item_windows: DataFrame,
    required_words: Column,
    settings: ContaminationSettings,
) -> DataFrame:
    """Return all matching windows for each excerpt-item pair that could share ``required_words`` words.

    Uses prefix filtering. An item's words are ranked by the most frequent window covering each. Windows more
    frequent than the word at rank ``required_words`` cover too few words to count as contamination, so only the
    remaining ``rare`` windows are needed to generate candidate pairs.
    """
    windows_with_freq = lookup(
        item_windows,
        excerpt_windows.groupBy("key").agg(count("*").alias("sightings")),
        "key",
        "inner",
    )
    word_freqs = windows_with_freq.select(
        "item", "sightings", explode(sequence("first", "last")).alias("word")
    )
    word_freqs = word_freqs.groupBy("item", "word").agg(
        F.max("sightings").alias("limit")
    )
    freq_cutoffs = top_k_per_key(
        word_freqs, ["item"], [desc("limit")], settings.min_words, "rank"
    ).filter(col("rank") == required_words)
    flagged_windows = lookup(
        windows_with_freq, freq_cutoffs.select("item", "limit"), "item", "inner"
    )
    flagged_windows = materialize(
        flagged_windows.select(
            *item_windows.columns, (col("sightings") <= col("limit")).alias("rare")
        )
    )

    rare_matches = lookup(
        excerpt_windows, flagged_windows.filter("rare"), "key", "inner"
    )
    candidate_pairs = disable_broadcast(rare_matches.select("quote", "item").distinct())
    frequent_windows = disable_broadcast(
        lookup(candidate_pairs, flagged_windows.filter("NOT rare"), "item", "inner")
    )
    return rare_matches.unionByName(
        lookup(frequent_windows, excerpt_windows, ["quote", "key"], "inner")
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _is_consistent_mapping(bindings: Column) -> Column:
    """Check that the distinct (item value, document value) pairs form a mapping that is one-to-one for names."""
    name_bindings = F.filter(
        bindings,
        lambda pair: pair["slots"].bitwiseAND(templates.KIND_BITS) == templates.NAME,
    )
    is_mapping = size(array_distinct(bindings["slots"])) == size(bindings)
    return is_mapping & (
        size(array_distinct(name_bindings["doc_slots"])) == size(name_bindings)
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB, stored as 64-bit words, setting two bits per window key."""
    num_bits = min(
        64 << (windows.count() * _FILTER_BITS_PER_WINDOW // 64).bit_length(),
        _MOST_FILTER_BITS,
    )
    probes = windows.select(explode(array("key", shiftright("key", 32))).alias("probe"))
    nonzero_words = (
        probes.groupBy(shiftright(col("probe").bitwiseAND(num_bits - 1), 6))
        .agg(expr("bit_or(shiftleft(1L, int(probe & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that have both bits set in the filter."""
    hit_idx = np.arange(len(keys))
    for shift in (0, 32):
        probes = keys[hit_idx] >> shift & 64 * len(bloom_filter) - 1
        hit_idx = hit_idx[bloom_filter[probes >> 6] >> (probes & 63) & 1 == 1]
    return hit_idx


def _cut_windows(
    texts: pa.RecordBatch, width: int, longest: float, bloom_filter: np.ndarray | None
) -> dict:
    """Extract the verbatim and template windows of each text.

    ``place`` is the window's token offset, ``first`` and ``last`` are its word indices, and ``words`` is the text's
    word count. Like the Bloom filter, ``longest`` (the benchmark's maximum window length) is only an optimization:
    a longer window could never match.
    """
    verbatim_tokens, template_tokens = templates.tokenise(texts["text"])
    batches = []
    for tokens in (verbatim_tokens, template_tokens):
        if tokens is verbatim_tokens:
            text_idx, starts, ends = templates.verbatim_windows(tokens, width)
        else:
            text_idx, starts, ends = templates.template_windows(tokens, width, longest)
        keys = templates.window_keys(tokens, starts, ends, width)
        if bloom_filter is not None:
            hit_idx = _probe_bloom_filter(bloom_filter, keys)
            text_idx = text_idx[hit_idx]
            starts = starts[hit_idx]
            ends = ends[hit_idx]
            keys = keys[hit_idx]
        columns = {
            "id": texts["id"].take(text_idx),
            "key": keys.view(np.int64),
            "verbatim": np.full(len(keys), tokens is verbatim_tokens),
            "place": starts - tokens.bounds[text_idx],
            "slots": templates.slot_lists(tokens, starts, ends),
            "first": tokens.words[starts] - verbatim_tokens.bounds[text_idx],
            "last": tokens.words[ends] - 1 - verbatim_tokens.bounds[text_idx],
            "words": np.diff(verbatim_tokens.bounds)[text_idx],
        }
        batches.append(pa.record_batch(columns))
    windows = pa.concat_batches(batches)
    return dict(zip(windows.column_names, windows.columns))
