"""Exact substring deduplication: remove repeated passages from a corpus using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is split into blocks indexed by anchor (see ``rlz``), and each block is
factorized against all blocks with the same anchor:

1. A block with a unique anchor has no long factor. This covers most of a corpus; only its index entries are shuffled.
2. A block with an exact duplicate is a single factor. Duplicates are counted before the shuffle, however many exist.
3. The distinct blocks of each anchor are collected with their text and parsed greedily against one another.
4. If a skewed anchor has too many blocks for one task, for example due to a very common line, they are split into
   single windows anchored on all of their words and handled by step 2. No matches are lost.

Exact duplicates are detected by a 128-bit hash; all other factors are found by comparing the words directly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from doorpin.llm import rlz
from doorpin.llm.arrays import (
    SPANS_SCHEMA,
    merge_spans,
    parent_indices,
    build_span_lists,
    sum_by_group,
)
from doorpin.llm.tasks import map_texts
from doorpin.llm.words import from_utf8_bytes, split_words, utf8_bytes
from doorpin.operators.joins import lookup
from doorpin.sources.scratch import materialize

_FACTOR_FIELDS = ("start", "length", "source_id", "source_start")
_CLEANED_SCHEMA = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {SPANS_SCHEMA}"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, group_blocks: int = 256
) -> DataFrame:
    """Remove repeated passages from ``text``, returning one row per row of ``docs`` (``doc_id``, ``text``).

    A word is removed if it is part of ``min_words`` consecutive words that also occur at another position in the
    input, even in the same document. All occurrences are removed, including the first. Words are split on ASCII
    whitespace, which is ignored for matching and preserved around each removed span. ``removed`` lists these spans
    as word positions; they cover ``n_removed`` of the original ``n_words``. ``group_blocks`` caps the number of
    blocks a task collects per anchor and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Every row is a document, even with a null or
    duplicate id, so a duplicate row counts as repeated text. Extra columns are ignored, and empty input gives empty
    output.
    """
    texts = _with_doc_key(docs)
    spans = sort_array(collect_set(struct("start", "length"))).alias("factors")
    factors = (
        _compute_long_factors(texts, min_words, group_blocks).groupBy("doc").agg(spans)
    )
    return map_texts(lookup(texts, factors, "doc"), _cut_out, _CLEANED_SCHEMA)


def find_long_factors(
    docs: DataFrame, min_words: int = 35, group_blocks: int = 256
) -> DataFrame:
    """Return the matches that cause words to be removed.

    The ``length`` words at ``start`` in ``doc_id`` also occur at word ``source_start`` in ``source_id``. Factors may
    overlap, and a long passage is reported block by block.
    """
    factors = _compute_long_factors(_with_doc_key(docs), min_words, group_blocks)
    return factors.select("doc.doc_id", *_FACTOR_FIELDS)


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Build the ``doc`` join key. Its checksum distinguishes different texts with duplicate or null ids."""
    key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("checksum")
    )
    return docs.select(key.alias("doc"), "text")


def _compute_long_factors(
    texts: DataFrame, min_words: int, group_blocks: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    anchor_words = min_words // 3 + 1
    blocks = map_texts(
        texts.withColumn("start", lit(0)),
        rlz.cut_blocks,
        rlz.BLOCKS_SCHEMA,
        min_words,
        anchor_words,
    )
    candidate_blocks = materialize(
        lookup(
            blocks,
            _find_shared_anchors(blocks, F.sum("repeats")),
            "anchor",
            "left_semi",
        )
    )
    distinct_blocks = materialize(_deduplicate_blocks(candidate_blocks))
    multi_block_anchors = _find_shared_anchors(distinct_blocks, count("*"))
    blocks_to_parse = lookup(
        distinct_blocks.select("anchor", "first.*"),
        multi_block_anchors,
        "anchor",
        "inner",
    )

    groups = (
        _with_words(blocks_to_parse.filter(col("count") <= group_blocks), texts)
        .groupBy("anchor")
        .agg(
            sort_array(collect_set(struct("doc", "start", "length", "text"))).alias(
                "members"
            )
        )
        .select(
            transform("members", lambda block: block.dropFields("text")).alias(
                "blocks"
            ),
            array_join("members.text", " ").alias("text"),
        )
    )
    skewed_blocks = _with_words(
        blocks_to_parse.filter(col("count") > group_blocks), texts
    )
    windows = map_texts(
        skewed_blocks.select("doc", "text", "start"),
        rlz.cut_blocks,
        rlz.BLOCKS_SCHEMA,
        min_words,
        min_words,
    )
    return (
        _duplicate_block_factors(candidate_blocks, distinct_blocks, min_words)
        .unionByName(map_texts(groups, rlz.parse_groups, rlz.FACTORS_SCHEMA, min_words))
        .unionByName(
            _duplicate_block_factors(windows, _deduplicate_blocks(windows), min_words)
        )
    )


def _find_shared_anchors(blocks: DataFrame, count_expr: Column) -> DataFrame:
    return blocks.groupBy("anchor").agg(count_expr.alias("count")).filter("count > 1")


def _deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per distinct block, with its number of ``copies`` and its ``first`` and ``last`` locations."""
    location = struct("doc", "start", "length")
    return blocks.groupBy("anchor", "digest").agg(
        F.sum("repeats").alias("copies"),
        F.min(location).alias("first"),
        F.max(location).alias("last"),
    )


def _duplicate_block_factors(
    blocks: DataFrame, distinct_blocks: DataFrame, min_words: int
) -> DataFrame:
    """Return one factor per duplicated block. The first occurrence points to the last; all others point to the first.

    A run of identical blocks yields two factors that point to each other: the run without its last block, and the run
    without its first.
    """

    def build_factor(*values: Column) -> Column:
        return struct(
            *(value.alias(name) for value, name in zip(values, _FACTOR_FIELDS))
        )

    doc_id = col("doc.doc_id")
    start = col("start")
    length = col("length")
    source = when(struct("doc", start, length) == col("first"), col("last")).otherwise(
        col("first")
    )
    single_factor = array(
        build_factor(start, length, source["doc"]["doc_id"], source["start"])
    )
    stride = length - min_words + 1
    overlap = length + (col("repeats") - 2) * stride
    run_factors = array(
        build_factor(start, overlap, doc_id, start + stride),
        build_factor(start + stride, overlap, doc_id, start),
    )
    duplicate_blocks = lookup(
        blocks, distinct_blocks.filter("copies > 1"), ["anchor", "digest"], "inner"
    )
    return duplicate_blocks.select(
        "doc", inline(when(col("repeats") > 1, run_factors).otherwise(single_factor))
    )


def _with_words(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each block's text.

    All joins with ``texts`` are in the final plan and use the same join key, so ``texts`` is shuffled only once.
    """
    blocks_by_doc = blocks.groupBy("doc").agg(
        collect_list(struct("start", "length", "anchor")).alias("blocks")
    )
    return map_texts(
        lookup(texts, blocks_by_doc, "doc", "inner"),
        rlz.block_texts,
        rlz.BLOCK_TEXTS_SCHEMA,
    )


def _cut_out(docs: pa.RecordBatch) -> dict:
    words = split_words(docs["text"])
    doc_indices = parent_indices(
        docs["factors"].value_lengths().fill_null(0).to_numpy()
    )
    starts, lengths = (
        field.to_numpy() for field in docs["factors"].flatten().flatten()
    )
    starts = words.bounds[doc_indices] + starts
    doc_indices, starts, ends = merge_spans(doc_indices, starts, starts + lengths)

    data, bounds = utf8_bytes(docs["text"])
    removed_byte_ranges = np.column_stack(
        [words.byte_starts[starts], words.byte_ends[ends - 1]]
    )
    segment_lengths = np.diff(removed_byte_ranges.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return {
        "doc_id": docs["doc"].field("doc_id"),
        "text": from_utf8_bytes(
            data[keep_mask],
            np.diff(bounds)
            - sum_by_group(doc_indices, segment_lengths[1::2], len(docs)),
        ),
        "n_words": np.diff(words.bounds),
        "n_removed": sum_by_group(doc_indices, ends - starts, len(docs)),
        "removed": build_span_lists(doc_indices, starts, ends, words.bounds),
    }
