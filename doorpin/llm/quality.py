"""Quality filters that reject very short and repetitive documents, using a suffix array to detect repeats.

Each document is evaluated independently, in a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorpin.llm.arrays import (
    SPANS_SCHEMA,
    counts_to_offsets,
    merge_spans,
    run_start_mask,
    build_span_lists,
    sum_by_group,
)
from doorpin.llm.suffix_array import find_longest_matches
from doorpin.llm.tasks import apply_text_kernel
from doorpin.llm.words import WHITE_SPACE, Words, is_one_of, split_words, utf8_bytes

SYMBOLS = "#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    f"repeat_chars bigint, longest_repeat bigint, repeats {SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. A repeat is a sequence of at least ``min_repeat_words`` that recurs in it."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeated_word_percent: int = 20
    max_repeated_char_percent: int = 20
    max_longest_repeat: int = 200


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row of ``docs`` (``doc_id``, ``text``).

    Words are split on ASCII whitespace and compared exactly; characters are counted as code points.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, characters in words, and characters in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``repeats``: the union of all occurrences of all maximal repeats, including the first, as spans of word
      positions. It covers ``n_repeat_words`` words and ``repeat_chars`` characters. ``longest_repeat`` is in words.
      Occurrences may overlap, so six identical words in a row contain a five-word repeat.
    - ``base_failed``: the document has too few words, or too large a share of them in repeats.
    - ``kept``: not ``base_failed``, and within the thresholds for repeated characters and the longest repeat. A
      metric exactly at its threshold passes.

    Null text is treated as empty: all metrics are 0 and the document fails. Long texts are not truncated. Rows with
    null or duplicate ids are evaluated normally, extra columns are ignored, and empty input gives empty output.
    """
    if thresholds.min_repeat_words < 1:
        raise ValueError("a repeat has at least one word")
    metrics = apply_text_kernel(
        _measure_texts, _METRICS_SCHEMA, "text", thresholds.min_repeat_words
    )
    base_failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words")
        > thresholds.max_repeated_word_percent * col("n_words")
    )
    is_repetitive = (col("longest_repeat") > thresholds.max_longest_repeat) | (
        100 * col("repeat_chars")
        > thresholds.max_repeated_char_percent * col("word_chars")
    )
    metrics_df = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def _measure_texts(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    words = split_words(texts)
    char_offsets = counts_to_offsets(pc.utf8_length(words.strings).to_numpy())
    data, byte_bounds = utf8_bytes(texts)

    text_indices, starts, ends = _find_maximal_repeats(words, min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, ends - starts)
    text_indices, starts, ends = merge_spans(text_indices, starts, ends)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_one_of(data, SYMBOLS)), byte_bounds)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": sum_by_group(text_indices, ends - starts, len(texts)),
        "repeat_chars": sum_by_group(
            text_indices, char_offsets[ends] - char_offsets[starts], len(texts)
        ),
        "longest_repeat": longest_repeat,
        "repeats": build_span_lists(text_indices, starts, ends, words.bounds),
    }
    return pa.record_batch(metrics).to_struct_array()


def _find_maximal_repeats(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each repeat occurrence that is not contained in a longer repeat.

    The longest match starting at a word is right-maximal. It is also left-maximal if the match starting at the
    previous word ends earlier.
    """
    lengths, _ = find_longest_matches(words, np.arange(len(words.bounds) - 1))
    ends = np.arange(len(lengths)) + lengths
    starts = np.flatnonzero((lengths >= min_words) & run_start_mask(ends))
    return np.searchsorted(words.bounds, starts, "right") - 1, starts, ends[starts]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim(lines, WHITE_SPACE)).to_numpy() > 0
    keys = (
        pc.list_parent_indices(line_lists).to_numpy() * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[is_non_blank])
    return np.bincount(keys[~run_start_mask(keys)] // len(lines), minlength=len(texts))
