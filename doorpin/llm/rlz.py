"""Split texts into indexed blocks and compute their relative Lempel-Ziv (RLZ) factorization.

A window's *anchor* is its minimizer: the leftmost of its short word n-grams with the minimum hash. A block is the run
of windows around one anchor. Each window belongs to exactly one block, and identical windows fall in different blocks
with the same anchor. So any match of at least one window's length can be found among the blocks sharing an anchor.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorpin.llm.arrays import (
    counts_to_offsets,
    combine,
    explode_indices,
    mix64,
    parent_indices,
    run_start_mask,
    find_runs,
    rolling_reduce,
    find_window_starts,
)
from doorpin.llm.suffix_array import find_longest_matches
from doorpin.llm.words import hash_strings, split_words

DOC_KEY_SCHEMA = "doc struct<doc_id: bigint, checksum: int>"
BLOCKS_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, length int, anchor bigint, digest bigint, repeats int"
BLOCK_TEXTS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start int, length int, anchor bigint, text string"
)
FACTORS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start int, length int, source_id bigint, source_start int"
)


def cut_blocks(texts: pa.RecordBatch, window: int, anchor_words: int) -> dict:
    """Split texts, each beginning at word ``start`` of its ``doc``, into blocks (``BLOCKS_SCHEMA``).

    Blocks with identical words have the same digest. Consecutive identical blocks, as in periodic text, are
    run-length encoded as one row with a ``repeats`` count.
    """
    words = split_words(texts["text"])
    word_hashes = hash_strings(words.strings)
    text_indices, starts = find_window_starts(words.bounds, window)
    ngram_hashes = rolling_reduce(word_hashes, anchor_words)
    anchors = rolling_reduce(ngram_hashes, window - anchor_words + 1, np.minimum)[
        starts
    ]

    # A block ends when its anchor leaves the window, even if the same n-gram occurs again, as in periodic text.
    n_expired_anchors = counts_to_offsets(ngram_hashes[starts] == anchors)[:-1]
    first_windows, counts = find_runs(text_indices, anchors, n_expired_anchors)
    # A block contains at most ``window`` windows, so its first and last windows cover all of its words.
    window_hashes = rolling_reduce(mix64(word_hashes), window)
    digests = combine(
        combine(
            window_hashes[starts[first_windows]],
            window_hashes[starts[first_windows] + counts - 1],
        ),
        counts,
    )
    run_starts, repeats = find_runs(
        text_indices[first_windows], anchors[first_windows], digests
    )
    text_indices, starts, anchors = (
        column[first_windows[run_starts]] for column in (text_indices, starts, anchors)
    )
    return {
        "doc": texts["doc"].take(text_indices),
        "start": texts["start"].to_numpy()[text_indices]
        + starts
        - words.bounds[text_indices],
        "length": counts[run_starts] + window - 1,
        "anchor": anchors.view(np.int64),
        "digest": digests[run_starts].view(np.int64),
        "repeats": repeats,
    }


def block_texts(docs: pa.RecordBatch) -> dict:
    """Extract the text of each document's ``blocks`` (``BLOCK_TEXTS_SCHEMA``)."""
    words = split_words(docs["text"])
    doc_indices = parent_indices(docs["blocks"].value_lengths().to_numpy())
    blocks = pa.RecordBatch.from_struct_array(docs["blocks"].flatten())
    starts = words.bounds[doc_indices] + blocks["start"].to_numpy()
    lengths = blocks["length"].to_numpy()
    block_indices, positions = explode_indices(lengths)
    word_lists = pa.LargeListArray.from_arrays(
        counts_to_offsets(lengths),
        words.strings.take(starts[block_indices] + positions),
    )
    text = pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))
    return {"doc": docs["doc"].take(doc_indices), "text": text} | dict(
        zip(blocks.column_names, blocks.columns)
    )


def parse_groups(groups: pa.RecordBatch, min_words: int) -> dict:
    """Parse each block against its group's ``blocks``; return factors of ``min_words`` or more (``FACTORS_SCHEMA``).

    ``text`` contains the words of the group's blocks, concatenated in order. A factor's source may be in the same
    block, but not at the same position.
    """
    blocks = pa.RecordBatch.from_struct_array(groups["blocks"].flatten())
    bounds = counts_to_offsets(blocks["length"].to_numpy())
    reference = split_words(groups["text"])._replace(bounds=bounds)
    lengths, sources = find_longest_matches(
        reference, parent_indices(groups["blocks"].value_lengths().to_numpy())
    )
    is_factor_start = greedy_parse(lengths, bounds)
    starts = np.flatnonzero(
        (is_factor_start | find_cross_boundary_matches(lengths, is_factor_start))
        & (lengths >= min_words)
    )

    def to_doc_positions(positions: np.ndarray) -> tuple[pa.StructArray, np.ndarray]:
        block_indices = np.searchsorted(bounds, positions, "right") - 1
        return (
            blocks["doc"].take(block_indices),
            blocks["start"].to_numpy()[block_indices]
            + positions
            - bounds[block_indices],
        )

    (doc, start), (source_doc, source_start) = to_doc_positions(
        starts
    ), to_doc_positions(sources[starts])
    return {
        "doc": doc,
        "start": start,
        "length": lengths[starts],
        "source_id": source_doc.field("doc_id"),
        "source_start": source_start,
    }


def greedy_parse(match_lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of factor starts. From each block's start, advance by the longest match, or one word if none."""
    is_factor_start = np.zeros(len(match_lengths), bool)
    cursors, ends = bounds[:-1], bounds[1:]
    while len(cursors):
        is_factor_start[cursors] = True
        cursors = cursors + np.maximum(match_lengths[cursors], 1)
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    return is_factor_start


def find_cross_boundary_matches(
    match_lengths: np.ndarray, is_factor_start: np.ndarray
) -> np.ndarray:
    """Return a mask of words inside a factor that start a new match extending past the factor's end.

    The greedy parse splits such a match across two factors, which may both be below the minimum length.
    """
    match_ends = np.arange(len(match_lengths)) + match_lengths
    return (
        match_ends > np.maximum.accumulate(match_ends * is_factor_start)
    ) & run_start_mask(match_ends)
