"""Sliding word windows over texts, both verbatim and as templates with placeholders for numbers, names and units."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorpin.llm.arrays import (
    counts_to_offsets,
    combine,
    explode_indices,
    parent_indices,
    run_start_mask,
    rolling_reduce,
    find_window_starts,
)
from doorpin.llm.words import hash_strings, split_words

# Token kinds. A slot's value is a hash of its words, with its kind in the two lowest bits.
WORD, NUMBER, NAME, UNIT = range(4)
KIND_BITS = 3

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and other measures, in the singular unless the plural is irregular.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yd yard mi mile
    mg g kg milligram gram kilogram kilo ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gallon
    sec second min minute h hr hour day week month year
    cent dollar euro yen rupee peso usd eur gbp
    percent degree mph kph watt volt joule calorie acre hectare
""".split()

# Words that are never treated as names, even when capitalised at the start of a sentence.
FUNCTION_WORDS = """
    after all an and are as at before but by can did do does each every find for from given he her his how if in
    is it its let my no not of on or our she so some suppose that the their then there these they this to we what
    when where which while who why with you your
""".split()

_ASCII_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"


class Tokens(NamedTuple):
    """The flattened tokens of a batch of texts. Token ``i`` spans the word indices ``words[i]:words[i + 1]``."""

    symbols: np.ndarray
    slot_values: np.ndarray
    bounds: np.ndarray
    words: np.ndarray


def tokenise(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """The texts as written, apart from case and punctuation, and as templates.

    In a template, a placeholder of its kind stands for each number (digits or number words), for each unit that
    follows a number, and for each name (capitalised words other than ``FUNCTION_WORDS``). A run of words of one
    kind, such as ``1,250.50`` or ``Mary Ann``, fills a single slot.
    """
    words = split_words(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " "), _ASCII_SEPARATORS
    )
    vocabulary = words.strings.dictionary_encode()
    hashes, kinds = (
        column[vocabulary.indices.to_numpy()]
        for column in _classify_words(vocabulary.dictionary)
    )
    is_text_start = run_start_mask(parent_indices(np.diff(words.bounds)))
    kinds[(kinds == UNIT) & (is_text_start | (np.roll(kinds, 1) != NUMBER))] = WORD
    verbatim = Tokens(
        hashes, np.zeros_like(hashes), words.bounds, np.arange(len(hashes) + 1)
    )

    token_starts = np.flatnonzero(
        is_text_start | run_start_mask(kinds) | (kinds == WORD)
    )
    kinds = kinds[token_starts]
    word_offsets = np.append(token_starts, len(hashes))
    slots = np.flatnonzero(kinds)
    lengths = np.diff(word_offsets)[slots]
    slot_indices, positions = explode_indices(lengths)
    slot_hashes = np.add.reduceat(
        combine(hashes[token_starts[slots][slot_indices] + positions], positions),
        counts_to_offsets(lengths)[:-1],
    )
    symbols = hashes[token_starts]
    values = np.zeros(len(token_starts), np.uint64)
    symbols[slots], values[slots] = kinds[slots], slot_hashes << 2 | kinds[slots]
    return verbatim, Tokens(
        symbols, values, np.searchsorted(token_starts, words.bounds), word_offsets
    )


def _classify_words(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and kind of each distinct word. Units are hashed without their plural ``s``."""
    lower = pc.utf8_lower(vocabulary)
    initial = pc.utf8_slice_codeunits(vocabulary, 0, 1)
    is_number = pc.or_(
        pc.utf8_is_numeric(initial), pc.is_in(lower, pa.array(NUMBER_WORDS))
    )
    is_unit = pc.is_in(lower, pa.array(UNITS + [f"{unit}s" for unit in UNITS]))
    is_non_name = pc.or_(
        pc.utf8_is_upper(vocabulary), pc.is_in(lower, pa.array(FUNCTION_WORDS))
    )
    is_name = pc.and_not(pc.utf8_is_upper(initial), is_non_name)
    kinds = np.select(
        [np.asarray(mask) for mask in (is_number, is_unit, is_name)],
        [NUMBER, UNIT, NAME],
        WORD,
    )
    return hash_strings(
        pc.if_else(is_unit, pc.ascii_rtrim(lower, "s"), lower)
    ), kinds.astype(np.uint8)


def verbatim_windows(
    tokens: Tokens, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, flat start offset and exclusive end offset of every window of ``width`` tokens."""
    text_indices, starts = find_window_starts(tokens.bounds, width)
    return text_indices, starts, starts + width


def template_windows(
    tokens: Tokens, width: int, max_width: float
) -> tuple[np.ndarray, ...]:
    """Like ``verbatim_windows``, but for windows that contain a placeholder and have at most ``max_width`` tokens.

    A window of mostly placeholders would match too many texts, so it is extended until it has half of ``width`` in
    literal words. It is extended once forwards and once backwards, since a text may end before there are enough.
    """
    text_indices, starts, ends = verbatim_windows(tokens, width)
    is_literal = tokens.slot_values == 0
    min_literals = width - width // 2
    literals_before = counts_to_offsets(is_literal)
    literal_counts = literals_before[ends] - literals_before[starts]
    is_valid = (literal_counts >= min_literals) & (literal_counts < width)
    needs_extension = literal_counts < min_literals

    literal_indices = np.pad(
        np.flatnonzero(is_literal), min_literals, constant_values=(-1, len(is_literal))
    )
    forwards = (
        text_indices[needs_extension],
        starts[needs_extension],
        literal_indices[literals_before[starts[needs_extension]] + 2 * min_literals - 1]
        + 1,
    )
    backwards = (
        text_indices[needs_extension],
        literal_indices[literals_before[ends[needs_extension]]],
        ends[needs_extension],
    )
    text_index, start, end = extended = np.hstack([forwards, backwards])
    within_limits = (
        (start >= tokens.bounds[text_index])
        & (end <= tokens.bounds[text_index + 1])
        & (end - start <= max_width)
    )
    return tuple(
        np.hstack(
            [
                (text_indices[is_valid], starts[is_valid], ends[is_valid]),
                np.unique(extended[:, within_limits], axis=1),
            ]
        )
    )


def window_keys(
    tokens: Tokens, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Hash each window of at least ``width`` tokens. Longer windows are hashed as two overlapping spans."""
    span_hashes = rolling_reduce(tokens.symbols, width)
    keys = span_hashes[starts]
    pending = np.flatnonzero(ends - starts > width)
    while len(pending):
        is_covered = ends[pending] - starts[pending] <= 2 * width
        covered = pending[is_covered]
        pending = pending[~is_covered]
        start, end = starts[covered], ends[covered]
        keys[covered] = combine(
            combine(span_hashes[start], span_hashes[end - width]), end - start
        )
        span_hashes = combine(span_hashes[:-width], span_hashes[width:])
        width = 2 * width
    return keys


def slot_lists(
    tokens: Tokens, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeListArray:
    """Return the ordered slot values of each window."""
    slots = np.flatnonzero(tokens.slot_values)
    first_slots = np.searchsorted(slots, starts)
    counts = np.searchsorted(slots, ends) - first_slots
    window_indices, positions = explode_indices(counts)
    values = tokens.slot_values[slots[first_slots[window_indices] + positions]]
    return pa.LargeListArray.from_arrays(
        counts_to_offsets(counts), values.view(np.int64)
    )
