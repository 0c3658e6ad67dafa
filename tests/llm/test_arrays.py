"""Test the array kernels against pure Python reference implementations."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorpin.llm.arrays import rolling_reduce
from doorpin.llm.suffix_array import build_suffix_array
from doorpin.llm.tasks import SLICE_ROWS, slice_by_size
from doorpin.llm.words import hash_strings, split_words
from tests.llm.support import words_of

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@deterministic_settings
@given(st.lists(st.text("ab é\t\n\v\f\r\x00\x1c\xa0🏠", max_size=12), min_size=1))
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    words = split_words(pa.array(["cut off", *texts])[1:])
    actual = [
        words.strings[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == list(map(words_of, texts))


@deterministic_settings
@given(st.lists(st.text("a\x00é", max_size=20)))
def test_hashes_are_equal_iff_strings_are_equal(strings):
    hashes = hash_strings(pa.array(strings + strings[::-1], pa.string())).tolist()
    assert (
        len(set(zip(strings + strings[::-1], hashes)))
        == len(set(strings))
        == len(set(hashes))
    )


@deterministic_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_rolling_minimum(values, window_size):
    expected = [
        min(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        rolling_reduce(np.array(values), window_size, np.minimum).tolist() == expected
    )


@deterministic_settings
@given(st.lists(st.integers(0, 2), max_size=20), st.integers(1, 9))
def test_suffix_and_lcp_arrays_match_reference(pattern, repeats):
    symbols = [*pattern * repeats, -1]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_slices_cover_each_row_once_and_isolate_oversized_rows():
    slices = list(slice_by_size(np.array([0] * 2000 + [10**9, 5, 5])))
    assert [row for row_slice in slices for row in range(2003)[row_slice]] == list(
        range(2003)
    )
    assert (
        slice(2000, 2001) in slices
        and max(row_slice.stop - row_slice.start for row_slice in slices) == SLICE_ROWS
    )
