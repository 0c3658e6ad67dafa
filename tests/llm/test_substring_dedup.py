"""Test substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import numpy as np
import pytest

from doorpin.llm.rlz import find_cross_boundary_matches, greedy_parse
from doorpin.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tests.llm.support import (
    find_duplicate_word_positions,
    create_documents_df,
    generate_text,
    word_ngrams,
    words_of,
)
from tests.support import tuples


def assert_equals_brute_force(spark, rows, min_words: int, **options) -> None:
    ngram_counts = Counter(
        ngram for _, text in rows for ngram in word_ngrams(words_of(text), min_words)
    )
    expected = Counter()
    for doc_id, text in rows:
        words = words_of(text)
        removed_positions = find_duplicate_word_positions(
            words, min_words, ngram_counts
        )
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[
            doc_id,
            remaining_words,
            len(words),
            len(removed_positions),
            tuple(sorted(removed_positions)),
        ] += 1
    actual = Counter(
        (
            doc_id,
            tuple(words_of(text)),
            n_words,
            n_removed,
            tuple(pos for span in spans for pos in range(*span)),
        )
        for doc_id, text, n_words, n_removed, spans in remove_repeated_passages(
            create_documents_df(spark, rows), min_words, **options
        ).collect()
    )
    assert actual == expected


def generate_overlapping_documents(seed: int) -> list[tuple[int, str]]:
    """Generate documents that mix excerpts from shared passages, periodic sequences and unique text."""
    rng = random.Random(seed)
    passages = [generate_text((seed, i), 200).split() for i in range(12)]

    def generate_segment() -> list[str]:
        start = rng.randrange(150)
        excerpt = rng.choice(passages)[start : start + rng.randint(20, 50)]
        unique_words = generate_text(rng.random(), rng.randint(1, 30)).split()
        return rng.choice(
            [excerpt, excerpt, unique_words, (unique_words * 70)[: rng.randint(30, 70)]]
        )

    return [
        (
            doc_id,
            " ".join(
                word for _ in range(rng.randint(0, 5)) for word in generate_segment()
            ),
        )
        for doc_id in range(150)
    ]


@pytest.mark.parametrize("group_blocks", [2, 256])
def test_deduplication_matches_brute_force(cluster_like, group_blocks):
    assert_equals_brute_force(
        cluster_like,
        generate_overlapping_documents(group_blocks),
        35,
        group_blocks=group_blocks,
    )


@pytest.mark.parametrize("min_words", [1, 11])
def test_two_word_vocabulary_matches_brute_force(spark, min_words):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(40)
    ]
    assert_equals_brute_force(spark, [*rows, (99, "alone")], min_words, group_blocks=20)


def test_handles_edge_case_rows_and_high_frequency_passage(cluster_like):
    passage = generate_text("passage", 40)
    long_text = generate_text("long", 150_000)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {passage * (doc_id % 3 == 0)} {generate_text(-doc_id, 20)}",
        )
        for doc_id in range(1, 999)
    ]
    rows += [
        (0, None),
        (-1, ""),
        (-2, " \n"),
        (-3, long_text),
        (-4, long_text[-400:]),
        (-5, "x " * 5000),
    ]
    rows += [
        (None, generate_text("a", 50)),
        (None, passage),
        (-6, generate_text("b", 50)),
        (-6, generate_text("b", 50)),
        (-6, "short"),
    ]
    assert_equals_brute_force(cluster_like, rows, 35)
    assert remove_repeated_passages(create_documents_df(cluster_like, [])).isEmpty()


def test_whitespace_is_ignored_in_matching_and_preserved_around_removed_spans(spark):
    docs_df = create_documents_df(
        spark, [(1, "One\n\na b\tc\nTwo  é"), (2, "a  b c"), (3, "a b C")]
    )
    assert tuples(remove_repeated_passages(docs_df, 3), "doc_id", "text") == [
        (1, "One\n\n\nTwo  é"),
        (2, ""),
        (3, "a b C"),
    ]


def test_every_factor_matches_its_source_span(spark):
    rows = generate_overlapping_documents(7)
    words = {doc_id: text.split() for doc_id, text in rows}
    factors = find_long_factors(
        create_documents_df(spark, rows), group_blocks=4
    ).collect()
    assert len(factors) > 100
    for doc_id, start, length, source_id, source_start in factors:
        assert length >= 35 and (doc_id, start) != (source_id, source_start)
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )


def test_finds_match_crossing_greedy_parse_boundary():
    match_lengths = np.array([3, 4, 3, 2, 1, 0])
    is_factor_start = greedy_parse(match_lengths, np.array([0, 6]))
    assert np.flatnonzero(is_factor_start).tolist() == [0, 3, 5]
    assert np.flatnonzero(
        find_cross_boundary_matches(match_lengths, is_factor_start)
    ).tolist() == [1]
