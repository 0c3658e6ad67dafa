"""Test quality metrics against brute-force n-gram counts, and filtering at each threshold."""

import random
from collections import Counter

from doorpin.llm.quality import QualityThresholds, evaluate_quality
from tests.llm.support import (
    find_duplicate_word_positions,
    create_documents_df,
    generate_text,
    word_ngrams,
    words_of,
)
from tests.support import get_physical_plan, tuples


def measures_of(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    duplicate_positions = find_duplicate_word_positions(
        words, 5, Counter(word_ngrams(words, 5))
    )
    repeat_lengths = [
        n
        for n in range(5, len(words))
        if max(Counter(word_ngrams(words, n)).values()) > 1
    ]
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(duplicate_positions),
        sum(len(words[pos]) for pos in duplicate_positions),
        max(repeat_lengths, default=0),
        sorted(duplicate_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "é🏠 ", "é🏠\r\n", " \n", "<#>\t", "\xa0"]
    texts = [None, "", "\n\n"] + [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=size % 70))
        for size in range(700)
    ]
    metrics_df = evaluate_quality(create_documents_df(spark, enumerate(texts))).drop(
        "base_failed", "kept"
    )
    actual = [
        (*row[1:-1], [pos for span in row[-1] for pos in range(*span)])
        for row in tuples(metrics_df)
    ]
    assert actual == list(map(measures_of, texts))


def test_document_passes_at_threshold_and_fails_beyond_it(spark):
    def build_text_with_repeat(
        repeat_length: int, filler_length: int, word_length: int = 4
    ) -> str:
        passage = [f"{i:0{word_length}}" for i in range(repeat_length)]
        return " ".join(
            [*passage, *(f"{5000 + i}" for i in range(filler_length)), *passage]
        )

    cases = [
        (generate_text(1, 10), False, True),
        (generate_text(1, 9), True, False),
        (build_text_with_repeat(5, 40), False, True),
        (build_text_with_repeat(5, 39), True, False),
        (build_text_with_repeat(4, 2), False, True),
        (build_text_with_repeat(5, 40, word_length=5), False, False),
        (build_text_with_repeat(200, 3000), False, True),
        (build_text_with_repeat(201, 3000), False, False),
        (None, True, False),
    ]
    result_df = evaluate_quality(
        create_documents_df(spark, enumerate(text for text, *_ in cases))
    )
    assert [row[1:] for row in tuples(result_df, "doc_id", "base_failed", "kept")] == [
        case[1:] for case in cases
    ]


def test_handles_long_texts_duplicate_rows_and_empty_input(spark):
    prefix = generate_text(1, 7)
    rows = [
        (1, f"{prefix} {generate_text(2, 200_000)} {prefix}"),
        (2, "a " * 200_000),
        (None, prefix),
        (None, prefix),
    ]
    result_df = evaluate_quality(
        create_documents_df(spark, rows), QualityThresholds(min_words=3)
    )
    assert tuples(result_df, "doc_id", "n_repeat_words", "longest_repeat", "kept") == [
        (1, 14, 7, True),
        (2, 200_000, 199_999, False),
        (None, 0, 0, True),
        (None, 0, 0, True),
    ]
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_metrics_are_computed_once_without_shuffle(spark):
    plan = get_physical_plan(
        evaluate_quality(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert plan.count("measure_texts") == 1 and "Exchange" not in plan
