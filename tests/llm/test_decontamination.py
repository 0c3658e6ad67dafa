"""Test detection of benchmark contamination in documents. All questions are synthetic."""

import random
from unittest.mock import patch

import pytest

from doorpin.llm import decontamination
from doorpin.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import create_df, tuples, work_done

QUESTION_TEMPLATE = "{} walks {} {} to school and {} rides {} {} to work. How much farther than {} does {} go in {} days?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 12, "miles", "Tom", "Ann", 5
)


def create_benchmark_df(spark, *rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


def embedded(text: str) -> str:
    return f"{generate_text(text, 30)} {text} {generate_text(len(text), 30)}"


def test_detects_altered_questions_only_with_consistent_slots(cluster_like):
    altered = QUESTION_TEMPLATE.format(
        "Mary Lou",
        "1,250.5",
        "km",
        "Étienne",
        "twenty five",
        "km",
        "Mary Lou",
        "Étienne",
        2,
    )
    cases = {
        "as written": (BENCHMARK_ITEM, (1, 0)),
        "other case and punctuation": (
            BENCHMARK_ITEM.upper().replace(" ", " — "),
            (1, 0),
        ),
        "other values": (altered, (1, 1)),
        "singular unit": (
            QUESTION_TEMPLATE.format(
                "Bo", 1, "meter", "Cy", 9, "meters", "Bo", "Cy", 9
            ),
            (1, 1),
        ),
        "two versions": (
            altered
            + QUESTION_TEMPLATE.format(" Bo", 2, "m", "Cy", 9, "m", "Bo", "Cy", 4),
            (1, 1),
        ),
        "one name becomes two": (
            QUESTION_TEMPLATE.format("Bo", 2, "m", "Cy", 9, "m", "Di", "Ed", 4),
            (0, 0),
        ),
        "two names become one": (
            QUESTION_TEMPLATE.format("Bo", 2, "m", "Bo", 9, "m", "Bo", "Bo", 4),
            (0, 0),
        ),
        "one unit becomes two": (
            QUESTION_TEMPLATE.format("Bo", 2, "m", "Cy", 9, "hours", "Bo", "Cy", 4),
            (0, 0),
        ),
        "a number for a name": (
            QUESTION_TEMPLATE.format(7, 2, "m", 8, 9, "m", 7, 8, 4),
            (0, 0),
        ),
        "unrelated": ("Tom walks to work.", (0, 0)),
    }
    docs_df = create_documents_df(
        cluster_like, enumerate(embedded(text) for text, _ in cases.values())
    )
    flagged = tuples(
        flag_contaminated(
            docs_df, create_benchmark_df(cluster_like, (7, BENCHMARK_ITEM))
        )
    )
    assert {name: row[2:] for name, row in zip(cases, flagged)} == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_fully_matches_altered_questions_with_dense_slots(spark):
    weights_template = "{0} has {4} {8}, {1} {5} {8}, {2} {6} {8} and {3} {7} {8}"
    questions = [
        f"{weights_template}. What is the total?",
        f"How heavy would it be if {weights_template}?",
        "Find all "
        + "{0} {4} {8}, {1} {5} {8}, {2} {6} {8}, {3} {7} {8}, " * 4
        + "in order.",
    ]
    items = [
        question.format("Tom", "Ann", "Bob", "Sue", 3, 5, 7, 9, "kg")
        for question in questions
    ]
    altered = [
        question.format("Bo", "Cy", "Di", "Ed", 2, 4, 6, 8, "lb")
        for question in questions
    ]
    inconsistent = [
        question.format("Bo", "Bo", "Di", "Ed", 2, 4, 6, 8, "lb")
        for question in questions
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            map(embedded, [*altered, *inconsistent, "Bo 2 lb, Cy 4 lb, " * 20_000])
        ),
    )
    matches_df = find_contamination(
        docs_df, create_benchmark_df(spark, *enumerate(items))
    )
    assert tuples(matches_df, "doc_id", "item_id", "matched_words") == [
        (0, 0, 18),
        (1, 1, 20),
        (2, 2, 52),
    ]


def test_contamination_requires_minimum_overlap(spark):
    long_words = generate_text("long", 40).split()
    short_item = generate_text("short", 8)
    excerpts = [
        long_words[5:18],
        long_words[5:17],
        [*long_words[:10], "x", *long_words[10:20]],
        [*long_words[:10], "x", *long_words[10:19]],
        [short_item],
    ]
    docs_df = create_documents_df(
        spark, enumerate(embedded(" ".join(words)) for words in excerpts)
    )
    matches_df = find_contamination(
        docs_df,
        create_benchmark_df(
            spark,
            (1, " ".join(long_words)),
            (2, short_item),
            (3, short_item.rsplit(" ", 1)[0]),
        ),
    )
    assert tuples(matches_df) == [
        (0, 1, 40, 13, 13),
        (2, 1, 40, 20, 20),
        (4, 2, 8, 8, 8),
    ]


def test_excerpt_detection_matches_brute_force_even_with_saturated_filter(spark):
    rng = random.Random(2)
    items = [generate_text(("item", i), 60).split() for i in range(30)]
    texts = []
    for _ in range(200):
        start = rng.randrange(40)
        texts.append(
            embedded(" ".join(rng.choice(items)[start : start + rng.randint(5, 20)]))
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if set(word_ngrams(item, 13)).intersection(word_ngrams(text.split(), 13))
    ]
    input_dfs = create_documents_df(spark, enumerate(texts)), create_benchmark_df(
        spark, *enumerate(map(" ".join, items))
    )
    assert tuples(find_contamination(*input_dfs), "doc_id", "item_id") == expected != []
    with patch.object(decontamination, "_MOST_FILTER_BITS", 64):
        assert tuples(find_contamination(*input_dfs), "doc_id", "item_id") == expected


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(3, 200_000)} {BENCHMARK_ITEM}"),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (5, "1 2 " * 50),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, (None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (1, None), (2, "")
    )
    assert tuples(find_contamination(docs_df, benchmark_df), "doc_id", "item_id") == [
        (3, None),
        (4, None),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and tuples(clean_df, "doc_id") == [
        (1,),
        (2,),
        (5,),
    ]
    assert (
        tuples(flag_contaminated(docs_df, create_benchmark_df(spark)), "contaminated")
        == [(False,)] * 6
    )
    assert flag_contaminated(create_documents_df(spark, []), benchmark_df).isEmpty()


@pytest.mark.parametrize(
    "stem_words", [10, 20], ids=["too short for a leak", "a leak of every item"]
)
def test_phrase_shared_by_all_items_and_documents_does_not_cause_join_explosion(
    cluster_like, tmp_path, stem_words
):
    stem = generate_text("stem", stem_words)
    is_leak = stem_words >= 13

    def measure_shuffle(count: int) -> int:
        items = [(i, f"{stem} {generate_text(('item', i), 30)}") for i in range(count)]
        # Repeat the stem after a different gap in each document so that every matched excerpt is distinct.
        texts = [
            f"{generate_text(i, i % 9)} {stem} {'x ' * (i + 1)}" for i in range(count)
        ]
        texts = [items[0][1], *(text if is_leak else text + stem for text in texts)]
        docs_df = create_documents_df(cluster_like, enumerate(texts))
        with work_done(cluster_like, tmp_path) as metrics:
            actual = tuples(
                flag_contaminated(docs_df, create_benchmark_df(cluster_like, *items)),
                "doc_id",
                "n_items",
            )
        assert actual == [
            (doc_id, count if is_leak else doc_id == 0) for doc_id in range(count + 1)
        ]
        return metrics["shuffled"]

    assert measure_shuffle(400) < 4.4 * measure_shuffle(100)


def test_frequent_ngrams_count_towards_match_found_by_rare_ngram(spark):
    words = generate_text("item", 40).split()
    texts = [
        f"{' '.join(words[:12])} {'x ' * gap}{' '.join(words[:8])}"
        for gap in range(1, 6)
    ]
    docs_df = create_documents_df(spark, enumerate([" ".join(words[:13]), *texts]))
    assert tuples(
        find_contamination(docs_df, create_benchmark_df(spark, (1, " ".join(words))))
    ) == [(0, 1, 40, 13, 13)]
