"""Test language profiles and distances against a pure Python reference. All sentences are synthetic."""

import random
import string
from collections import Counter

import pytest

from doorpin.llm.language import (
    identify_language,
    filter_by_language_score,
    train_profiles,
)
from doorpin.llm.tables import read_corpus_table
from doorpin.sources.scratch import materialize
from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import data_dir, create_df, get_physical_plan, tuples

LABELLED_TEXTS = [
    ("The weather was better then, and the others thought so.", "en"),
    ("Der Fährmann schüttelte sich und ging über die Straße.", "de"),
    ("Вчера мы долго гуляли по старому городу.", "ru"),
    ("今天的天气很好我们去公园", "zh"),
    ("There they are.", "en"),
    ("There they are.", "en"),
    ("zzzz zzzz", None),
    (None, "fr"),
    ("12 !", "fr"),
]


def rank_ngrams(texts: list[str], profile_size: int) -> dict[str, int]:
    counts = Counter()
    for word in "".join(
        char.lower() if char.isalpha() else " " for char in " ".join(texts)
    ).split():
        counts.update(
            f" {word} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(word) + 3 - n)
        )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size], 1
        )
    }


def build_profiles(spark, rows, profile_size=60):
    return materialize(
        train_profiles(
            with_conflicting_columns(
                create_df(spark, "text string, lang string", rows)
            ),
            profile_size,
        )
    )


def run_language_identification(spark, texts, profiles_df, **options) -> list[tuple]:
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", identify_language("text", profiles_df, **options)
    )
    return [tuple(result) for _, result in tuples(predictions_df)]


def test_profiles_and_distances_match_reference(cluster_like):
    expected = {
        lang: rank_ngrams([text for text, label in LABELLED_TEXTS if label == lang], 60)
        for lang in ("de", "en", "ru", "zh")
    }
    profiles_df = build_profiles(cluster_like, LABELLED_TEXTS)
    assert tuples(profiles_df) == sorted(
        (lang, *entry) for lang, ranks in expected.items() for entry in ranks.items()
    )

    rng = random.Random(1)
    words = " ".join(text for text, _ in LABELLED_TEXTS[:4]).split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 20))) for _ in range(700)]
    texts += ["ÜBER", "".join(map(chr, range(0x4E00, 0x9000)))]
    for text, (lang, score) in zip(
        texts,
        run_language_identification(cluster_like, texts, profiles_df, text_grams=25),
        strict=True,
    ):
        text_ranks = rank_ngrams([text], 25)
        distance, nearest_lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 60
                    for ngram, rank in text_ranks.items()
                ),
                name,
            )
            for name, ranks in expected.items()
        )
        assert (lang, score) == (
            nearest_lang,
            pytest.approx(1 - distance / (60 * len(text_ranks))),
        )


def test_handles_non_alphabetic_texts_ties_and_long_texts(spark):
    profiles_df = build_profiles(spark, LABELLED_TEXTS)
    assert run_language_identification(
        spark, [None, "", "12 ?🏠", "αβγ"], profiles_df
    ) == [("und", 0.0)] * 3 + [("de", 0.0)]
    assert (
        run_language_identification(
            spark,
            [LABELLED_TEXTS[0][0] * 2000 + LABELLED_TEXTS[2][0] * 40_000],
            profiles_df,
        )[0][0]
        == "ru"
    )
    assert run_language_identification(
        spark, ["The weather"], build_profiles(spark, [])
    ) == [("und", 0.0)]
    assert run_language_identification(spark, [], profiles_df) == []


def test_filter_keeps_training_corpus_and_rejects_unknown_languages(spark):
    corpus_df = read_corpus_table(spark, data_dir("sf0.01"), "documents")
    profiles_df = materialize(train_profiles(corpus_df))
    filtered_df = filter_by_language_score(corpus_df, profiles_df)
    assert (
        filtered_df.count() == corpus_df.count()
        and get_physical_plan(filtered_df).count("nearest_profiles") == 1
    )

    rng = random.Random(1)
    noise = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=length))
        for length in (200, 1000, 20_000)
    ]
    assert filter_by_language_score(
        create_documents_df(
            spark, enumerate([None, "", "404", LABELLED_TEXTS[2][0], *noise])
        ),
        profiles_df,
    ).isEmpty()
