"""Tests for model accuracy on held-out data. All addresses are synthetic."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, lit

from doorpin.learning import classifier, location_tagger, lookup_misses, match_scorer
from doorpin.queries import learning
from doorpin.sources.tables import read_table, read_tables
from tests import brute_force
from tests.support import data_dir, create_df, tuples, work_done


def test_match_scorer_distinguishes_typos_from_different_addresses(spark, tmp_path):
    rng = random.Random(1)

    def make_address(number: int, street: str) -> tuple:
        return (
            f"{number} {street} Road",
            rng.choice(["Aldby", "ALDBY ", None]),
            "QA",
            "01001",
            None,
        )

    pairs = [
        (False, (None,) * 5, make_address(1, "Elm")),
        (None, ("🏠" * 500, "", "", "", ""), (None,) * 5),
    ]
    for _ in range(80):
        number = rng.randint(1, 99)
        street, other_street = (
            "".join(rng.choices("abcdeföhikl", k=8)) for _ in range(2)
        )
        variants = [
            (True, number, street[1:]),
            (False, number + 2, street),
            (False, number, other_street),
        ]
        pairs += [
            (is_match, make_address(*variant), make_address(number, street))
            for is_match, *variant in variants
        ]

    address_type = "struct<address1: string, city: string, state: string, zip: string, country: string>"
    train_df, test_df = (
        match_scorer.with_features(
            create_df(
                spark,
                f"is_match boolean, typed {address_type}, listed {address_type}",
                split,
            )
        )
        for split in (pairs[:150], pairs[150:])
    )
    scores_df = match_scorer.score(test_df, match_scorer.train(train_df, str(tmp_path)))
    assert brute_force.roc_auc(tuples(scores_df)) >= 0.99


def test_lookup_miss_model_generalizes_to_unseen_towns(spark, tmp_path):
    def build_features(town: str, numbers: range):
        patterns = {
            "{} ELM ST {} QA 01001 VLD": False,
            "PO BOX {} {} QA 01001 VLD": True,
            "{} ELM ST {} QA VLD": True,
        }
        rows = [
            (pattern.format(number, town), missed)
            for pattern, missed in patterns.items()
            for number in numbers
        ]
        return lookup_misses.with_features(
            create_df(spark, "match_key string, missed boolean", [*rows, ("🏠", True)])
        )

    model = lookup_misses.train(build_features("ALDBY", range(1, 40)), str(tmp_path))
    scores_df = lookup_misses.score(build_features("PORT ÉD", range(40, 80)), model)
    assert brute_force.roc_auc(tuples(scores_df, "missed", "miss_score")) >= 0.99


def test_match_scorer_ranks_held_out_pairs_and_reproduces_scores_after_reload(
    spark, tmp_path
):
    tables = read_tables(
        spark, data_dir("sf0.01"), "match_reviews", "address_records", "gazetteer"
    )
    scores_df = learning.learn_match_scorer(spark, data_dir("sf0.01"), str(tmp_path))
    held_out_df = scores_df.join(tables[0], "review_id").filter(
        "held_out AND is_match IS NOT NULL"
    )
    assert brute_force.roc_auc(tuples(held_out_df, "is_match", "score")) >= 0.9

    unlabelled_df = match_scorer.build_candidate_pairs(*tables).select(
        "review_id", "typed", "listed"
    )
    rescored_df = match_scorer.score(
        match_scorer.with_features(unlabelled_df), classifier.load(spark, str(tmp_path))
    )
    assert tuples(rescored_df) == tuples(scores_df, "review_id", "score")


def test_lookup_miss_model_ranks_held_out_locations_and_reproduces_scores_after_reload(
    spark, tmp_path
):
    scores_df = learning.learn_lookup_misses(spark, data_dir("sf0.01"), str(tmp_path))
    assert (
        brute_force.roc_auc(
            tuples(scores_df.filter("held_out"), "missed", "miss_score")
        )
        >= 0.7
    )
    rescored_df = lookup_misses.score(
        lookup_misses.with_features(scores_df.select("match_key")),
        classifier.load(spark, str(tmp_path)),
    )
    assert tuples(rescored_df) == tuples(scores_df, "match_key", "miss_score")


def test_models_return_valid_scores_for_edge_case_rows(spark, awkward_dir):
    for scores_df in (
        learning.learn_match_scorer(spark, awkward_dir),
        learning.learn_lookup_misses(spark, awkward_dir),
    ):
        assert {0 <= row[-1] <= 1 for row in scores_df.collect()} == {True}


@pytest.mark.parametrize("labels", [[False, False], [True, True], [None, None]])
def test_classifier_handles_single_class_or_unlabelled_training_data(
    spark, tmp_path, labels
):
    features_df = lookup_misses.with_features(
        create_df(
            spark,
            "match_key string, missed boolean",
            zip(["1 ELM ST", "PO BOX 2"], labels),
        )
    )
    scores_df = lookup_misses.score(
        features_df, lookup_misses.train(features_df, str(tmp_path))
    )
    expected = 0.5 if labels[0] is None else float(labels[0])
    assert [row.miss_score for row in scores_df.collect()] == pytest.approx(
        [expected] * 2, abs=0.35
    )


def test_tagger_labels_held_out_locations_and_predicts_from_saved_model(
    spark, tmp_path
):
    tagged_df = learning.learn_location_tagger(spark, data_dir("sf0.01"), str(tmp_path))
    assert (
        tagged_df.filter("held_out")
        .agg(expr("avg(int(true_field = predicted_field))"))
        .first()[0]
        >= 0.99
    )

    unseen_df = create_df(
        spark, "words array<string>", [("7 UNHEARD RD NEWTOWN QA 01001 VLD".split(),)]
    )
    predictions_df = location_tagger.tag(
        unseen_df, location_tagger.model_table(spark, str(tmp_path)).read()
    )
    assert [
        field for _, field in tuples(predictions_df, "word_no", "predicted_field")
    ] == ["address1"] * 3 + ["city", "state", "zip", "country"]


def test_tagger_labels_every_word_in_edge_case_records(spark, awkward_dir):
    fields = ("address1", "city", "state", "zip", "country")
    expected = []
    for record in read_table(spark, awkward_dir, "address_records").collect():
        words = [
            (word, field)
            for field in fields
            for word in brute_force.clean(record[field]).split(" ")
            if word
        ]
        expected += [
            (record.record_id, word_no, *word, record.record_id % 5 == 0)
            for word_no, word in enumerate(words, start=1)
        ]
    tagged_rows = tuples(learning.learn_location_tagger(spark, awkward_dir))
    assert [row[:-1] for row in tagged_rows] == sorted(expected)
    assert {row[-1] for row in tagged_rows} == set(fields)


def test_tagger_does_not_shuffle_words_resolved_by_frequent_rules(
    cluster_like, tmp_path
):
    locality = {"city": "Aldby", "state": "QA", "zip": "01001", "country": "VLD"}
    records = [
        {"record_id": record_id, "address1": f"{record_id % 21} Elm Street"} | locality
        for record_id in range(5000)
    ]
    create_df(cluster_like, "address_records", records).coalesce(2).write.parquet(
        f"{tmp_path}/address_records.parquet"
    )
    with work_done(cluster_like, tmp_path) as metrics:
        tagged_rows = tuples(
            learning.learn_location_tagger(cluster_like, str(tmp_path)),
            "true_field",
            "predicted_field",
        )
    assert len(tagged_rows) == 7 * 5000 and all(
        label == prediction for label, prediction in tagged_rows
    )
    assert metrics["shuffled"] < 1000


@pytest.mark.parametrize("most_broadcast", [0, 20, 1000])
def test_tagger_applies_rare_rule_regardless_of_broadcast_limit(
    cluster_like, tmp_path, most_broadcast
):
    frequent = ("1 ELM WEST ALDBY QA".split(), [0, 0, 1, 1, 2])
    rare = ("1 ELM MEWS ALDBY QA".split(), [0, 0, 0, 1, 2])
    model = location_tagger.model_table(cluster_like, str(tmp_path))
    train_df = create_df(
        cluster_like, "words array<string>, fields array<int>", [frequent] * 3 + [rare]
    )
    model.replace(location_tagger.train(train_df))
    locations_df = create_df(
        cluster_like,
        "id int, words array<string>",
        [(1, rare[0]), (1, rare[0]), (2, ["?"]), (3, None)],
    )
    fields = ["address1", "address1", "address1", "city", "state"]
    expected = sorted(
        [(1, *word_tag) for word_tag in enumerate(fields, start=1)] * 2
        + [(2, 1, "address1")]
    )

    rules_without_counts_df = model.read().withColumn("seen", lit(None).cast("bigint"))
    with patch.object(location_tagger, "_MOST_RULES_BROADCAST", most_broadcast):
        for rules_df in (model.read(), rules_without_counts_df):
            assert (
                tuples(
                    location_tagger.tag(locations_df, rules_df),
                    "id",
                    "word_no",
                    "predicted_field",
                )
                == expected
            )
