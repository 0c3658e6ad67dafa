"""Queries that train a model, save it to ``output`` and score every row.

A fifth of the rows are marked ``held_out``: they are scored but excluded from training, for use in model evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at

from doorpin.learning import location_tagger, lookup_misses, match_scorer
from doorpin.plans.lookups import NOT_FOUND, build_lookup_cache
from doorpin.schemas import LOCATION_FIELDS
from doorpin.sources.scratch import checkpoint, materialize, new_scratch_path
from doorpin.sources.tables import read_table, read_tables


def _is_holdout(id_col: str) -> Column:
    return (col(id_col) % 5 == 0).alias("held_out")


def learn_match_scorer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the match scorer and return the match probability of every record-place pair, labeled or not."""
    tables = read_tables(
        spark, data_dir, "match_reviews", "address_records", "gazetteer", spread=False
    )
    pairs = match_scorer.build_candidate_pairs(*tables).select(
        "review_id", _is_holdout("record_id"), "is_match", "typed", "listed"
    )
    features = checkpoint(match_scorer.with_features(pairs))
    model = match_scorer.train(
        features.filter("NOT held_out"), output or new_scratch_path(spark, "model")
    )
    return match_scorer.score(features, model).drop("is_match")


def learn_lookup_misses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on location text alone and return each cached location's probability of not being found."""
    cache = build_lookup_cache(read_table(spark, data_dir, "lookup_responses"))
    locations = cache.select(
        "match_key",
        (col("outcome") == NOT_FOUND).alias("missed"),
        _is_holdout("request_id"),
    )
    features = checkpoint(lookup_misses.with_features(locations))
    model = lookup_misses.train(
        features.filter("NOT held_out"), output or new_scratch_path(spark, "model")
    )
    return lookup_misses.score(features, model)


def learn_location_tagger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the tagger and return each token of every record's location with its true and predicted field."""
    records = read_table(spark, data_dir, "address_records").select(
        "record_id", _is_holdout("record_id"), *LOCATION_FIELDS
    )
    examples = materialize(location_tagger.build_training_examples(records))
    model = location_tagger.model_table(
        spark, output or new_scratch_path(spark, "model")
    )
    model.replace(location_tagger.train(examples.filter("NOT held_out")))
    true_field = location_tagger.field_name(element_at("fields", col("word_no"))).alias(
        "true_field"
    )
    return location_tagger.tag(examples, model.read()).select(
        "record_id", "word_no", "word", true_field, "held_out", "predicted_field"
    )
