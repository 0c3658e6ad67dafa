"""Evaluation of the matching rules against manually reviewed record-place pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
)

from doorpin.functions.address import match_key
from doorpin.functions.evaluation import evaluate_once
from doorpin.functions.text import words
from doorpin.operators.joins import lookup
from doorpin.plans.tolerant import RULE_SETS, match_by_rule_set
from doorpin.sources.scratch import materialize


def label_pairs_by_majority(reviews: DataFrame) -> DataFrame:
    """Set ``confirmed`` for each record-place pair by majority vote of its reviews, dropping ties."""
    return (
        reviews.groupBy("record_id", "place_id")
        .agg(expr("count_if(is_match) - count_if(NOT is_match)").alias("margin"))
        .filter("margin <> 0")
        .selectExpr("record_id", "place_id", "margin > 0 AS confirmed")
    )


def evaluate_rules(
    reviews: DataFrame, records: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Compute precision and recall for each of the ``RULE_SETS`` on labeled pairs whose record and place exist.

    Only reviewed records are matched. A metric is null if its denominator is 0.
    """

    def count_outcomes(rule_set: str) -> Column:
        predicted = col("place_id").eqNullSafe(col(rule_set))
        confirmed = col("confirmed")
        return struct(
            lit(rule_set).alias("rule_set"),
            count_if(predicted & confirmed).alias("true_matches"),
            count_if(predicted & ~confirmed).alias("false_matches"),
            count_if(~predicted & confirmed).alias("missed"),
        )

    pairs = materialize(
        lookup(
            label_pairs_by_majority(reviews),
            gazetteer.select("place_id"),
            "place_id",
            "left_semi",
        )
    )
    predictions = match_by_rule_set(
        records.join(pairs.select("record_id").distinct(), "record_id", "left_semi"),
        gazetteer,
    )
    counts = lookup(pairs, predictions, "record_id", "inner").agg(
        array(*map(count_outcomes, RULE_SETS)).alias("tallies")
    )
    return counts.select(inline("tallies")).selectExpr(
        "*",
        "try_divide(true_matches, true_matches + false_matches) AS match_precision",
        "try_divide(true_matches, true_matches + missed) AS match_recall",
    )


def find_word_variants(
    reviews: DataFrame, records: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Find word pairs that are equivalent in confirmed matches but still differ after match key normalization.

    A match yields a variant if the two street lines have the same word count and differ in exactly one position.
    """
    confirmed = label_pairs_by_majority(reviews).filter("confirmed")
    submitted = lookup(
        confirmed,
        records.select("record_id", col("address1").alias("typed")),
        "record_id",
        "inner",
    )
    joined = lookup(
        submitted,
        gazetteer.select("place_id", col("address1").alias("listed")),
        "place_id",
        "inner",
    )
    word_pairs = arrays_zip(
        words(match_key("typed")).alias("typed_word"),
        words(match_key("listed")).alias("listed_word"),
    )
    mismatches = F.filter(
        word_pairs, lambda pair: ~pair["typed_word"].eqNullSafe(pair["listed_word"])
    )
    return (
        joined.withColumn("differing", evaluate_once(mismatches))
        .filter(size("differing") == 1)
        .select("place_id", inline("differing"))
        .dropna()
        .groupBy("typed_word", "listed_word")
        .agg(count("*").alias("pairs"), count_distinct("place_id").alias("places"))
    )
