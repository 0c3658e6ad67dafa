"""Gazetteer place suggestions based on word overlap, trigram similarity or spatial proximity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpin.functions.address import match_key
from doorpin.functions.evaluation import evaluate_once
from doorpin.operators.joins import lookup
from doorpin.operators.spatial import PointIndex, distinct_sites
from doorpin.operators.trigrams import find_best_trigram_match
from doorpin.operators.word_sets import find_top_k_similar
from doorpin.plans.geocoding import build_index, filter_usable_places, with_match_key
from doorpin.sources.scratch import checkpoint_all

MIN_SIMILARITY = Fraction(7, 10)


def _place_texts(gazetteer: DataFrame) -> DataFrame:
    return with_match_key(filter_usable_places(gazetteer)).selectExpr(
        "place_id AS item", "match_key AS text"
    )


def rank_by_words(
    locations: DataFrame,
    gazetteer: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` places by word-set similarity for each distinct normalized ``location_text``."""
    queries = locations.select(
        evaluate_once(match_key("location_text")).alias("text")
    ).distinct()
    ranked = find_top_k_similar(queries, _place_texts(gazetteer), threshold, k)
    return ranked.selectExpr(
        "text AS match_key", "rank AS candidate_rank", "item AS place_id", "similarity"
    )


def find_closest_by_spelling(
    records: DataFrame, gazetteer: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find the best place by trigram similarity for each distinct unmatched key, whichever field is misspelled.

    The search is exact: every key with a place at or above the threshold gets its best match. Ties are broken
    by the lowest ``place_id``.
    """
    keys = with_match_key(records).select("match_key").distinct()
    queries = (
        keys.join(build_index(gazetteer), "match_key", "left")
        .filter("place_id IS NULL")
        .selectExpr("match_key AS text")
    )
    places = _place_texts(gazetteer).groupBy("text").agg(F.min("item").alias("item"))
    return find_best_trigram_match(queries, places, float(threshold)).toDF(
        "match_key", "place_id", "similarity"
    )


def find_nearest_places(
    points: DataFrame, id_column: str, gazetteer: DataFrame, radius_m: float = 250.0
) -> DataFrame:
    """Return the ``place_id`` and ``distance_m`` of each point's nearest usable place.

    Ties are broken by the lowest ``place_id``. Both columns are null if no place is within the radius.
    """
    sites = distinct_sites(filter_usable_places(gazetteer), "place_id")
    points, sites = checkpoint_all(points.select(id_column, "lat", "lng"), sites)
    nearest = PointIndex(sites, radius_m).nearest(
        points.withColumnRenamed(id_column, "label"), radius_m
    )
    return lookup(
        points.select(id_column),
        nearest.toDF(id_column, "place_id", "distance_m"),
        id_column,
    )
