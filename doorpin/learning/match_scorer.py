"""Predict how likely an address and a candidate place are to be the same house, based on human review labels."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    length,
    levenshtein,
    lit,
    struct,
)

from doorpin.functions.address import (
    STREET_COMPONENTS,
    match_key,
    parse_street_components,
)
from doorpin.functions.evaluation import evaluate_once
from doorpin.learning import classifier
from doorpin.operators.joins import lookup, repartition_for_parallelism
from doorpin.schemas import LOCATION_FIELDS

_LOCALITY_FIELDS = ("city", "state", "zip")
_ADDRESS_COMPONENTS = (*STREET_COMPONENTS, *_LOCALITY_FIELDS)


def build_candidate_pairs(
    reviews: DataFrame, records: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Inner-join reviews to records and places, adding their location fields as structs ``typed`` and ``listed``."""
    location_struct = struct(*LOCATION_FIELDS)
    reviews_with_records = lookup(
        reviews,
        records.select("record_id", location_struct.alias("typed")),
        "record_id",
        "inner",
    )
    pairs = lookup(
        reviews_with_records,
        gazetteer.select("place_id", location_struct.alias("listed")),
        "place_id",
        "inner",
    )
    return repartition_for_parallelism(pairs, "review_id")


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return the normalized Levenshtein similarity, from 0 (entirely different) to 1 (identical)."""
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def _similarity_features() -> list[Column]:
    """Build similarity features that compare the ``_ADDRESS_COMPONENTS`` arrays in ``typed`` and ``listed``."""
    record, place = (
        {
            component: col(side)[index]
            for index, component in enumerate(_ADDRESS_COMPONENTS)
        }
        for side in ("typed", "listed")
    )
    same_number = (record["house_number"] == place["house_number"]).cast("double")
    missing_number = (
        (record["house_number"] == "") | (place["house_number"] == "")
    ).cast("double")
    street_similarity, city_similarity = (
        _edit_similarity(record[component], place[component])
        for component in ("street_name", "city")
    )
    same_suffix = record["suffix"] == place["suffix"]
    return [
        same_number,
        missing_number,
        _edit_similarity(record["house_number"], place["house_number"]),
        street_similarity,
        same_number * street_similarity,
        same_number
        * street_similarity
        * (record["zip"] == place["zip"]).cast("double"),
        same_suffix,
        ~same_suffix & (record["suffix"] != "") & (place["suffix"] != ""),
        city_similarity,
        record["city"] == "",
        record["state"] == place["state"],
        _edit_similarity(record["zip"], place["zip"]),
    ]


def with_features(pairs: DataFrame) -> DataFrame:
    """Replace ``typed`` and ``listed`` with component similarity ``features``. No other column affects the score."""
    for side in ("typed", "listed"):
        localities = array(
            *(match_key(f"{side}.{field}") for field in _LOCALITY_FIELDS)
        )
        pairs = pairs.withColumn(
            side,
            evaluate_once(
                concat(parse_street_components(f"{side}.address1"), localities)
            ),
        )
    vector = array_to_vector(
        array(*(feature.cast("double") for feature in _similarity_features()))
    )
    return pairs.withColumn("features", vector).drop("typed", "listed")


def train(features_df: DataFrame, path: str) -> LogisticRegressionModel:
    """Train on pairs that have an ``is_match`` label and save the model under ``path``."""
    return classifier.train(
        features_df, len(_similarity_features()), "is_match", path, regularization=0.01
    )


def score(features_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with ``score``, the probability of a match."""
    return classifier.with_probability(features_df, model, "score")
