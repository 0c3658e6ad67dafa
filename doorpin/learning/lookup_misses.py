"""Predict how likely the lookup service is to return no result for a location, based on its past responses."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, lit, substring_index

from doorpin.functions.evaluation import evaluate_once
from doorpin.functions.text import shape, words
from doorpin.learning import classifier

_HASH_BUCKETS = 2**16


def with_features(locations: DataFrame) -> DataFrame:
    """Add ``features`` derived only from ``match_key``: its words and the shapes of its leading and trailing words.

    The words identify PO boxes and unknown streets. The shapes indicate a missing house number, state, ZIP code or
    country, even for towns absent from the training data.
    """
    shape_terms = [
        concat(lit(f"{count} words "), substring_index("_shape", " ", count))
        for count in (1, 2, -1, -2, -3)
    ]
    tokenized = locations.withColumn(
        "_shape", evaluate_once(shape("match_key"))
    ).withColumn("_terms", concat(words("match_key"), array(*shape_terms)))
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(tokenized).drop("_shape", "_terms")


def train(features_df: DataFrame, path: str) -> LogisticRegressionModel:
    """Train on locations that have a ``missed`` label and save the model under ``path``."""
    return classifier.train(
        features_df, _HASH_BUCKETS, "missed", path, regularization=0.3
    )


def score(features_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with ``miss_score``, the probability of a miss."""
    return classifier.with_probability(features_df, model, "miss_score")
