"""Train, persist and apply logistic regression models."""

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from doorpin.sources import filesystem

_COMMIT_MARKER = "_COMMITTED"


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name[1:])
        for name in filesystem.list_child_names(spark, path)
        if re.fullmatch(r"v\d{6}", name)
    ]


def train(
    features_df: DataFrame,
    feature_count: int,
    label_column: str,
    path: str,
    regularization: float,
) -> LogisticRegressionModel:
    """Fit ``features`` to the boolean ``label_column``, skipping null labels, and save a new version under ``path``.

    One all-zero example is added per class so that a model can be fitted even if the data is missing a class.
    """
    spark = features_df.sparkSession
    zero_vector = array_to_vector(array_repeat(lit(0.0), feature_count))
    examples = features_df.dropna(subset=[label_column]).select(
        "features", col(label_column).cast("double").alias("label")
    )
    priors = spark.range(2, numPartitions=1).select(
        zero_vector, col("id").cast("double")
    )
    model = LogisticRegression(regParam=regularization, tol=1e-4).fit(
        examples.union(priors)
    )
    version_path = f"{path}/v{max(_list_versions(spark, path), default=0) + 1:06d}"
    model.save(version_path)
    filesystem.create_marker(spark, f"{version_path}/{_COMMIT_MARKER}")
    return model


def load(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load the latest committed model version under ``path``."""
    for version in reversed(_list_versions(spark, path)):
        if filesystem.exists(spark, f"{path}/v{version:06d}/{_COMMIT_MARKER}"):
            return LogisticRegressionModel.load(f"{path}/v{version:06d}")
    raise FileNotFoundError(f"there is no model in {path}")


def with_probability(
    features_df: DataFrame, model: LogisticRegressionModel, output_column: str
) -> DataFrame:
    """Replace ``features`` with ``output_column``, the probability of the positive class."""
    passthrough_columns = [
        column for column in features_df.columns if column != "features"
    ]
    return model.transform(features_df).select(
        *passthrough_columns, vector_to_array("probability")[1].alias(output_column)
    )
