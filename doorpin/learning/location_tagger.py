"""Parse single-line locations into address fields with a tagger trained on labeled records.

The model is a decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994). Training counts
the fields observed in each context of a word, and tagging assigns the field of the word's most reliable context.
Training therefore takes one aggregation and tagging a few joins. Each rule is keyed by the 64-bit hash of its
context, so the model grows with the vocabulary.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    lit,
    posexplode,
    size,
    split,
    struct,
)

from doorpin.functions.address import padded_match_keys
from doorpin.functions.evaluation import evaluate_once
from doorpin.functions.text import shape, words
from doorpin.operators.joins import lookup
from doorpin.schemas import LOCATION_FIELDS
from doorpin.sources.keyed_table import KeyedTable

_SMOOTHING = 0.1
_MOST_RULES_BROADCAST = 1_000_000
_FIELDS = range(len(LOCATION_FIELDS))

# Each context is a list of (array column, offset) pairs that select words or shapes relative to the current word.
_CONTEXTS = (
    (("words", 0),),
    (("words", -1), ("shapes", 0), ("shapes", 1), ("shapes", 2), ("shapes", 3)),
    (
        ("shapes", -1),
        ("shapes", 0),
        ("shapes", 1),
        ("shapes", 2),
        ("shapes", 3),
        ("shapes", 4),
    ),
)
_PREDICTION_COLUMNS = [
    f"verdict_{context_index}" for context_index in range(len(_CONTEXTS))
]


def model_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores a trained tagger: the field index, reliability and frequency of each rule."""
    return KeyedTable(
        spark, path, ["rule"], "rule bigint, reliability float, field int, seen bigint"
    )


def build_training_examples(records: DataFrame) -> DataFrame:
    """Replace the location fields with their normalized ``words``, in order, and ``fields``, each word's field index."""
    normalized = records.withColumn(
        "_keys", evaluate_once(padded_match_keys(*LOCATION_FIELDS))
    )
    tokenized = normalized.withColumn(
        "_split",
        evaluate_once(array(*(words(col("_keys")[field]) for field in _FIELDS))),
    )
    field_labels = [
        array_repeat(lit(field), size(col("_split")[field])) for field in _FIELDS
    ]
    passthrough_columns = [
        name for name in records.columns if name not in LOCATION_FIELDS
    ]
    return tokenized.select(
        *passthrough_columns,
        flatten("_split").alias("words"),
        concat(*field_labels).alias("fields"),
    )


def field_name(field_index: Column) -> Column:
    """Return the name of the location field at ``field_index``."""
    return lit(list(LOCATION_FIELDS))[field_index]


def _explode_word_rules(locations: DataFrame) -> DataFrame:
    """Explode to one row per word, with a 1-based ``word_no`` and the rule keys of its contexts in ``rules``."""
    rule_exprs = (
        f"xxhash64({context_index}, "
        + ", ".join(
            f"coalesce(get({array_column}, word_no - 1 + {offset}), ' ')"
            for array_column, offset in context
        )
        + ")"
        for context_index, context in enumerate(_CONTEXTS)
    )
    return (
        locations.withColumn(
            "shapes", evaluate_once(split(shape(array_join("words", " ")), " "))
        )
        .select("*", posexplode("words").alias("word_no", "word"))
        .withColumn("word_no", col("word_no") + 1)
        .withColumn("rules", expr(f"array({', '.join(rule_exprs)})"))
    )


def train(examples: DataFrame) -> DataFrame:
    """Train on examples with ``words`` and ``fields``, and return the rules as rows for ``model_table``."""
    observations = _explode_word_rules(examples).selectExpr(
        "explode(rules) AS rule", "fields[word_no - 1] AS field"
    )
    field_counts = array(*(count_if(col("field") == field) for field in _FIELDS))
    rule_counts = observations.groupBy("rule").agg(
        field_counts.alias("counts"), count("*").alias("total")
    )
    max_count = array_max("counts")
    return rule_counts.select(
        "rule",
        ((max_count + _SMOOTHING) / (col("total") - max_count + _SMOOTHING)).alias(
            "reliability"
        ),
        (array_position("counts", max_count) - 1).cast("int").alias("field"),
        col("total").alias("seen"),
    )


def tag(locations: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row per element of ``words``, with ``word_no``, ``word`` and ``predicted_field``.

    A bounded number of the most frequent rules are broadcast. Only words with a context outside that set are
    shuffled and joined to the full model, so every rule is applied regardless of model size.
    """
    model = model.fillna(0, "seen")
    cutoff = _compute_broadcast_cutoff(model)
    frequent_rules = model if cutoff is None else model.filter(col("seen") > cutoff)
    predictions = _with_rule_predictions(
        _explode_word_rules(locations),
        broadcast(frequent_rules),
        lambda df, *args: df.join(*args, "left"),
    )
    if cutoff is not None:
        all_rules_matched = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in _PREDICTION_COLUMNS)
        )
        fallback_predictions = _with_rule_predictions(
            predictions.filter(~all_rules_matched).drop(*_PREDICTION_COLUMNS),
            model,
            lookup,
        )
        predictions = predictions.filter(all_rules_matched).unionByName(
            fallback_predictions
        )
    predicted_field = field_name(
        coalesce(greatest(*_PREDICTION_COLUMNS)["field"], lit(0))
    )
    return predictions.select(
        *locations.columns, "word_no", "word", predicted_field.alias("predicted_field")
    )


def _compute_broadcast_cutoff(model: DataFrame) -> int | None:
    """Return the highest ``seen`` count to exclude from the broadcast, or ``None`` if the whole model fits.

    The number of distinct counts collected to the driver grows at most with the square root of the training word count.
    """
    remaining_capacity = _MOST_RULES_BROADCAST
    for frequency, rule_count in sorted(
        model.groupBy("seen").count().collect(), reverse=True
    ):
        remaining_capacity -= rule_count
        if remaining_capacity < 0:
            return frequency
    return None


def _with_rule_predictions(
    df: DataFrame, model: DataFrame, left_join: Callable[..., DataFrame]
) -> DataFrame:
    """Add the ``_PREDICTION_COLUMNS`` for each word's ``rules``, with nulls for rules missing from the model."""
    rule_predictions = model.select("rule", struct("reliability", "field"))
    for context_index, name in enumerate(_PREDICTION_COLUMNS):
        df = left_join(
            df.withColumn("rule", col("rules")[context_index]),
            rule_predictions.toDF("rule", name),
            "rule",
        )
    return df
