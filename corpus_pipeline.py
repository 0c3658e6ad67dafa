"""Convert raw documents into packed training sequences: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. Every
stage except the last preserves its input columns. See the operators' docstrings for edge-case handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from doorpin.llm import decontamination, language, near_dedup, packing, secret_scan
from doorpin.llm.queries import build_tokenized_chunks
from doorpin.llm.tables import read_corpus_table
from doorpin.session import build_session
from doorpin.sources.scratch import new_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on labelled documents, then drop documents that match no profile or have no letters."""
    return language.filter_by_language_score(docs, language.train_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Also drop duplicate rows and rows without an ID."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table or have no ID."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are preserved; null text becomes an empty string."""
    return docs.withColumn("text", secret_scan.redact_secrets("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs, assigned sequence and offset within that sequence."""
    return packing.assign_chunks_to_sequences(build_tokenized_chunks(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage's result is written as Parquet to ``<output_dir>/<stage>`` and read back by the next stage.
    ``output_dir`` must not contain a previous run; it defaults to a new directory under the cluster's shared
    checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables, options.output)
