"""Corpus table schemas, with helpers for reading tables and filtering documents by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from doorpin.sources.scratch import materialize

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}

MOST_IDS_BROADCAST = 4_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using its schema from ``CORPUS_TABLES``."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join against a single-column DataFrame of ids.

    The distinct ids are counted first. Up to ``MOST_IDS_BROADCAST`` ids are broadcast to avoid shuffling the text;
    larger sets use a sort-merge join. Both strategies return the same rows.
    """
    ids = materialize(ids.toDF("doc_id").distinct())
    hinted_ids = (
        broadcast(ids) if ids.count() <= MOST_IDS_BROADCAST else ids.hint("merge")
    )
    return docs.join(hinted_ids, docs["doc_id"] == hinted_ids["doc_id"], how)
