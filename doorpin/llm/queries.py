"""Predefined corpus queries. Each applies one operator to a full table in a directory of Parquet tables.

Where a result can be expressed in SQL, the DuckDB reference statement used in tests is defined next to the query.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from doorpin.llm import (
    decontamination,
    language,
    near_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    url_filter,
    warc,
)
from doorpin.llm.tables import read_corpus_table
from doorpin.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# URL allow/block rules. Each pattern is a host followed by a path prefix.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

URL_VERDICTS_SQL = f"""
WITH rules(rule, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules
  ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, rule[strpos(rule, '/'):])
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES``, and allow/block verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.range(1, numPartitions=1).select(
        inline(
            array(
                *(struct(lit(pattern), lit(verdict)) for pattern, verdict in URL_RULES)
            )
        )
    )
    return url_filter.apply_url_rules(pages, rules.toDF("pattern", "verdict")).drop(
        "url"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
),
referring AS (
    SELECT *,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS target
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(target IS NULL, 'response', 'revisit') AS record_type,
       target AS refers_to
FROM referring
"""


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the index, and return each record's metadata."""
    archive_dir = output or new_scratch_path(spark, "archive")
    records = warc.read_records(
        warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records.select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus the spans of all detected secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", secret_scan.find_secrets("text").alias("found")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )


def build_tokenized_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of up to 1,024 token ids, and add a checksum of each chunk's ids.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE`` and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.tokenize_and_chunk(docs, tokenizer_path, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to 1,024-token sequences, returning each chunk's checksum instead of its token ids."""
    chunks = build_tokenized_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.assign_chunks_to_sequences(chunks.drop("ids"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the smallest document id in the cluster."""
    return near_dedup.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


_WORDS_SQL = r"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
"""


def _windows_sql(width: int) -> str:
    """Build a subquery that hashes the ``width``-word window starting at each word, or gives null if fewer remain."""
    return f"""(
    SELECT *, if(count(*) OVER ahead = {width}, md5(string_agg(word, ' ') OVER ahead), NULL) AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
)"""


REMOVED_PASSAGES_SQL = f"""
WITH {_WORDS_SQL},
marked AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS starts_repeat FROM {_windows_sql(35)}),
kept AS (
    SELECT * FROM marked QUALIFY NOT bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
),
joined AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN joined USING (doc_id)
"""


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that recur anywhere; return per-document word counts and a digest of the kept words."""
    cleaned_docs = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return cleaned_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


DOCUMENT_QUALITY_SQL = rf"""
WITH {_WORDS_SQL},
marked AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS starts_repeat FROM {_windows_sql(5)}),
covered AS (
    SELECT * FROM marked QUALIFY bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
),
repeated AS (SELECT doc_id, count(*) AS in_words, sum(length(word)) AS in_chars FROM covered GROUP BY doc_id),
overlong AS (SELECT doc_id FROM {_windows_sql(201)} GROUP BY doc_id, phrase HAVING count(phrase) > 1),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(in_words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(in_chars, 0) <= 20 * word_chars AND doc_id NOT IN (FROM overlong) AS kept
FROM lined LEFT JOIN repeated USING (doc_id)
"""


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filters."""
    quality_df = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    return quality_df.drop("repeat_chars", "longest_repeat", "repeats")


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on all but the ``held_out`` quarter of documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = language.identify_language(
        "text", language.train_profiles(docs.filter(~held_out))
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")
