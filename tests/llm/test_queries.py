"""Test the built-in corpus queries on the sample tables against SQL or Python reference implementations."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from doorpin.llm import queries
from doorpin.llm.tables import CORPUS_TABLES
from tests.llm.support import cluster_by_brute_force, generate_text, tokenizer_path
from tests.support import create_arrow_table, assert_tables_equal, data_dir, tuples

SQL_BY_QUERY = {
    queries.judge_page_urls: queries.URL_VERDICTS_SQL,
    queries.archive_pages: queries.ARCHIVED_PAGES_SQL,
    queries.remove_repeated_passages: queries.REMOVED_PASSAGES_SQL,
    queries.judge_document_quality: queries.DOCUMENT_QUALITY_SQL,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory containing the sample tables plus synthetic edge-case rows."""
    folder = tmp_path_factory.mktemp("corpus")
    passage = generate_text(1, 200)
    edge_case_rows = {
        "documents": [
            (-1, None),
            (-2, ""),
            (-3, f" \va\t\tb \r\n{passage}\f c\xa0d "),
            (-4, passage, None),
        ],
        "pages": [
            (-1, None, None),
            (-2, "HTTP://X.Example.org/es/", passage),
            (-3, "org/", passage),
            (-4, "://", ""),
        ],
    }
    for name, schema in CORPUS_TABLES.items():
        rows = pq.read_table(
            f"{data_dir('sf0.01')}/{name}.parquet"
        ).to_pylist() + edge_case_rows.get(name, [])
        pq.write_table(create_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(cluster_like, folder, query):
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        assert_tables_equal(
            query(cluster_like, folder).toArrow(),
            pa.table(connection.sql(SQL_BY_QUERY[query])),
        )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder, texts):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(normalize, pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist())
    )
    expected = sorted(
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts.items()
    )
    assert (
        tuples(
            queries.flag_contaminated_documents(spark, folder), "doc_id", "contaminated"
        )
        == expected
    )


def test_secret_spans_match_secret_offsets(spark, folder, texts):
    rows = queries.scan_documents_for_secrets(spark, folder).collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 0
    for row in rows:
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{24,}", texts[row.doc_id])
        ]
        assert [span for span in pattern_spans if span.startswith("hex")] == hex_spans


def test_packed_chunks_match_checksums_and_fill_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    seq_lengths = {}
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    for chunk in (
        queries.pack_documents(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.offset == seq_lengths.get(chunk.sequence_id, 0) and (
            chunk.piece == 0 or chunk.length == 1024
        )
        seq_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(seq_lengths.values()) == 1024
    assert (
        sum(map(len, token_ids.values()))
        == sum(seq_lengths.values())
        > 0.99 * 1024 * len(seq_lengths)
    )


def test_near_duplicates_match_brute_force(spark, folder, texts):
    assert tuples(
        queries.group_near_duplicates(spark, folder)
    ) == cluster_by_brute_force(texts)


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, folder, tmp_path
):
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    predictions = tuples(queries.predict_document_languages(spark, folder))
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert len(is_correct) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)

    mislabelled = [
        doc | {"lang": "xx"} if doc["doc_id"] in labels else doc for doc in docs
    ]
    pq.write_table(
        create_arrow_table(CORPUS_TABLES["documents"], mislabelled),
        tmp_path / "documents.parquet",
    )
    assert (
        tuples(queries.predict_document_languages(spark, str(tmp_path))) == predictions
    )
