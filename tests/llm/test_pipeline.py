"""End-to-end tests for the corpus pipeline. The injected documents and the secret in one of them are synthetic."""

from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from doorpin.llm import tables
from doorpin.llm.tables import CORPUS_TABLES, filter_by_ids
from tests.llm.support import (
    create_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_df, get_physical_plan, tuples

BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture
def folder(spark, tmp_path):
    pq.write_table(
        create_arrow_table(CORPUS_TABLES["benchmark"], [(1, BENCHMARK_ITEM)]),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)}
    texts |= {
        20: None,
        21: "12345",
        22: "совсем другой язык",
        23: texts[3],
        24: f"{texts[4]} more",
    }
    texts |= {
        25: f"{generate_text(25, 50)} {BENCHMARK_ITEM}",
        26: f"{generate_text(26, 50)} password: hunter2hunter2",
    }
    rows = [
        (doc_id, text, "xx" if doc_id < 10 else None, "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        create_arrow_table(CORPUS_TABLES["documents"], rows),
        folder / "documents.parquet",
    )

    packed_df = run(spark, str(folder), str(folder / "out"))
    stage_dfs = [spark.read.parquet(str(folder / "out" / name)) for name, _ in STAGES]
    remaining_injected_ids = [
        sorted({row.doc_id for row in df.collect()}.symmetric_difference(range(20)))
        for df in stage_dfs
    ]
    assert remaining_injected_ids == [[23, 24, 25, 26], [25, 26], [26], [26], [26]]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs[:-1]
    )
    redacted = texts[26].replace("hunter2hunter2", "[REDACTED]")
    assert tuples(stage_dfs[3]) == [
        *rows[:20],
        (26, redacted, None, "web", len(redacted)),
    ]
    assert packed_df.select("sequence_id").distinct().count() < 15
    (ids,) = packed_df.filter("doc_id = 26").select("ids").first()
    assert (
        Tokenizer.from_file(str(tokenizer_path())).decode(
            np.frombuffer(ids, "<u4")[:-1].tolist()
        )
        == redacted
    )


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, stage):
    valid_row = (1, generate_text(1, 100), "xx", None, None)
    rows = [
        valid_row,
        valid_row,
        (None, generate_text(2, 100)),
        (2, None),
        (3, "", "xx"),
        (4, generate_text(4, 100_000), "xx"),
    ]
    result_df = stage(
        spark,
        with_conflicting_columns(create_df(spark, CORPUS_TABLES["documents"], rows)),
        str(folder),
    )
    ids = [
        doc_id
        for (doc_id,) in tuples(
            result_df.filter("piece = 0") if name == "packing" else result_df, "doc_id"
        )
    ]
    expected_ids = {
        "language_id": [1, 1, 4, None],
        "near_dedup": [1, 2, 4],
        "decontamination": [1, 1, 2, 3, 4],
    }
    assert ids == expected_ids.get(name, [1, 1, 2, 3, 4, None])
    assert stage(
        spark, create_df(spark, CORPUS_TABLES["documents"], []), str(folder)
    ).isEmpty()


def test_filter_by_ids_skips_broadcast_above_threshold_and_returns_same_rows(spark):
    docs_df = create_documents_df(spark, [(doc_id, "") for doc_id in range(9)])
    ids_df = spark.range(2, 7)
    with patch.object(tables, "MOST_IDS_BROADCAST", 4):
        shuffle_join_df = filter_by_ids(docs_df, ids_df, "left_anti")
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert (
        tuples(shuffle_join_df, "doc_id")
        == tuples(filter_by_ids(docs_df, ids_df, "left_anti"), "doc_id")
        == [(0,), (1,), (7,), (8,)]
    )
