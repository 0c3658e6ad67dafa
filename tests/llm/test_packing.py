"""Test tokenization, chunking and packing against the ``tokenizers`` library and a sequential bin packer."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from doorpin.llm import tokens
from doorpin.llm.best_two_fit import fill_bin, generate_bin_patterns
from doorpin.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from doorpin.llm.tokens import build_encoder, load_tokenizer
from tests.llm.support import (
    create_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import create_df, tuples


def pack_bins_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        available_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= available_capacity
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            for length in pair:
                unpacked.remove(length)
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def test_fill_bin_replaces_smallest_item_with_tighter_fitting_pair():
    assert fill_bin(np.bincount([6, 3, 2, 2], minlength=11)) == ([6, 2, 2], 3)
    assert fill_bin(np.bincount([6, 3, 2], minlength=11)) == ([6, 3], None)
    assert fill_bin(np.bincount([6, 4, 2, 2], minlength=12)) == ([6, 4], None)


@pytest.mark.parametrize("seed", range(30))
def test_histogram_packing_matches_sequential_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100])
    lengths = [
        rng.randint(rng.choice([1, capacity // 5]), capacity // rng.choice([1, 2]))
        for _ in range(80)
    ]
    plan = generate_bin_patterns(np.bincount(lengths, minlength=capacity + 1))
    bins = [
        sorted(pattern.elements())
        for pattern, num_bins in plan
        for _ in range(num_bins)
    ]
    assert bins == pack_bins_sequentially(lengths, capacity)


def test_packing_plan_stays_small_for_trillions_of_chunks():
    counts = np.random.default_rng(0).integers(1, 10**10, 1025) * (np.arange(1025) > 0)
    plan = list(generate_bin_patterns(counts))
    assert (
        len(plan) < 3000
        and sum(pattern.total() * num_bins for pattern, num_bins in plan)
        == counts.sum()
    )


@pytest.mark.parametrize(
    ("name", "is_fast"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_tokenizers_library(name, is_fast):
    rng = random.Random(5)
    fragments = [
        *"  \n\t\xa0\u2003\x85\x1c\u180e\u200d'sé1²漢🏠.",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(3000)]
    texts += [
        f"a{chr(codepoint)}1 {chr(codepoint)}  {chr(codepoint)}!"
        for codepoint in (*range(0, 0xD800, 7), *range(0xE000, 0x32000, 23))
    ]
    texts += ["a" * 50_000, " " * 50_000 + "x", generate_text(1, 5000)]
    tokenizer = load_tokenizer(tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    assert bool(tokenizer.ranks) == is_fast
    for text, ids in zip(texts, build_encoder(tokenizer)(pa.array(texts)), strict=True):
        assert (
            ids.tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_documents_round_trip_through_packed_sequences(cluster_like):
    rows = [(i, generate_text(i, i % 37)) for i in range(150)]
    rows += [
        (200, None),
        (201, " a" * 63),
        (202, " a" * 64),
        (203, " a" * 127),
        (204, generate_text(0, 30_000)),
        (None, "b"),
    ]
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(
            create_documents_df(cluster_like, rows), tokenizer_path(), 2, 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(assigned_df).collect()
    }
    restored, lengths = {}, {}
    for chunk in assigned_df.orderBy("doc_id", "piece").collect():
        assert chunk.start == len(restored.setdefault(chunk.doc_id, []))
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
        lengths.setdefault(chunk.doc_id, []).append(chunk.length)

    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    assert restored == {
        doc_id: [*reference_tokenizer.encode(text or "").ids, 2]
        for doc_id, text in rows
    }
    assert [lengths[doc_id] for doc_id in range(200, 204)] == [
        [1],
        [64],
        [1, 64],
        [64, 64],
    ]
    num_tokens = sum(map(len, restored.values()))
    assert (
        sum(map(len, sequences.values())) == num_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= num_tokens / 64 + 4


def test_assignments_are_partition_independent_and_unique_for_duplicate_rows(
    cluster_like,
):
    rows = [(i // 2, 0, 3 if i % 3 else i % 10 + 1) for i in range(600)]
    chunks_df = with_conflicting_columns(
        create_df(cluster_like, "doc_id bigint, p int, n bigint", rows)
    )
    chunks_df = chunks_df.withColumns({"piece": chunks_df.p, "length": chunks_df.n})
    columns = "doc_id", "length", "sequence_id", "offset"
    first, second = (
        tuples(
            assign_chunks_to_sequences(chunks_df.repartition(num_partitions), 10),
            *columns,
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len({row[2:] for row in first}) == 600
    with pytest.raises(ValueError, match="from 1 to 9"):
        assign_chunks_to_sequences(chunks_df, 9)


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        assign_chunks_to_sequences(
            tokenize_and_chunk(create_documents_df(spark, []), tokenizer_path(), 2)
        )
    ).isEmpty()


@pytest.mark.parametrize("part_chars", [1, 7])
def test_splitting_text_preserves_token_ids(part_chars):
    rng = random.Random(part_chars)
    fragments = [
        *"  \n\n\t\r\x00\x1c\x85\xa0\u180e\u2028\u3000\u0301a1,.é中，。🏠'",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    with patch.object(tokens, "_PART_CHARS", part_chars):
        actual = build_encoder(load_tokenizer(tokenizer_path()))(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "unit",
    ["some words\x01 ", "QUJD0x/+", "中文，"],
    ids=["words", "base64", "no spaces"],
)
def test_splits_long_text_into_bounded_parts(unit):
    parts = list(tokens._split_text(unit * 100_000))
    assert "".join(parts) == unit * 100_000 and max(
        map(len, parts)
    ) <= tokens._PART_CHARS + len(unit)
