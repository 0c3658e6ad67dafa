"""Pack tokenized documents into fixed-length sequences with few splits and little padding.

Tasks tokenize and chunk the documents. Only a histogram of chunk lengths is collected to the driver, where
best-two-fit builds a packing plan whose size depends only on the sequence length. Chunks then get a global row number
in length order, using balanced ranges even when lengths are skewed, and are matched to the plan by that number.
Packing is therefore global across the corpus, and the result does not depend on partitioning.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from doorpin.llm.arrays import counts_to_offsets, explode_indices
from doorpin.llm.best_two_fit import generate_bin_patterns
from doorpin.llm.tasks import (
    ddl_to_arrow_schema,
    map_batches,
    text_or_empty,
    slice_texts,
)
from doorpin.llm.tokens import build_encoder, load_tokenizer
from doorpin.operators.ordering import add_global_row_number
from doorpin.sources.scratch import materialize

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each row of ``docs`` (``doc_id``, ``text``), append ``eos_id``, and split it only if it exceeds ``capacity``.

    All chunks of a longer document are full, except possibly the first. Each chunk has a zero-based index ``piece``,
    its ``start`` offset in the document, its ``length``, and its token ``ids`` as little-endian uint32 values.

    A null or empty text yields one chunk containing only ``eos_id``. Every row is treated as a document, even if its
    id is null or duplicated. Extra columns are ignored, and empty input gives an empty result.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    arrow_schema = ddl_to_arrow_schema(_CHUNKS_SCHEMA)

    def tokenize_and_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or build_encoder(tokenizer)
            for rows in slice_texts(batch["text"]):
                chunks = _split_into_chunks(
                    batch["doc_id"][rows], encode(batch["text"][rows]), eos_id, capacity
                )
                yield pa.RecordBatch.from_pydict(chunks, arrow_schema)

    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    return map_batches(texts, tokenize_and_chunk_batches, _CHUNKS_SCHEMA)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Chunks of equal length are
    ordered by ``doc_id`` and ``piece``. Other columns, such as the token ids, are materialized once and joined back.
    """
    table = materialize(chunks.drop("sequence_id", "offset"))
    metadata = table.metadataColumn("_metadata")
    keyed_chunks = table.select(
        struct("*").alias("row"),
        struct(metadata.file_name, metadata.row_index).alias("address"),
    )
    sort_cols = ["length", "doc_id", "piece", "address"]
    numbered = add_global_row_number(
        keyed_chunks.select("row.length", "row.doc_id", "row.piece", "address"),
        sort_cols,
        "n",
    )

    # The plan has a few rows per possible length, regardless of the number of chunks, so it is safe to broadcast.
    plan = broadcast(
        chunks.sparkSession.createDataFrame(
            _build_packing_plan(_count_lengths(numbered, capacity))
        )
    )
    assignments = (
        numbered.join(plan, "length")
        .filter("n - first BETWEEN 0 AND uses * bins - 1")
        .selectExpr(
            "address",
            "sequence + (n - first) DIV uses AS sequence_id",
            "offset + (n - first) % uses * length AS offset",
        )
    )
    return keyed_chunks.join(assignments, "address").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus its chunks' ``doc_ids`` and ``lengths`` for masking."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_into_chunks(
    doc_ids: pa.Array, encoded: list[np.ndarray], eos_id: int, capacity: int
) -> dict:
    token_counts = np.array([len(ids) for ids in encoded])
    token_ids = np.insert(
        np.concatenate(encoded), np.cumsum(token_counts), eos_id
    ).astype(_TOKEN_ID_DTYPE)
    num_full_chunks, remainders = np.divmod(token_counts, capacity)
    doc_idx, chunk_idx = explode_indices(num_full_chunks + 1)
    ends = remainders[doc_idx] + 1 + chunk_idx * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths * token_ids.itemsize)),
        pa.py_buffer(token_ids),
    ]
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx,
        "start": ends - lengths,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
    }


def _count_lengths(chunks: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        chunks.groupBy(expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )
    return counts


def _build_packing_plan(length_counts: np.ndarray) -> pa.Table:
    """Build a packing plan with one row for each chunk ``length`` in each bin pattern.

    A row assigns the chunks numbered from ``first`` to ``bins`` consecutive sequences starting at ``sequence``.
    Each sequence gets ``uses`` chunks, laid out contiguously from ``offset``.
    """
    entries, sequence_id = [], 0
    for pattern, num_bins in generate_bin_patterns(length_counts):
        offset = 0
        for length, chunks_per_bin in pattern.items():
            entries.append((length, chunks_per_bin, num_bins, sequence_id, offset))
            offset += length * chunks_per_bin
        sequence_id += num_bins
    columns = (
        np.array(sorted(entries, key=lambda entry: entry[0]), np.int64).reshape(-1, 5).T
    )
    plan = dict(zip(("length", "uses", "bins", "sequence", "offset"), columns))
    return pa.table(
        plan | {"first": counts_to_offsets(plan["uses"] * plan["bins"])[:-1]}
    )
