"""Compute connected components and resolve pointer chains of any length in a logarithmic number of passes."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from doorpin.operators.joins import lookup
from doorpin.sources.scratch import materialize

_JUMPS_PER_PASS = 3
_BATCHES_IN_MEMORY = 500


def label_components(
    df: DataFrame, vertex_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col``, which identifies the connected component of each vertex in ``edges`` (``src``, ``dst``).

    Each pass rehashes the vertex ids, contracts the components that each task finds locally, and rewrites the
    edges between the contracted vertices. The edge count never grows, and because the ids are in random order even
    a long path loses most of its vertices per pass (Łącki, Mirrokni and Włodarczyk, "Connected Components
    at Scale via Local Contractions", 2018). Hashing a single bigint is one-to-one, so ids never collide.
    """
    labelled = df.withColumn(label_col, col(vertex_col).cast("bigint"))
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        roots = materialize(_find_local_components(edges))
        labelled = _relabel(
            labelled.withColumn(label_col, xxhash64(label_col)), label_col, roots
        )
        edges = _materialize_distinct_edges(
            _relabel(_relabel(edges, "src", roots), "dst", roots)
        )
    return labelled.select(*df.columns, label_col)


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = [xxhash64(col(column).cast("bigint")) for column in ("src", "dst")]
    canonical_edges = edges.filter("src <> dst").select(
        least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
    )
    return materialize(canonical_edges.distinct())


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.toDF(column, "_root"), column)
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Map each vertex to the smallest vertex it is found to be connected to within any single task."""

    def find_roots(table: pa.Table) -> pa.RecordBatch:
        vertices, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in table.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(vertices))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"vertex": vertices, "root": vertices[root]})

    def find_roots_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_IN_MEMORY):
            yield find_roots(pa.Table.from_batches(chunk))

    # Rebalancing keeps a vertex's edges in one partition unless there are too many for one task.
    adjacency = edges.union(edges.select("dst", "src")).hint("rebalance", "src")
    local_roots = adjacency.mapInArrow(
        find_roots_in_chunks, "vertex bigint, root bigint"
    )
    return local_roots.groupBy("vertex").agg(F.min("root").alias("root"))


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``pointers`` (``source``, ``target``), one per source, to the first target that is not itself a source.

    Returns ``source``, the final ``target`` (null after a null pointer), the number of ``hops``, and
    ``ended``. For a path that enters a cycle, ``ended`` is false and ``target`` and ``hops`` are null.

    Each pass uses pointer jumping to multiply the length of the paths found so far. Terminating paths exist at
    every length up to the longest, so once none ends at the current hop limit, all unresolved paths enter a cycle.
    """
    paths = materialize(
        pointers.select(
            "source",
            "target",
            lit(1).cast("bigint").alias("hops"),
            col("target").isNull().alias("ended"),
        )
    )
    max_hops = 1
    while True:
        jump_table = paths.select("source", "target", "hops", "ended").toDF(
            "target", "_target", "_hops", "_ended"
        )
        active_paths = paths.filter("NOT ended")
        for _ in range(_JUMPS_PER_PASS):
            active_paths = lookup(active_paths, jump_table, "target").selectExpr(
                "source",
                "IF(_hops IS NULL, target, _target) AS target",
                "hops + coalesce(_hops, 0) AS hops",
                "coalesce(_ended, true) AS ended",
            )
        paths = materialize(paths.filter("ended").unionByName(active_paths))
        max_hops *= _JUMPS_PER_PASS + 1
        if paths.filter(col("ended") & (col("hops") >= max_hops - 1)).isEmpty():
            return paths.selectExpr(
                "source",
                "IF(ended, target, NULL) AS target",
                "IF(ended, hops, NULL) AS hops",
                "ended",
            )
