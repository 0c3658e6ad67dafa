"""Exact geospatial neighbor searches that avoid all-pairs comparisons in dense areas."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from doorpin.functions.geo import chord_length_m, distance_m, to_cartesian
from doorpin.operators.joins import lookup, repartition_for_parallelism
from doorpin.sources.scratch import checkpoint, materialize

_AXES = ("x", "y", "z")
_ROOT_SIDE_IN_RADII = 4
_SPLITS_PER_AXIS = 4
_DISTANCE_TOLERANCE_M = 1e-6


def _vector_norm(template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for one component with ``{0}`` in place of the axis."""
    return expr(
        "sqrt("
        + " + ".join(f"({template}) * ({template})".format(axis) for axis in _AXES)
        + ")"
    )


def _min_distance_to_cell() -> Column:
    return _vector_norm("greatest(min_{0} - query_{0}, query_{0} - max_{0}, 0)")


def _max_distance_to_cell() -> Column:
    return _vector_norm("greatest(query_{0} - min_{0}, max_{0} - query_{0})")


def _distance_to_point() -> Column:
    return _vector_norm("query_{0} - {0}")


def distinct_sites(df: DataFrame, label_col: str) -> DataFrame:
    """Deduplicate by ``lat`` and ``lng``, returning the minimum ``label`` and the row count as ``weight``."""
    return df.groupBy("lat", "lng").agg(
        F.min(label_col).alias("label"), count("*").alias("weight")
    )


class PointIndex:
    """Hierarchical 3D grid index that recursively splits cells with more than ``leaf_size`` points.

    A search traverses the tree with one join per level. It prunes cells outside the radius, uses the
    aggregates of cells fully inside it, and checks individual points only in the remaining cells.

    ``points`` has ``lat``, ``lng``, a bigint ``label`` and a ``weight``. Queries have ``lat``, ``lng``
    and their own ``label``, by which results are grouped. Both should be materialized, since they are
    read more than once. A query only matches points with the same values in the ``by`` columns.
    """

    def __init__(
        self,
        points: DataFrame,
        max_radius_m: float,
        by: Sequence[str] = (),
        leaf_size: int = 256,
    ):
        self._by = list(by)
        self._side = _ROOT_SIDE_IN_RADII * chord_length_m(max_radius_m)
        self._levels: list[DataFrame] = []

        columns = ["lat", "lng", "label", "weight", *_AXES]
        root = xxhash64(*by, *(floor(col(axis) / self._side) for axis in _AXES))
        assigned = points.withColumns(to_cartesian()).select(
            root.alias("parent"), root.alias("cell"), *columns
        )
        leaves = []
        while True:
            cells = checkpoint(self._summarize(assigned, leaf_size))
            self._levels.append(cells)
            max_cell_points, needs_split = cells.agg(
                F.max("points"), bool_or("crowded")
            ).first()
            if not needs_split:
                break
            cells_to_split = cells.filter("crowded").select(
                "cell", "extent", *(f"min_{axis}" for axis in _AXES)
            )
            joined = lookup(assigned, cells_to_split, "cell")
            leaves.append(joined.filter("extent IS NULL"))
            indices = (
                expr(f"floor({_SPLITS_PER_AXIS} * ({axis} - min_{axis}) / extent)")
                for axis in _AXES
            )
            child = xxhash64(
                "cell", *(least(index, lit(_SPLITS_PER_AXIS - 1)) for index in indices)
            )
            assigned = materialize(
                joined.filter("extent IS NOT NULL").select(
                    col("cell").alias("parent"), child.alias("cell"), *columns
                )
            )
        self._points = reduce(
            DataFrame.union, (df.select("cell", *columns) for df in [*leaves, assigned])
        )
        # If all cells are small, searches join directly to the points. Duplicates can make even an unsplit cell large.
        self._is_sparse = (
            len(self._levels) == 1
            and (max_cell_points or 0) <= leaf_size // _SPLITS_PER_AXIS
        )

    def within(self, queries: DataFrame, radius_m: float) -> DataFrame:
        """Return the total ``weight`` and ``lowest`` label of points within the radius, per matched query ``label``."""
        matches = self._cover(queries, radius_m, lit(True))
        totals = matches.groupBy("query").agg(
            F.sum("weight").alias("weight"), F.min("label").alias("lowest")
        )
        return totals.withColumnRenamed("query", "label")

    def links(self, points: DataFrame, radius_m: float) -> DataFrame:
        """Return edges between the labels of the indexed ``points``.

        The connected components are the same as if every pair within the radius had an edge. A single edge
        represents an entire cell if the cell is small enough to be internally connected.
        """
        matches = self._cover(
            points,
            radius_m,
            _vector_norm("max_{0} - min_{0}") <= chord_length_m(radius_m),
        )
        return matches.select(col("query").alias("src"), col("label").alias("dst"))

    def nearest(self, queries: DataFrame, radius_m: float) -> DataFrame:
        """Return the ``nearest`` point's label and its ``distance_m`` for each query ``label``.

        Ties go to the lowest label. Queries with no point within the radius are omitted.
        """
        cells = self._descend(
            queries,
            chord_length_m(radius_m) + _DISTANCE_TOLERANCE_M,
            lit(False),
            shrink=True,
        )
        candidates = lookup(
            cells.drop("label", "weight"), self._points, "cell", "inner"
        )
        distance = distance_m("query_lat", "query_lng", "lat", "lng").alias(
            "distance_m"
        )
        best = (
            candidates.filter(_distance_to_point() <= col("reach"))
            .groupBy("query")
            .agg(F.min(struct(distance, "label")).alias("best"))
        )
        return best.selectExpr(
            "query AS label", "best.label AS nearest", "best.distance_m"
        ).filter(col("distance_m") <= radius_m)

    @staticmethod
    def _summarize(points: DataFrame, leaf_size: int) -> DataFrame:
        bounds = [
            expr(f"{agg}({axis}) AS {agg}_{axis}")
            for axis in _AXES
            for agg in ("min", "max")
        ]
        cells = points.groupBy("parent", "cell").agg(
            count("*").alias("points"),
            F.sum("weight").alias("weight"),
            F.min("label").alias("label"),
            *bounds,
        )
        extent = greatest(*(expr(f"max_{axis} - min_{axis}") for axis in _AXES))
        return cells.withColumns(
            {"extent": extent, "crowded": (col("points") > leaf_size) & (extent > 0)}
        )

    def _descend(
        self,
        queries: DataFrame,
        chord_m: float,
        use_aggregate: Column,
        shrink: bool = False,
    ) -> DataFrame:
        """Pair each query with the cells within ``chord_m`` that are leaves or satisfy ``use_aggregate``.

        With ``shrink``, each query's search radius is reduced to the tightest upper bound on its nearest-neighbor
        distance.
        """
        coords = {f"query_{axis}": value for axis, value in to_cartesian().items()}
        frontier = (
            repartition_for_parallelism(queries, "label", "lat")
            .withColumns(coords | {"reach": lit(chord_m)})
            .withColumnsRenamed(
                {"label": "query", "lat": "query_lat", "lng": "query_lng"}
            )
        )
        for axis in _AXES:
            first, last = (
                floor((col(f"query_{axis}") + offset) / self._side)
                for offset in (-chord_m, chord_m)
            )
            frontier = frontier.withColumn(
                f"step_{axis}", explode(sequence(first, last))
            )
        query_cols = ["query", "query_lat", "query_lng", "reach", *coords]
        frontier = frontier.select(
            *query_cols,
            xxhash64(*self._by, *(f"step_{axis}" for axis in _AXES)).alias("parent"),
        )
        if self._is_sparse:
            return frontier.selectExpr(
                *query_cols,
                "parent AS cell",
                "NULL AS label",
                "NULL AS weight",
                "false AS whole",
            )

        terminal_cells = []
        for depth, cells in enumerate(self._levels):
            pairs = lookup(frontier, cells, "parent", "inner").filter(
                _min_distance_to_cell() <= col("reach")
            )
            if shrink and depth > 0:
                bound = (
                    F.min(_max_distance_to_cell()).over(Window.partitionBy("query"))
                    + _DISTANCE_TOLERANCE_M
                )
                pairs = pairs.withColumn("reach", least("reach", bound)).filter(
                    _min_distance_to_cell() <= col("reach")
                )
            pairs = pairs.select(
                *query_cols,
                "cell",
                "label",
                "weight",
                "crowded",
                use_aggregate.alias("whole"),
            )
            if 0 < depth < len(self._levels) - 1:
                pairs = checkpoint(repartition_for_parallelism(pairs, "query", "cell"))
            terminal_cells.append(pairs.filter("whole OR NOT crowded"))
            frontier = pairs.filter("crowded AND NOT whole").select(
                *query_cols, col("cell").alias("parent")
            )
        return reduce(DataFrame.union, terminal_cells)

    def _cover(
        self, queries: DataFrame, radius_m: float, can_aggregate: Column
    ) -> DataFrame:
        """Return ``query``, ``label`` and ``weight`` for cells and points that cover each in-radius point once."""
        chord_m = chord_length_m(radius_m)
        cells = self._descend(
            queries, chord_m, can_aggregate & (_max_distance_to_cell() <= chord_m)
        )
        points = self._points.withColumn("whole", lit(False))
        cells = cells.withColumnsRenamed(
            {"label": "cell_label", "weight": "cell_weight"}
        )
        return (
            lookup(cells, points, ["cell", "whole"])
            .filter(col("whole") | (_distance_to_point() <= chord_m))
            .selectExpr(
                "query",
                "coalesce(label, cell_label) AS label",
                "coalesce(weight, cell_weight) AS weight",
            )
        )


def with_cell_representatives(
    df: DataFrame, label_col: str, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``hub``, the representative (minimum ``label_col``) of each row's grid cell.

    Cells are sized so that all their rows are within the radius of each other. Connecting representatives instead
    of rows keeps the neighbor graph sparse no matter how many rows share a location.
    """
    cell_size = chord_length_m(radius_m) / math.sqrt(3) - _DISTANCE_TOLERANCE_M
    cell_cols = {
        f"_cube_{axis}": floor(value / cell_size)
        for axis, value in to_cartesian().items()
    }
    assigned = df.withColumns(cell_cols)
    representatives = assigned.groupBy(*by, *cell_cols).agg(
        F.min(label_col).alias("hub")
    )
    return lookup(assigned, representatives, [*by, *cell_cols]).select(
        *df.columns, "hub"
    )


def build_representative_edges(
    df: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Build edges between cell representatives that connect exactly the rows linked by hops of at most ``radius_m``.

    ``df`` should be materialized.
    """
    points = df.select(
        *by, "lat", "lng", col("hub").alias("label"), lit(1).alias("weight")
    )
    return PointIndex(points, radius_m, by).links(points, radius_m)
