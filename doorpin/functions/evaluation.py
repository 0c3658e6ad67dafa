"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters and joins reuse its result instead of recomputing it.

    Spark pushes a predicate below a projection by inlining the projected expression into the filter,
    which doubles the cost of regular expressions and JSON parsing. It never inlines a generator's
    output, so exploding a single-element array blocks the pushdown without changing any rows.
    """
    return explode(array(expr))
