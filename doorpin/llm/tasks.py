"""Running array code inside Spark tasks, on slices small enough to bound a worker's memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorpin.llm.arrays import counts_to_offsets

SLICE_ROWS = 512
_SLICE_BYTES = 1 << 19
_BATCH_BYTES = 1 << 22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: Column | str) -> Column:
    """A text with null as the empty string, and with U+FFFD for bytes that are not UTF-8."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema in DDL."""
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Cut rows of these sizes in bytes into slices of about half a megabyte. A larger row is a slice by itself."""
    bounds, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(bounds, bounds[start] + _SLICE_BYTES, "right")) - 1
        )
        stop = min(max(fitting, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """``slices`` of texts that are not null."""
    return slice_by_size(pc.binary_length(texts).to_numpy())


def _limit_batch_size(spark: SparkSession) -> None:
    """Have Spark hand over a few megabytes at a time, unless the session has chosen a size itself.

    By default a batch of documents is tens of megabytes, of which the JVM and the worker each hold several copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def map_batches(
    rows: DataFrame, apply: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` on small batches."""
    _limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    returns: str,
    text: Column | str,
    *arguments: object
) -> Column:
    """The column that ``kernel(texts, *arguments)`` computes, one value per text. It sees null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[rows], *arguments) for rows in slice_texts(texts)]
        )

    apply.__name__ = kernel.__name__.lstrip("_")
    _limit_batch_size(SparkSession.active())
    return arrow_udf(apply, returns)(text_or_empty(text))


def map_texts(
    rows: DataFrame, kernel: Callable[..., dict], schema: str, *arguments: object
) -> DataFrame:
    """Any number of rows for each row, as the columns that ``kernel(batch, *arguments)`` returns by name.

    ``rows`` must have a column ``text``, in which the kernel sees null as empty.
    """
    layout = ddl_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_texts(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    kernel(batch[part], *arguments), layout
                )

    apply.__name__ = kernel.__name__.lstrip("_")
    return map_batches(rows.withColumn("text", text_or_empty("text")), apply, schema)


def map_rows(
    rows: DataFrame,
    walk: Callable[..., Iterator[dict]],
    schema: str,
    *arguments: object
) -> DataFrame:
    """The rows that ``walk(rows, *arguments)`` yields as it goes through each partition in order, all as dicts."""
    layout = ddl_to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield from batch.slice(start, SLICE_ROWS).to_pylist()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for row in walk(unpack(batches), *arguments):
            pending.append(row)
            size += sum(
                64 + len(value) if isinstance(value, (str, bytes)) else 64
                for value in row.values()
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, layout)
                pending, size = [], 0
        yield pa.RecordBatch.from_pylist(pending, layout)

    apply.__name__ = walk.__name__.lstrip("_")
    return map_batches(rows, apply, schema)
