"""Read text files as numbered lines.

An input path is a single file, or a directory in which each entry is one logical file, regardless of name or size.
An entry may itself be a directory of Spark part files, which are read in order as one file. Only Spark's marker
and checksum files are skipped, along with a byte-order mark at the start of a file.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    explode_outer,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
    when,
)

from doorpin.functions.csv_text import split_on_unquoted_cr
from doorpin.functions.text import strip_line
from doorpin.operators.joins import lookup
from doorpin.sources import filesystem
from doorpin.sources.hidden_files import is_data_path, is_hidden, read_hidden_files
from doorpin.sources.scratch import checkpoint, materialize
from doorpin.sources.together import run_concurrently

SPLIT_KEYS = ["_part", "_start"]


class TextFiles:
    """Reader for the text files at a path. Scans include the internal columns required by ``number_lines``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @cached_property
    def _listing(self) -> dict[str, list[str]]:
        """A mapping from each input path to its path segments relative to the root."""
        root = filesystem.qualify_path(self.spark, self.path)
        if not filesystem.is_directory(self.spark, root):
            return {root: [root.rpartition("/")[2]]}
        listing = {
            path: path[len(root) + 1 :].split("/")
            for path in filesystem.list_paths_recursive(self.spark, root)
        }
        return {
            path: segments
            for path, segments in listing.items()
            if is_data_path(segments)
        }

    @property
    def names(self) -> list[str]:
        """The sorted names of the top-level entries."""
        return sorted({segments[0] for segments in self._listing.values()})

    @property
    def hidden_paths(self) -> list[str]:
        """The paths that Spark's built-in readers skip as hidden."""
        return [path for path, segments in self._listing.items() if is_hidden(segments)]

    def entries(self) -> DataFrame:
        """Return the ``file_id`` of every file, including empty files."""
        names = array_remove(split(lit("/".join(self.names)), "/"), "")
        return self.spark.range(1, numPartitions=1).select(
            explode(names).alias("file_id")
        )

    def entry_name(self) -> Column:
        """Return the name of the top-level entry that each scanned line came from."""
        entry_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{0,{filesystem.depth(self.spark, self.path)}}}/([^/]+)"
        return url_decode(
            replace(regexp_extract("_part", entry_pattern, 1), lit("+"), lit("%2B"))
        )

    def scan_plain(self) -> DataFrame:
        """Read every ``line``, treating LF, CR and CRLF as line terminators."""
        return with_read_order(
            self._scan(only_line_feeds=False).withColumnRenamed("value", "line")
        )

    def scan_csv(self) -> DataFrame:
        """Read lines like ``scan_plain``, but preserve carriage returns inside quoted fields."""
        return to_csv_lines(self._scan(only_line_feeds=True))

    def scan_with_ends(self) -> DataFrame:
        """Read lines like ``scan_plain``, adding each terminator as ``line_end`` so lines can be rejoined exactly."""
        value = col("value")
        segments = self._scan(only_line_feeds=True).select(
            *SPLIT_KEYS,
            split(_strip_trailing_cr(value), "\r").alias("pieces"),
            when(value.endswith("\r"), "\r\n").otherwise("\n").alias("last_end"),
        )
        line_end = when(col("pos") + 1 < size("pieces"), "\r").otherwise(
            col("last_end")
        )
        lines = segments.select("*", posexplode("pieces").alias("pos", "line"))
        return with_read_order(
            lines.select("line", line_end.alias("line_end"), *SPLIT_KEYS)
        )

    def _scan(self, only_line_feeds: bool) -> DataFrame:
        path = filesystem.escape_glob(self.path)
        separator = "\n" if only_line_feeds else None
        text_df, hidden_paths = run_concurrently(
            self.spark,
            lambda: self.spark.read.text(
                path, lineSep=separator, recursiveFileLookup=True
            ),
            lambda: self.hidden_paths,
        )
        lines = text_df.select("value", *input_split_columns())
        return (
            lines.union(read_hidden_files(self.spark, hidden_paths, only_line_feeds))
            if hidden_paths
            else lines
        )


def input_split_columns() -> list[Column]:
    """Return the metadata columns that identify a line's input split. Select them directly on the text source."""
    return [
        col("_metadata.file_path").alias("_part"),
        col("_metadata.file_block_start").alias("_start"),
    ]


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add a ``_row`` column recording the read order within each split. Must precede any filter or shuffle."""
    return lines.withColumn("_row", monotonically_increasing_id())


def to_csv_lines(text_df: DataFrame) -> DataFrame:
    """Split LF-delimited ``value`` rows into lines as ``TextFiles.scan_csv`` does. Requires ``input_split_columns``."""
    lines = split_on_unquoted_cr(_strip_trailing_cr(col("value")))
    return with_read_order(
        text_df.select(explode_outer(lines).alias("line"), *SPLIT_KEYS)
    )


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def summarize_splits(
    lines: DataFrame, file_id: Column, *aggregates: Column
) -> DataFrame:
    """Compute ``file_id``, ``_shift`` (``_row`` to line number offset) and ``aggregates`` per split of a full scan.

    The running total is over per-split counts only, so a large file is never sorted or read by a single task.
    """
    file_window = Window.partitionBy("file_id").orderBy(
        regexp_replace("_part", "[^/]*$", ""), length("_part"), "_part", "_start"
    )
    return (
        lines.groupBy(*SPLIT_KEYS)
        .agg(count("*").alias("_lines"), F.max("_row").alias("_last_row"), *aggregates)
        .withColumn("file_id", file_id)
        .withColumn("_shift", F.sum("_lines").over(file_window) - col("_last_row"))
        .drop("_lines", "_last_row")
    )


def attach_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Replace the internal scan columns with ``file_id``, ``line_no`` and any extra columns from ``splits``."""
    joined = lookup(lines, splits, SPLIT_KEYS)
    data_columns = [
        name
        for name in joined.columns
        if name not in (*SPLIT_KEYS, "_row", "_shift", "file_id")
    ]
    return joined.select(
        "file_id", (col("_row") + col("_shift")).alias("line_no"), *data_columns
    )


def number_lines(scanned_lines: DataFrame, file_id: Column) -> DataFrame:
    """Replace the internal scan columns with ``file_id`` and a 1-based ``line_no``.

    ``scanned_lines`` may have extra columns but must be unfiltered. It is checkpointed here so it is computed once.
    """
    lines = checkpoint(scanned_lines)
    return attach_line_numbers(lines, materialize(summarize_splits(lines, file_id)))


def read_lines(spark: SparkSession, path: str, with_ends: bool = False) -> DataFrame:
    """Read every line at ``path``, including empty lines, as ``file_id`` (the file name), ``line_no`` and ``line``."""
    files = TextFiles(spark, path)
    return number_lines(
        files.scan_with_ends() if with_ends else files.scan_csv(), files.entry_name()
    )


def read_pool(spark: SparkSession, path: str) -> DataFrame:
    """Read names or addresses from a file or directory of part files as a 0-based ``idx`` and a stripped ``line``.

    Duplicate lines are preserved because they act as sampling weights. Blank lines are also preserved.
    """
    lines = number_lines(TextFiles(spark, path).scan_plain(), lit(path))
    return lines.select(
        (col("line_no") - 1).alias("idx"), strip_line("line").alias("line")
    )
