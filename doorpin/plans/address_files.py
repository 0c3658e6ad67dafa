"""Parse raw address file lines into records, geocode them and report the outcome of every line.

Input rows have ``file_id``, ``line_no`` and ``line``. Files have no header: a header line is treated as data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    get,
    lag,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from doorpin.functions.csv_text import ends_in_quotes, split_fields
from doorpin.functions.evaluation import evaluate_once
from doorpin.functions.text import or_empty
from doorpin.operators.joins import lookup
from doorpin.operators.ordering import with_sequence_columns
from doorpin.plans.geocoding import (
    NO_MATCH,
    SHORT_RECORD,
    lookup_coordinates,
    with_first_failure,
)
from doorpin.schemas import RECORD_FIELDS
from doorpin.sources.scratch import checkpoint, materialize
from doorpin.sources.text_files import read_lines

_BLOCK_LINES = 65_536
_MAX_RECORD_BYTES = 1 << 27


def drop_blank_records(lines: DataFrame) -> DataFrame:
    """Drop empty lines. A line of spaces or commas is not empty."""
    return lines.filter("line <> ''")


def project_address(
    df: DataFrame, text_col: str = "line", fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Parse the CSV record in ``text_col`` and add its leading ``fields``, ``field_count`` and ``error``.

    Missing fields become empty strings and set ``error`` to ``'short_record'``. Extra fields are only counted.
    """
    field_count = size("_fields")
    return df.withColumn("_fields", evaluate_once(split_fields(col(text_col)))).select(
        *df.columns,
        *(
            or_empty(get("_fields", position)).alias(field)
            for position, field in enumerate(fields)
        ),
        field_count.alias("field_count"),
        when(field_count < len(fields), SHORT_RECORD).alias("error"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line independently as one address record."""
    return project_address(
        drop_blank_records(lines.select("file_id", "line_no", "line"))
    ).drop("line")


def join_quoted_lines(
    lines: DataFrame,
    block_lines: int = _BLOCK_LINES,
    max_record_bytes: int = _MAX_RECORD_BYTES,
) -> DataFrame:
    """Combine physical lines into one ``line`` per CSV record, spanning ``line_no`` to ``last_line_no``.

    A quoted field that is open at the end of a line continues on the file's next line. Lines are joined with
    ``line_end`` if that column exists, and with a line feed otherwise.

    An unterminated quote makes the rest of its file one record. Records are never truncated: one that extends more
    than ``max_record_bytes`` beyond the block of lines it starts in raises ``ValueError`` before it is assembled.
    """
    if "line_end" not in lines.columns:
        lines = lines.withColumn("line_end", lit("\n"))
    annotated = _with_record_start(lines, block_lines, max_record_bytes)
    fragments = flatten(
        sort_array(collect_list(struct("line_no", array("line", "line_end"))))["col2"]
    )
    multiline_records = (
        annotated.filter("NOT alone")
        .groupBy("file_id", "first_line_no")
        .agg(
            F.max("line_no"), array_join(F.slice(fragments, 1, size(fragments) - 1), "")
        )
    )
    return (
        annotated.filter("alone")
        .selectExpr("file_id", "line_no", "line_no AS last_line_no", "line")
        .union(multiline_records)
    )


def parse_multiline(lines: DataFrame, block_lines: int = _BLOCK_LINES) -> DataFrame:
    """Parse address records whose quoted fields may span lines, from ``first_line_no`` to ``last_line_no``."""
    records = project_address(drop_blank_records(join_quoted_lines(lines, block_lines)))
    return records.withColumnRenamed("line_no", "first_line_no").drop("line")


def read_address_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read address records from the files at ``path``, keeping every field as an untrimmed string."""
    lines = read_lines(spark, path, with_ends=multiline)
    return parse_multiline(lines) if multiline else parse_lines(lines)


def read_geocoded_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read nine-field geocoded records exactly as written, adding ``file_id`` and a 1-based ``row_no``."""
    lines = checkpoint(
        drop_blank_records(join_quoted_lines(read_lines(spark, path, with_ends=True)))
    )
    records = project_address(
        with_sequence_columns(lines, ["file_id"], ["line_no"]),
        fields=(*RECORD_FIELDS, "lat", "lng"),
    )
    return records.selectExpr(
        "file_id", "position AS row_no", *RECORD_FIELDS, "double(lat)", "double(lng)"
    )


def _compose_quote_transitions(window: WindowSpec) -> dict[str, Column]:
    """Compute whether a quote is open after each row of a window, for both initial states (closed and open).

    Each row's transition, given by ``if_closed`` and ``if_open``, sets, toggles or preserves the state. The
    current state is therefore the last one that was set, inverted once for each toggle since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_closed = col("if_closed")
    if_open = col("if_open")
    is_toggled = count_if(if_closed & ~if_open).over(running_window) % 2 == 1
    base_state = last(
        when(if_closed == if_open, if_closed != is_toggled), ignorenulls=True
    ).over(running_window)
    return {
        "if_closed": coalesce(base_state, lit(False)) != is_toggled,
        "if_open": coalesce(base_state, lit(True)) != is_toggled,
    }


def _with_record_start(
    lines: DataFrame, block_lines: int, max_record_bytes: int
) -> DataFrame:
    """Add ``first_line_no``, where each line's record starts, and ``alone``, which flags single-line records.

    Both depend on all earlier lines of the file. To avoid processing a large file in one task, each block of lines
    is evaluated for both initial states (outside and inside quotes), and only the block summaries are chained.
    """
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")

    def get_record_start(state_col: str, starts_in_quotes: bool) -> Column:
        is_record_start = ~lag(state_col, 1, starts_in_quotes).over(block_window)
        return F.max(when(is_record_start, col("line_no"))).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    transitions = lines.select(
        "file_id",
        "line_no",
        "line",
        "line_end",
        expr(f"line_no DIV {block_lines}").alias("block"),
        ends_in_quotes(col("line"), False).alias("if_closed"),
        ends_in_quotes(col("line"), True).alias("if_open"),
    )
    start_cols = {
        "start_if_closed": get_record_start("if_closed", False),
        "start_if_open": get_record_start("if_open", True),
    }
    line_states = checkpoint(
        transitions.withColumns(_compose_quote_transitions(block_window)).withColumns(
            start_cols
        )
    )

    file_window = Window.partitionBy("file_id").orderBy("block")
    start_in_block = expr("IF(entered_open, start_if_open, start_if_closed)")
    blocks = materialize(
        line_states.groupBy("file_id", "block")
        .agg(
            expr(
                "sum(IF(start_if_open IS NULL, octet_length(line) + 1, 0)) AS bytes_if_continued"
            ),
            *(
                max_by(name, "line_no").alias(name)
                for name in ("if_closed", "if_open", "start_if_closed", "start_if_open")
            ),
        )
        .withColumns(_compose_quote_transitions(file_window))
        .withColumn("entered_open", lag("if_closed", 1, False).over(file_window))
        .withColumn(
            "earlier_start",
            F.max(start_in_block).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            "file_id", "block", "entered_open", "earlier_start", "bytes_if_continued"
        )
    )
    _check_record_size(blocks, max_record_bytes)
    return (
        lookup(line_states, blocks, ["file_id", "block"])
        .withColumn("first_line_no", coalesce(start_in_block, "earlier_start"))
        .withColumn(
            "alone",
            expr(
                "first_line_no = line_no AND NOT IF(entered_open, if_open, if_closed)"
            ),
        )
    )


def _check_record_size(blocks: DataFrame, max_bytes: int) -> None:
    continuations = blocks.filter("entered_open").groupBy("file_id", "earlier_start")
    oversized = (
        continuations.agg(F.sum("bytes_if_continued").alias("bytes"))
        .filter(col("bytes") > max_bytes)
        .first()
    )
    if oversized:
        raise ValueError(
            f"the record on line {oversized.earlier_start} of {oversized.file_id} runs on for {oversized.bytes} bytes or more; "
            "is a closing quote missing?"
        )


def match_lines(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Parse and geocode every line. Empty lines are retained with null coordinates and a null ``error``."""
    results = lookup_coordinates(project_address(lines), index).drop(
        "match_key", "field_count", "place_id"
    )
    return results.withColumn("error", when(col("line") != "", col("error")))


def get_failed_lines(matched_lines: DataFrame) -> DataFrame:
    """Return the raw ``line`` and ``error`` of each stored line that failed.

    ``stops_file`` flags the first failure in each file.
    """
    failed = matched_lines.filter("error IS NOT NULL").select(
        "file_id", "line_no", "line", "error"
    )
    return with_first_failure(failed, "line_no", ["file_id"]).select(
        *failed.columns, (col("line_no") == col("first_failure")).alias("stops_file")
    )


def build_file_report(matched_lines: DataFrame) -> DataFrame:
    """Count each file's stored lines by outcome, and the matches that stopping at the first failure would lose."""
    is_match = col("lat").isNotNull()
    return (
        with_first_failure(matched_lines, "line_no", ["file_id"])
        .groupBy("file_id")
        .agg(
            count("*").alias("total_lines"),
            count_if(~is_match & col("error").isNull()).alias("empty_lines"),
            count_if(col("error") == SHORT_RECORD).alias("short_records"),
            count_if(col("error") == NO_MATCH).alias("no_matches"),
            count_if(is_match).alias("matched"),
            F.min("first_failure").alias("first_failed_line"),
            count_if(is_match & (col("line_no") > col("first_failure"))).alias(
                "lost_by_stopping"
            ),
        )
    )
