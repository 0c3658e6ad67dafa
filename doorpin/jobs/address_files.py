"""Main geocoding job: read address CSV files and write their rows with coordinates appended."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from doorpin.jobs.gazetteer import read_index
from doorpin.operators.joins import lookup, repartition_for_parallelism
from doorpin.plans.address_files import join_quoted_lines, match_lines
from doorpin.plans.geocoding import (
    NO_MATCH,
    SHORT_RECORD,
    project_geocoded,
    stops_on_failure,
)
from doorpin.schemas import RECORD_DDL
from doorpin.sources.filesystem import validate_paths
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import checkpoint, materialize
from doorpin.sources.sinks import (
    geocoded_record,
    make_overwrite_writer,
    write_empty_partitions,
    write_records,
)
from doorpin.sources.tables import empty_table
from doorpin.sources.text_files import (
    TextFiles,
    attach_line_numbers,
    number_lines,
    summarize_splits,
)
from doorpin.sources.together import run_concurrently

_ROW_SCHEMA = (
    f"file_id string, line_no bigint, {RECORD_DDL}, lat double, lng double, run_no int"
)
FAILURE_COLUMNS = "file_id string, line_no bigint, line string, error string"
_PROGRESS_SCHEMA = "file_id string, stopped_at bigint, error string"


class GeocodedFiles:
    """Output directory for geocoding runs over a set of address files.

    ``csv``         nine-field rows in line order, partitioned as ``run_no=<n>/file_id=<name>``
    ``rows``        the same rows as a table, with file ID, line number and run number
    ``quarantine``  failed lines, with their raw text and error
    ``progress``    the line number and error at which each file stopped; both are null once it is complete
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.csv_path = f"{output_dir}/csv"
        self.rows_path = f"{output_dir}/rows"
        self.quarantine = KeyedTable(
            spark, f"{output_dir}/quarantine", ["file_id", "line_no"], FAILURE_COLUMNS
        )
        self.progress = KeyedTable(
            spark, f"{output_dir}/progress", ["file_id"], _PROGRESS_SCHEMA
        )

    def rows(self) -> DataFrame:
        """Read the geocoded rows from all runs."""
        return self.spark.read.schema(_ROW_SCHEMA).parquet(self.rows_path)

    def stops(self) -> DataFrame:
        """Return the incomplete files, with the line number and error at which each stopped."""
        return self.progress.read().filter("stopped_at IS NOT NULL")

    def start(
        self,
        input_path: str,
        index_df: DataFrame,
        on_failure: str = "skip",
        multiline: bool = False,
    ) -> None:
        """Geocode the files at ``input_path`` as run 1, overwriting all previous output."""
        fail_fast = stops_on_failure(on_failure)
        lines_df, files_df = match_files(
            TextFiles(self.spark, input_path), index_df, multiline
        )
        if fail_fast:
            lines_df = lines_df.filter("failure IS NULL OR line_no <= failure.line_no")
        else:
            files_df = files_df.withColumn("failure", when(lit(False), col("failure")))

        # Reset progress first and write it last, so an interrupted run is never treated as resumable.
        if self.progress.version() is not None:
            self.progress.replace(empty_table(self.spark, _PROGRESS_SCHEMA))
        files_df, *_ = run_concurrently(
            self.spark,
            lambda: checkpoint(files_df),
            lambda: _write_geocoded(
                lines_df.withColumn("run_no", lit(1)),
                self.csv_path,
                self.rows_path,
                ["run_no"],
            ),
            lambda: self.quarantine.replace(lines_df.filter("error IS NOT NULL")),
        )
        empty_outputs_df = files_df.filter(
            "first_match IS NULL OR first_match > failure.line_no"
        )
        if not empty_outputs_df.isEmpty():
            write_empty_partitions(
                repartition_for_parallelism(
                    empty_outputs_df.selectExpr("1 AS run_no", "file_id"), "file_id"
                ),
                self.csv_path,
            )
        self.progress.replace(
            files_df.selectExpr(
                "file_id", "failure.line_no AS stopped_at", "failure.error"
            )
        )

    def resume(
        self, input_path: str, index_df: DataFrame, multiline: bool = False
    ) -> None:
        """Resume each stopped file as run 2, retrying its failed line and continuing past any failures.

        Rows from run 1 are not geocoded or written again. This is a no-op once all files are complete.
        """
        if self.progress.version() is None:
            raise FileNotFoundError(
                f"there is no run to resume in {self.progress.path}"
            )
        stopped_df = materialize(self.stops().drop("error"))
        if stopped_df.isEmpty():
            return
        lines_df = checkpoint(
            _match_lines(
                _read_remaining_lines(
                    TextFiles(self.spark, input_path), stopped_df, multiline
                ),
                index_df,
            )
        )
        failed_or_retried_df = lookup(lines_df, stopped_df, "file_id").filter(
            "error IS NOT NULL OR line_no = stopped_at"
        )
        quarantine_updates_df = failed_or_retried_df.withColumn(
            "cured", col("error").isNull()
        )
        run_concurrently(
            self.spark,
            lambda: _write_geocoded(
                lines_df,
                f"{self.csv_path}/run_no=2",
                f"{self.rows_path}/run_no=2",
                by=[],
            ),
            lambda: self.quarantine.upsert(quarantine_updates_df, removed="cured"),
        )
        self.progress.upsert(
            stopped_df.selectExpr("file_id", "NULL AS stopped_at", "NULL AS error")
        )


def match_files(
    files: TextFiles, index_df: DataFrame, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read and geocode all lines. Return the numbered lines and one summary row per file, including empty files.

    Both DataFrames include the file's first ``failure`` (``line_no``, ``error``) and its ``first_match`` line number.

    In single-line mode, lines are matched before they are numbered so that both steps share one checkpoint.
    File-level statistics are derived from per-split aggregates and attached in the same join as the line numbers.
    """
    if multiline:
        lines_df = checkpoint(
            _match_lines(
                join_quoted_lines(
                    number_lines(files.scan_with_ends(), files.entry_name())
                ),
                index_df,
            )
        )
        file_stats_df = materialize(
            lines_df.groupBy("file_id").agg(*_first_error_aggregates("line_no"))
        )
        return lookup(lines_df, file_stats_df, "file_id"), files.entries().join(
            file_stats_df, "file_id", "left"
        )

    lines_df = checkpoint(_match_lines(files.scan_csv(), index_df))
    offset = col("_shift")
    file_window = Window.partitionBy("file_id")
    file_stat_cols = {
        "failure": F.min(
            col("failure").withField("line_no", col("failure.line_no") + offset)
        ).over(file_window),
        "first_match": F.min(col("first_match") + offset).over(file_window),
    }
    splits_df = materialize(
        summarize_splits(
            lines_df, files.entry_name(), *_first_error_aggregates("_row")
        ).withColumns(file_stat_cols)
    )
    file_stats_df = splits_df.select("file_id", *file_stat_cols).distinct()
    return attach_line_numbers(lines_df, splits_df), files.entries().join(
        file_stats_df, "file_id", "left"
    )


def _first_error_aggregates(order_col: str) -> list[Column]:
    """Build aggregate expressions for the first failure and the first match.

    Taking one minimum per error type allows hash aggregation; a minimum over a struct would sort all lines.
    """
    first_line_by_error = {
        error: F.min(when(col("error") == error, col(order_col)))
        for error in (NO_MATCH, SHORT_RECORD)
    }
    failures = (
        when(
            line_no.isNotNull(),
            struct(line_no.alias("line_no"), lit(error).alias("error")),
        )
        for error, line_no in first_line_by_error.items()
    )
    first_match = F.min(when(col("lat").isNotNull(), col(order_col)))
    return [least(*failures).alias("failure"), first_match.alias("first_match")]


def _read_remaining_lines(
    files: TextFiles, stopped_df: DataFrame, multiline: bool
) -> DataFrame:
    """Read each stopped file from its ``stopped_at`` line onward. Raise if that line no longer exists."""
    raw_df = files.scan_with_ends() if multiline else files.scan_csv()
    pending_df = lookup(
        raw_df.withColumn("file_id", files.entry_name()), stopped_df, "file_id", "inner"
    )
    lines_df = number_lines(pending_df.drop("file_id"), files.entry_name())
    missing = stopped_df.join(
        lines_df.filter("line_no = stopped_at"), "file_id", "left_anti"
    ).first()
    if missing:
        raise FileNotFoundError(
            f"{files.path} no longer has line {missing.stopped_at} of {missing.file_id}"
        )
    remaining_df = lines_df.filter("line_no >= stopped_at").drop("stopped_at")
    return join_quoted_lines(remaining_df) if multiline else remaining_df


def _write_geocoded(
    lines_df: DataFrame, csv_path: str, rows_path: str, by: list[str]
) -> None:
    """Write geocoded rows to Parquet, then export that table to CSV so line numbers are computed only once."""
    geocoded_df = project_geocoded(
        lines_df.filter("lat IS NOT NULL"), [*by, "file_id", "line_no"]
    )
    make_overwrite_writer(geocoded_df, rows_path, by).parquet(rows_path)
    stored_df = lines_df.sparkSession.read.schema(geocoded_df.schema).parquet(rows_path)
    write_records(stored_df, geocoded_record(), csv_path, "line_no", [*by, "file_id"])


def _match_lines(lines_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Match lines against the index, retaining the raw text only for failed lines."""
    return match_lines(lines_df, index_df).withColumn(
        "line", when(col("error").isNotNull(), col("line"))
    )


def geocode_files(
    spark: SparkSession,
    input_path: str,
    gazetteer_path: str,
    output_dir: str,
    on_failure: str = "skip",
    multiline: bool = False,
) -> GeocodedFiles:
    """Append coordinates to every row of the address files at ``input_path``, overwriting ``output_dir``.

    ``gazetteer_path`` points to a gazetteer or its stored index. Every file produces an output, even if it is empty.
    Empty lines are skipped. A line fails if it has fewer than seven fields or no match. With
    ``on_failure='skip'`` it is quarantined and processing continues; with ``'stop'`` its file stops at that line.

    ``multiline`` allows quoted fields to span lines. This requires a shuffle of all lines, and a single unclosed
    quote can cause subsequent lines to be parsed as part of the same field.
    """
    validate_paths(spark, [input_path, gazetteer_path], output_dir)
    result = GeocodedFiles(spark, output_dir)
    result.start(input_path, read_index(spark, gazetteer_path), on_failure, multiline)
    return result


def resume_files(
    spark: SparkSession,
    input_path: str,
    gazetteer_path: str,
    output_dir: str,
    multiline: bool = False,
) -> GeocodedFiles:
    """Resume the files stopped by ``geocode_files(..., on_failure='stop')`` from their saved line numbers."""
    validate_paths(spark, [input_path, gazetteer_path], output_dir)
    result = GeocodedFiles(spark, output_dir)
    result.resume(input_path, read_index(spark, gazetteer_path), multiline)
    return result
