"""Queries on the table of raw address file lines."""

from pyspark.sql import DataFrame, SparkSession

from doorpin.plans.address_files import (
    get_failed_lines,
    match_lines,
    parse_lines,
    parse_multiline,
    build_file_report,
)
from doorpin.plans.geocoding import build_index
from doorpin.queries import sql
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import checkpoint, new_scratch_path
from doorpin.sources.tables import read_table, read_tables


def _load_geocoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, gazetteer = read_tables(spark, data_dir, "address_lines", "gazetteer")
    return match_lines(lines, build_index(gazetteer))


def parse_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-empty line into its seven raw fields, flagging records with too few fields."""
    return parse_lines(read_table(spark, data_dir, "address_lines"))


PARSED_LINES_SQL = f"""
SELECT file_id, line_no, {sql.RECORD}, field_count, IF(field_count < 7, 'short_record', NULL) AS error
FROM {sql.with_csv_fields("address_lines", sql.RECORD)} WHERE line <> ''
"""


def parse_multiline_address_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file into records, allowing quoted fields to span multiple lines."""
    return parse_multiline(read_table(spark, data_dir, "address_lines")).drop("error")


def quarantine_failed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the lines that cannot be geocoded, with their raw text and error, for resubmission."""
    failed_lines = checkpoint(
        _load_geocoded_lines(spark, data_dir)
        .filter("error IS NOT NULL")
        .select("file_id", "line_no", "line", "error")
    )
    schema = (
        "file_id bigint, line_no bigint, line string, error string, stops_file boolean"
    )
    quarantine = KeyedTable(
        spark,
        output or new_scratch_path(spark, "quarantine"),
        ["file_id", "line_no"],
        schema,
    )
    quarantine.replace(get_failed_lines(failed_lines))
    return quarantine.read()


FAILED_LINES_SQL = f"""
SELECT file_id, line_no, line, error, line_no = first_failure AS stops_file FROM {sql.LINES} WHERE error IS NOT NULL
"""


def file_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by outcome, and the valid rows that stopping at its first failure would drop."""
    return build_file_report(
        checkpoint(
            _load_geocoded_lines(spark, data_dir).select(
                "file_id", "line_no", "lat", "error"
            )
        )
    )


FILE_REPORT_SQL = f"""
SELECT file_id, count(*) AS total_lines, count(*) FILTER (a.line = '') AS empty_lines,
       count(*) FILTER (error = 'short_record') AS short_records, count(*) FILTER (error = 'no_match') AS no_matches,
       count(lat) AS matched, min(first_failure) AS first_failed_line,
       count(lat) FILTER (line_no > first_failure) AS lost_by_stopping
FROM address_lines a LEFT JOIN {sql.LINES} USING (file_id, line_no) GROUP BY file_id
"""
