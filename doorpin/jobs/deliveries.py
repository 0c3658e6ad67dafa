"""Geocode delivered files and publish the outputs with a manifest for downstream loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, lit

from doorpin.jobs.address_files import FAILURE_COLUMNS, match_files
from doorpin.jobs.gazetteer import read_index
from doorpin.operators.joins import lookup, repartition_for_parallelism
from doorpin.sources.filesystem import validate_paths
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import checkpoint
from doorpin.sources.sinks import geocoded_record, write_empty_partitions, write_records
from doorpin.sources.text_files import TextFiles
from doorpin.sources.together import run_concurrently

OUTPUT_SUFFIX = ".out"


class Deliveries:
    """Output directory shared across deliveries. A redelivered file overwrites only its own results.

    ``csv``         each file's nine-field rows in line order, in ``output_name=<file name>.out``; empty if it has none
    ``quarantine``  failed lines, with the file name as ``file_id``, the raw text and the error
    ``manifest``    per-file counts of records read back from the output and of rejected lines
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        manifest_schema = (
            "file_name string, output_name string, written bigint, rejected bigint"
        )
        self.spark = spark
        self.csv_path = f"{output_dir}/csv"
        self.quarantine = KeyedTable(
            spark, f"{output_dir}/quarantine", ["file_id", "line_no"], FAILURE_COLUMNS
        )
        self.manifest = KeyedTable(
            spark, f"{output_dir}/manifest", ["file_name"], manifest_schema
        )

    def geocode(self, input_path: str, index_df: DataFrame) -> DataFrame:
        """Geocode all files at ``input_path`` and return their manifest entries.

        All input is read before anything is written. A file's manifest entry is deleted before its output is
        modified and re-added last, so the manifest never lists a partially written output.
        """
        input_files = TextFiles(self.spark, input_path)
        output_name = concat("file_id", lit(OUTPUT_SUFFIX))
        lines_df, files_df = (
            df.withColumn("output_name", output_name)
            for df in match_files(input_files, index_df)
        )
        file_names_df = input_files.entries().toDF("file_name")
        if self.manifest.version() is not None:
            stale_entries_df = self.manifest.read().join(
                file_names_df, "file_name", "left_semi"
            )
            self.manifest.upsert(
                stale_entries_df.withColumn("outdated", lit(True)), removed="outdated"
            )

        _, failures_df = run_concurrently(
            self.spark,
            lambda: self._write_outputs(lines_df, files_df),
            lambda: self._quarantine(lines_df, files_df),
        )
        manifest_df = checkpoint(
            files_df.join(self._count_written(input_files.names), "output_name", "left")
            .join(
                failures_df.groupBy("file_id").agg(count("*").alias("rejected")),
                "file_id",
                "left",
            )
            .selectExpr("file_id AS file_name", "output_name", "written", "rejected")
            .fillna(0)
        )
        self.manifest.upsert(manifest_df)
        return manifest_df

    def _write_outputs(self, lines_df: DataFrame, files_df: DataFrame) -> None:
        matched_df = lines_df.filter("lat IS NOT NULL")
        write_records(
            matched_df,
            geocoded_record(),
            self.csv_path,
            "line_no",
            ["output_name"],
            keep_others=True,
        )
        empty_outputs_df = files_df.filter("first_match IS NULL").select("output_name")
        write_empty_partitions(
            repartition_for_parallelism(empty_outputs_df, "output_name"), self.csv_path
        )

    def _quarantine(self, lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
        failures_df = checkpoint(
            lines_df.filter("error IS NOT NULL").select(
                "file_id", "line_no", "line", "error"
            )
        )
        existing_df = lookup(
            self.quarantine.read(), files_df.select("file_id"), "file_id", "left_semi"
        )
        resolved_df = existing_df.join(
            failures_df, self.quarantine.key, "left_anti"
        ).withColumn("cured", lit(True))
        self.quarantine.upsert(
            failures_df.withColumn("cured", lit(False)).unionByName(resolved_df),
            removed="cured",
        )
        return failures_df

    def _count_written(self, file_names: list[str]) -> DataFrame:
        """Count the records in each file's output, filtering on literals to prune earlier deliveries' partitions."""
        literals = ", ".join(
            [
                "NULL",
                *(
                    f"string(X'{(name + OUTPUT_SUFFIX).encode().hex()}')"
                    for name in file_names
                ),
            ]
        )
        records_df = self.spark.read.schema("value string, output_name string").text(
            self.csv_path, lineSep="\n"
        )
        return (
            records_df.filter(f"output_name IN ({literals})")
            .groupBy("output_name")
            .agg(count("*").alias("written"))
        )


def geocode_delivery(
    spark: SparkSession, input_path: str, gazetteer_path: str, output_dir: str
) -> DataFrame:
    """Geocode each file at ``input_path`` (a directory or file) into its own output and return the manifest entries."""
    validate_paths(spark, [input_path, gazetteer_path], output_dir)
    return Deliveries(spark, output_dir).geocode(
        input_path, read_index(spark, gazetteer_path)
    )
