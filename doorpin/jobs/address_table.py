"""Geocode an address table and incrementally update the output tables when the gazetteer changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doorpin.operators.joins import lookup
from doorpin.plans.gazetteer_changes import diff_indexes
from doorpin.plans.geocoding import NO_MATCH, lookup_coordinates, split_rejects
from doorpin.schemas import RECORD_DDL, RECORD_FIELDS
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import checkpoint, materialize
from doorpin.sources.together import run_concurrently


class GeocodedRecords:
    """The ``geocoded`` and ``rejects`` tables in one output directory. Every record is in exactly one of them."""

    def __init__(self, spark: SparkSession, output_dir: str):
        base_schema = f"record_id bigint, {RECORD_DDL}, match_key string"
        self.spark = spark
        self.geocoded = KeyedTable(
            spark,
            f"{output_dir}/geocoded",
            ["record_id"],
            f"{base_schema}, place_id bigint, lat double, lng double",
        )
        self.rejects = KeyedTable(
            spark,
            f"{output_dir}/rejects",
            ["record_id"],
            f"{base_schema}, error string",
        )

    def replace(self, records_df: DataFrame, index_df: DataFrame) -> None:
        """Geocode ``records_df`` and overwrite both tables."""
        geocoded_df, rejects_df = split_rejects(
            checkpoint(
                lookup_coordinates(
                    records_df.select("record_id", *RECORD_FIELDS), index_df
                )
            )
        )
        version = (
            max(table.version() or 0 for table in (self.geocoded, self.rejects)) + 1
        )
        run_concurrently(
            self.spark,
            lambda: self.geocoded.replace(geocoded_df, version),
            lambda: self.rejects.replace(rejects_df, version),
        )

    def refresh(self, old_index_df: DataFrame, new_index_df: DataFrame) -> DataFrame:
        """Update tables built with ``old_index_df`` to reflect ``new_index_df`` and return the changed records.

        Only keys whose lookup result changed are joined to the stored rows, and only the affected rows are
        upserted. If the job is interrupted after updating only one table, repeating the call completes the refresh.
        """
        version = (
            min(table.version() or 0 for table in (self.geocoded, self.rejects)) + 1
        )
        record_cols = ["record_id", *RECORD_FIELDS, "match_key"]
        geocoded_df, rejects_df = (
            table.read(before=version).select(*record_cols)
            for table in (self.geocoded, self.rejects)
        )
        index_diff_df = materialize(diff_indexes(old_index_df, new_index_df))
        changed_df = checkpoint(
            lookup(geocoded_df.union(rejects_df), index_diff_df, "match_key", "inner")
        )

        updates_df = changed_df.withColumnsRenamed(
            {"new_place_id": "place_id", "new_lat": "lat", "new_lng": "lng"}
        ).withColumns(
            {
                "error": lit(NO_MATCH),
                "lost": col("effect") == "lost",
                "gained": col("effect") == "gained",
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.geocoded.upsert(updates_df, version, removed="lost"),
            lambda: self.rejects.upsert(
                updates_df.filter("lost OR gained"), version, removed="gained"
            ),
        )
        return changed_df.select("record_id", *index_diff_df.drop("match_key").columns)
