"""Persisted tables for the gazetteer, its history and its lookup index."""

from pyspark.sql import DataFrame, SparkSession

from doorpin.operators.joins import filter_newer_records
from doorpin.plans.gazetteer_changes import (
    CHANGE_ORDER,
    to_initial_upserts,
    get_latest_changes,
    get_active_places,
)
from doorpin.plans.geocoding import build_index
from doorpin.schemas import PLACE_DDL, TABLE_SCHEMAS
from doorpin.sources.filesystem import validate_paths
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.tables import read_parquet


def index_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return the table that stores the output of ``build_index`` for later geocoding runs."""
    schema = (
        "match_key string, place_id bigint, lat double, lng double, candidates bigint"
    )
    return KeyedTable(spark, f"{base_path}/index", ["match_key"], schema)


def write_index(spark: SparkSession, gazetteer_path: str, base_path: str) -> None:
    """Index a Parquet gazetteer so that geocoding runs can use ``base_path`` instead of ``gazetteer_path``."""
    validate_paths(spark, [gazetteer_path], base_path)
    index_table(spark, base_path).replace(
        build_index(read_parquet(spark, gazetteer_path, TABLE_SCHEMAS["gazetteer"]))
    )


def has_index(spark: SparkSession, base_path: str) -> bool:
    """Return whether a persisted index exists under ``base_path``."""
    return index_table(spark, base_path).version() is not None


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the persisted index under ``path``, or build one from the Parquet gazetteer at that path."""
    if has_index(spark, path):
        return index_table(spark, path).read()
    return build_index(read_parquet(spark, path, TABLE_SCHEMAS["gazetteer"]))


def history_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return the table that stores the output of ``build_place_history``."""
    schema = f"place_id bigint, version_no int, {PLACE_DDL}, valid_from timestamp, valid_to timestamp"
    return KeyedTable(spark, f"{base_path}/history", ["place_id", "version_no"], schema)


class StoredGazetteer:
    """A persisted gazetteer that is updated by merging change feeds.

    The table stores the latest change for each place, including tombstones. Feeds can therefore be replayed or
    applied in out-of-order batches: a late change never overwrites a newer one or restores a deleted place.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = KeyedTable(
            spark,
            f"{base_path}/gazetteer",
            ["place_id"],
            TABLE_SCHEMAS["gazetteer_changes"],
        )

    def replace(self, gazetteer: DataFrame) -> None:
        """Overwrite the table with an initial snapshot that precedes all changes."""
        self.table.replace(to_initial_upserts(gazetteer))

    def merge(self, changes: DataFrame) -> None:
        """Upsert the latest change for each place if it is newer than the stored one."""
        self.table.upsert(
            filter_newer_records(
                get_latest_changes(changes),
                self.table.read(),
                ["place_id"],
                CHANGE_ORDER,
            )
        )

    def places(self) -> DataFrame:
        """Return the active places, each with the ``change_id`` of its latest change."""
        return get_active_places(self.table.read())
