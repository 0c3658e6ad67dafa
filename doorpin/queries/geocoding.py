"""Exact-match geocoding of the address records table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorpin.functions.address import address_key, format_location
from doorpin.jobs.address_table import GeocodedRecords
from doorpin.jobs.daily import geocode_new_days, ledger_table
from doorpin.jobs.gazetteer import index_table
from doorpin.plans.geocoding import build_index, geocode, project_geocoded
from doorpin.queries import sql
from doorpin.sources.scratch import checkpoint, materialize, new_scratch_path
from doorpin.sources.sinks import geocoded_record, write_records
from doorpin.sources.tables import read_table, read_tables

# Default cutoff timestamp for queries that load a table in two batches.
DEFAULT_CUT = datetime(2025, 5, 19, tzinfo=UTC)


def geocode_address_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the records that match the gazetteer, with coordinates. The others are written as rejects."""
    records, gazetteer = read_tables(spark, data_dir, "address_records", "gazetteer")
    store = GeocodedRecords(spark, output or new_scratch_path(spark, "geocoded"))
    store.replace(records, build_index(gazetteer))
    return project_geocoded(store.geocoded.read())


GEOCODED_RECORDS_SQL = f"SELECT record_id, {sql.RECORD_AS_TEXT}, lat, lng FROM {sql.RECORDS} WHERE place_id IS NOT NULL"


def list_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that cannot be geocoded, unmodified and with the reason, for their senders to correct."""
    return geocode(*read_tables(spark, data_dir, "address_records", "gazetteer"))[1]


REJECTED_RECORDS_SQL = f"SELECT record_id, {sql.RECORD}, 'no_match' AS error FROM {sql.RECORDS} WHERE place_id IS NULL"


def geocode_table_until_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the table in strict mode, returning only the records before the first unmatched one."""
    return geocode(
        *read_tables(spark, data_dir, "address_records", "gazetteer"), on_failure="stop"
    )[0]


RECORDS_BEFORE_FAILURE_SQL = f"""
SELECT * FROM ({GEOCODED_RECORDS_SQL}) WHERE record_id < ALL (SELECT record_id FROM ({REJECTED_RECORDS_SQL}))
"""


def location_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's one-line location, formatted for a lookup service, and its normalized match key."""
    records = read_table(spark, data_dir, "address_records")
    return records.select(
        "record_id",
        format_location().alias("location_text"),
        address_key().alias("match_key"),
    )


LOCATION_KEYS_SQL = f"""
SELECT *, {sql.clean("location_text")} AS match_key
FROM (SELECT record_id, concat(address1, ', ', city, ' ', state, ' ', zip, ' ', country) AS location_text
    FROM address_records)
"""


def build_gazetteer_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gazetteer as a lookup table with one row per match key. Keys with multiple candidates are ambiguous."""
    index = index_table(spark, output or new_scratch_path(spark, "index"))
    index.replace(build_index(read_table(spark, data_dir, "gazetteer")))
    return index.read()


GAZETTEER_INDEX_SQL = f"SELECT * FROM {sql.INDEX}"


def export_geocoded_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the geocoded records in the address loader's format, and return each record's CSV text."""
    geocoded, _ = geocode(*read_tables(spark, data_dir, "address_records", "gazetteer"))
    csv_records = checkpoint(
        geocoded.select("record_id", geocoded_record().alias("csv_text"))
    )
    write_records(
        csv_records,
        col("csv_text"),
        output or new_scratch_path(spark, "export"),
        "record_id",
    )
    return csv_records


GEOCODED_CSV_SQL = f"""
SELECT record_id, {sql.csv_record(*sql.RECORD.split(", "))} || ',' || lat || ',' || lng AS csv_text
FROM ({GEOCODED_RECORDS_SQL})
"""


def geocode_daily_increments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Run the daily job on the records received before ``cut``, then on all records, and return its ledger."""
    records, gazetteer = read_tables(spark, data_dir, "address_records", "gazetteer")
    index = materialize(build_index(gazetteer))
    output = output or new_scratch_path(spark, "daily")
    geocode_new_days(records.filter(col("received_at") < cut), index, output)
    geocode_new_days(records, index, output)
    return ledger_table(spark, output).read()


DAILY_LEDGER_SQL = f"""
SELECT {sql.utc_date("received_at")} AS received_day, IF(received_day < DATE '2025-05-19', 1, 2) AS run_no,
       count(*) AS records, count(place_id) AS matched, count(*) - count(place_id) AS rejected
FROM {sql.RECORDS} GROUP BY received_day
"""
