"""Queries that validate the gazetteer and process its change feed."""

from pyspark.sql import DataFrame, SparkSession

from doorpin.jobs.address_table import GeocodedRecords
from doorpin.jobs.gazetteer import StoredGazetteer, history_table
from doorpin.plans import gazetteer_changes, gazetteer_quality
from doorpin.plans.geocoding import build_index
from doorpin.queries import sql
from doorpin.sources.scratch import checkpoint, materialize, new_scratch_path
from doorpin.sources.tables import read_table, read_tables
from doorpin.sources.together import run_concurrently

_PLACE_COLUMNS = "address1, city, state, zip, country, lat, lng"
_CHANGES = "(SELECT DISTINCT * FROM gazetteer_changes WHERE change_kind IN ('upsert', 'delete', 'merge'))"
_LATEST_CHANGES = f"""(SELECT * FROM {_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def validate_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places that are unusable, suspicious or unmatchable, with one row per place and problem."""
    return gazetteer_quality.find_quality_issues(
        *read_tables(spark, data_dir, "gazetteer", "postal_areas")
    )


PLACE_PROBLEMS_SQL = f"""
SELECT place_id, 'no_street' AS problem FROM gazetteer WHERE {sql.clean("address1")} = ''
UNION ALL SELECT place_id, 'bad_coordinates' FROM gazetteer WHERE ({sql.USABLE}) IS NOT TRUE
UNION ALL SELECT place_id, 'zero_coordinates' FROM gazetteer WHERE lat = 0 AND lng = 0
UNION ALL SELECT place_id, 'unknown_zip' FROM gazetteer
    WHERE zip IS NULL OR {sql.strip("zip")} NOT IN (SELECT zip FROM postal_areas)
UNION ALL SELECT p.place_id, 'shadowed' FROM {sql.PLACES} p JOIN {sql.INDEX} i USING (match_key)
    WHERE i.place_id < p.place_id
"""


def check_places_against_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal area containing each place, to detect coordinates that contradict the ZIP code."""
    return gazetteer_quality.locate_in_areas(
        *read_tables(spark, data_dir, "gazetteer", "postal_areas")
    )


PLACES_IN_AREAS_SQL = f"""
WITH sides AS MATERIALIZED (
    SELECT zip AS area, boundary[i].lat AS lat1, boundary[i].lng AS lng1,
           boundary[i % len(boundary) + 1].lat AS lat2, boundary[i % len(boundary) + 1].lng AS lng2
    FROM (SELECT *, unnest(range(1, len(boundary) + 1)) AS i FROM postal_areas
          WHERE len(boundary) >= 3
            AND len(list_filter(boundary, lambda c: NOT isnan(c.lat) AND NOT isnan(c.lng))) = len(boundary))),
inside AS (
    SELECT place_id, area FROM {sql.PLACES} JOIN sides ON lat >= least(lat1, lat2) AND lat < greatest(lat1, lat2)
    WHERE lng < lng1 + (lat - lat1) / (lat2 - lat1) * (lng2 - lng1) GROUP BY ALL HAVING count(*) % 2 = 1)
SELECT place_id, {sql.strip("zip")} AS listed_zip, found_zip, listed_zip IS NOT DISTINCT FROM found_zip AS agrees
FROM {sql.PLACES} LEFT JOIN (SELECT place_id, min(area) AS found_zip FROM inside GROUP BY ALL) USING (place_id)
"""


def cluster_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the entries that describe the same address with different spellings or coordinates."""
    return gazetteer_quality.cluster_duplicates(
        read_table(spark, data_dir, "gazetteer")
    )


DUPLICATE_PLACES_SQL = f"""
WITH RECURSIVE places AS MATERIALIZED (SELECT * FROM {sql.with_street_pieces(sql.PLACES)}),
links AS MATERIALIZED (
    SELECT a.place_id AS source, b.place_id AS target FROM places a JOIN places b USING (house_number)
    WHERE a.match_key = b.match_key
       OR ((a.lat <> 0 OR a.lng <> 0) AND (b.lat <> 0 OR b.lng <> 0) AND {sql.within_distance("a", "b", 25)})),
reached(place_id, other) AS (
    SELECT place_id, place_id FROM places UNION SELECT place_id, target FROM reached JOIN links ON other = source)
SELECT place_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY place_id
"""


def merge_gazetteer_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored gazetteer, initializing it if needed, and return its places."""
    gazetteer, changes = read_tables(
        spark, data_dir, "gazetteer", "gazetteer_changes", spread=False
    )
    store = StoredGazetteer(spark, output or new_scratch_path(spark, "gazetteer"))
    if store.table.version() is None:
        store.replace(gazetteer)
    store.merge(changes)
    return store.places()


MERGED_GAZETTEER_SQL = f"""
SELECT place_id, {_PLACE_COLUMNS}, change_id FROM {_LATEST_CHANGES} WHERE change_kind = 'upsert'
UNION ALL SELECT place_id, {_PLACE_COLUMNS}, NULL FROM gazetteer WHERE place_id NOT IN (SELECT place_id FROM {_CHANGES})
"""


def gazetteer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history: every version of each place with its validity period."""
    history = history_table(spark, output or new_scratch_path(spark, "gazetteer"))
    history.replace(
        gazetteer_changes.build_place_history(
            *read_tables(
                spark, data_dir, "gazetteer", "gazetteer_changes", spread=False
            )
        )
    )
    return history.read()


PLACE_HISTORY_SQL = f"""
SELECT place_id,
       CAST(row_number() OVER (PARTITION BY place_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version_no,
       {_PLACE_COLUMNS}, valid_from, valid_to
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY place_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM (
    SELECT place_id, {_PLACE_COLUMNS}, change_kind, changed_at AS valid_from FROM {_CHANGES}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY place_id, changed_at)
    UNION ALL SELECT place_id, {_PLACE_COLUMNS}, 'upsert', NULL FROM gazetteer))
WHERE change_kind = 'upsert'
"""


def geocode_as_of_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each record against the gazetteer as of its submission time, to reproduce past results."""
    records, gazetteer, changes = read_tables(
        spark, data_dir, "address_records", "gazetteer", "gazetteer_changes"
    )
    return gazetteer_changes.geocode_as_of(
        records, gazetteer_changes.build_place_history(gazetteer, changes)
    )


MATCHES_AS_OF_SQL = f"""
SELECT record_id, place_id, lat, lng FROM address_records LEFT JOIN (
    SELECT record_id, place_id, lat, lng
    FROM (SELECT record_id, submitted_at, {sql.KEY} AS match_key FROM address_records)
    JOIN {sql.explode_place_keys(f"({PLACE_HISTORY_SQL})")} USING (match_key)
    WHERE coalesce(valid_from <= submitted_at, true) AND coalesce(valid_to > submitted_at, true)
    QUALIFY place_id = min(place_id) OVER (PARTITION BY record_id)) USING (record_id)
"""


def regeocode_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Geocode and write the records, refresh them against the updated gazetteer, and return the changed results."""
    records, gazetteer, changes = read_tables(
        spark, data_dir, "address_records", "gazetteer", "gazetteer_changes"
    )
    old_index = materialize(build_index(gazetteer))
    store = GeocodedRecords(spark, output or new_scratch_path(spark, "geocoded"))
    _, new_index = run_concurrently(
        spark,
        lambda: store.replace(records, old_index),
        lambda: checkpoint(
            build_index(gazetteer_changes.apply_changes(gazetteer, changes))
        ),
    )
    return store.refresh(old_index, new_index)


CHANGED_RESULTS_SQL = f"""
SELECT record_id, CASE WHEN o.place_id IS NULL THEN 'gained' WHEN n.place_id IS NULL THEN 'lost'
                       WHEN o.lat = n.lat AND o.lng = n.lng THEN 'relinked' ELSE 'moved' END AS effect,
       o.place_id AS old_place_id, o.lat AS old_lat, o.lng AS old_lng,
       n.place_id AS new_place_id, n.lat AS new_lat, n.lng AS new_lng
FROM {sql.RECORDS} o JOIN {sql.lookup_coordinates("address_records", f"({MERGED_GAZETTEER_SQL})")} n USING (record_id)
WHERE (o.place_id, o.lat, o.lng) IS DISTINCT FROM (n.place_id, n.lat, n.lng)
"""


def resolve_merged_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merge chain to its surviving place, so that stored place ids can be remapped."""
    return gazetteer_changes.resolve_merges(
        *read_tables(spark, data_dir, "gazetteer", "gazetteer_changes", spread=False)
    )


RESOLVED_MERGES_SQL = f"""
WITH RECURSIVE merged AS MATERIALIZED (SELECT place_id, merged_into FROM {_LATEST_CHANGES} WHERE change_kind = 'merge'),
ends(place_id, final_place_id, hops) AS (
    SELECT place_id, merged_into, 1 FROM merged
    WHERE merged_into IS NULL OR merged_into NOT IN (SELECT place_id FROM merged)
    UNION ALL SELECT m.place_id, e.final_place_id, e.hops + 1 FROM ends e JOIN merged m ON m.merged_into = e.place_id)
SELECT place_id, final_place_id, IF(final_place_id IS NULL, NULL, ends.hops) AS hops,
       CASE WHEN ends.hops IS NULL THEN 'cycle' WHEN final_place_id IS NULL THEN 'broken'
            WHEN final_place_id IN (SELECT place_id FROM ({MERGED_GAZETTEER_SQL})) THEN 'live' ELSE 'gone' END AS status
FROM merged LEFT JOIN ends USING (place_id)
"""
