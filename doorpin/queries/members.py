"""Queries that load members and analyze their geographic distribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorpin.jobs.members import MemberStore
from doorpin.plans import member_geography, members
from doorpin.plans.geocoding import build_index
from doorpin.queries import sql
from doorpin.queries.geocoding import DEFAULT_CUT
from doorpin.sources.scratch import materialize, new_scratch_path
from doorpin.sources.sinks import member_record, write_members_csv
from doorpin.sources.tables import read_table, read_tables
from doorpin.sources.together import run_concurrently


def _load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_roster", spread=False)


def _load_member_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _load_roster(spark, data_dir),
        *read_tables(spark, data_dir, "address_records", "gazetteer"),
    ]


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.get_member_positions(*_load_member_inputs(spark, data_dir))


def load_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid members, deduplicated by username, quarantine the rest, and return every roster row's status."""
    store = MemberStore(spark, output or new_scratch_path(spark, "members"))
    return store.load_members(_load_roster(spark, data_dir)).select(
        "member_id", "username", "status"
    )


MEMBER_STATUS_SQL = f"SELECT member_id, username, status FROM {sql.ROSTER}"


def load_member_addresses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Load the members, then the records in two batches split at ``cut``; return each member's latest position."""
    roster, records, gazetteer = _load_member_inputs(spark, data_dir)
    store = MemberStore(spark, output or new_scratch_path(spark, "members"))
    _, index = run_concurrently(
        spark,
        lambda: store.load_members(roster),
        lambda: materialize(build_index(gazetteer)),
    )
    store.load_addresses(records.filter(col("received_at") < cut), index)
    store.load_addresses(records.filter(col("received_at") >= cut), index)
    return store.positions.read()


MEMBER_POSITIONS_SQL = f"SELECT member_id, username, record_id, submitted_at, place_id, lat, lng FROM {sql.POSITIONS}"


def export_members_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the roster in the member loader's format, and return each row's CSV text."""
    roster = _load_roster(spark, data_dir)
    write_members_csv(roster, output or new_scratch_path(spark, "export"))
    return roster.select("member_id", member_record().alias("csv_text"))


_FLAG = "CASE flag WHEN true THEN 'True' WHEN false THEN 'False' END"
MEMBERS_CSV_SQL = f"""
SELECT member_id, {sql.csv_record("username", "first_name", "last_name", "password", _FLAG, "email")} AS csv_text
FROM member_roster
"""


def username_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames shared by multiple members, and count the address records whose owner is therefore ambiguous."""
    return members.find_duplicate_usernames(
        *read_tables(spark, data_dir, "member_roster", "address_records", spread=False)
    )


SHARED_USERNAMES_SQL = """
SELECT username, count(*) AS members,
       count(DISTINCT (coalesce(first_name, ''), coalesce(last_name, ''))) AS distinct_names,
       min(member_id) AS first_member_id,
              (SELECT count(*) FROM address_records r WHERE r.username = m.username) AS records
FROM member_roster m WHERE username <> '' GROUP BY username HAVING count(*) > 1
"""


def assign_unique_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate usernames and emails from first initial and last name, numbering collisions so all members can load."""
    return members.generate_unique_usernames(_load_roster(spark, data_dir))


UNIQUE_USERNAMES_SQL = r"""
SELECT member_id, concat(base, nullif(row_number() OVER (PARTITION BY base ORDER BY member_id), 1)) AS username,
       username || '@test.com' AS email
FROM (SELECT member_id,
             coalesce(nullif(regexp_replace(lower(concat(left(first_name, 1), last_name)), '\PL', '', 'g'), ''),
                    'member') AS base
      FROM member_roster)
"""


def member_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by multiple members, counting distinct last names to tell families from bulk addresses."""
    return members.find_households(*_load_member_inputs(spark, data_dir))


HOUSEHOLDS_SQL = f"""
SELECT place_id, IF(typed = town, '', typed) AS unit, count(*) AS members, count(DISTINCT last_name) AS last_names,
       min(member_id) AS first_member_id
FROM (SELECT p.*, {sql.clean("p.address2")} AS typed, {sql.clean("g.city")} AS town
      FROM {sql.POSITIONS} p JOIN gazetteer g USING (place_id))
GROUP BY ALL HAVING count(*) >= 2
"""


def member_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a member's matched place, with the distance moved."""
    return members.detect_moves(*_load_member_inputs(spark, data_dir))


MOVES_SQL = f"""
WITH history AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY submitted_at, record_id) AS n
    FROM {sql.MEMBER_RECORDS})
SELECT b.record_id, b.member_id, b.submitted_at AS moved_at, a.place_id AS from_place_id, b.place_id AS to_place_id,
       {sql.distance_m("a", "b")} AS distance_m
FROM history a JOIN history b ON a.member_id = b.member_id AND a.n + 1 = b.n WHERE a.place_id <> b.place_id
"""


def member_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per grid cell at three zoom levels."""
    return member_geography.build_density_grid(_load_positions(spark, data_dir))


DENSITY_GRID_SQL = f"""
SELECT cells_per_degree, CAST(floor(lat * cells_per_degree) AS INTEGER) AS cell_row,
       CAST(floor(lng * cells_per_degree) AS INTEGER) AS cell_col,
       count(*) AS members, count(DISTINCT place_id) AS places, avg(lat) AS mean_lat, avg(lng) AS mean_lng
FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree FROM {sql.POSITIONS}) GROUP BY ALL
"""


def count_members_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other members within 100 and within 1,000 metres of each member."""
    return member_geography.count_nearby(_load_positions(spark, data_dir))


NEARBY_MEMBERS_SQL = f"""
WITH positions AS MATERIALIZED (SELECT member_id, lat, lng FROM {sql.POSITIONS})
SELECT a.member_id, count(*) FILTER ({sql.distance_m("a", "b")} <= 100) - 1 AS within_100m, count(*) - 1 AS within_1000m
FROM positions a JOIN positions b ON {sql.within_distance("a", "b", 1000)} GROUP BY a.member_id
"""


def member_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members with DBSCAN, where a core point has at least ten members within 100 metres."""
    return member_geography.cluster_by_density(_load_positions(spark, data_dir))


DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE positions AS MATERIALIZED (SELECT member_id, lat, lng FROM {sql.POSITIONS}),
sites AS MATERIALIZED (SELECT lat, lng, min(member_id) AS site, count(*) AS members FROM positions GROUP BY ALL),
near AS MATERIALIZED (SELECT a.site, b.site AS other, b.members FROM sites a JOIN sites b ON {sql.within_distance("a", "b", 100)}),
cores AS MATERIALIZED (SELECT site FROM near GROUP BY site HAVING sum(members) >= 10),
reached(site, origin) AS (
    SELECT site, site FROM cores
    UNION SELECT other, origin FROM reached JOIN cores USING (site) JOIN near USING (site))
SELECT member_id, CASE WHEN site IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL
       THEN 'noise' ELSE 'border' END AS kind, cluster_id
FROM positions JOIN sites USING (lat, lng)
LEFT JOIN (SELECT site, min(origin) AS cluster_id FROM reached GROUP BY site) USING (site)
"""


def member_region_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to one of twelve compact regions and include the region's center."""
    return member_geography.assign_region_centers(_load_positions(spark, data_dir))
