"""Queries on the name and address pools used to generate test members."""

from pyspark.sql import DataFrame, SparkSession

from doorpin.functions.members import email
from doorpin.jobs.masking import IDENTITY_COLUMNS, mask_tables
from doorpin.plans import generation
from doorpin.queries import sql
from doorpin.sources.scratch import new_scratch_path
from doorpin.sources.sinks import member_address_record, write_address_csv, write_pool
from doorpin.sources.tables import read_table, read_tables
from doorpin.sources.together import run_concurrently


def _sample_test_members(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Sample one test member from the pools for each roster row."""
    member_count, name_pool, address_pool = run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "member_roster", spread=False).count(),
        lambda: generation.prepare_pool(
            read_table(spark, data_dir, "name_pool", spread=False)
        ),
        lambda: generation.prepare_pool(
            read_table(spark, data_dir, "address_pool", spread=False)
        ),
    )
    return generation.sample_members(spark, member_count, name_pool, address_pool, seed)


def _sample_join_sql(pool: str, stream: str) -> str:
    random_expr = (
        f"CAST('0x' || substr(md5('42:{stream}:' || member_id), 1, 15) AS BIGINT)"
    )
    return f"""JOIN (SELECT row_number() OVER (ORDER BY idx) - 1 AS position, {sql.strip("line")} AS line
        FROM {pool}) {stream}_draw ON {stream}_draw.position = 1 + {random_expr} % ({pool}_size - 1)"""


def portable_pool_draws(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample test members with ``deterministic_random``, so any engine can reproduce them from the seed."""
    columns = ["member_id", "first_name", "last_name", "address_line", "username"]
    return _sample_test_members(spark, data_dir, seed).select(
        *columns, email("username").alias("email")
    )


POOL_DRAWS_SQL = f"""
SELECT member_id, first_draw.line AS first_name, last_draw.line AS last_name, address_draw.line AS address_line,
       left(first_name, 1) || last_name AS username, username || '@test.com' AS email
FROM (SELECT row_number() OVER () - 1 AS member_id, (SELECT count(*) FROM name_pool) AS name_pool_size,
             (SELECT count(*) FROM address_pool) AS address_pool_size FROM member_roster)
{_sample_join_sql("name_pool", "first")} {_sample_join_sql("name_pool", "last")} {_sample_join_sql("address_pool", "address")}
"""


def generate_member_addresses(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return the addresses of the ``portable_pool_draws`` members, parsed into geocoding input fields."""
    return generation.project_member_addresses(
        _sample_test_members(spark, data_dir, seed)
    )


MEMBER_ADDRESSES_SQL = f"""
SELECT member_id, {sql.RECORD}, IF(field_count < 6, 'short_record', NULL) AS error
FROM {sql.with_csv_fields(f"(SELECT member_id, username, address_line AS line FROM ({POOL_DRAWS_SQL}))", sql.ADDRESS)}
"""


def export_address_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Write the address CSV for the ``portable_pool_draws`` members and return each member's CSV line."""
    members = _sample_test_members(spark, data_dir, seed)
    write_address_csv(members, output or new_scratch_path(spark, "export"))
    return members.select("member_id", member_address_record().alias("csv_text"))


ADDRESS_CSV_SQL = f"""
SELECT member_id, {sql.csv_record("username")} || ',' || address_line AS csv_text FROM ({POOL_DRAWS_SQL})
"""


def mask_members_for_testing(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Write and return a test copy of the members and records, masked with names and addresses from the pools."""
    tables = read_tables(
        spark, data_dir, "member_roster", "address_records", "name_pool", "address_pool"
    )
    members, records = mask_tables(
        *tables, output or new_scratch_path(spark, "masked"), seed
    )
    return members.selectExpr(
        "'member' AS source", "member_id AS row_id", *IDENTITY_COLUMNS
    ).unionByName(
        records.selectExpr(
            "'record' AS source",
            "record_id AS row_id",
            *IDENTITY_COLUMNS,
            "address_line",
        ),
        allowMissingColumns=True,
    )


def name_pool_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling probability of each name in the pool."""
    return generation.compute_name_weights(
        read_table(spark, data_dir, "name_pool", spread=False)
    )


NAME_WEIGHTS_SQL = f"""
SELECT {sql.strip("line")} AS name, min(idx) AS first_idx, count(*) AS entries,
       count(*) FILTER (idx > lowest) AS drawable,
       IF(min(size) = 1, 0, drawable / (min(size) - 1)) AS probability
FROM (SELECT *, min(idx) OVER () AS lowest, count(*) OVER () AS size FROM name_pool) GROUP BY name
"""


def check_address_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and geocode every address pool line to detect invalid entries before sampling members."""
    return generation.validate_pool(
        *read_tables(spark, data_dir, "address_pool", "gazetteer")
    )


CHECKED_POOL_SQL = f"""
SELECT idx, {sql.ADDRESS}, idx > min(idx) OVER () AS drawable, place_id, error
FROM {sql.geocode_lines(f"(SELECT idx, {sql.strip('line')} AS line FROM address_pool)", sql.ADDRESS)}
"""


def build_address_pool(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a pool of the places matched by submitted addresses, excluding personal data."""
    pool = generation.build_pool_from_records(
        *read_tables(spark, data_dir, "address_records", "gazetteer")
    )
    write_pool(pool, output or new_scratch_path(spark, "pool"), is_sorted=True)
    return pool


_POOL_FIELDS = (
    rf"regexp_replace({field}, '[\r\n]', ' ', 'g')"
    for field in ("address1", "''", "city", "state", "zip", "country")
)
BUILT_POOL_SQL = f"""
SELECT row_number() OVER (ORDER BY place_id) - 1 AS idx, place_id,
       {sql.csv_record(*_POOL_FIELDS)} || ',,,' AS line, records
FROM (SELECT place_id, count(*) AS records FROM {sql.RECORDS} GROUP BY place_id) JOIN gazetteer USING (place_id)
"""
