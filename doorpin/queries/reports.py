"""Queries that profile the address records and report geocoding quality."""

from pyspark.sql import DataFrame, SparkSession

from doorpin.plans import reports
from doorpin.queries import sql
from doorpin.sources.tables import read_table, read_tables

_CLEAN_AREAS = f"* REPLACE ({sql.clean('state')} AS state, {sql.clean('zip')} AS zip)"


def match_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geocoding match rates by ZIP code, by state and overall."""
    return reports.compute_match_rates(
        *read_tables(spark, data_dir, "address_records", "gazetteer")
    )


MATCH_RATES_SQL = f"""
WITH cleaned AS MATERIALIZED (SELECT {_CLEAN_AREAS} FROM {sql.RECORDS})
SELECT area_level, state, zip, count(*) AS records, count(place_id) AS matched, count(DISTINCT place_id) AS places,
       count(place_id) / count(*) AS match_rate
FROM (SELECT 'zip' AS area_level, state, zip, place_id FROM cleaned
      UNION ALL SELECT 'state', state, '', place_id FROM cleaned
      UNION ALL SELECT 'all', '', '', place_id FROM cleaned)
GROUP BY ALL
"""


def top_unmatched_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten streets per state with the most unmatched records, to prioritize gazetteer additions."""
    return reports.rank_unmatched_streets(
        *read_tables(spark, data_dir, "address_records", "gazetteer")
    )


MOST_MISSED_STREETS_SQL = f"""
SELECT state,
       CAST(row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, zip, street) AS INTEGER) AS street_rank,
       zip, street, count(*) AS records, count(DISTINCT house_number) AS house_numbers
FROM (SELECT {_CLEAN_AREAS}, concat_ws(' ', street_name, suffix) AS street FROM {sql.with_street_pieces(sql.RECORDS)})
WHERE place_id IS NULL AND house_number IS NOT NULL GROUP BY state, zip, street QUALIFY street_rank <= 10
"""


def profile_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seven record fields for missing, padded, overlong and default values."""
    return reports.profile_fields(read_table(spark, data_dir, "address_records"))


FIELD_PROFILE_SQL = f"""
SELECT field_name, count(*) - count(value) AS null_values, count(value) FILTER (stripped = '') AS blank_values,
       count(*) FILTER (stripped NOT IN ('', value)) AS padded_values, count(DISTINCT value) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (stripped <> '') AS top_value,
       max(IF(stripped = '', 0, n)) AS top_count
FROM (SELECT field_name, value, {sql.strip("value")} AS stripped, count(*) OVER (PARTITION BY field_name, value) AS n
      FROM address_records UNPIVOT INCLUDE NULLS (value FOR field_name IN ({sql.RECORD})))
GROUP BY field_name
"""


def sample_records_for_review(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of up to 20 matched and 20 unmatched records per state for manual review."""
    return reports.sample_for_review(
        *read_tables(spark, data_dir, "address_records", "gazetteer"), seed
    )


REVIEW_SAMPLE_SQL = f"""
SELECT state, matched,
       CAST(row_number() OVER (PARTITION BY state, matched ORDER BY md5('42:review:' || record_id)) AS INTEGER) AS slot,
       record_id, count(*) OVER (PARTITION BY state, matched) AS stratum_size
FROM (SELECT {_CLEAN_AREAS}, place_id IS NOT NULL AS matched FROM {sql.RECORDS}) QUALIFY slot <= 20
"""


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct location counts, for sizing a cache or service quota."""
    return reports.estimate_distinct_locations(
        read_table(spark, data_dir, "address_records")
    )


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: addresses with at least 0.1% of the input, such as defaults or large institutions."""
    return reports.estimate_frequent_locations(
        read_table(spark, data_dir, "address_records")
    )
