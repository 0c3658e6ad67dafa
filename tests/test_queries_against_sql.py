"""Tests that every query expressible in SQL returns the same result as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from doorpin.queries import (
    address_lines,
    gazetteer,
    geocoding,
    lookups,
    members,
    pools,
    reports,
    tolerant,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_tables_equal,
    data_dir,
    run_sql,
    settings,
)

SQL_BY_QUERY = {
    geocoding.geocode_address_table: geocoding.GEOCODED_RECORDS_SQL,
    geocoding.list_rejected_records: geocoding.REJECTED_RECORDS_SQL,
    geocoding.geocode_table_until_failure: geocoding.RECORDS_BEFORE_FAILURE_SQL,
    geocoding.location_match_keys: geocoding.LOCATION_KEYS_SQL,
    geocoding.build_gazetteer_index: geocoding.GAZETTEER_INDEX_SQL,
    geocoding.export_geocoded_csv: geocoding.GEOCODED_CSV_SQL,
    geocoding.geocode_daily_increments: geocoding.DAILY_LEDGER_SQL,
    address_lines.parse_address_lines: address_lines.PARSED_LINES_SQL,
    address_lines.quarantine_failed_lines: address_lines.FAILED_LINES_SQL,
    address_lines.file_run_report: address_lines.FILE_REPORT_SQL,
    pools.portable_pool_draws: pools.POOL_DRAWS_SQL,
    pools.generate_member_addresses: pools.MEMBER_ADDRESSES_SQL,
    pools.export_address_csv: pools.ADDRESS_CSV_SQL,
    pools.name_pool_weights: pools.NAME_WEIGHTS_SQL,
    pools.check_address_pool: pools.CHECKED_POOL_SQL,
    pools.build_address_pool: pools.BUILT_POOL_SQL,
    tolerant.split_street_addresses: tolerant.STREET_COMPONENTS_SQL,
    tolerant.repair_address_fields: tolerant.REPAIRED_FIELDS_SQL,
    tolerant.geocode_misspelled_streets: tolerant.MISSPELLED_STREETS_SQL,
    tolerant.geocode_missing_suffix: tolerant.MISSING_SUFFIX_SQL,
    tolerant.geocode_by_interpolation: tolerant.INTERPOLATED_SQL,
    tolerant.geocode_with_fallback: tolerant.BEST_COORDINATES_SQL,
    tolerant.measure_fallback_error: tolerant.FALLBACK_ERROR_SQL,
    tolerant.find_misplaced_places: tolerant.MISPLACED_PLACES_SQL,
    tolerant.derive_street_segments: tolerant.DERIVED_SEGMENTS_SQL,
    tolerant.evaluate_matches_against_reviews: tolerant.RULE_ACCURACY_SQL,
    tolerant.mine_word_variants: tolerant.WORD_VARIANTS_SQL,
    tolerant.rank_free_text_candidates: tolerant.RANKED_CANDIDATES_SQL,
    tolerant.reverse_geocode_answers: tolerant.NEAREST_PLACES_SQL,
    lookups.parse_lookup_responses: lookups.PARSED_RESPONSES_SQL,
    lookups.upsert_lookup_cache: lookups.LOOKUP_CACHE_SQL,
    lookups.geocode_from_cache: lookups.CACHED_COORDINATES_SQL,
    lookups.plan_pending_lookups: lookups.PENDING_LOOKUPS_SQL,
    lookups.propose_gazetteer_additions: lookups.PROPOSED_PLACES_SQL,
    lookups.compare_cache_with_gazetteer: lookups.CACHE_COMPARISON_SQL,
    lookups.lookup_usage_by_day: lookups.DAILY_USAGE_SQL,
    gazetteer.validate_gazetteer: gazetteer.PLACE_PROBLEMS_SQL,
    gazetteer.check_places_against_areas: gazetteer.PLACES_IN_AREAS_SQL,
    gazetteer.cluster_duplicate_places: gazetteer.DUPLICATE_PLACES_SQL,
    gazetteer.merge_gazetteer_changes: gazetteer.MERGED_GAZETTEER_SQL,
    gazetteer.gazetteer_history: gazetteer.PLACE_HISTORY_SQL,
    gazetteer.geocode_as_of_submission: gazetteer.MATCHES_AS_OF_SQL,
    gazetteer.regeocode_after_changes: gazetteer.CHANGED_RESULTS_SQL,
    gazetteer.resolve_merged_places: gazetteer.RESOLVED_MERGES_SQL,
    members.load_members: members.MEMBER_STATUS_SQL,
    members.load_member_addresses: members.MEMBER_POSITIONS_SQL,
    members.export_members_csv: members.MEMBERS_CSV_SQL,
    members.username_collisions: members.SHARED_USERNAMES_SQL,
    members.assign_unique_usernames: members.UNIQUE_USERNAMES_SQL,
    members.member_households: members.HOUSEHOLDS_SQL,
    members.member_moves: members.MOVES_SQL,
    members.member_density_grid: members.DENSITY_GRID_SQL,
    members.count_members_nearby: members.NEARBY_MEMBERS_SQL,
    members.member_density_clusters: members.DENSITY_CLUSTERS_SQL,
    reports.match_rate_by_area: reports.MATCH_RATES_SQL,
    reports.top_unmatched_streets: reports.MOST_MISSED_STREETS_SQL,
    reports.profile_address_fields: reports.FIELD_PROFILE_SQL,
    reports.sample_records_for_review: reports.REVIEW_SAMPLE_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Yield futures for the Spark and DuckDB results of each selected case. Cases run concurrently to save time."""
    query_args = {
        "sample": (spark, data_dir("sf0.001")),
        "awkward": (spark.newSession(), awkward_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_case(query, tables: str):
        return query(*query_args[tables]).toArrow(), run_sql(
            SQL_BY_QUERY[query], query_args[tables][1]
        )

    with settings(query_args["awkward"][0], CLUSTER_LIKE_CONF), ThreadPoolExecutor(
        5
    ) as thread_pool:
        yield {
            (case["query"], case["tables"]): thread_pool.submit(run_case, **case)
            for case in cases
        }
        thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query, tables):
    actual, expected = results[query, tables].result()
    assert expected.num_rows > 0 or tables == "sample"
    assert_tables_equal(actual, expected)
