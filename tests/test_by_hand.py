"""Tests with hand-computed results for the ties, nulls and boundaries of each rule. All data is synthetic."""

import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import hour

from doorpin.plans import (
    gazetteer_changes,
    gazetteer_quality,
    generation,
    lookups,
    members,
    reports,
    reviews,
    tolerant,
)
from doorpin.plans.address_files import match_lines, build_file_report
from doorpin.plans.geocoding import build_index, matched
from doorpin.plans.member_geography import build_density_grid
from doorpin.plans.streets import derive_segments
from tests.support import timestamp_at, create_df, tuples

TOWN = {"city": "Aldby", "state": "QA", "zip": "01001", "country": "VLD"}
DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def place(place_id, address1, lat=1.0, lng=1.0, **fields) -> dict:
    return (
        TOWN
        | {"place_id": place_id, "address1": address1, "lat": lat, "lng": lng}
        | fields
    )


def record(record_id, address1, **fields) -> dict:
    return (
        TOWN
        | {"record_id": record_id, "address1": address1, "submitted_at": timestamp_at()}
        | fields
    )


def make_change(
    change_id, place_id, change_kind, hours, address1="1 Elm St", lat=1.0
) -> dict:
    return place(
        place_id,
        address1,
        lat,
        change_id=change_id,
        change_kind=change_kind,
        changed_at=timestamp_at(hours=hours),
    )


def make_member(
    member_id, username, first_name=None, last_name=None, email="a@b"
) -> dict:
    return dict(
        member_id=member_id,
        username=username,
        first_name=first_name,
        last_name=last_name,
        email=email,
    )


def make_request(request_id, address1, lat_or_status, **fields) -> dict:
    """Build a ``lookup_responses`` row. ``lat_or_status`` is a latitude, or a status other than ok."""
    ok_response = {
        "status": "ok",
        "results": [{"point": {"lat": lat_or_status, "lng": 1}}],
    }
    response = (
        {"status": lat_or_status} if isinstance(lat_or_status, str) else ok_response
    )
    request = {
        "request_id": request_id,
        "caller_id": 1,
        "requested_at": timestamp_at(),
        "body": json.dumps(response),
    }
    return request | {"location_text": f"{address1}, Aldby QA 01001 VLD"} | fields


def make_segment(
    segment_id, number_range, lats, street="Elm Street", zip_code="01001"
) -> tuple:
    return segment_id, street, zip_code, *number_range, lats[0], 1.0, lats[1], 1.0


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def tables(spark):
    """Return a factory that builds one DataFrame per ``table_name=rows`` argument, in argument order."""
    return lambda **rows_by_table: [
        create_df(spark, name, rows).coalesce(1) for name, rows in rows_by_table.items()
    ]


def test_repair_report_lists_repaired_address_fields(tables):
    records = [
        record(1, "1 Elm St", zip=" 1001 "),
        record(2, "1 Elm St", zip="01001-2345", city=None, state="", address2="ALDBY "),
        record(3, "1 Elm St", zip="010012345", city="Other", address2="Aldby"),
        record(4, "1 Elm St", zip="11", country=None),
        record(5, "1 Elm St", zip="101"),
        record(6, "1 Elm St", city=""),
    ]
    areas = [("01001", "Aldby", "QA", "VLD")]
    report = tolerant.build_repair_report(
        *tables(
            address_records=records,
            postal_areas=areas,
            gazetteer=[place(1, "1 Elm St")],
        )
    )
    assert tuples(report) == [
        (1, "", "Aldby", "QA", "01001", "VLD", False, True),
        (2, "", "Aldby", "QA", "01001", "VLD", False, True),
        (3, "Aldby", "Other", "QA", "01001", "VLD", False, False),
        (4, "", "Aldby", "QA", "11", "", False, False),
        (5, "", "Aldby", "QA", "00101", "VLD", False, False),
        (6, "", "Aldby", "QA", "01001", "VLD", True, True),
    ]


def test_missing_suffix_is_inferred_only_when_unambiguous(tables):
    places = [
        place(9, "1 Elm St", 9.0),
        place(4, "1 Elm Street", 4.0),
        place(3, "1 Elm Rd", None),
    ]
    places += [place(5, "2 Elm St"), place(6, "2 Elm Rd"), place(7, "3 Elm St", zip="")]
    records = [
        record(1, "1 elm"),
        record(2, "2 Elm"),
        record(3, "3 Elm", zip=""),
        record(4, "1 Elm Ave"),
    ]
    result = tolerant.match_missing_suffix(
        *tables(address_records=records, gazetteer=places)
    )
    assert tuples(result) == [(1, 1, "ST", 4, 4.0, 1.0), (2, 2, None, None, None, None)]


def test_interpolation_includes_endpoints_and_uses_lowest_valid_segment_id(tables):
    segments = [
        make_segment(1, (0, 99), (91.0, 0.0)),
        make_segment(2, (20, 10), (2.0, 1.0)),
        make_segment(3, (20, 30), (5.0, 6.0)),
    ]
    segments += [
        make_segment(4, (40, 40), (7.0, 8.0)),
        make_segment(5, (None, 99), (1.0, 2.0)),
    ]
    records = [
        record(number, f"{number}B Elm St") for number in (9, 10, 12, 20, 30, 31, 40)
    ]
    result = tolerant.interpolate_unmatched(
        *tables(address_records=records, gazetteer=[], street_segments=segments)
    )
    assert tuples(result.drop("lng")) == approx_rows(
        (10, 2, 1.0), (12, 2, 1.2), (20, 2, 2.0), (30, 3, 6.0), (40, 4, 7.5)
    )


def test_fallback_levels_and_error_by_level(tables):
    places = [
        place(1, "1 Elm St", 1.0),
        place(2, "1 Elms", 2.0),
        place(4, "3 Elk St", 4.0),
        place(3, "3 Elf St", 9.0),
    ]
    streets = ["1 Elm St", "1 Elm", "3 Elm St", "5 Elm St", "3 Xyz St"]
    rows = [
        *map(record, range(5), streets),
        record(5, "1 Elm St", zip=" "),
        record(6, "1 Elms"),
        record(7, "3 Elk St"),
    ]
    log = [
        make_request(1, "1 Elm St", 1 + 10 * DEGREES_PER_METRE),
        make_request(2, "1 Elms", 2 + 30 * DEGREES_PER_METRE),
        make_request(3, "1 Elm", "not_found"),
    ]
    records, gazetteer, segments, log = tables(
        address_records=rows,
        gazetteer=places,
        street_segments=[make_segment(1, (1, 9), (10.0, 20.0))],
        lookup_responses=log,
    )
    geocoded = tolerant.geocode_best_effort(records, gazetteer, segments)
    assert [row[1:3] for row in tuples(geocoded)[:6]] == [
        ("exact", 1.0),
        ("suffix", 1.0),
        ("spelling", 9.0),
        ("interpolated", 15.0),
        ("zip", 3.0),
        ("none", None),
    ]
    errors = tuples(
        lookups.compute_error_by_level(
            geocoded, records, lookups.build_lookup_cache(log)
        )
    )
    uncompared_levels = [
        (level, 1, 0, None, None)
        for level in ("interpolated", "none", "spelling", "suffix", "zip")
    ]
    assert errors == approx_rows(("exact", 3, 2, 30, 20)) + uncompared_levels


def test_place_is_misplaced_only_if_all_matching_segments_exceed_max_distance(tables):
    segments = [
        make_segment(1, (1, 9), (1.0, 1.0)),
        make_segment(2, (2, 3), (2.0, 2.0)),
        make_segment(3, (3, 2), (2.0, 2.0)),
    ]
    places = [
        place(1, "1 Elm St", 1 + 249 * DEGREES_PER_METRE),
        place(2, "2 Elm St", 2 + 249 * DEGREES_PER_METRE),
    ]
    places += [
        place(3, "3 Elm St", 2 + 251 * DEGREES_PER_METRE),
        place(4, "4 Elm St", 2.0),
        place(5, "10 Elm St", 50.0),
    ]
    result = tolerant.misplaced_places(
        *tables(gazetteer=places, street_segments=segments)
    )
    assert tuples(result) == approx_rows(
        (3, 2, 2.0, 1.0, 251), (4, 1, 1.0, 1.0, 1 / DEGREES_PER_METRE)
    )


def test_derived_segments_connect_median_points_and_skip_large_gaps(tables):
    offsets_by_number = {
        "2": [0, 10],
        "2A": [900],
        "5": [100, 300],
        "10": [1199],
        "11": [2200],
        "12": [2200],
    }
    houses = [
        (number, offset_m)
        for number, offsets_m in offsets_by_number.items()
        for offset_m in offsets_m
    ]
    places = [
        place(place_id, f"{number} Elm St", offset_m * DEGREES_PER_METRE)
        for place_id, (number, offset_m) in enumerate(houses)
    ]
    places += [
        place(20, "3 Elm St", 0.0, 0.0),
        place(21, "4 Elm St", zip=None),
        place(22, "4 Oak St"),
    ]
    gazetteer, records = tables(
        gazetteer=places, address_records=[record(1, "4 Elm St")]
    )
    segments = derive_segments(gazetteer)
    assert tuples(
        segments, "segment_id", "from_number", "to_number", "length_m"
    ) == approx_rows((1, 2, 5, 190), (2, 5, 10, 999), (3, 11, 12, 0))
    assert tuples(
        tolerant.interpolate_unmatched(records, gazetteer, segments)
    ) == approx_rows((1, 1, 410 / 3 * DEGREES_PER_METRE, 1.0))


def make_reviews(*pairs: tuple) -> list[tuple]:
    """Build ``match_reviews`` rows from (record_id, place_id, verdicts) tuples, where each verdict is T, F or ?."""
    rows = [
        (*pair, {"T": True, "F": False}.get(verdict))
        for *pair, verdicts in pairs
        for verdict in verdicts
    ]
    return [(review_id, *row) for review_id, row in enumerate(rows)]


def test_word_variants_require_majority_vote_and_exactly_one_differing_word(tables):
    streets = [
        "1 Elm Str",
        "2 Elm Str.",
        "1 elm str",
        "1 Elm Stret",
        "1 Elms Str",
        "1 Elm",
        "1 Elm Street",
    ]
    reviewed_pairs = [
        (0, 1, "TTF"),
        (1, 2, "T??"),
        (2, 1, "TT"),
        (3, 1, "TF"),
        (4, 1, "T"),
        (5, 1, "T"),
        (6, 1, "T"),
        (9, 1, "T"),
    ]
    inputs = tables(
        match_reviews=make_reviews(*reviewed_pairs),
        address_records=list(map(record, range(7), streets)),
        gazetteer=[place(1, "1 Elm St"), place(2, "2 Elm St")],
    )
    assert tuples(reviews.find_word_variants(*inputs)) == [("STR", "ST", 3, 2)]


def test_each_looser_rule_increases_recall(tables):
    streets = ["1 Elm St", "1 Elm", "1 Elk St", "1 Elf St", "7 Far Rd"]
    reviewed_pairs = [
        (0, 1, "TF"),
        (0, 2, "F"),
        (1, 1, "T"),
        (2, 1, "TTF"),
        (3, 1, "F?"),
        (4, 2, "T"),
        (4, 9, "T"),
        (9, 1, "T"),
    ]
    inputs = tables(
        match_reviews=make_reviews(*reviewed_pairs),
        address_records=list(map(record, range(5), streets)),
        gazetteer=[place(1, "1 Elm St"), place(2, "2 Elm St", None)],
    )
    assert tuples(reviews.evaluate_rules(*inputs)) == [
        ("exact", 0, 0, 3, None, 0.0),
        ("spelling", 2, 1, 1, 2 / 3, 2 / 3),
        ("suffix", 1, 0, 2, 1.0, 1 / 3),
    ]
    assert (
        tuples(
            reviews.evaluate_rules(inputs[0].limit(0), *inputs[1:]),
            "missed",
            "match_recall",
        )
        == [(0, None)] * 3
    )


def test_response_with_injected_end_marker_is_malformed(tables):
    bodies = [
        '{"status":"not_found"},{"status":"end of reply"}] <html>',
        '{"status":"not_found"}',
    ]
    (log,) = tables(
        lookup_responses=[
            make_request(request_id, "x", "", body=body)
            for request_id, body in enumerate(bodies)
        ]
    )
    assert tuples(lookups.parse_responses(log), "request_id", "outcome") == [
        (0, "malformed"),
        (1, "not_found"),
    ]


def test_gazetteer_takes_precedence_over_latest_cached_result(tables):
    log = [
        make_request(1, "1 Elm St", 5.0),
        make_request(3, "2 Elm St", 3.0),
        make_request(2, "2 Elm St", 2.0),
    ]
    log += [
        make_request(4, "2 Elm St", "denied"),
        make_request(6, "3 Elm St", 6.0),
        make_request(7, "4 Elm St", "over_limit"),
    ]
    log += [
        make_request(
            5, "3 Elm St", "not_found", requested_at=timestamp_at(microseconds=1)
        )
    ]
    records, gazetteer, log = tables(
        address_records=[
            record(number, f"{number} Elm Street") for number in range(1, 5)
        ],
        gazetteer=[place(1, "1 Elm St")],
        lookup_responses=log,
    )
    assert tuples(
        lookups.geocode_with_cache(
            records, gazetteer, lookups.build_lookup_cache(log)
        ).drop("lng")
    ) == [
        (1, "gazetteer", 1.0),
        (2, "cache", 3.0),
        (3, "known_miss", None),
        (4, "unknown", None),
    ]


def test_adding_proposed_places_matches_reported_record_counts(tables):
    rows = [
        record(1, "1 Elm St"),
        record(2, "2 Elm St"),
        record(3, "2 ELM STREET"),
        record(4, "2 Elm St", city=None),
    ]
    rows += [
        record(5, "3 Elm St"),
        record(6, "3 Elm St", city=""),
        record(7, "4 Elm St", zip="99999"),
        record(8, "5 Elm St"),
    ]
    log = [
        make_request(number, f"{number} Elm St", float(number)) for number in (1, 2, 3)
    ] + [make_request(5, "5 Elm St", "not_found")]
    log += [make_request(6, "", 6.0, location_text="3 Elm St QA 01001 VLD")]
    log += [make_request(7, "", 7.0, location_text="4 Elm St Aldby QA 99999 VLD")]
    records, gazetteer, areas, log = tables(
        address_records=rows,
        gazetteer=[place(40, "1 Elm St")],
        postal_areas=[("01001",)],
        lookup_responses=log,
    )
    proposed = lookups.propose_places(
        records, gazetteer, areas, lookups.build_lookup_cache(log)
    )
    assert tuples(proposed, "place_id", "address1", "lat", "records", "known_zip") == [
        (41, "3 Elm St", 6.0, 1, True),
        (42, "2 Elm St", 2.0, 3, True),
        (43, "3 Elm St", 3.0, 1, True),
        (44, "4 Elm St", 7.0, 1, False),
    ]
    newly_matched = matched(
        records, gazetteer.union(proposed.select(*gazetteer.columns))
    ).filter("place_id > 40")
    assert tuples(newly_matched.groupBy("place_id").count()) == tuples(
        proposed, "place_id", "records"
    )


def test_compares_cache_with_gazetteer(tables):
    log = [
        make_request(number, f"{number} Elm St", 1 + offset_m * DEGREES_PER_METRE)
        for number, offset_m in enumerate([0, 99, 101, 500, 7])
    ]
    log, gazetteer = tables(
        lookup_responses=[*log, make_request(5, "5 Elm St", "not_found")],
        gazetteer=[
            place(number, f"{number} Elm St", state=" qa.")
            for number in (0, 1, 2, 3, 5)
        ],
    )
    assert tuples(
        lookups.compare_with_gazetteer(lookups.build_lookup_cache(log), gazetteer)
    ) == [
        (False, "", 1, 1, 0, None, None),
        *approx_rows((True, "QA", 5, 4, 2, 100, 500)),
    ]


def test_usage_counts_avoidable_requests_and_rate_limit_violations(tables):
    log = [
        make_request(
            1,
            "1 Elm St",
            1.0,
            requested_at=timestamp_at(microseconds=-1),
            latency_ms=10,
        ),
        make_request(
            2, "2 Elm St", 1.0, requested_at=timestamp_at(microseconds=59_998)
        ),
        make_request(
            3, "3 Elm St", "not_found", requested_at=timestamp_at(microseconds=109_998)
        ),
        make_request(
            4, "3 Elm St", "denied", requested_at=timestamp_at(microseconds=109_998)
        ),
        make_request(
            5,
            "2 Elm St",
            1.0,
            requested_at=timestamp_at(microseconds=59_998),
            caller_id=2,
        ),
    ]
    assert tuples(
        lookups.summarize_daily_usage(*tables(lookup_responses=log + log[:2]))
    ) == [
        (1, date(2025, 5, 4), 1, 1, 0, 0, 0, 0),
        (1, date(2025, 5, 5), 3, 1, 1, 1, 0, 1),
        (2, date(2025, 5, 5), 1, 1, 0, 0, 1, 0),
    ]


def test_finds_gazetteer_quality_issues(tables):
    places = [
        place(1, "1 Elm St", 90.0, -180.0, zip=" 01001"),
        place(2, "1 Elm Street", city=None),
        place(3, " , ."),
    ]
    places += [
        place(4, "1 Elm St", 90.1),
        place(5, "5 Elm St", 0.0, 0.0, zip=None),
        place(6, "6 Elm St", 0.0, zip="1001"),
    ]
    places += [place(7, "7 Elm St", math.nan), place(8, "7 Elm St")]
    assert tuples(
        gazetteer_quality.find_quality_issues(
            *tables(gazetteer=places, postal_areas=[("01001",)])
        )
    ) == [
        (2, "shadowed"),
        (3, "no_street"),
        (4, "bad_coordinates"),
        (5, "unknown_zip"),
        (5, "zero_coordinates"),
        (6, "unknown_zip"),
        (7, "bad_coordinates"),
    ]


def test_places_are_assigned_to_containing_area_with_lowest_zip(tables):
    boundaries = {
        "01001": [(0, 0), (0, 4), (2, 4), (2, 2), (4, 2), (4, 0)],
        "02002": [(1, 1), (5, 1), (5, 5), (1, 5)],
        "00001": [(0, 0), (9, 0), (None, 9), (0, 9)],
        "00002": None,
    }
    areas = [
        {"zip": zip_code, "boundary": vertices}
        for zip_code, vertices in boundaries.items()
    ]
    places = [
        place(1, "", 1.5, 1.5, zip="01001 "),
        place(2, "", 3.0, 3.0),
        place(3, "", 0.5, 6.0, zip=None),
        place(4, "", None),
    ]
    assert tuples(
        gazetteer_quality.locate_in_areas(*tables(gazetteer=places, postal_areas=areas))
    ) == [
        (1, "01001", "01001", True),
        (2, "01001", "02002", False),
        (3, "", None, False),
    ]


def test_place_history_and_point_in_time_geocoding(tables):
    changes = [
        make_change(9, 1, "upsert", 1, lat=3.0),
        make_change(8, 1, "delete", 1),
        make_change(3, 1, "merge", 2),
    ]
    changes += [make_change(1, 1, "upsert", 4, lat=4.0)] * 2 + [
        make_change(4, 1, "UPSERT", 5),
        make_change(5, 2, "upsert", 3, lat=5.0),
    ]
    timestamps = [
        timestamp_at(hours=1, microseconds=-1),
        timestamp_at(hours=1),
        timestamp_at(hours=2),
        timestamp_at(hours=3),
        timestamp_at(hours=4),
    ]
    gazetteer, changes, records = tables(
        gazetteer=[place(1, "1 Elm St")],
        gazetteer_changes=changes,
        address_records=[
            record(record_id, "1 Elm St", submitted_at=timestamp)
            for record_id, timestamp in enumerate(timestamps)
        ],
    )
    history = gazetteer_changes.build_place_history(gazetteer, changes)
    assert tuples(
        history.select(
            "place_id", "version_no", "lat", hour("valid_from"), hour("valid_to")
        )
    ) == [
        (1, 1, 1.0, None, 1),
        (1, 2, 3.0, 1, 2),
        (1, 3, 4.0, 4, None),
        (2, 1, 5.0, 3, None),
    ]
    assert tuples(gazetteer_changes.geocode_as_of(records, history).drop("lng")) == [
        (0, 1, 1.0),
        (1, 1, 3.0),
        (2, None, None),
        (3, 2, 5.0),
        (4, 1, 4.0),
    ]


def test_file_report_accounts_for_every_line(tables):
    valid_line = "u,1 Elm St,,Aldby,QA,01001,VLD"
    files = {
        1: [valid_line, "", valid_line, " ", valid_line, ",,,,,,", valid_line],
        2: [valid_line],
        3: [""],
    }
    lines = [
        (file_id, 10 * idx, line)
        for file_id, file_lines in files.items()
        for idx, line in enumerate(file_lines)
    ]
    lines, gazetteer = tables(
        address_lines=lines[::-1], gazetteer=[place(1, "1 Elm St")]
    )
    assert tuples(build_file_report(match_lines(lines, build_index(gazetteer)))) == [
        (1, 7, 1, 1, 1, 4, 30, 2),
        (2, 1, 0, 0, 0, 1, None, 0),
        (3, 1, 1, 0, 0, 0, None, 0),
    ]


def test_first_pool_line_is_never_sampled(tables):
    names, addresses, gazetteer = tables(
        name_pool=[(7, "Ash"), (3, " Ash\t"), (8, "  "), (9, "ash"), (10, "ash")],
        address_pool=[
            (5, " 1 Elm St, , Aldby,QA,01001,VLD "),
            (4, "2 Elm St,,Aldby,QA,01001,VLD,,,"),
            (6, "a,b,c,d,e"),
        ],
        gazetteer=[place(1, "1 Elm St")],
    )
    assert tuples(generation.compute_name_weights(names)) == [
        ("", 8, 1, 1, 0.25),
        ("Ash", 3, 2, 1, 0.25),
        ("ash", 9, 2, 2, 0.5),
    ]
    assert tuples(generation.compute_name_weights(names.filter("idx = 7"))) == [
        ("Ash", 7, 1, 0, 0.0)
    ]
    assert tuples(
        generation.validate_pool(addresses, gazetteer).drop("state", "zip")
    ) == [
        (4, "2 Elm St", "", "Aldby", "VLD", False, None, "no_match"),
        (5, "1 Elm St", " ", " Aldby", "VLD", True, 1, None),
        (6, "a", "b", "c", "", True, None, "short_record"),
    ]


def test_finds_duplicate_usernames_and_generates_unique_ones(tables):
    roster, records = tables(
        member_roster=[
            make_member(5, "ao", "Al", "O'Né", email="broken"),
            make_member(3, "ao", "Ann", "o né 2"),
            make_member(9, "ao", "Al", "O'Né"),
            make_member(4, "AO", None, "Aoné"),
            make_member(1, "", None, None),
            make_member(2, "", "", "42"),
            make_member(6, "x", None, "X"),
            make_member(7, "x", "", "X"),
        ],
        address_records=[
            record(1, "", username="ao"),
            record(2, None, username="ao"),
            record(3, "", username="ao "),
        ],
    )
    assert tuples(members.find_duplicate_usernames(roster, records)) == [
        ("ao", 3, 2, 3, 2),
        ("x", 2, 1, 6, 0),
    ]
    expected_usernames = [
        "member",
        "member2",
        "aoné",
        "aoné2",
        "aoné3",
        "x",
        "x2",
        "aoné4",
    ]
    assert [row[1:] for row in tuples(members.generate_unique_usernames(roster))] == [
        (username, f"{username}@test.com") for username in expected_usernames
    ]


def test_households_moves_and_density_grid(tables):
    roster = [
        make_member(1, "a", last_name="Ash"),
        make_member(2, "b", last_name="ash"),
        make_member(3, "c"),
        make_member(4, "d"),
        make_member(5, "a"),
    ]
    records = [
        record(1, "1 Elm St", username="a", submitted_at=timestamp_at(hours=1)),
        record(2, "2 Elm St", username="a"),
        record(3, "2 ELM STREET", username="a"),
        record(4, "9 Far Rd", username="a", submitted_at=timestamp_at(hours=2)),
        record(6, "1 Elm St", username="b", address2=" aldby"),
        record(5, "2 Elm St", username="b"),
        record(7, "1 Elm St", username="c"),
        record(8, "2 Elm St", username="d", address2="Apt 1"),
        record(9, "2 Elm St", username="nobody", address2="Apt 1"),
    ]
    places = [place(1, "1 Elm St", 1.0, -0.01), place(2, "2 Elm St", 1.5, -0.01)]
    inputs = tables(member_roster=roster, address_records=records, gazetteer=places)
    assert tuples(members.find_households(*inputs)) == [(1, "", 3, 2, 1)]
    assert tuples(members.detect_moves(*inputs).drop("moved_at")) == approx_rows(
        (1, 1, 2, 1, 0.5 / DEGREES_PER_METRE), (6, 2, 2, 1, 0.5 / DEGREES_PER_METRE)
    )
    assert tuples(
        build_density_grid(members.get_member_positions(*inputs)).drop("mean_lng")
    ) == [
        (1, 1, -1, 4, 2, 1.125),
        (16, 16, -1, 3, 1, 1.0),
        (16, 24, -1, 1, 1, 1.5),
        (256, 256, -3, 3, 1, 1.0),
        (256, 384, -3, 1, 1, 1.5),
    ]


def test_match_rates_roll_up_from_zip_codes_to_states(tables):
    records = [
        record(1, "1 Elm St"),
        record(2, "1 Elm St", state=" qa."),
        record(3, "1 Elm St", zip=None),
        record(4, "", state=None),
    ]
    assert tuples(
        reports.compute_match_rates(
            *tables(address_records=records, gazetteer=[place(1, "1 Elm St")])
        )
    ) == [
        ("all", "", "", 4, 2, 1, 0.5),
        ("state", "", "", 1, 0, 0, 0.0),
        ("state", "QA", "", 3, 2, 1, 2 / 3),
        ("zip", "", "01001", 1, 0, 0, 0.0),
        ("zip", "QA", "", 1, 0, 0, 0.0),
        ("zip", "QA", "01001", 2, 2, 1, 1.0),
    ]


def test_unmatched_streets_rank_by_record_count_then_zip_code_then_name(tables):
    streets = [
        "1 Yew Road",
        "1 yew rd",
        "2 Yew Rd",
        "1 Oak St",
        "1 Ash St",
        "1 Elm St",
        "Fir St",
        "Fir St",
    ]
    records = [
        *map(record, range(8), streets),
        record(8, "1 Zed St", zip="00001"),
        record(9, "1 Oak", state=None),
    ]
    inputs = tables(address_records=records, gazetteer=[place(1, "1 Elm St")])
    assert tuples(reports.rank_unmatched_streets(*inputs, per_state=3)) == [
        ("", 1, "01001", "OAK", 1, 1),
        ("QA", 1, "01001", "YEW RD", 3, 2),
        ("QA", 2, "00001", "ZED ST", 1, 1),
        ("QA", 3, "01001", "ASH ST", 1, 1),
    ]


def test_review_sample_caps_strata_at_twenty_and_is_deterministic_per_seed(tables):
    rows = [
        record(record_id, "1 Elm St" if record_id < 200 else "?")
        for record_id in range(220)
    ] + [record(220, "", state=None)]
    records, gazetteer = tables(address_records=rows, gazetteer=[place(1, "1 Elm St")])
    sample = tuples(reports.sample_for_review(records, gazetteer, seed=1))
    strata = [("", False, 1, 1), ("QA", False, 20, 20), ("QA", True, 20, 200)]
    assert [(*row[:3], row[4]) for row in sample] == [
        (state, is_matched, idx + 1, stratum_size)
        for state, is_matched, sample_size, stratum_size in strata
        for idx in range(sample_size)
    ]
    sampled_ids = {row[3] for row in sample}
    assert (
        len(sampled_ids) == 41
        and 4 <= sum(record_id < 100 for record_id in sampled_ids) <= 16
    )
    assert (
        tuples(reports.sample_for_review(records.repartition(5), gazetteer, seed=1))
        == sample
    )
    assert tuples(reports.sample_for_review(records, gazetteer, seed=2)) != sample
