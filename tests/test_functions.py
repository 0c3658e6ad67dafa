"""Tests for column expressions, using hand-picked cases and generated inputs checked against plain Python.

All test strings are synthetic, including the dirty and malformed ones.
"""

import csv
import io
import itertools
import math
import random
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from doorpin.functions.address import (
    format_location,
    match_key,
    padded_match_keys,
    parse_street_components,
)
from doorpin.functions.csv_text import ends_in_quotes, join_fields, split_fields
from doorpin.functions.geo import distance_m, is_valid_coordinate
from doorpin.functions.members import sample_index, email, is_email, username
from doorpin.functions.text import shape, strip_line
from doorpin.functions.times import utc_date
from doorpin.plans.lookups import parse_responses
from tests import brute_force
from tests.support import create_df

TEXT_COLUMN = "text"


def evaluate_expression(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_df(spark, f"text {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def assert_evaluates_to(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def generate_dirty_strings() -> list[str | None]:
    fragments = [
        *brute_force.ABBREVIATIONS,
        "road",
        "Lane",
        "st",
        "x",
        "ß",
        "é",
        "$1",
        "\\",
        "\xa0",
        "\x1c",
        "\x85",
        *"   \t\n\r\x0b\x0c,.",
    ]
    rng = random.Random(0)
    return [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(5000)),
    ]


def test_match_key_follows_normalization_rules(spark):
    texts = generate_dirty_strings()
    assert evaluate_expression(spark, match_key(TEXT_COLUMN), texts) == list(
        map(brute_force.clean, texts)
    )


def test_match_key_is_idempotent(spark):
    assert all(
        evaluate_expression(
            spark,
            match_key(match_key(TEXT_COLUMN)) == match_key(TEXT_COLUMN),
            generate_dirty_strings(),
        )
    )


def test_padded_match_keys_normalizes_each_input_independently(spark):
    texts = generate_dirty_strings()
    padded_keys = [f" {key} " if key else " " for key in map(brute_force.clean, texts)]
    assert evaluate_expression(
        spark, padded_match_keys(TEXT_COLUMN, lit(""), TEXT_COLUMN), texts
    ) == [[key, " ", key] for key in padded_keys]


def test_format_location_preserves_whitespace_and_treats_null_as_empty(spark):
    rows = [(" 11 Elm Street", "Aldby", "Qa", "01001", "VLD"), (None,) * 5]
    locations_df = create_df(
        spark,
        "address1 string, city string, state string, zip string, country string",
        rows,
    ).select(format_location())
    assert [row[0] for row in locations_df.collect()] == [
        " 11 Elm Street, Aldby Qa 01001 VLD",
        ",    ",
    ]


def test_parse_street_components(spark):
    cases = {
        "12b Old Mill Road, Apt. 4": ["12B", "OLD MILL", "RD", "4"],
        "12 Elm # 4": ["12", "ELM", "", "4"],
        "Elm St #4": ["", "ELM", "ST", "4"],
        "1 Elm Apt #4": ["1", "ELM", "", "#4"],
        "1 Elm Suite Lane": ["1", "ELM", "", "LN"],
        "1 Lane Lane": ["1", "LN", "LN", ""],
        "1 Street": ["1", "ST", "", ""],
        "1 Apt 4": ["1", "APT 4", "", ""],
        "1 Elm #": ["1", "ELM #", "", ""],
        "12": ["", "12", "", ""],
        "1234567890 Elm": ["", "1234567890 ELM", "", ""],
        "12AB El m": ["", "12AB EL M", "", ""],
        " .": ["", "", "", ""],
        None: ["", "", "", ""],
    }
    assert_evaluates_to(spark, parse_street_components(TEXT_COLUMN), cases)


def test_split_fields_matches_python_csv_reader(spark):
    lines = generate_all_strings('",a', 7) + generate_all_strings('", \\ ', 4)
    assert evaluate_expression(spark, split_fields(col(TEXT_COLUMN)), lines) == [
        next(csv.reader([line])) for line in lines
    ]


@pytest.mark.parametrize("starts_in_quotes", [False, True])
def test_ends_in_quotes_matches_python_csv_reader(spark, starts_in_quotes):
    lines = ["", *generate_all_strings('",a', 7)]
    preceding_lines = ['"'] * starts_in_quotes
    expected = [
        brute_force.parse_csv_records([*preceding_lines, line, "end"])[-1][2] != ["end"]
        for line in lines
    ]
    assert (
        evaluate_expression(
            spark, ends_in_quotes(col(TEXT_COLUMN), starts_in_quotes), lines
        )
        == expected
    )


def test_very_long_strings_are_parsed_without_truncation(spark):
    value = 'a road,"' * 200_000
    line = '"' + value.replace('"', '""') + '",' + "b," * 100_000 + '"open'
    assert evaluate_expression(spark, split_fields(col(TEXT_COLUMN)), [line]) == [
        [value, *["b"] * 100_000, "open"]
    ]
    assert evaluate_expression(
        spark, ends_in_quotes(col(TEXT_COLUMN), False), [line]
    ) == [True]
    long_address = f"7 {'a road ' * 100_000}{' .' * 100_000}lane"
    assert evaluate_expression(
        spark, parse_street_components(TEXT_COLUMN), [long_address]
    ) == [["7", " ".join(["A RD"] * 100_000), "LN", ""]]


def test_join_fields_matches_python_csv_writer(spark):
    values = [None, "", *generate_all_strings('", \\\r\na', 3)]
    expected = io.StringIO()
    csv.writer(expected).writerows([value, value] for value in values)
    assert (
        "".join(
            f"{record}\r\n"
            for record in evaluate_expression(
                spark, join_fields(TEXT_COLUMN, TEXT_COLUMN), values
            )
        )
        == expected.getvalue()
    )


def test_strip_line_removes_only_leading_and_trailing_ascii_whitespace(spark):
    assert_evaluates_to(
        spark,
        strip_line(TEXT_COLUMN),
        {" \t\x0b\x0cde la\tRue\r\n": "de la\tRue", "\xa0a\xa0": "\xa0a\xa0", None: ""},
    )


def test_shape(spark):
    assert_evaluates_to(
        spark,
        shape(TEXT_COLUMN),
        {"12B MAIN ST 01852": "nX w XX 99999", "ÖLM #1000": "XXX #9999", "": ""},
    )


def test_username_and_email_preserve_name_characters(spark):
    assert_evaluates_to(
        spark,
        email(username(TEXT_COLUMN, TEXT_COLUMN)),
        {"de la Rue": "dde la Rue@test.com", "𝒜'b": "𝒜𝒜'b@test.com", "": "@test.com"},
    )


def test_is_email(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "@b", "a@", "a@b@c", "a @b", "a@b\n"], False
    )
    assert_evaluates_to(
        spark, is_email(TEXT_COLUMN), {"a@b": True, "é\xa0@,": True} | invalid_cases
    )


def test_sample_index_follows_documented_formula(spark):
    assert [
        row[0]
        for row in spark.range(5).select(sample_index("id", 615, "first", 42)).collect()
    ] == [281, 431, 317, 100, 454]


@pytest.mark.parametrize("skip_first", [True, False])
def test_sample_index_is_uniform_and_independent_across_streams(spark, skip_first):
    samples_df = spark.range(20_000).select(
        *(sample_index("id", 6, stream, 1, skip_first) for stream in ("first", "last"))
    )
    counts = Counter(map(tuple, samples_df.collect()))
    assert set(counts) == set(itertools.product(range(skip_first, 6), repeat=2))
    expected = 20_000 / len(counts)
    assert all(
        abs(count - expected) < 5 * math.sqrt(expected) for count in counts.values()
    )


def test_is_valid_coordinate(spark):
    values = [90.0, -90.0, 90.001, math.nan, math.inf, None]
    assert evaluate_expression(
        spark, is_valid_coordinate(TEXT_COLUMN, lit(-180.0)), values, "double"
    ) == [True, True, False, False, False, False]


def test_distance_m(spark):
    rows = [
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
        (1.0, 2.0, 1.0, 2.0),
        (None, 2.0, 1.0, 2.0),
    ]
    result_rows = (
        create_df(spark, "a double, b double, c double, d double", rows)
        .select(distance_m("a", "b", "c", "d"))
        .collect()
    )
    assert [row[0] for row in result_rows] == pytest.approx(
        [6_371_000 * math.pi / 180, 6_371_000 * math.pi, 0, None]
    )


def test_utc_date_ignores_session_time_zone(cluster_like):
    timestamps = [
        datetime(2025, 5, 18, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert evaluate_expression(
        cluster_like, utc_date(TEXT_COLUMN), timestamps, "timestamp"
    ) == [date(2025, 5, 18), date(1969, 12, 31)]


def test_parse_responses_classifies_outcomes(spark):
    # Synthetic responses, most of them deliberately invalid.
    template = (
        '{"status":"ok","results":[{"place":"\\u00c9lm","point":{"lat":%s,"lng":-43}}]}'
    )
    cases = {
        template % "4.12e1": ("resolved", "Élm", 41.2, -43.0),
        template % '1,"more":1,"more":2,"lat":41.2': ("resolved", "Élm", 41.2, -43.0),
        template % '1,"lat":"41.2"': ("no_point", None, None, None),
        '{"status":"ok","status":7}': ("malformed", None, None, None),
        template % "90.5": ("no_point", None, None, None),
        template % '"41.2"': ("no_point", None, None, None),
        template % "1]": ("malformed", None, None, None),
        template % "4'": ("malformed", None, None, None),
        template % "NaN": ("malformed", None, None, None),
        template % "1" + "]": ("malformed", None, None, None),
        template % "1" + ",{}": ("malformed", None, None, None),
        (template % "1").replace("ok", "denied"): ("refused", None, None, None),
        '{"status":"ok","results":{"point":{"lat":1,"lng":1}}}': (
            "no_point",
            None,
            None,
            None,
        ),
        ' {"results":7,"status":"not_found"}\n': ("not_found", None, None, None),
        "{'status':'ok'}": ("malformed", None, None, None),
        '{"status":null}': ("malformed", None, None, None),
        None: ("timeout", None, None, None),
    }
    parsed_df = parse_responses(
        create_df(spark, "lookup_responses", [{"body": body} for body in cases])
    )
    assert (
        dict(
            zip(
                cases,
                map(
                    tuple, parsed_df.select("outcome", "place", "lat", "lng").collect()
                ),
            )
        )
        == cases
    )
