"""Test secret detection and redaction. All keys and passwords in this file are fake."""

import random
import re
import statistics
import string

import pytest
from pyspark.sql.functions import concat, lit, size

from doorpin.llm import randomness
from doorpin.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import create_documents_df, generate_text
from tests.support import tuples

HEX, ACCESS = "00ff" * 6, "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "".join(
    random.Random(1).choices(string.ascii_letters + string.digits, k=32)
)
NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNS2",
    "test_parse_utf8_and_utf16_input_v2",
    "usr/local/lib/python3/site-packages",
    "Donaudampfschifffahrtsgesellschaft",
    "2025-05-05T120000-backup-0001",
    "4111111111111111000000000",
    "AAAAAAAAAAAAAAAAAAAAAAAAAAAAAQ2",
    "a1" * 20,
    string.digits + string.ascii_uppercase + string.ascii_lowercase,
]


def scan_texts(spark, texts) -> list[list[tuple]]:
    secrets_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", find_secrets("text")
    )
    return [[span[:3] for span in spans] for _, spans in tuples(secrets_df)]


def test_detects_expected_spans(spark):
    padding = generate_text(1, 200_000)
    cases = {
        f"é🏠 API_Key\" : '{HEX}'": [("assign", 3, 39), ("hex", 15, 39)],
        f"x{ACCESS} {ACCESS[:-1]} {HEX[:-1]}": [("access", 1, 21)],
        "token=abcde passwd=abcdef": [("assign", 12, 25)],
        "token=token: abcdefgh": [],
        "paſſword=abcdefgh to\u212aen=abcdefgh secret\t=abcdefgh": [],
        f"use {FAKE_SECRET}== or {FAKE_SECRET}": [
            ("random", 4, 38),
            ("random", 42, 74),
        ],
        f"secret={FAKE_SECRET}": [("assign", 0, 39)],
        f"{padding} {HEX}": [("hex", len(padding) + 1, len(padding) + 25)],
        "": [],
        None: [],
    }
    assert scan_texts(spark, cases) == list(cases.values())
    assert scan_texts(spark, []) == []


def test_detects_and_redacts_keys_in_urls_and_paths(spark):
    # These URLs, paths and keys are fake.
    templates = [
        "example.com/my-team/hooks/{}",
        "/srv/my_app/keys/{}/latest",
        "example.com/services/internal/alerts/{} x",
    ]
    keys = [
        FAKE_SECRET,
        f"{FAKE_SECRET[:10]}-{FAKE_SECRET[10:22]}_{FAKE_SECRET[22:]}",
        f"{FAKE_SECRET[:5]}/{FAKE_SECRET[5:27]}+{FAKE_SECRET[27:]}",
    ]
    cases = [(template, key) for template in templates for key in keys]
    texts = [template.format(key) for template, key in cases]
    assert scan_texts(spark, texts) == [
        [("random", template.index("{"), template.index("{") + len(key))]
        for template, key in cases
    ]
    redacted_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", redact_secrets("text")
    )
    assert [text for _, text in tuples(redacted_df)] == [
        template.format("[REDACTED]") for template, _ in cases
    ]
    assert "random" not in {
        span[0]
        for spans in scan_texts(spark, map(templates[0].format, NON_SECRET_STRINGS))
        for span in spans
    }
    assert scan_texts(spark, [templates[0].format(HEX)]) == [[("hex", 26, 50)]]


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        "Token",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "é",
        "AKIA",
        "A1" * 8,
        "abc123",
        "0f" * 9,
        ".",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    for text, spans in zip(texts, scan_texts(spark, texts), strict=True):
        matches = [
            (kind, *m.span())
            for kind, pattern, min_length in patterns
            for m in re.finditer(pattern, text)
            if len(m[1]) >= min_length
        ]
        assert [span for span in spans if span[0] != "random"] == sorted(
            matches, key=lambda span: span[1]
        )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_statistics_are_calibrated_and_random_keys_are_detected(encoding):
    char_classes = randomness.ENCODINGS[encoding]
    rng = random.Random(encoding)
    alphabet = "".join(char_classes)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(2000)]
    mean_chi_squared = statistics.mean(
        randomness.chi_squared(key, alphabet) for key in keys
    )
    assert mean_chi_squared == pytest.approx(len(alphabet) - 1, rel=0.03)
    for scores in zip(
        *(
            (
                randomness.runs_score(key, char_classes),
                randomness.serial_correlation_score(key, alphabet),
            )
            for key in keys
        )
    ):
        assert abs(statistics.mean(scores)) < 0.1 and statistics.stdev(
            scores
        ) == pytest.approx(1, abs=0.07)
    assert (
        statistics.mean(bool(randomness.discover_keys({key}, 0.05)) for key in keys)
        > 0.97
    )


def test_false_discovery_rate_is_controlled():
    assert [
        token for token in NON_SECRET_STRINGS if randomness.discover_keys({token}, 0.05)
    ] == []
    rng = random.Random(3)
    parts = "get set user name file list index value error table row count max http json url id v2 64 buffer".split()
    false_positives = total_discoveries = 0
    for _ in range(300):
        identifiers = {
            "".join(map(str.title, rng.choices(parts, k=7))) for _ in range(30)
        }
        discovered = randomness.discover_keys(
            identifiers | {"".join(rng.choices(NON_SECRET_STRINGS[-1], k=28))}, 0.05
        )
        false_positives = false_positives + len(discovered & identifiers)
        total_discoveries = total_discoveries + len(discovered)
    assert (
        false_positives <= 0.05 * total_discoveries
        and total_discoveries - false_positives > 0.8 * 300
    )


def test_p_value_decreases_with_token_length():
    p_values = [
        randomness.evaluate_randomness(FAKE_SECRET[:length]).p_if_written
        for length in (8, 16, 32)
    ]
    assert p_values == sorted(p_values, reverse=True)
    assert randomness.discover_keys({FAKE_SECRET[:12]}, 0.05) == set()


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    rows = [
        (1, f"é token = '{HEX}', {FAKE_SECRET}\n{ACCESS}"),
        (2, "nothing here"),
        (None, None),
        (None, None),
    ]
    redacted_df = create_documents_df(spark, rows).withColumn(
        "text", redact_secrets("text")
    )
    assert tuples(redacted_df, "doc_id", "text") == [
        (1, "é token = '[REDACTED]', [REDACTED]\n[REDACTED]"),
        (2, "nothing here"),
        (None, ""),
        (None, ""),
    ]
    assert redacted_df.filter(size(find_secrets("text")) > 0).isEmpty()


def test_scan_handles_invalid_utf8(spark):
    invalid_utf8_df = spark.range(1).select(
        concat(lit(b"\xff ").cast("string"), lit(HEX)).alias("text")
    )
    assert (
        invalid_utf8_df.select(redact_secrets("text")).first()[0] == "\ufffd [REDACTED]"
    )
