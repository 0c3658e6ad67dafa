"""Detect and redact credentials, using regexes for known formats and randomness tests for the rest.

Each text is scanned independently, in a single pass with no shuffle. The false discovery rate is controlled per text,
so results do not depend on the rest of the corpus.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from doorpin.llm.randomness import discover_keys
from doorpin.llm.tasks import apply_text_kernel

_KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"

# Maps each known secret kind to a regex whose capture group is the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            _KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
RANDOM_KIND = "random"

_TOKEN_PATTERN = re.compile("([A-Za-z0-9+/_-]{20,})={0,2}")
_PLAIN_WORDS_PATTERN = re.compile("(?:^|[+/_-])(?:[a-z]{4,}(?:[+/_-]|$))+")
_SEGMENT_PATTERNS = [
    re.compile(f"([A-Za-z0-9{symbols}]{{20,}})={{0,2}}") for symbols in ("", "+/", "_-")
]
_SPAN_SCHEMA = "kind string, start bigint, end bigint, value_start bigint"
_SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string()}
        | dict.fromkeys(("start", "end", "value_start"), pa.int64())
    )
)


def find_secrets(text: Column | str, false_discovery_rate: float = 0.05) -> Column:
    """Scan the full text and return an array of secret spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    ``SECRET_PATTERNS`` are matched left to right without overlap within a kind, and secrets below the minimum length
    are dropped. A span covers the full match; the secret itself begins at ``value_start``, which for an assignment
    is after the name. Any other token of 20 or more characters flagged by the randomness tests has kind ``random``,
    as does a flagged segment of a token that is not itself a key, such as a path. Spans are sorted by start, with
    ties broken by kind in the order above. Null or empty text returns an empty array.
    """
    return apply_text_kernel(
        _scan_texts, f"array<struct<{_SPAN_SCHEMA}>>", text, false_discovery_rate
    )


def redact_secrets(
    text: Column | str, mask: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> Column:
    """Replace each secret detected by ``find_secrets`` with ``mask``. Null text becomes an empty string."""
    return apply_text_kernel(_redact_texts, "string", text, mask, false_discovery_rate)


def _may_contain_secrets(texts: pa.Array) -> pa.BooleanArray:
    """Flag texts containing a keyword or long token. This prefilter avoids converting most texts to Python strings."""
    return pc.match_substring_regex(texts, f"{_KEYWORDS}|{_TOKEN_PATTERN.pattern}")


def _scan_texts(texts: pa.Array, false_discovery_rate: float) -> pa.ListArray:
    spans_by_row = [[]] * len(texts)
    for row in np.flatnonzero(_may_contain_secrets(texts)):
        spans_by_row[row] = _find_secret_spans(texts[row].as_py(), false_discovery_rate)
    return pa.array(spans_by_row, _SPAN_LIST_TYPE)


def _redact_texts(texts: pa.Array, mask: str, false_discovery_rate: float) -> pa.Array:
    def redact(text: str) -> str:
        unredacted_parts, redacted_end = [], 0
        for start, end in sorted(
            (start, end)
            for *_, end, start in _find_secret_spans(text, false_discovery_rate)
        ):
            if start >= redacted_end:
                unredacted_parts.append(text[redacted_end:start])
            redacted_end = max(redacted_end, end)
        return mask.join([*unredacted_parts, text[redacted_end:]])

    is_candidate = _may_contain_secrets(texts)
    return pc.replace_with_mask(
        texts,
        is_candidate,
        pa.array(map(redact, texts.filter(is_candidate).to_pylist()), texts.type),
    )


def _find_secret_spans(
    text: str, false_discovery_rate: float
) -> list[tuple[str, int, int, int]]:
    spans = []
    is_pattern_match = np.zeros(len(text), bool)
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                spans.append((kind, *match.span(), match.start(1)))
                is_pattern_match[slice(*match.span(1))] = True

    tokens = list(_TOKEN_PATTERN.finditer(text))
    keys = discover_keys({token[1] for token in tokens}, false_discovery_rate)
    for token in tokens:
        if token[1] in keys and not is_pattern_match[slice(*token.span(1))].all():
            spans.append((RANDOM_KIND, *token.span(), token.start()))

    segments = [
        segment
        for token in tokens
        if token[1] not in keys
        for segment in _find_token_segments(token)
    ]
    if segments:
        keys = discover_keys(
            {token[1] for token in tokens} | {value for *_, value in segments},
            false_discovery_rate,
        )
        in_secret_segment = np.zeros(len(text), bool)
        for start, end, value in segments:
            if value in keys and not is_pattern_match[start : start + len(value)].all():
                in_secret_segment[start:end] = True
        span_bounds = np.flatnonzero(
            np.diff(in_secret_segment, prepend=False, append=False)
        )
        spans += [
            (RANDOM_KIND, start, end, start)
            for start, end in span_bounds.reshape(-1, 2).tolist()
        ]
    return sorted(spans, key=lambda span: span[1])


def _find_token_segments(token: re.Match) -> list[tuple[int, int, str]]:
    """Return the start, end and unpadded value of each long single-alphabet segment of a token, excluding plain words.

    A separator may be part of a key, so the token is split on all separators, on ``_-`` only, and on ``+/`` only.
    """
    masked_token = _PLAIN_WORDS_PATTERN.sub(lambda match: " " * len(match[0]), token[0])
    matches = (
        match
        for pattern in _SEGMENT_PATTERNS
        for match in pattern.finditer(masked_token)
        if match[1] != token[1]
    )
    return [
        (token.start() + match.start(), token.start() + match.end(), match[1])
        for match in matches
    ]
