"""Parse JSON responses from a remote lookup service.

Example response: ``{"status": "ok", "results": [{"place": "...", "point": {"lat": 41.2, "lng": -43.5}}]}``.
Responses are parsed as variants to preserve JSON types; ``from_json`` would coerce a numeric status to a string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    md5,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

_RESULT_SCHEMA = "struct<place: variant, point: struct<lat: variant, lng: variant>>"
_RESPONSES_SCHEMA = f"array<struct<status: variant, results: array<{_RESULT_SCHEMA}>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_response(body: Column | str) -> Column:
    """Parse a response body into a variant for ``get_response_string`` and ``get_response_number``.

    The parser stops after the first complete value, so the body is wrapped in an array and followed by a
    sentinel to detect trailing content. The sentinel is the body's own hash, which the body cannot contain.
    The parser also rejects duplicate keys, which JSON allows, so a rejected body with valid syntax is parsed
    again with only the last value of each relevant field.
    """
    wrapped = concat(lit("["), body, lit(',{"status":"'), md5(body), lit('"}]'))
    # Parsing into a struct tolerates syntax errors; parsing into a string does not.
    is_well_formed = from_json(
        wrapped, "array<string>", _STRICT_JSON_OPTIONS
    ).isNotNull()
    reserialized = when(
        is_well_formed,
        to_json(from_json(wrapped, _RESPONSES_SCHEMA, _STRICT_JSON_OPTIONS)),
    )
    return coalesce(try_parse_json(wrapped), try_parse_json(reserialized))


def is_valid_json(response: Column | str, body: Column | str) -> Column:
    """Check whether the body was exactly one JSON value."""
    return try_variant_get(response, "$[1].status", "string").eqNullSafe(md5(body))


def _type_at(response: Column | str, path: str) -> Column:
    return schema_of_variant(try_variant_get(response, f"$[0].{path}", "variant"))


def get_response_string(response: Column | str, path: str) -> Column:
    """Return the string at ``path``, or null if the value is missing or has another type."""
    return when(
        _type_at(response, path) == "STRING",
        try_variant_get(response, f"$[0].{path}", "string"),
    )


def get_response_number(response: Column | str, path: str) -> Column:
    """Return the number at ``path``, or null if the value is missing or has another type."""
    return when(
        ~_type_at(response, path).isin("STRING", "BOOLEAN"),
        try_variant_get(response, f"$[0].{path}", "double"),
    )
