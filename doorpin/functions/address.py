"""Address formatting, match key normalization and street line parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_replace,
    split,
    trim,
    upper,
)

from doorpin.functions.text import ASCII_SPACE_CLASS, or_empty
from doorpin.schemas import LOCATION_FIELDS

# Street suffixes and their postal abbreviations. Each abbreviation must be a subsequence of its long form.
SUFFIXES = {
    "STREET": "ST",
    "ROAD": "RD",
    "DRIVE": "DR",
    "AVENUE": "AVE",
    "CIRCLE": "CIR",
    "LANE": "LN",
    "GARDENS": "GDNS",
}
UNIT_DESIGNATORS = ("APT", "UNIT", "SUITE", "#")
STREET_COMPONENTS = ("house_number", "street_name", "suffix", "unit")


def _build_abbreviation_pattern(long_form: str, abbreviation: str) -> str:
    """Build a regex for ``long_form`` whose capture groups concatenate to ``abbreviation``, e.g. ``(R)OA(D)``."""
    pattern, remaining = "", abbreviation
    for letter in long_form:
        if remaining.startswith(letter):
            pattern = f"{pattern}({letter})"
            remaining = remaining[1:]
        else:
            pattern += letter
    if remaining:
        raise ValueError(
            f"{abbreviation} cannot be made by dropping letters from {long_form}"
        )
    return pattern.replace(")(", "")


# Normalization is the most expensive step in most jobs, so it runs as a single regex pass. The pattern matches
# separators followed by a long-form suffix, or any separator run other than a single space. Capture groups for
# unmatched suffixes are empty. The lookahead is only an optimization that rejects most words early.
_SEPARATORS = f"{ASCII_SPACE_CLASS},."
_LONG_FORMS = "|".join(
    _build_abbreviation_pattern(long_form, abbr) for long_form, abbr in SUFFIXES.items()
)
_LONG_FORM_START = "".join(f"[{''.join(letters)}]" for letters in zip(*SUFFIXES))
_NORMALIZE_PATTERN = (
    f"[{_SEPARATORS}](?:[{_SEPARATORS}]*(?={_LONG_FORM_START})(?:{_LONG_FORMS})(?![^{_SEPARATORS}])"
    f"|[{_SEPARATORS}]+|(?<! ))"
)
_NORMALIZE_REPLACEMENT = " " + "".join(
    f"${group + 1}" for group in range(_LONG_FORMS.count("("))
)

_STREET_LINE_PATTERN = (
    r"(?s)^(?:([0-9]{1,9}[A-Z]?) )?+"
    r"(.+?)"
    rf"(?: ({'|'.join(SUFFIXES.values())}))?"
    rf"(?: (?:(?:{'|'.join(UNIT_DESIGNATORS)}) |#)([^ ]+))?\z"
)


def format_location(
    address1: Column | str = "address1",
    city: Column | str = "city",
    state: Column | str = "state",
    zip_code: Column | str = "zip",
    country: Column | str = "country",
) -> Column:
    """Format an address for a lookup service as ``<address1>, <city> <state> <zip> <country>``, without trimming."""
    locality = concat_ws(" ", *map(or_empty, (city, state, zip_code, country)))
    return concat_ws(", ", or_empty(address1), locality)


def match_key(text: Column | str) -> Column:
    """Normalize text into a join key shared by its spelling variants. Null becomes an empty string.

    Uppercases the text, collapses each run of ASCII whitespace, commas and periods into one space,
    trims both ends and abbreviates whole-word occurrences of ``SUFFIXES``.
    Accents and other punctuation are preserved.
    """
    return trim(
        regexp_replace(
            upper(concat_ws(" ", lit(""), text)),
            _NORMALIZE_PATTERN,
            _NORMALIZE_REPLACEMENT,
        )
    )


def padded_match_keys(*texts: Column | str) -> Column:
    """Compute an array of each input's ``match_key`` in one regex pass, with a space before and after each word."""
    # The inputs are uppercased, so a lowercase letter is a safe delimiter.
    delimited = concat(
        lit(" "), concat_ws(" x ", *(upper(or_empty(text)) for text in texts)), lit(" ")
    )
    return split(
        regexp_replace(delimited, _NORMALIZE_PATTERN, _NORMALIZE_REPLACEMENT), "x"
    )


def address_key() -> Column:
    """Build the match key from a row's location fields."""
    return match_key(concat_ws(" ", *LOCATION_FIELDS))


def parse_street_components(address1: Column | str) -> Column:
    """Normalize a street line and parse it into an array of the four ``STREET_COMPONENTS``.

    Missing components are empty strings. The house number, unit and suffix are each extracted only if at least
    one word remains for the street name.
    """
    delimited = regexp_replace(match_key(address1), _STREET_LINE_PATTERN, "$1,$2,$3,$4")
    return F.slice(split(concat(delimited, lit(",,,")), ","), 1, len(STREET_COMPONENTS))
