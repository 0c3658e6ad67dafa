"""DuckDB SQL fragments shared by multiple queries.

They are implemented independently of the Spark expressions, with a different approach where possible, so that
the same bug is unlikely to appear in both.
"""


def clean_words(expr: str) -> str:
    """Return SQL that splits a string into a list of normalized tokens."""
    return rf"""list_transform(
        list_filter(regexp_split_to_array(upper(coalesce({expr}, '')), '[\t-\r ,.]'), lambda w: w <> ''),
        lambda w: CASE w WHEN 'STREET' THEN 'ST' WHEN 'ROAD' THEN 'RD' WHEN 'DRIVE' THEN 'DR' WHEN 'AVENUE' THEN 'AVE'
                         WHEN 'CIRCLE' THEN 'CIR' WHEN 'LANE' THEN 'LN' WHEN 'GARDENS' THEN 'GDNS' ELSE w END)"""


def clean(expr: str) -> str:
    """Return SQL that normalizes a string into a match key."""
    return f"coalesce(array_to_string({clean_words(expr)}, ' '), '')"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace."""
    return rf"regexp_replace(coalesce({expr}, ''), '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return (
        f"(DATE '1970-01-01' + CAST(floor(epoch_us({timestamp}) / 86400e6) AS INTEGER))"
    )


def distance_m(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between two table aliases with ``lat`` and ``lng``."""
    return f"""(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lng - {a}.lng) / 2), 2)))))"""


def within_distance(a: str, b: str, radius_m: int) -> str:
    """Return a join condition for points within ``radius_m``. The latitude prefilter is safe: a degree exceeds 100 km."""
    lat_delta = radius_m / 100_000
    return f"{b}.lat BETWEEN {a}.lat - {lat_delta} AND {a}.lat + {lat_delta} AND {distance_m(a, b)} <= {radius_m}"


def edit_distance(a: str, b: str) -> str:
    """Return SQL for edit distance in characters. DuckDB counts bytes, so each character is first mapped to one byte."""
    alphabet = f"list_sort(list_distinct(string_split({a} || {b}, '')))"
    encoded = (
        f"array_to_string(list_transform(string_split({expr}, ''), lambda c: chr(list_position({alphabet}, c))), '')"
        for expr in (a, b)
    )
    return f"IF(strlen({a} || {b}) = length({a} || {b}), levenshtein({a}, {b}), levenshtein({', '.join(encoded)}))"


def csv_record(*exprs: str) -> str:
    """Return SQL that serializes string expressions as one CSV record."""
    quoted = (
        rf"""CASE WHEN regexp_matches({expr}, '[,"\r\n]') THEN '"' || replace({expr}, '"', '""') || '"'
                  ELSE coalesce({expr}, '') END"""
        for expr in exprs
    )
    return " || ',' || ".join(quoted)


def with_csv_fields(relation: str, field_names: str) -> str:
    """Return a subquery that parses ``line`` into the comma-separated ``field_names`` and adds ``field_count``."""
    field_pattern = """,(?:"((?:[^"]|"")*)"?)?([^,]*)"""
    quoted, unquoted = (
        f"regexp_extract_all(',' || line, '{field_pattern}', {group})"
        for group in (1, 2)
    )
    columns = (
        f"""replace(coalesce(inside[{index}], ''), '""', '"') || coalesce(after[{index}], '') AS {name}"""
        for index, name in enumerate(field_names.split(", "), start=1)
    )
    return f"""(SELECT * EXCLUDE (inside, after), {", ".join(columns)}, CAST(len(after) AS INTEGER) AS field_count
        FROM (SELECT *, {quoted} AS inside, {unquoted} AS after FROM {relation}))"""


def with_street_pieces(relation: str) -> str:
    """Return a subquery that parses ``address1`` into ``house_number``, ``street_name``, ``suffix`` and ``unit``."""
    return f"""(SELECT * EXCLUDE (w, x, y, unit_words),
            nullif(array_to_string(IF(suffix IS NULL, y, y[:len(y) - 1]), ' '), '') AS street_name
        FROM (SELECT *, CASE WHEN len(y) > 1 AND y[-1] IN ('ST', 'RD', 'DR', 'AVE', 'CIR', 'LN', 'GDNS')
               THEN y[-1] END AS suffix
        FROM (SELECT *, CASE unit_words WHEN 2 THEN x[-1] WHEN 1 THEN substr(x[-1], 2) END AS unit,
               x[:len(x) - unit_words] AS y
        FROM (SELECT *, CASE WHEN len(x) > 2 AND x[-2] IN ('APT', 'UNIT', 'SUITE', '#') THEN 2
                             WHEN len(x) > 1 AND x[-1] LIKE '#_%' THEN 1 ELSE 0 END AS unit_words
        FROM (SELECT *, IF(house_number IS NULL, w, w[2:]) AS x
        FROM (SELECT *, CASE WHEN len(w) > 1 AND regexp_full_match(w[1], '[0-9]{{1,9}}[A-Z]?')
               THEN w[1] END AS house_number
        FROM (SELECT *, {clean_words("address1")} AS w FROM {relation})))))))"""


ADDRESS = "address1, address2, city, state, zip, country"
RECORD = f"username, {ADDRESS}"
RECORD_AS_TEXT = ", ".join(
    f"coalesce({field}, '') AS {field}" for field in RECORD.split(", ")
)
KEY = clean("concat_ws(' ', address1, city, state, zip, country)")
KEY_WITHOUT_CITY = clean("concat_ws(' ', address1, state, zip, country)")
USABLE = "abs(lat) <= 90 AND abs(lng) <= 180"
PLACES = f"(SELECT *, {KEY} AS match_key FROM gazetteer WHERE {USABLE})"


def explode_place_keys(places: str) -> str:
    """Return a subquery with one row per place and ``match_key``, for places with valid coordinates."""
    return f"""(SELECT * FROM (SELECT *, {KEY} AS match_key FROM {places} UNION SELECT *, {KEY_WITHOUT_CITY}
        FROM {places})
        WHERE {USABLE} AND match_key <> '')"""


def build_index(places: str) -> str:
    """Return a subquery with the lowest ``place_id`` and the candidate count for each match key."""
    return f"""(SELECT match_key, place_id, lat, lng, count(*) OVER (PARTITION BY match_key) AS candidates
        FROM {explode_place_keys(places)} QUALIFY place_id = min(place_id) OVER (PARTITION BY match_key))"""


def lookup_coordinates(relation: str, places: str = "gazetteer") -> str:
    """Return a subquery that adds ``match_key`` and left joins the place index on it."""
    return f"""(SELECT * EXCLUDE (candidates)
        FROM (SELECT *, {KEY} AS match_key FROM {relation}) LEFT JOIN {build_index(places)} USING (match_key))"""


def geocode_lines(relation: str, field_names: str) -> str:
    """Return a subquery that parses and geocodes CSV lines, reporting failures in ``error``."""
    is_complete = f"field_count >= {len(field_names.split(', '))}"
    match_columns = ", ".join(
        f"IF({is_complete}, {name}, NULL) AS {name}"
        for name in ("place_id", "lat", "lng")
    )
    return f"""(SELECT * REPLACE ({match_columns}),
            CASE WHEN NOT {is_complete} THEN 'short_record' WHEN place_id IS NULL THEN 'no_match' END AS error
        FROM {lookup_coordinates(with_csv_fields(relation, field_names))})"""


INDEX = build_index("gazetteer")
RECORDS = lookup_coordinates("address_records")
LINES = f"""(SELECT *, min(line_no) FILTER (error IS NOT NULL) OVER (PARTITION BY file_id) AS first_failure
    FROM {geocode_lines("(SELECT * FROM address_lines WHERE line <> '')", RECORD)})"""

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
REQUESTS = f"""(SELECT * REPLACE (IF(outcome = 'resolved', place, NULL) AS place,
                                  IF(outcome = 'resolved', lat, NULL) AS lat,
                                         IF(outcome = 'resolved', lng, NULL) AS lng)
    FROM (SELECT *, {clean("location_text")} AS match_key,
            CASE WHEN body IS NULL THEN 'timeout' WHEN status IS NULL THEN 'malformed'
                 WHEN status = 'not_found' THEN 'not_found' WHEN status <> 'ok' THEN 'refused'
                 WHEN {USABLE} THEN 'resolved' ELSE 'no_point' END AS outcome
    FROM (SELECT *, IF(json_type(reply, '$.status') = 'VARCHAR', reply ->> '$.status', NULL) AS status,
            IF(json_type(reply, '$.results[0].place') = 'VARCHAR', reply ->> '$.results[0].place', NULL) AS place,
            IF(json_type(reply, '$.results[0].point.lat') IN {_NUMERIC_TYPES}, reply ->> '$.results[0].point.lat',
                   NULL)::DOUBLE AS lat,
            IF(json_type(reply, '$.results[0].point.lng') IN {_NUMERIC_TYPES}, reply ->> '$.results[0].point.lng',
                   NULL)::DOUBLE AS lng
    FROM (SELECT DISTINCT *, IF(json_valid(body), body, NULL) AS reply FROM lookup_responses))))"""
CACHE = f"""(SELECT match_key, request_id, requested_at, outcome, lat, lng FROM {REQUESTS}
    WHERE outcome IN ('resolved', 'not_found') AND match_key <> ''
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY requested_at DESC, request_id DESC) = 1)"""

ROSTER = rf"""(SELECT *, coalesce(fault,
       IF(member_id = min(member_id) OVER (PARTITION BY username, fault), 'created', 'duplicate')) AS status
    FROM (SELECT *, CASE WHEN coalesce(username, '') = '' THEN 'no_username'
                         WHEN email IS NULL OR regexp_matches(email, '[\t-\r ]') OR email NOT LIKE '_%@_%'
                                OR email LIKE '%@%@%'
                         THEN 'bad_email' END AS fault FROM member_roster))"""
MEMBER_RECORDS = f"""(SELECT r.*, m.member_id, m.last_name FROM {RECORDS} r JOIN {ROSTER} m USING (username)
    WHERE m.status = 'created' AND r.place_id IS NOT NULL)"""
POSITIONS = f"""(SELECT * FROM {MEMBER_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY submitted_at DESC, record_id DESC) = 1)"""
