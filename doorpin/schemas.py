"""Field layouts for input files and schemas for input tables."""

ADDRESS_FIELDS = ("address1", "address2", "city", "state", "zip", "country")
RECORD_FIELDS = ("username", *ADDRESS_FIELDS)
MEMBER_FIELDS = ("username", "first_name", "last_name", "password", "flag", "email")

# Fields that locate a building. address2 is excluded because it only identifies a unit within the building.
LOCATION_FIELDS = ("address1", "city", "state", "zip", "country")
PLACE_FIELDS = (*LOCATION_FIELDS, "lat", "lng")

RECORD_DDL = ", ".join(f"{field} string" for field in RECORD_FIELDS)
PLACE_DDL = (
    ", ".join(f"{field} string" for field in LOCATION_FIELDS)
    + ", lat double, lng double"
)

TABLE_SCHEMAS = {
    "address_records": f"record_id bigint, {RECORD_DDL}, submitted_at timestamp, received_at timestamp",
    "address_lines": "file_id bigint, line_no bigint, line string, received_at timestamp",
    "gazetteer": f"place_id bigint, {PLACE_DDL}",
    "gazetteer_changes": (
        f"change_id bigint, place_id bigint, change_kind string, {PLACE_DDL}, "
        "merged_into bigint, changed_at timestamp"
    ),
    "street_segments": (
        "segment_id bigint, street string, zip string, from_number int, to_number int, "
        "from_lat double, from_lng double, to_lat double, to_lng double"
    ),
    "postal_areas": (
        "zip string, city string, state string, country string, boundary array<struct<lat: double, lng: double>>"
    ),
    "lookup_responses": (
        "request_id bigint, caller_id bigint, record_id bigint, location_text string, "
        "requested_at timestamp, latency_ms int, body string"
    ),
    "match_reviews": "review_id bigint, record_id bigint, place_id bigint, is_match boolean",
    "member_roster": (
        "member_id bigint, username string, first_name string, last_name string, "
        "password string, flag boolean, email string"
    ),
    "name_pool": "idx bigint, line string",
    "address_pool": "idx bigint, line string",
}
