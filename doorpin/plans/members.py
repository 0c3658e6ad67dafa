"""Member rosters, usernames, and locations derived from address records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)

from doorpin.functions.address import match_key
from doorpin.functions.geo import distance_m
from doorpin.functions.members import EMAIL_DOMAIN, email, is_email, username
from doorpin.functions.text import or_empty
from doorpin.operators.joins import latest_per_key, lookup
from doorpin.operators.ordering import with_sequence_columns
from doorpin.plans.address_files import (
    drop_blank_records,
    join_quoted_lines,
    project_address,
)
from doorpin.plans.geocoding import matched
from doorpin.schemas import MEMBER_FIELDS
from doorpin.sources.scratch import checkpoint
from doorpin.sources.text_files import TextFiles, number_lines

CREATED = "created"
SUBMISSION_ORDER = ("submitted_at", "record_id")
POSITION_COLUMNS = (
    "member_id",
    "username",
    "record_id",
    "submitted_at",
    "place_id",
    "lat",
    "lng",
)


def read_members_csv(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Read a member CSV file, or a directory of part files, into a roster.

    ``member_id`` is the zero-based line number plus ``first_id``.
    """
    lines = join_quoted_lines(
        number_lines(TextFiles(spark, path).scan_with_ends(), lit(path))
    )
    members = project_address(drop_blank_records(lines), fields=MEMBER_FIELDS)
    roster = members.select(
        (col("line_no") - 1 + first_id).alias("member_id"), *MEMBER_FIELDS
    )
    return roster.withColumn("flag", col("flag").try_cast("boolean"))


def resolve_username_owners(roster: DataFrame) -> DataFrame:
    """Map each non-empty ``username`` to its owner: the lowest ``member_id`` among its rows with a valid email."""
    valid_members = roster.filter((col("username") != "") & is_email("email"))
    return valid_members.groupBy("username").agg(F.min("member_id").alias("member_id"))


def validate_roster(roster: DataFrame, owners: DataFrame) -> DataFrame:
    """Add each row's ``status``: ``no_username``, ``bad_email``, ``created``, ``duplicate`` or ``id_taken``.

    ``id_taken`` marks a valid row whose username is missing from ``owners`` because another member has its ID.
    """
    status = (
        when(or_empty("username") == "", "no_username")
        .when(~is_email("email"), "bad_email")
        .when(col("member_id") == col("_owner"), CREATED)
        .when(col("_owner").isNotNull(), "duplicate")
        .otherwise("id_taken")
    )
    joined = lookup(
        roster, owners.select("username", col("member_id").alias("_owner")), "username"
    )
    return joined.select(*roster.columns, status.alias("status"))


def find_duplicate_usernames(roster: DataFrame, records: DataFrame) -> DataFrame:
    """Find usernames on multiple roster rows, with counts of their distinct full names and address records."""
    duplicates = (
        roster.filter("username <> ''")
        .groupBy("username")
        .agg(
            count("*").alias("members"),
            count_distinct(or_empty("first_name"), or_empty("last_name")).alias(
                "distinct_names"
            ),
            F.min("member_id").alias("first_member_id"),
        )
        .filter("members > 1")
    )
    record_counts = records.groupBy("username").agg(count("*").alias("records"))
    return duplicates.join(record_counts, "username", "left").fillna(0, ["records"])


def generate_unique_usernames(
    roster: DataFrame, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Generate a username and email for each row from the lowercased letters of its first initial and last name.

    Later rows with the same base name get the suffixes 2, 3 and so on. Base names contain no digits, so
    usernames cannot collide, and appending members does not change existing usernames.
    """
    letters = regexp_replace(lower(username("first_name", "last_name")), r"\P{L}+", "")
    base_names = roster.select(
        "member_id", coalesce(nullif(letters, lit("")), lit("member")).alias("base")
    )
    unique_username = concat_ws("", "base", when(col("position") > 1, col("position")))
    return with_sequence_columns(base_names, ["base"], ["member_id"]).select(
        "member_id",
        unique_username.alias("username"),
        email(unique_username, domain).alias("email"),
    )


def get_member_positions(
    roster: DataFrame, records: DataFrame, gazetteer: DataFrame, *record_columns: str
) -> DataFrame:
    """Return each created member's latest matched record, with ``POSITION_COLUMNS`` and any ``record_columns``."""
    geocoded = matched(records, gazetteer).select(
        *POSITION_COLUMNS[1:], *record_columns
    )
    latest = latest_per_key(geocoded, ["username"], SUBMISSION_ORDER)
    return latest.join(resolve_username_owners(roster), "username").select(
        *POSITION_COLUMNS, *record_columns
    )


def find_households(
    roster: DataFrame, records: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Find households (same place and unit) with multiple members.

    Few distinct last names suggest a family; many suggest a bulk address. The unit is the normalized second
    address line, or empty if that line is just the city name.
    """
    positions = get_member_positions(roster, records, gazetteer, "address2")
    positions_with_names = positions.join(
        roster.select("member_id", "last_name"), "member_id"
    )
    unit = or_empty(nullif(match_key("address2"), match_key("city")))
    return (
        lookup(positions_with_names, gazetteer.select("place_id", "city"), "place_id")
        .groupBy("place_id", unit.alias("unit"))
        .agg(
            count("*").alias("members"),
            count_distinct("last_name").alias("last_names"),
            F.min("member_id").alias("first_member_id"),
        )
        .filter("members > 1")
    )


def detect_moves(
    roster: DataFrame, records: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return matched records whose place differs from that of the same member's previous matched record."""
    member_records = lookup(
        matched(records, gazetteer),
        resolve_username_owners(roster),
        "username",
        "inner",
    )
    history = checkpoint(
        member_records.select("member_id", *SUBMISSION_ORDER, "place_id", "lat", "lng")
    )
    ordered = with_sequence_columns(
        history, ["member_id"], SUBMISSION_ORDER, ["place_id", "lat", "lng"]
    )
    return ordered.filter("place_id <> previous.place_id").select(
        "record_id",
        "member_id",
        col("submitted_at").alias("moved_at"),
        col("previous.place_id").alias("from_place_id"),
        col("place_id").alias("to_place_id"),
        distance_m("previous.lat", "previous.lng", "lat", "lng").alias("distance_m"),
    )
