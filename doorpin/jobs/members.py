"""Load members, and then their addresses, into persisted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from doorpin.operators.joins import latest_per_key, lookup, filter_newer_records
from doorpin.plans.geocoding import lookup_coordinates
from doorpin.plans.members import (
    CREATED,
    POSITION_COLUMNS,
    SUBMISSION_ORDER,
    resolve_username_owners,
    validate_roster,
)
from doorpin.schemas import TABLE_SCHEMAS
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import checkpoint
from doorpin.sources.together import run_concurrently

NO_MEMBER = "no_member"


class MemberStore:
    """Tables of members and their latest positions under one path, each with a quarantine table for rejected rows.

    Loads are idempotent, and address batches may arrive in any order. A quarantined row that passes validation
    in a later load is removed from quarantine.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        position_schema = (
            "member_id bigint, username string, record_id bigint, submitted_at timestamp, "
            "place_id bigint, lat double, lng double"
        )
        roster_schema = TABLE_SCHEMAS["member_roster"]
        record_schema = TABLE_SCHEMAS["address_records"]
        self.spark = spark
        self.members = KeyedTable(
            spark, f"{base_path}/members", ["member_id"], roster_schema
        )
        self.refused_members = KeyedTable(
            spark,
            f"{base_path}/refused_members",
            ["member_id"],
            f"{roster_schema}, status string",
        )
        self.positions = KeyedTable(
            spark, f"{base_path}/positions", ["member_id"], position_schema
        )
        self.refused_records = KeyedTable(
            spark,
            f"{base_path}/refused_records",
            ["record_id"],
            f"{record_schema}, error string",
        )

    def load_members(self, roster: DataFrame) -> DataFrame:
        """Insert the valid members of a roster and return every row with its ``status``.

        A username is assigned to the first valid row that uses it, unless an existing member already has it. A row
        with an existing member's ID but a new username is rejected as ``id_taken``.
        """
        existing = self.members.read().select("username", "member_id")
        new_members = roster.join(existing, "member_id", "left_anti")
        username_owners = existing.union(
            resolve_username_owners(new_members).join(existing, "username", "left_anti")
        )
        validated = checkpoint(validate_roster(roster, username_owners)).withColumn(
            "accepted", col("status") == CREATED
        )
        run_concurrently(
            self.spark,
            lambda: self.members.upsert(
                validated.filter("accepted").join(existing, "member_id", "left_anti")
            ),
            lambda: _update_quarantine(self.refused_members, validated),
        )
        return validated.drop("accepted")

    def load_addresses(self, records: DataFrame, index: DataFrame) -> None:
        """Upsert each member's position from their latest geocoded record. Late records never overwrite newer ones."""
        if self.members.version() is None:
            raise FileNotFoundError(
                f"members must be loaded into {self.members.path} before their addresses"
            )
        username_owners = self.members.read().select("username", "member_id")
        enriched = lookup(
            lookup_coordinates(records, index).drop("match_key"),
            username_owners,
            "username",
        )
        error = when(col("member_id").isNull(), NO_MEMBER).otherwise(col("error"))
        validated = checkpoint(
            enriched.withColumns({"error": error, "accepted": error.isNull()})
        )
        latest = latest_per_key(
            validated.filter("accepted").select(*POSITION_COLUMNS),
            ["member_id"],
            SUBMISSION_ORDER,
        )
        run_concurrently(
            self.spark,
            lambda: self.positions.upsert(
                filter_newer_records(
                    latest, self.positions.read(), ["member_id"], SUBMISSION_ORDER
                )
            ),
            lambda: _update_quarantine(self.refused_records, validated),
        )


def _update_quarantine(quarantine: KeyedTable, validated: DataFrame) -> None:
    quarantine.upsert(
        quarantine.differing(validated, removed="accepted"), removed="accepted"
    )
