"""Mask personal data in the member and address tables for test systems, preserving joins, duplicates and skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from doorpin.functions.members import deterministic_random, email, username
from doorpin.operators.joins import lookup
from doorpin.operators.ordering import add_global_row_number
from doorpin.plans.address_files import project_address
from doorpin.plans.generation import prepare_pool, sample_pool
from doorpin.plans.geocoding import with_match_key
from doorpin.schemas import ADDRESS_FIELDS, MEMBER_FIELDS
from doorpin.sources.scratch import materialize
from doorpin.sources.sinks import make_overwrite_writer
from doorpin.sources.together import run_concurrently

IDENTITY_COLUMNS = ("username", "first_name", "last_name", "email")


def _build_identity_mapping(
    usernames: DataFrame, names: DataFrame, seed: int
) -> DataFrame:
    """Map each ``old`` username to synthetic ``IDENTITY_COLUMNS``, with a unique suffix that hides the source order."""
    distinct_usernames = usernames.toDF("old").filter("old <> ''").distinct()
    identities = add_global_row_number(
        distinct_usernames,
        [deterministic_random("old", "order", seed), "old"],
        "member_id",
    )
    pool_size = names.count()
    for name_part in ("first", "last"):
        identities = sample_pool(
            identities,
            names.withColumnRenamed("line", f"{name_part}_name"),
            pool_size,
            name_part,
            seed,
        )
    mapping = identities.withColumn(
        "username", concat_ws("_", username("first_name", "last_name"), "member_id")
    )
    return materialize(
        mapping.withColumn("email", email("username")).select("old", *IDENTITY_COLUMNS)
    )


def _mask_addresses(records: DataFrame, addresses: DataFrame, seed: int) -> DataFrame:
    """Sample replacement addresses by match key, so all spellings of an address get the same line without grouping."""
    keyed = with_match_key(records).selectExpr(
        "record_id", "username AS old", "match_key", "submitted_at", "received_at"
    )
    sampled = sample_pool(
        keyed, addresses, addresses.count(), "address", seed, by="match_key"
    )
    masked = sampled.withColumn(
        "address_line", when(col("match_key") != "", col("line"))
    )
    return project_address(
        masked.drop("match_key", "line"), "address_line", ADDRESS_FIELDS
    )


def mask_tables(
    roster: DataFrame,
    records: DataFrame,
    names: DataFrame,
    addresses: DataFrame,
    output: str,
    seed: int,
    password: str = "placeholder",
) -> list[DataFrame]:
    """Write and return the masked tables ``<output>/members`` and ``<output>/records``, which join on ``username``.

    Usernames are mapped one-to-one; a null or empty username gets a null identity. Records with the same match key
    share an ``address_line`` from the pool, which is null for an empty key. Only IDs, flags and timestamps are
    preserved. The output is deterministic for a given seed, so do not share the seed with recipients of the data.
    """
    spark = roster.sparkSession
    usernames = roster.select("username").union(records.select("username"))
    identities, records = run_concurrently(
        spark,
        lambda: _build_identity_mapping(usernames, prepare_pool(names), seed),
        lambda: _mask_addresses(records, prepare_pool(addresses), seed),
    )
    members = roster.select(
        "member_id",
        col("username").alias("old"),
        lit(password).alias("password"),
        "flag",
    )

    def write_masked_table(name: str, df: DataFrame, *columns: str) -> DataFrame:
        masked = lookup(df, identities, "old").select(*columns)
        make_overwrite_writer(masked, f"{output}/{name}").parquet(f"{output}/{name}")
        return spark.read.schema(masked.schema).parquet(f"{output}/{name}")

    record_columns = (
        "record_id",
        *IDENTITY_COLUMNS,
        "address_line",
        *ADDRESS_FIELDS,
        "submitted_at",
        "received_at",
    )
    return run_concurrently(
        spark,
        lambda: write_masked_table("members", members, "member_id", *MEMBER_FIELDS),
        lambda: write_masked_table("records", records, *record_columns),
    )
