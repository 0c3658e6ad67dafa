"""Generate synthetic test data files for a member system."""

from pyspark.sql import DataFrame, SparkSession

from doorpin.plans.generation import (
    sample_members,
    generate_rows,
    geocode_pool,
    project_members,
    split_geocoded_members,
)
from doorpin.schemas import TABLE_SCHEMAS
from doorpin.sources.filesystem import validate_paths
from doorpin.sources.scratch import checkpoint, materialize
from doorpin.sources.sinks import (
    make_overwrite_writer,
    write_address_csv,
    write_geocoded_csv,
    write_members_csv,
)
from doorpin.sources.tables import read_parquet
from doorpin.sources.text_files import read_pool
from doorpin.sources.together import run_concurrently


def _materialize_members(
    count: int, names: DataFrame, addresses: DataFrame, seed: int, password: str
) -> DataFrame:
    """Sample members and checkpoint them in ``member_id`` order so that each file is written without a shuffle."""
    sampled = sample_members(names.sparkSession, count, names, addresses, seed)
    return project_members(checkpoint(sampled.orderBy("member_id")), password)


def generate_member_files(
    spark: SparkSession,
    count: int,
    names_path: str,
    addresses_path: str,
    output: str,
    seed: int,
    password: str,
) -> DataFrame:
    """Write ``<output>/members`` and ``<output>/addresses``, aligned row by row, and return the members.

    An invalid count, a missing pool or a pool with fewer than two lines raises before any output is overwritten.
    """
    generate_rows(spark, count)
    validate_paths(spark, [names_path, addresses_path], output)
    names, addresses = run_concurrently(
        spark,
        lambda: materialize(read_pool(spark, names_path)),
        lambda: materialize(read_pool(spark, addresses_path)),
    )
    members = _materialize_members(count, names, addresses, seed, password)
    run_concurrently(
        spark,
        lambda: write_members_csv(members, f"{output}/members", order=None),
        lambda: write_address_csv(members, f"{output}/addresses", order=None),
    )
    return members


def generate_geocoded_files(
    spark: SparkSession,
    count: int,
    names_path: str,
    addresses_path: str,
    gazetteer_path: str,
    output: str,
    seed: int,
    password: str,
    on_failure: str = "skip",
) -> DataFrame:
    """Write ``<output>/members`` and ``<output>/geocoded`` for the two loaders, and return the members.

    Addresses that fail geocoding are written to ``<output>/quarantine`` with the reason. Both outputs come from the
    same sample with no intermediate file, so a stale address file from an earlier run is never geocoded by mistake.
    """
    generate_rows(spark, count)
    validate_paths(spark, [names_path, addresses_path, gazetteer_path], output)
    gazetteer = read_parquet(spark, gazetteer_path, TABLE_SCHEMAS["gazetteer"])
    names, addresses = run_concurrently(
        spark,
        lambda: materialize(read_pool(spark, names_path)),
        lambda: materialize(geocode_pool(read_pool(spark, addresses_path), gazetteer)),
    )
    members = _materialize_members(count, names, addresses, seed, password)
    geocoded, rejects = split_geocoded_members(members, on_failure)
    run_concurrently(
        spark,
        lambda: write_members_csv(members, f"{output}/members", order=None),
        lambda: write_geocoded_csv(geocoded, f"{output}/geocoded", order=None),
        lambda: make_overwrite_writer(rejects, f"{output}/quarantine").parquet(
            f"{output}/quarantine"
        ),
    )
    return members
