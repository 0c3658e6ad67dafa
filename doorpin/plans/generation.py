"""Generate synthetic test members by sampling from a name pool and an address pool.

A pool is a table of ``idx`` and ``line``. Unless ``skip_first`` is disabled, its first line is never sampled,
so it can be a header. Duplicate lines are sampled more often, and blank lines can be sampled too.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, greatest, lit, translate

from doorpin.functions.csv_text import join_fields
from doorpin.functions.members import EMAIL_DOMAIN, sample_index, email, username
from doorpin.functions.text import strip_line
from doorpin.operators.joins import lookup
from doorpin.operators.ordering import add_global_row_number
from doorpin.plans.address_files import project_address
from doorpin.plans.geocoding import (
    build_index,
    lookup_coordinates,
    project_geocoded,
    split_rejects,
    stops_on_failure,
    take_until_failure,
    with_match_key,
)
from doorpin.schemas import (
    ADDRESS_FIELDS,
    LOCATION_FIELDS,
    MEMBER_FIELDS,
    RECORD_FIELDS,
)
from doorpin.sources.scratch import checkpoint

_PADDING_FIELDS = 3


def generate_rows(spark: SparkSession, n: int) -> DataFrame:
    """Generate ``n`` rows with ``member_id`` from 0 to ``n`` - 1."""
    if not isinstance(n, int) or isinstance(n, bool) or n < 0:
        raise ValueError(
            f"the number of members must be a whole number that is not negative, not {n!r}"
        )
    return spark.range(n).toDF("member_id")


def prepare_pool(pool: DataFrame) -> DataFrame:
    """Normalize a pool table to match ``read_pool`` output: stripped lines and a contiguous, 0-based ``idx``."""
    stripped = pool.select(col("idx").alias("_given"), strip_line("line").alias("line"))
    return add_global_row_number(stripped, ["_given"], "idx").select("idx", "line")


def sample_pool(
    df: DataFrame,
    pool: DataFrame,
    pool_size: int,
    stream: str,
    seed: int,
    skip_first: bool = True,
    by: str = "member_id",
) -> DataFrame:
    """Join each value of ``by`` to one of a prepared pool's ``pool_size`` entries, sampled with replacement."""
    sampled = df.withColumn(
        "idx", sample_index(by, pool_size, stream, seed, skip_first)
    )
    return lookup(sampled, pool, "idx").drop("idx")


def sample_members(
    spark: SparkSession,
    n: int,
    names: DataFrame,
    addresses: DataFrame,
    seed: int,
    skip_first: bool = True,
) -> DataFrame:
    """Sample ``first_name``, ``last_name`` and ``address_line`` independently for ``n`` members; add ``username``.

    Both pools must be prepared. Extra columns of the address pool are passed through with the sampled line.
    Sampling depends only on the member ID and the seed, so increasing ``n`` leaves earlier members unchanged.
    """
    members = generate_rows(spark, n)
    name_count = names.count()
    address_count = addresses.count()
    for stream, pool, pool_size, column in (
        ("first", names, name_count, "first_name"),
        ("last", names, name_count, "last_name"),
        ("address", addresses, address_count, "address_line"),
    ):
        members = sample_pool(
            members,
            pool.withColumnRenamed("line", column),
            pool_size,
            stream,
            seed,
            skip_first,
        )
    return members.withColumn("username", username("first_name", "last_name"))


def project_members(
    samples: DataFrame, password: str, flag: bool = True, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Add ``password``, ``flag`` and ``email`` to the sampled members, and put the member columns first."""
    members = samples.withColumns(
        {
            "password": lit(password),
            "flag": lit(flag),
            "email": email("username", domain),
        }
    )
    member_cols = ["member_id", *MEMBER_FIELDS]
    return members.select(
        *member_cols, *(name for name in samples.columns if name not in member_cols)
    )


def project_member_addresses(samples: DataFrame) -> DataFrame:
    """Return each member's address record. The username is not parsed, so a comma in it does not shift fields."""
    lines = samples.select("member_id", "username", "address_line")
    return project_address(lines, "address_line", ADDRESS_FIELDS).select(
        "member_id", *RECORD_FIELDS, "error"
    )


def generate_members(
    spark: SparkSession,
    n: int,
    names: DataFrame,
    addresses: DataFrame,
    seed: int,
    password: str,
) -> tuple[DataFrame, DataFrame]:
    """Generate members and their address records from one sample. Usernames may repeat: join on ``member_id``."""
    samples = sample_members(
        spark, n, prepare_pool(names), prepare_pool(addresses), seed
    )
    return project_members(samples, password).drop(
        "address_line"
    ), project_member_addresses(samples)


def geocode_pool(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the six address fields, the match and the ``error`` to each stripped line of an address pool."""
    entries = project_address(addresses, "line", ADDRESS_FIELDS)
    return lookup_coordinates(entries, build_index(gazetteer)).drop(
        "match_key", "field_count"
    )


def split_geocoded_members(
    members: DataFrame, on_failure: str = "skip"
) -> tuple[DataFrame, DataFrame]:
    """Split members sampled from a geocoded pool into geocoded records and rejects."""
    valid, rejects = split_rejects(members)
    if stops_on_failure(on_failure):
        valid = take_until_failure(members, "member_id")
    return project_geocoded(valid, ["member_id"]), rejects.select(
        "member_id", "username", "address_line", "error"
    )


def generate_and_geocode(
    spark: SparkSession,
    n: int,
    names: DataFrame,
    addresses: DataFrame,
    gazetteer: DataFrame,
    seed: int,
    password: str,
    on_failure: str = "skip",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Generate members and return them with their geocoded addresses and the rejects.

    The pool is geocoded before sampling, so each address is looked up once however many members share it.
    """
    pool = checkpoint(geocode_pool(prepare_pool(addresses), gazetteer))
    members = project_members(
        sample_members(spark, n, prepare_pool(names), pool, seed), password
    )
    return members.select("member_id", *MEMBER_FIELDS), *split_geocoded_members(
        members, on_failure
    )


def compute_name_weights(names: DataFrame) -> DataFrame:
    """Compute each distinct ``name``'s first ``idx``, total and eligible line counts, and sampling probability."""
    name_counts = names.groupBy(strip_line("line").alias("name")).agg(
        F.min("idx").alias("first_idx"), count("*").alias("entries")
    )
    is_first_entry = col("first_idx") == names.agg(F.min("idx")).scalar()
    total_eligible = names.agg(greatest(count("*") - 1, lit(1))).scalar()
    eligible_counts = name_counts.withColumn(
        "drawable", col("entries") - is_first_entry.cast("bigint")
    )
    return eligible_counts.withColumn("probability", col("drawable") / total_eligible)


def validate_pool(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each address pool line's fields, whether it can be sampled, and its match or ``error``."""
    entries = geocode_pool(addresses.withColumn("line", strip_line("line")), gazetteer)
    is_eligible = col("idx") > addresses.agg(F.min("idx")).scalar()
    return entries.select(
        "idx", *ADDRESS_FIELDS, is_eligible.alias("drawable"), "place_id", "error"
    )


def build_pool_from_records(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Build an address pool, sorted by ``idx``, with one line for each place that at least one record matches.

    Lines are built from the gazetteer's fields, so they are guaranteed to geocode and contain no user input.
    """
    key_counts = with_match_key(records).groupBy("match_key").count()
    place_counts = (
        key_counts.join(build_index(gazetteer), "match_key")
        .groupBy("place_id")
        .agg(F.sum("count").alias("records"))
    )
    fields = [
        translate(field, "\r\n", "  ") if field in LOCATION_FIELDS else lit("")
        for field in ADDRESS_FIELDS
    ]
    line = concat(join_fields(*fields), lit("," * _PADDING_FIELDS))
    entries = place_counts.join(gazetteer, "place_id").select(
        "place_id", line.alias("line"), "records"
    )
    return add_global_row_number(entries, ["place_id"], "idx").select(
        "idx", *entries.columns
    )
