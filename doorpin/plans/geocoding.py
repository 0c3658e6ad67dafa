"""Geocode addresses by joining them to a gazetteer of known places on their match key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    expr,
    lit,
    min_by,
    when,
)

from doorpin.functions.address import address_key, padded_match_keys
from doorpin.functions.evaluation import evaluate_once
from doorpin.functions.geo import is_valid_coordinate
from doorpin.functions.text import or_empty
from doorpin.operators.joins import lookup
from doorpin.schemas import RECORD_FIELDS
from doorpin.sources.scratch import materialize

NO_MATCH = "no_match"
SHORT_RECORD = "short_record"


def stops_on_failure(on_failure: str) -> bool:
    """Return whether the failure mode is ``'stop'`` (at the first failed row) rather than ``'skip'`` (continue)."""
    if on_failure not in ("skip", "stop"):
        raise ValueError(f"on_failure must be 'skip' or 'stop', not {on_failure!r}")
    return on_failure == "stop"


def with_match_key(addresses: DataFrame) -> DataFrame:
    """Add ``match_key`` to rows that have the location fields."""
    return addresses.withColumn("match_key", evaluate_once(address_key()))


def filter_usable_places(gazetteer: DataFrame) -> DataFrame:
    """Keep the places with valid coordinates. Only these can be matched."""
    return gazetteer.filter(is_valid_coordinate())


def with_lookup_keys(places: DataFrame) -> DataFrame:
    """Add ``keys``, the distinct non-empty match keys of each place.

    This includes a key without the city, because people omit it or enter it in the second address line.
    """
    key_parts = padded_match_keys(
        "address1", "city", concat_ws(" ", "state", "zip", "country")
    )
    key_variants = "array(trim(rtrim(keys[0]) || rtrim(keys[1]) || keys[2]), trim(rtrim(keys[0]) || keys[2]))"
    return places.withColumn("keys", evaluate_once(key_parts)).withColumn(
        "keys", expr(f"array_remove(array_distinct({key_variants}), '')")
    )


def explode_place_keys(gazetteer: DataFrame) -> DataFrame:
    """Explode each usable place into one row per ``match_key``."""
    keyed = with_lookup_keys(filter_usable_places(gazetteer)).withColumn(
        "match_key", explode_outer("keys")
    )
    return keyed.drop("keys").filter("match_key IS NOT NULL")


def build_index_from_keys(keyed_places: DataFrame) -> DataFrame:
    """Aggregate ``explode_place_keys`` rows to the lowest place ID per key, with the number of ``candidates``."""
    return keyed_places.groupBy("match_key").agg(
        F.min("place_id").alias("place_id"),
        min_by("lat", "place_id").alias("lat"),
        min_by("lng", "place_id").alias("lng"),
        count("*").alias("candidates"),
    )


def build_index(gazetteer: DataFrame) -> DataFrame:
    """Build the gazetteer lookup table: ``match_key``, ``place_id``, ``lat``, ``lng`` and ``candidates``.

    It has one row per key, so joining to it never duplicates rows.
    """
    return build_index_from_keys(explode_place_keys(gazetteer))


def lookup_coordinates(addresses: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``match_key``, ``place_id``, ``lat``, ``lng`` and ``error`` to every address.

    ``error`` is null for a match and otherwise ``'no_match'``. A row that already has an ``error`` keeps it
    and is not looked up.
    """
    if "error" not in addresses.columns:
        addresses = addresses.withColumn("error", lit(None).cast("string"))
    keyed = addresses.withColumn(
        "match_key",
        evaluate_once(when(col("error").isNull(), address_key()).otherwise("")),
    )
    joined = lookup(
        keyed, index.select("match_key", "place_id", "lat", "lng"), "match_key"
    )
    return joined.withColumn(
        "error", coalesce("error", when(col("lat").isNull(), NO_MATCH))
    )


def matched(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the addresses that match the gazetteer, with ``match_key``, ``place_id``, ``lat`` and ``lng``."""
    return (
        lookup_coordinates(addresses, build_index(gazetteer))
        .filter("error IS NULL")
        .drop("error")
    )


def find_unmatched(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the addresses that have no match in the gazetteer, with their ``match_key``."""
    return lookup(
        with_match_key(addresses), build_index(gazetteer), "match_key", "left_anti"
    )


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into valid rows (null ``error``) and rejects."""
    return df.filter("error IS NULL"), df.filter("error IS NOT NULL")


def project_geocoded(
    df: DataFrame, id_cols: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Select the ID columns, the seven original fields (nulls as empty strings), ``lat`` and ``lng``."""
    return df.select(
        *id_cols,
        *(or_empty(field).alias(field) for field in RECORD_FIELDS),
        "lat",
        "lng",
    )


def with_first_failure(
    df: DataFrame, order_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``first_failure``: the minimum ``order_col`` among the group's rows with an ``error``, or null if none."""
    failed = df.filter("error IS NOT NULL")
    if not group_cols:
        return df.withColumn("first_failure", failed.agg(F.min(order_col)).scalar())
    return lookup(
        df,
        materialize(
            failed.groupBy(*group_cols).agg(F.min(order_col).alias("first_failure"))
        ),
        group_cols,
    )


def take_until_failure(
    df: DataFrame, order_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that precede the first row with an ``error`` in each group."""
    annotated = with_first_failure(df, order_col, group_cols)
    return annotated.filter(
        col("first_failure").isNull() | (col(order_col) < col("first_failure"))
    ).select(*df.columns)


def geocode(
    addresses: DataFrame,
    gazetteer: DataFrame,
    on_failure: str = "skip",
    order_col: str = "record_id",
) -> tuple[DataFrame, DataFrame]:
    """Append coordinates to an address table, returning the geocoded rows and the rejects.

    With ``on_failure='stop'`` only the rows before the first failure, ordered by ``order_col``, are
    geocoded. The rejects list every failure with its ``error`` in either mode.
    """
    results = lookup_coordinates(addresses, build_index(gazetteer))
    valid, rejects = split_rejects(results)
    if stops_on_failure(on_failure):
        valid = take_until_failure(results, order_col)
    return project_geocoded(valid, [order_col]), rejects.select(
        order_col, *RECORD_FIELDS, "error"
    )
