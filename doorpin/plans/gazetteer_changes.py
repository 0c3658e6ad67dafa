"""Build gazetteer snapshots and history from a change feed of upserts, deletes and merges.

The initial gazetteer precedes all changes. Changes are applied in order of ``changed_at`` and then ``change_id``,
regardless of arrival order. Repeated changes are deduplicated, and unknown change kinds are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, unix_micros, when

from doorpin.operators.graph import resolve_pointer_chains
from doorpin.operators.joins import latest_per_key, lookup
from doorpin.operators.ordering import with_sequence_columns
from doorpin.operators.ranges import UNBOUNDED_END, range_join_min
from doorpin.plans.geocoding import explode_place_keys, with_match_key
from doorpin.schemas import PLACE_FIELDS
from doorpin.sources.scratch import checkpoint

CHANGE_KINDS = ("upsert", "delete", "merge")
CHANGE_ORDER = ("changed_at", "change_id")


def _filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(col("change_kind").isin(*CHANGE_KINDS))


def is_upsert() -> Column:
    """Return whether a change is an upsert, the only kind that leaves its place in the gazetteer."""
    return col("change_kind") == "upsert"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each place."""
    return latest_per_key(_filter_valid_changes(changes), ["place_id"], CHANGE_ORDER)


def to_initial_upserts(gazetteer: DataFrame) -> DataFrame:
    """Convert places to upserts with a null timestamp and change ID, so they sort before every real change."""
    null_col_types = {
        "change_id": "bigint",
        "merged_into": "bigint",
        "changed_at": "timestamp",
    }
    return gazetteer.select("place_id", *PLACE_FIELDS).withColumns(
        {"change_kind": lit("upsert")}
        | {name: lit(None).cast(dtype) for name, dtype in null_col_types.items()}
    )


def get_active_places(latest_changes: DataFrame) -> DataFrame:
    """Return the places whose latest change is an upsert, with that ``change_id``. Expects one change per place."""
    return latest_changes.filter(is_upsert()).select(
        "place_id", *PLACE_FIELDS, "change_id"
    )


def apply_changes(gazetteer: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes. Upserts overwrite every field, even with nulls; deletes and merges remove the place."""
    unchanged = gazetteer.join(
        _filter_valid_changes(changes).select("place_id").distinct(),
        "place_id",
        "left_anti",
    )
    return get_active_places(
        to_initial_upserts(unchanged).unionByName(get_latest_changes(changes))
    )


def build_place_history(gazetteer: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every place, with validity intervals [``valid_from``, ``valid_to``).

    A null bound is open-ended. If a place has several changes with the same timestamp, only the last applies.
    Deletes and merges leave gaps.
    """
    deduplicated = latest_per_key(
        _filter_valid_changes(changes).drop("merged_into"),
        ["place_id", "changed_at"],
        ["change_id"],
    )
    sequenced = with_sequence_columns(
        deduplicated, ["place_id"], ["changed_at"], ["changed_at"], counted=is_upsert()
    )
    initial_places = gazetteer.select("place_id", lit(1).alias("listed"))
    later_versions = lookup(
        sequenced.filter(is_upsert()), initial_places, "place_id"
    ).selectExpr(
        "place_id",
        "int(position + coalesce(listed, 0)) AS version_no",
        *PLACE_FIELDS,
        "changed_at AS valid_from",
        "following.changed_at AS valid_to",
    )
    first_changes = (
        _filter_valid_changes(changes)
        .groupBy("place_id")
        .agg(F.min("changed_at").alias("valid_to"))
    )
    initial_versions = gazetteer.join(first_changes, "place_id", "left").selectExpr(
        "place_id",
        "1 AS version_no",
        *PLACE_FIELDS,
        "CAST(NULL AS timestamp) AS valid_from",
        "valid_to",
    )
    return initial_versions.union(later_versions)


def geocode_as_of(
    records: DataFrame, history: DataFrame, timestamp_col: str = "submitted_at"
) -> DataFrame:
    """Geocode each record against the place versions valid at its ``timestamp_col``. Unmatched records get nulls."""
    intervals = explode_place_keys(history).select(
        "match_key",
        coalesce(unix_micros("valid_from"), lit(-UNBOUNDED_END)).alias("low"),
        coalesce(unix_micros("valid_to") - 1, lit(UNBOUNDED_END)).alias("high"),
        struct("place_id", "lat", "lng").alias("place"),
    )
    points = with_match_key(records).select(
        "record_id", "match_key", unix_micros(timestamp_col).alias("moment")
    )
    return range_join_min(points, intervals, ["match_key"], "moment", "place").select(
        "record_id", "place.*"
    )


def diff_indexes(old_index: DataFrame, new_index: DataFrame) -> DataFrame:
    """Return the keys whose match differs between two indexes, with the old and new values and the ``effect``.

    A match is ``gained``, ``lost``, ``moved`` (new coordinates) or ``relinked`` (new place, same coordinates).
    """
    value_cols = ("place_id", "lat", "lng")
    old, new = (
        index.select(
            "match_key", *(col(name).alias(f"{side}_{name}") for name in value_cols)
        )
        for side, index in (("old", old_index), ("new", new_index))
    )
    effect = (
        when(col("old_place_id").isNull(), "gained")
        .when(col("new_place_id").isNull(), "lost")
        .when(expr("old_lat <> new_lat OR old_lng <> new_lng"), "moved")
        .when(expr("old_place_id <> new_place_id"), "relinked")
    )
    joined = old.join(new, "match_key", "full")
    return joined.select(
        "match_key", effect.alias("effect"), *joined.columns[1:]
    ).filter("effect IS NOT NULL")


def resolve_merges(gazetteer: DataFrame, changes: DataFrame) -> DataFrame:
    """Resolve each merged place to the first unmerged place in its merge chain.

    ``status`` is ``live`` if that place still exists and ``gone`` otherwise. It is ``broken`` if a merge in the
    chain has no target, and ``cycle`` if the chain loops; in those two cases there is no final place.
    """
    latest_changes = checkpoint(
        get_latest_changes(
            changes.select("place_id", "change_kind", "merged_into", *CHANGE_ORDER)
        )
    )
    paths = resolve_pointer_chains(
        latest_changes.filter("change_kind = 'merge'").selectExpr(
            "place_id AS source", "merged_into AS target"
        )
    )
    paths = lookup(
        paths,
        latest_changes.select(
            col("place_id").alias("target"), is_upsert().alias("upserted")
        ),
        "target",
    )
    paths = lookup(
        paths, gazetteer.selectExpr("place_id AS target", "true AS listed"), "target"
    )
    status = (
        when(~col("ended"), "cycle")
        .when(col("target").isNull(), "broken")
        .when(coalesce("upserted", "listed"), "live")
        .otherwise("gone")
    )
    return paths.select(
        col("source").alias("place_id"),
        col("target").alias("final_place_id"),
        when(col("target").isNotNull(), col("hops").cast("int")).alias("hops"),
        status.alias("status"),
    )
