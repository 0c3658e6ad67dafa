"""Incrementally update the lookup index from the gazetteer's change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    explode,
    flatten,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from doorpin.functions.geo import is_valid_coordinate
from doorpin.jobs.gazetteer import index_table
from doorpin.operators.joins import filter_newer_records
from doorpin.plans.gazetteer_changes import (
    CHANGE_ORDER,
    to_initial_upserts,
    is_upsert,
    get_latest_changes,
)
from doorpin.plans.geocoding import build_index_from_keys, with_lookup_keys
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.together import run_concurrently
from doorpin.streaming.batches import cached, start

_PLACE_STATE_SCHEMA = (
    "place_id bigint, changed_at timestamp, change_id bigint, keys array<string>"
)
_CANDIDATE_SCHEMA = "match_key string, place_id bigint, lat double, lng double"


def _build_place_states(latest_changes: DataFrame) -> DataFrame:
    """Build each place's state from its latest change. Deleted places and invalid coordinates get no match keys."""
    keys = when(is_upsert() & is_valid_coordinate(), col("keys")).otherwise(
        array().cast("array<string>")
    )
    return with_lookup_keys(latest_changes).select(
        "place_id", *CHANGE_ORDER, "lat", "lng", keys.alias("keys")
    )


def _explode_match_keys(states: DataFrame) -> DataFrame:
    return states.withColumn("match_key", explode("keys"))


def maintain_index(
    changes: DataFrame, gazetteer: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Initialize ``index_table`` from ``gazetteer`` and keep it in sync with the change stream.

    Each place's latest change is stored, including deletes, so an older change that arrives late is ignored. A batch
    rewrites only the previous and current match keys of its places. To find those keys and their other candidates,
    places are stored in two tables, sorted by place ID and by match key, so only the matching pages are read.
    """
    spark = changes.sparkSession
    places = KeyedTable(
        spark,
        f"{output}/places",
        ["place_id"],
        _PLACE_STATE_SCHEMA,
        sorted_by="place_id",
    )
    candidates = KeyedTable(
        spark,
        f"{output}/candidates",
        ["match_key", "place_id"],
        _CANDIDATE_SCHEMA,
        sorted_by="match_key",
    )
    index = index_table(spark, output)
    if index.version() is None:
        with cached(
            _build_place_states(to_initial_upserts(gazetteer))
        ) as initial_states:
            run_concurrently(
                spark,
                lambda: places.replace(initial_states, 0),
                lambda: candidates.replace(_explode_match_keys(initial_states), 0),
            )
        index.replace(build_index_from_keys(candidates.read()), 0)

    def process_batch(batch_df: DataFrame, batch_num: int) -> None:
        stored_states = places.read_matching(batch_df, before=batch_num)
        newer_states = filter_newer_records(
            _build_place_states(get_latest_changes(batch_df)),
            stored_states,
            ["place_id"],
            CHANGE_ORDER,
            keep=["keys"],
        )
        with cached(newer_states) as place_updates:
            affected_keys = array_distinct(
                flatten(array_compact(array("keys", "stored_keys")))
            )
            candidate_updates = place_updates.withColumn(
                "match_key", explode(affected_keys)
            )
            candidate_updates = candidate_updates.withColumn(
                "gone", ~array_contains("keys", col("match_key"))
            )
            index_updates = _build_index_updates(
                candidate_updates,
                candidates.read_matching(candidate_updates, before=batch_num),
            )
            run_concurrently(
                spark,
                lambda: places.upsert(place_updates, batch_num),
                lambda: candidates.upsert(candidate_updates, batch_num, removed="gone"),
                lambda: index.upsert(index_updates, batch_num, removed="gone"),
            )

    return start(changes, process_batch, output, interval)


def _build_index_updates(
    candidate_updates: DataFrame, stored_candidates: DataFrame
) -> DataFrame:
    """Rebuild the index entry for each affected key, setting ``gone`` if the key has no remaining candidates."""
    unchanged = stored_candidates.join(
        candidate_updates, ["match_key", "place_id"], "left_anti"
    )
    entries = build_index_from_keys(
        unchanged.union(candidate_updates.filter("NOT gone").select(*unchanged.columns))
    )
    affected_keys = candidate_updates.select("match_key").distinct()
    return affected_keys.join(entries, "match_key", "left").withColumn(
        "gone", col("place_id").isNull()
    )
