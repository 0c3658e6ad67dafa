"""Tests for jobs that maintain persisted tables: outputs, idempotency, out-of-order input and crash recovery."""

import pytest
from pyspark.sql.functions import col

from doorpin.jobs.address_table import GeocodedRecords
from doorpin.jobs.daily import geocode_new_days, ledger_table
from doorpin.jobs.gazetteer import StoredGazetteer
from doorpin.jobs.lookups import cache_table, update_cache
from doorpin.jobs.members import MemberStore
from doorpin.plans.gazetteer_changes import apply_changes
from doorpin.plans.geocoding import build_index
from doorpin.queries.gazetteer import CHANGED_RESULTS_SQL, MERGED_GAZETTEER_SQL
from doorpin.queries.geocoding import DAILY_LEDGER_SQL, DEFAULT_CUT
from doorpin.queries.lookups import LOOKUP_CACHE_SQL, plan_pending_lookups
from doorpin.queries.members import MEMBER_POSITIONS_SQL
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import materialize
from doorpin.sources.tables import read_table, read_tables
from tests.support import (
    SimulatedCrash,
    assert_tables_equal,
    create_df,
    interrupted,
    run_sql,
    get_file_mtimes,
    tuples,
)


def make_out_of_order_batches_with_replay(df, timestamp_col: str):
    on_or_after_cutoff = col(timestamp_col) >= DEFAULT_CUT
    return [
        df.filter(on_or_after_cutoff),
        df.filter(~on_or_after_cutoff),
        df.filter(on_or_after_cutoff),
    ]


def test_refresh_matches_full_recompute_after_crash(
    spark, awkward_dir, index, tmp_path
):
    records_df, gazetteer_df, changes_df = read_tables(
        spark, awkward_dir, "address_records", "gazetteer", "gazetteer_changes"
    )
    new_index = materialize(build_index(apply_changes(gazetteer_df, changes_df)))
    store = GeocodedRecords(spark, str(tmp_path))
    store.replace(records_df, new_index)
    recomputed = tuples(store.geocoded.read()), tuples(store.rejects.read())
    assert sum(map(len, recomputed)) == records_df.count()
    assert {reject[-1] for reject in recomputed[1]} == {"no_match"}

    store.replace(records_df, index)
    with interrupted(
        KeyedTable, "upsert", lambda table, *_: table is store.rejects
    ), pytest.raises(SimulatedCrash):
        store.refresh(index, new_index)
    assert_tables_equal(
        store.refresh(index, new_index).toArrow(),
        run_sql(CHANGED_RESULTS_SQL, awkward_dir),
    )
    assert (tuples(store.geocoded.read()), tuples(store.rejects.read())) == recomputed


def test_daily_runs_skip_completed_days_and_reprocess_partial_days(
    spark, awkward_dir, index, tmp_path
):
    records_df = read_table(spark, awkward_dir, "address_records")
    output_dir = str(tmp_path)
    geocode_new_days(
        records_df.filter(col("received_at") < DEFAULT_CUT), index, output_dir
    )
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.suffix == ".parquet"
    }
    with interrupted(KeyedTable, "upsert", lambda *_: True), pytest.raises(
        SimulatedCrash
    ):
        geocode_new_days(records_df, index, output_dir)
    geocode_new_days(records_df, index, output_dir)

    ledger_df = ledger_table(spark, output_dir).read()
    assert_tables_equal(ledger_df.toArrow(), run_sql(DAILY_LEDGER_SQL, awkward_dir))
    for table_name, count_col in (("geocoded", "matched"), ("rejects", "rejected")):
        daily_counts_df = (
            spark.read.parquet(f"{output_dir}/{table_name}")
            .groupBy("received_day")
            .count()
        )
        assert tuples(daily_counts_df) == tuples(
            ledger_df.filter(f"{count_col} > 0"), "received_day", count_col
        )
    final_mtimes = get_file_mtimes(tmp_path)
    assert initial_mtimes.items() <= final_mtimes.items()
    geocode_new_days(records_df, index, output_dir)
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_reprocessed_day_discards_rows_from_failed_attempt(
    spark, awkward_dir, index, tmp_path
):
    records_df = read_table(spark, awkward_dir, "address_records")
    with interrupted(KeyedTable, "upsert", lambda *_: True), pytest.raises(
        SimulatedCrash
    ):
        geocode_new_days(records_df, index, str(tmp_path))
    geocode_new_days(records_df, index.limit(0), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "geocoded")).isEmpty()
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == records_df.count()


def test_member_load_is_idempotent_and_preserves_usernames(spark, tmp_path):
    def make_roster(*rows):
        return create_df(
            spark,
            "member_roster",
            [dict(zip(("member_id", "username", "email"), row)) for row in rows],
        )

    store = MemberStore(spark, str(tmp_path))
    initial_df = make_roster(
        (5, "ann", "broken"),
        (6, "ann", "a@b"),
        (7, "ann", "a@b"),
        (8, "", "a@b"),
        (9, "bo", "broken"),
    )
    for _ in range(2):
        store.load_members(initial_df)
        assert tuples(store.members.read(), "member_id", "email") == [(6, "a@b")]
        assert tuples(store.refused_members.read(), "status") == [
            ("bad_email",),
            ("bad_email",),
            ("duplicate",),
            ("no_username",),
        ]

    statuses_df = store.load_members(
        make_roster((1, "ann", "a@b"), (6, "cy", "c@d"), (9, "bo", "b@c"))
    )
    assert tuples(statuses_df, "member_id", "status") == [
        (1, "duplicate"),
        (6, "id_taken"),
        (9, "created"),
    ]
    assert tuples(store.members.read(), "member_id") == [(6,), (9,)]
    assert tuples(store.refused_members.read(), "member_id") == [
        (1,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]


def test_address_load_handles_replayed_and_out_of_order_batches(
    spark, awkward_dir, index, tmp_path
):
    roster_df, records_df = read_tables(
        spark, awkward_dir, "member_roster", "address_records"
    )
    store = MemberStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load_addresses(records_df, index)
    store.load_members(roster_df)
    for batch_df in make_out_of_order_batches_with_replay(records_df, "received_at"):
        store.load_addresses(batch_df, index)

    assert_tables_equal(
        store.positions.read().toArrow(), run_sql(MEMBER_POSITIONS_SQL, awkward_dir)
    )
    rejected_df = store.refused_records.read()
    assert tuples(rejected_df.select("error").distinct()) == [
        ("no_match",),
        ("no_member",),
    ]
    assert rejected_df.count() == rejected_df.select("record_id").distinct().count()


def test_replayed_load_leaves_output_files_unchanged(
    spark, awkward_dir, index, tmp_path
):
    table_names = (
        "member_roster",
        "address_records",
        "lookup_responses",
        "gazetteer_changes",
    )
    roster_df, records_df, responses_df, changes_df = read_tables(
        spark, awkward_dir, *table_names
    )

    def load_and_get_mtimes() -> dict:
        store = MemberStore(spark, str(tmp_path))
        store.load_members(roster_df)
        store.load_addresses(records_df, index)
        update_cache(cache_table(spark, str(tmp_path)), responses_df)
        StoredGazetteer(spark, str(tmp_path)).merge(changes_df)
        return get_file_mtimes(tmp_path)

    assert load_and_get_mtimes() == load_and_get_mtimes()


def test_gazetteer_merge_handles_replayed_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    gazetteer_df, changes_df = read_tables(
        spark, awkward_dir, "gazetteer", "gazetteer_changes"
    )
    store = StoredGazetteer(spark, str(tmp_path))
    store.replace(gazetteer_df)
    for batch_df in make_out_of_order_batches_with_replay(changes_df, "changed_at"):
        store.merge(batch_df)
    assert_tables_equal(
        store.places().toArrow(), run_sql(MERGED_GAZETTEER_SQL, awkward_dir)
    )


def test_cache_update_handles_replayed_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    cache = cache_table(spark, str(tmp_path))
    for batch_df in make_out_of_order_batches_with_replay(
        read_table(spark, awkward_dir, "lookup_responses"), "requested_at"
    ):
        update_cache(cache, batch_df)
    assert_tables_equal(cache.read().toArrow(), run_sql(LOOKUP_CACHE_SQL, awkward_dir))


def test_lookup_queue_is_sorted_across_part_files(cluster_like, awkward_dir, tmp_path):
    row_count = plan_pending_lookups(cluster_like, awkward_dir, str(tmp_path)).count()
    part_dfs = [
        cluster_like.read.parquet(str(path)) for path in sorted(tmp_path.glob("part-*"))
    ]
    assert len(part_dfs) > 1
    assert [
        row.queue_position for part_df in part_dfs for row in part_df.collect()
    ] == list(range(1, row_count + 1))
