"""Tests that sketches, hashing and clustering meet their accuracy guarantees."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from doorpin.plans.lookups import compute_latency_quantiles
from doorpin.plans.member_geography import assign_region_centers
from doorpin.plans.reports import (
    estimate_distinct_locations,
    estimate_frequent_locations,
    profile_fields,
)
from doorpin.queries import lookups, members, reports, tolerant
from tests import brute_force
from tests.support import timestamp_at, data_dir, create_df, run_sql, tuples


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.001")


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def many_records():
    """Generate records with far more distinct addresses than a sketch holds, a few heavy hitters and a blank address."""
    rng = random.Random(2)
    numbers = [
        int(rng.paretovariate(0.9)) if rng.random() < 0.4 else rng.randrange(10**6)
        for _ in range(150_000)
    ]
    records = [
        {
            "address1": f"{number} Elm St",
            "received_at": timestamp_at(days=int(rng.expovariate(1))),
        }
        for number in numbers
    ]
    return [
        dict.fromkeys(("city", "state", "zip", "country")) | record
        for record in records
        + [{"address1": " ", "received_at": timestamp_at(days=-1)}]
    ]


def assert_distinct_counts(estimates, records: list[dict]):
    keys_by_day = defaultdict(list)
    for record in records:
        if key := brute_force.key_of(record):
            keys_by_day[record["received_at"].date()].append(key)
    actual, seen_keys = tuples(estimates), set()
    assert [row[:2] for row in actual] == [
        (day, len(keys)) for day, keys in sorted(keys_by_day.items())
    ]
    for day, _, daily_count, cumulative_count in actual:
        seen_keys |= set(keys_by_day[day])
        assert (daily_count, cumulative_count) == pytest.approx(
            (len(set(keys_by_day[day])), len(seen_keys)), rel=0.05, abs=3
        )


def test_distinct_locations(spark, folder):
    assert_distinct_counts(
        reports.approx_distinct_locations(spark, folder),
        read_table_rows(folder, "address_records"),
    )


def test_distinct_estimates_ignore_order_and_duplicates(spark, many_records):
    records = create_df(spark, "address_records", many_records)
    estimates = estimate_distinct_locations(records.coalesce(1))
    assert_distinct_counts(estimates, many_records)
    assert tuples(
        estimate_distinct_locations(records.union(records).repartition(5)).drop(
            "records"
        )
    ) == tuples(estimates.drop("records"))


def assert_frequent_keys(estimates, records: list[dict]):
    exact_counts = Counter(filter(None, map(brute_force.key_of, records)))
    total = exact_counts.total()
    estimated_counts = dict(tuples(estimates))
    assert (
        {key for key, count in exact_counts.items() if count >= total / 1000}
        <= set(estimated_counts)
        != set()
    )
    assert all(
        exact_counts[key] >= total / 2000
        and abs(count - exact_counts[key]) <= math.ceil(total / 2000)
        for key, count in estimated_counts.items()
    )


def test_frequent_locations(cluster_like, folder):
    assert_frequent_keys(
        reports.approx_frequent_locations(cluster_like, folder),
        read_table_rows(folder, "address_records"),
    )


@pytest.mark.parametrize("tasks", [1, 9])
def test_frequent_locations_when_cardinality_exceeds_sketch_capacity(
    spark, many_records, tasks
):
    assert_frequent_keys(
        estimate_frequent_locations(
            create_df(spark, "address_records", many_records).repartition(tasks)
        ),
        many_records,
    )


def test_reports_handle_empty_input(spark):
    empty_df = create_df(spark, "address_records", [])
    assert (
        estimate_frequent_locations(empty_df).collect()
        == estimate_distinct_locations(empty_df).collect()
        == []
    )
    assert (
        tuples(profile_fields(empty_df).drop("field_name"))
        == [(0, 0, 0, 0, None, None, 0)] * 7
    )


def assert_quantiles(estimates, log: list[dict]):
    latencies_by_day = defaultdict(dict)
    for request in log:
        if request["latency_ms"] is not None:
            latencies_by_day[request["requested_at"].date()][request["request_id"]] = (
                request["latency_ms"]
            )
    actual = tuples(estimates)
    assert [row[:2] for row in actual] == [
        (day, len(latencies)) for day, latencies in sorted(latencies_by_day.items())
    ]
    for day, count, *values in actual:
        sorted_latencies = sorted(latencies_by_day[day].values())
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            assert any(
                latency == value and abs(rank - quantile * count) <= 0.005 * count + 1
                for rank, latency in enumerate(sorted_latencies, 1)
            )


def test_latency_quantiles(spark, folder):
    assert_quantiles(
        lookups.approx_latency_quantiles(spark, folder),
        read_table_rows(folder, "lookup_responses"),
    )


def test_latency_quantiles_with_high_daily_volume(cluster_like):
    rng = random.Random(4)
    log = [
        {
            "request_id": request_id,
            "requested_at": timestamp_at(),
            "latency_ms": int(rng.expovariate(1e-6)),
        }
        for request_id in range(60_000)
    ]
    assert_quantiles(
        compute_latency_quantiles(
            create_df(cluster_like, "lookup_responses", log + log[:1] * 30_000)
        ),
        log,
    )


def test_closest_places(spark, folder):
    places = read_table_rows(folder, "gazetteer")
    trigrams_by_place = {
        place["place_id"]: brute_force.trigrams(brute_force.key_of(place))
        for place in filter(brute_force.is_usable, places)
    }
    unmatched_keys = set(
        map(brute_force.key_of, read_table_rows(folder, "address_records"))
    ) - brute_force.get_index_keys(places)
    scores = {
        key: {
            place_id: brute_force.jaccard(brute_force.trigrams(key), place_trigrams)
            for place_id, place_trigrams in trigrams_by_place.items()
        }
        for key in unmatched_keys
    }
    best_scores = {
        key: max(scores_by_place.values()) for key, scores_by_place in scores.items()
    }

    actual = tuples(tolerant.approx_closest_place(spark, folder))
    assert len({key for key, _, _ in actual}) == len(actual)
    assert all(
        similarity == scores[key][place_id] >= 0.7
        for key, place_id, similarity in actual
    )
    assert (
        sum(similarity == best_scores[key] for key, _, similarity in actual)
        >= 0.9 * sum(score >= 0.7 for score in best_scores.values())
        > 0
    )


def assert_regions_converged(result, expected_count: int):
    rows = result.toPandas()
    points = rows[["lat", "lng"]].to_numpy()
    assigned_centers = rows[["center_lat", "center_lng"]].to_numpy()
    centers = np.unique(assigned_centers, axis=0)
    assert rows.member_id.is_unique and len(rows) == expected_count
    assert (
        len(centers)
        == rows.region_id.nunique()
        == min(12, len(np.unique(points, axis=0)))
    )
    min_distances = np.linalg.norm(points[:, None] - centers, axis=2).min(axis=1)
    assert (
        np.linalg.norm(points - assigned_centers, axis=1) <= min_distances + 1e-9
    ).all()
    centroids = rows.groupby("region_id")[["lat", "lng"]].transform("mean").to_numpy()
    assert (np.linalg.norm(centroids - assigned_centers, axis=1) <= 0.001).all()


def test_member_regions(spark, folder):
    assert_regions_converged(
        members.member_region_centers(spark, folder),
        run_sql(members.MEMBER_POSITIONS_SQL, folder).num_rows,
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 2.0)] * 5,
        [(float(i % 5), 0.0) for i in range(40)],
        [(40 + i * 1e-7, 7.0) for i in range(30)] + [(-80.0, -170.0)] * 300,
        [(math.sin(i) * 30, math.cos(i * 1.7) * 60) for i in range(3000)],
    ],
    ids=["one point", "five points", "one tight clump", "evenly spread"],
)
def test_regions_converge_on_edge_case_distributions(spark, points):
    positions = create_df(
        spark,
        "member_id bigint, lat double, lng double",
        [(member_id, *point) for member_id, point in enumerate(points)],
    )
    assert_regions_converged(assign_region_centers(positions), len(points))
