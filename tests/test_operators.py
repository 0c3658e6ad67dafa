"""Tests for the generic operators against brute force, with limits set low enough to exercise every large-data path."""

import itertools
import random
import statistics
import string
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc

from doorpin.operators.edit_distance import join_by_edit_distance
from doorpin.operators.graph import resolve_pointer_chains, label_components
from doorpin.operators.joins import lookup
from doorpin.operators.ordering import (
    with_sequence_columns,
    median_per_key,
    add_global_row_number,
)
from doorpin.operators.ranges import UNBOUNDED_END, range_join, range_join_min
from doorpin.operators.spatial import PointIndex
from doorpin.operators.trigrams import find_best_trigram_match
from doorpin.operators.word_sets import find_top_k_similar
from tests import brute_force
from tests.support import create_df, haversine_metres, tuples


@pytest.fixture
def chance():
    return random.Random(7)


def group_by_label(pairs) -> set[frozenset]:
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def test_lookup_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        lookup(
            create_df(spark, "key int", []), create_df(spark, "key bigint", []), "key"
        )


def test_add_global_row_number_across_range_partitions(cluster_like, chance):
    rows = [
        (chance.randint(0, 3), row_id)
        for row_id in chance.sample(range(-(10**12), 10**12), 300)
    ]
    numbered_df = add_global_row_number(
        create_df(cluster_like, "score int, id bigint", rows),
        [desc("score"), "id"],
        "n",
        start=1,
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert tuples(numbered_df, "n", "score", "id") == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_with_sequence_columns_handles_hot_key_across_range_partitions(
    cluster_like, chance
):
    keys = ["hot"] * 20 + ["a", "b", "z", None]
    rows = [
        (chance.choice(keys), step, chance.choice([None, 1, 2])) for step in range(300)
    ] + [("once", 300, 1)]
    result_df = with_sequence_columns(
        create_df(cluster_like, "key string, step int, value int", rows),
        ["key"],
        ["step"],
        ["value"],
        col("value") == 1,
    )

    expected = []
    for key, step, _ in rows:
        preceding = [row[2:] for row in rows[:step] if row[0] == key]
        following = [row[2:] for row in rows[step + 1 :] if row[0] == key]
        running_count = [*preceding, rows[step][2:]].count((1,))
        expected.append(
            (
                step,
                running_count,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
        )
    assert tuples(result_df, "step", "position", "previous", "following") == expected


def test_median_per_key_is_exact_for_groups_larger_than_quantile_sketch(
    cluster_like, chance
):
    groups = {
        f"size {size}": [chance.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 120_000, 60_001)
    }
    groups |= {"ties": [1.0] * 30_000 + [2.0] * 30_000, "equal": [5.5] * 9}
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("nulls", None)]
    medians_df = median_per_key(
        create_df(cluster_like, "key string, value double", rows).repartition(7),
        ["key"],
        "value",
        "median",
    )
    assert dict(tuples(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("shortlist", [2, 500])
def test_range_join_min_returns_minimum_value_of_matching_ranges(
    cluster_like, chance, shortlist
):
    lower_bounds = [chance.randint(-200, 200) for _ in range(120)]
    ranges = [
        (chance.choice("aab"), low, low + chance.choice([0, 1, 7, 16]), value)
        for value, low in enumerate(lower_bounds)
    ]
    ranges += [
        ("a", -UNBOUNDED_END, -150, 500),
        ("a", 190, UNBOUNDED_END, 501),
        ("c", 0, 3, 502),
    ]
    points = list(itertools.product("abcd", range(-210, 211))) + [("a", 5), ("a", None)]
    result_rows = range_join_min(
        create_df(cluster_like, "key string, spot bigint", points),
        create_df(
            cluster_like, "key string, low bigint, high bigint, value int", ranges
        ),
        ["key"],
        "spot",
        "value",
        shortlist,
    ).collect()

    assert len(result_rows) == len(points)
    for row in result_rows:
        matching_values = [
            value
            for key, low, high, value in ranges
            if key == row.key and row.spot is not None and low <= row.spot <= high
        ]
        assert row.value == min(matching_values, default=None)


def test_range_join_returns_all_matching_ranges(cluster_like, chance):
    lower_bounds = [chance.randint(-70, 70) for _ in range(60)]
    ranges = [
        (chance.choice("ab"), low, low + chance.choice([0, 1, 2, 7, 8, 2**40]))
        for low in lower_bounds
    ]
    points = list(itertools.product("ac", range(-80, 81)))
    result_df = range_join(
        create_df(cluster_like, "key string, spot bigint", points),
        create_df(cluster_like, "key string, low bigint, high bigint", ranges),
        ["key"],
        "spot",
    )
    expected = [
        (*point, low, high)
        for point in points
        for key, low, high in ranges
        if key == point[0] and low <= point[1] <= high
    ]
    assert tuples(result_df, "key", "spot", "low", "high") == sorted(expected)


def test_label_components_on_long_path_star_and_random_graphs(cluster_like, chance):
    edges = [(vertex, vertex + 1) for vertex in range(1500)] + [
        (-1, -vertex) for vertex in range(1, 500)
    ]
    edges += [
        (chance.randint(2000, 2999), chance.randint(2000, 2999)) for _ in range(500)
    ] * 2
    labelled_df = label_components(
        cluster_like.range(-600, 3000),
        "id",
        create_df(cluster_like, "src int, dst int", edges),
        "label",
    )
    assert group_by_label(labelled_df.collect()) == brute_force.connected_components(
        range(-600, 3000), edges
    )


@pytest.mark.parametrize("longest", [1, 3, 4, 16, 70])
def test_resolve_pointer_chains(spark, longest):
    pointers = {source: source - 1 for source in range(1, longest + 1)} | {
        200: None,
        300: 300,
        301: 300,
        400: 401,
        401: 400,
    }
    result_df = resolve_pointer_chains(
        create_df(spark, "source bigint, target bigint", pointers.items())
    )
    expected_acyclic = [
        (source, 0, source, True) for source in range(1, longest + 1)
    ] + [(200, None, 1, True)]
    assert tuples(result_df) == expected_acyclic + [
        (source, None, None, False) for source in (300, 301, 400, 401)
    ]


@pytest.fixture
def points(chance):
    """Return point clusters of widely varying density at mid-latitudes, the antimeridian and the South Pole."""
    coords = [
        (45 + chance.gauss(0, stddev), 7 + chance.gauss(0, stddev))
        for stddev in (1e-6, 3e-4, 3e-3)
        for _ in range(60)
    ]
    coords += [
        (chance.gauss(0, 2e-3), chance.gauss(0, 2e-3) % 360 - 180) for _ in range(60)
    ]
    coords += [
        (-90 + chance.random() / 300, chance.uniform(-180, 180)) for _ in range(60)
    ]
    return [
        (label, *coord, chance.randint(1, 5))
        for label, coord in enumerate(coords + [coords[70]] * 20)
    ]


POINT_SCHEMA = "label bigint, lat double, lng double, weight bigint"


@pytest.mark.parametrize("leaf_size", [12, 1000])
def test_point_index_matches_brute_force(spark, chance, points, leaf_size):
    points_df = create_df(spark, POINT_SCHEMA, points)
    index = PointIndex(points_df, 150, leaf_size=leaf_size)
    queries = [
        (label, lat + chance.random() / 700, lng, 1) for label, lat, lng, _ in points
    ]
    distances = {
        query[0]: sorted(
            (haversine_metres(query[1:3], point[1:3]), point[0], point[3])
            for point in points
        )
        for query in queries
    }

    within_radius = {
        label: [neighbour for neighbour in neighbours if neighbour[0] <= 150]
        for label, neighbours in distances.items()
    }
    expected_totals = [
        (
            label,
            sum(neighbour[2] for neighbour in neighbours),
            min(neighbour[1] for neighbour in neighbours),
        )
        for label, neighbours in within_radius.items()
        if neighbours
    ]
    assert (
        tuples(index.within(create_df(spark, POINT_SCHEMA, queries), 150))
        == expected_totals
    )

    expected_nearest = [
        (label, neighbours[0][1], pytest.approx(neighbours[0][0]))
        for label, neighbours in distances.items()
        if neighbours[0][0] <= 60
    ]
    assert (
        tuples(index.nearest(create_df(spark, POINT_SCHEMA, queries), 60))
        == expected_nearest
    )

    labels = range(len(points))
    brute_force_edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if haversine_metres(a[1:3], b[1:3]) <= 60
    ]
    assert brute_force.connected_components(
        labels, index.links(points_df, 60).collect()
    ) == brute_force.connected_components(labels, brute_force_edges)


@pytest.mark.parametrize(
    "degrees", [0, 1e-4], ids=["copies of one point", "metres apart"]
)
def test_point_index_avoids_all_pairs_links_in_dense_cluster(spark, chance, degrees):
    rows = [
        (label, 45 + chance.random() * degrees, 7 + chance.random() * degrees, 1)
        for label in range(5000)
    ]
    points_df = create_df(spark, POINT_SCHEMA, rows)
    assert PointIndex(points_df, 100).links(points_df, 100).count() <= 8 * len(rows)


@pytest.mark.parametrize("bucket_size", [4, 1000])
@pytest.mark.parametrize("max_edits", [1, 2])
def test_join_by_edit_distance(spark, chance, max_edits, bucket_size):
    texts = {"".join(chance.choices("ab𝒜", k=chance.randint(0, 9))) for _ in range(400)}
    left_df = create_df(
        spark, "key int, text string", [(1, text) for text in texts] + [(2, "ab")]
    )
    right_df = create_df(
        spark, "key int, text string, other string", [(1, text, text) for text in texts]
    )
    result_df = join_by_edit_distance(
        left_df, right_df, ["key"], "text", max_edits, bucket_size
    )
    distances = (
        (1, a, b, brute_force.edit_distance(a, b)) for a in texts for b in texts
    )
    assert set(tuples(result_df, "key", "text", "other", "edits")) == {
        pair for pair in distances if pair[3] <= max_edits
    }


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2), Fraction(1)])
def test_find_top_k_similar_on_short_and_long_texts(spark, chance, threshold):
    def generate_text() -> str:
        vocabulary = string.ascii_letters[: chance.choice([8, 14, 20, 34])]
        return " ".join(
            chance.choices(
                vocabulary, k=chance.randint(0, 30 if len(vocabulary) < 30 else 120)
            )
        )

    queries = {generate_text() for _ in range(160)}
    items = list(enumerate([generate_text() for _ in range(270)] * 2))
    result_df = find_top_k_similar(
        create_df(spark, "text string", zip(queries)),
        create_df(spark, "item bigint, text string", items),
        threshold,
        3,
    )

    expected = []
    for query in sorted(queries):
        scores = sorted(
            (-brute_force.jaccard(set(query.split()), set(text.split())), item_id)
            for item_id, text in items
        )
        expected += [
            (query, rank, item_id, -negated_score)
            for rank, (negated_score, item_id) in enumerate(scores[:3], 1)
            if -negated_score >= float(threshold)
        ]
    assert tuples(result_df, "text", "rank", "item", "similarity") == expected


def test_find_best_trigram_match_returns_exact_jaccard_similarity(spark, chance):
    streets = ["".join(chance.choices("ABCDEFGHIKLMNÖ𝒜", k=9)) for _ in range(60)]
    items = list(
        enumerate(
            [
                f"{number} {street} RD LONGTOWN QA 01001 VLD"
                for street in streets
                for number in range(1, 30)
            ]
            + ["AB"]
        )
    )
    queries = {text[:6] + text[7:] for _, text in items[::11]} | {
        f"77 {street} RD LONGTOWN QA 01001 VLD" for street in streets
    }
    queries_df = create_df(
        spark, "text string", zip([*queries, "", "AB", "NOTHING LIKE IT"])
    )
    matches = find_best_trigram_match(
        queries_df, create_df(spark, "item bigint, text string", items), 0.7
    ).collect()

    item_trigrams = [brute_force.trigrams(text) for _, text in items]
    scores = {
        query: [
            brute_force.jaccard(brute_force.trigrams(query), candidate)
            for candidate in item_trigrams
        ]
        for query in queries
    }
    assert all(row.similarity == scores[row.text][row.item] >= 0.7 for row in matches)
    assert sum(row.similarity == max(scores[row.text]) for row in matches) >= 0.9 * len(
        queries
    )
    assert len({row.text for row in matches}) == len(matches)
