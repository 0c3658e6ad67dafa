"""Properties of the plans that decide whether they hold up on large, skewed tables."""

import random
import re
import string
from collections import defaultdict
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, spark_partition_id

from doorpin.jobs.address_files import geocode_files
from doorpin.jobs.generation import generate_geocoded_files
from doorpin.operators import trigrams, word_sets
from doorpin.operators.joins import top_k_per_key
from doorpin.operators.trigrams import find_best_trigram_match
from doorpin.plans.geocoding import geocode
from doorpin.queries import (
    address_lines,
    geocoding,
    lookups,
    members,
    pools,
    reports,
    tolerant,
)
from doorpin.sources.scratch import checkpoint
from tests import brute_force
from tests.support import (
    data_dir,
    create_df,
    get_physical_plan,
    settings,
    tuples,
    work_done,
)


@pytest.mark.parametrize("adaptive", [True, False], ids=["adaptive", "salted"])
def test_a_hot_address_is_joined_by_many_tasks(cluster_like, adaptive):
    locality = [
        "'' AS address2",
        "'Aldby' AS city",
        "'QA' AS state",
        "'01001' AS zip",
        "'VLD' AS country",
    ]
    records = cluster_like.range(90_000, numPartitions=30).selectExpr(
        "id AS record_id",
        "md5(string(id)) AS username",
        "IF(id % 3 = 0, 1, id % 5000) || ' Elm St' AS address1",
        *locality,
    )
    places = cluster_like.range(5000).selectExpr(
        "id AS place_id",
        "id || ' Elm Street' AS address1",
        *locality,
        "1D AS lat",
        "2D AS lng",
    )
    scaled_down = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(cluster_like, scaled_down):
        geocoded = checkpoint(geocode(records, places)[0])
    per_task = [
        count for _, count in geocoded.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(per_task) == 90_000
    assert max(per_task) < 9_000


def test_top_rows_are_cut_before_the_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"),
            ["key"],
            ["id"],
            20,
            "rank",
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .*Partial", plan)


def test_scans_read_only_what_a_query_needs(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(reports.match_rate_by_area(spark, data_dir("sf0.001")))
    assert (
        "ReadSchema: struct<address1:string,city:string,state:string,zip:string,country:string>"
        in plan
    )


def test_keys_are_cleaned_once_per_table(spark):
    assert (
        get_physical_plan(
            members.member_density_grid(spark, data_dir("sf0.001"))
        ).count("(ST)REET")
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        geocoding.list_rejected_records,
        address_lines.parse_address_lines,
        pools.check_address_pool,
        pools.name_pool_weights,
        pools.portable_pool_draws,
        tolerant.repair_address_fields,
        tolerant.geocode_missing_suffix,
        lookups.geocode_from_cache,
        members.member_households,
        reports.top_unmatched_streets,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_stay_in_the_jvm_and_distributed(cluster_like, query):
    plan = get_physical_plan(query(cluster_like, data_dir("sf0.001")))
    assert not re.search("Python|Cartesian|NestedLoop|BroadcastExchange", plan)


@pytest.fixture
def gazetteer(spark, tmp_path):
    places = create_df(
        spark, "gazetteer", [(1, "1 Elm St", "Aldby", "QA", "01001", "VLD", 1.5, 2.5)]
    )
    places.write.parquet(f"{tmp_path}/places")
    return f"{tmp_path}/places"


@pytest.mark.parametrize("on_failure", ["skip", "stop"])
def test_the_file_job_shuffles_its_lines_three_times(
    cluster_like, tmp_path, gazetteer, on_failure
):
    (tmp_path / "in.csv").write_text(
        "u,1 Elm St,,Aldby,QA,01001,VLD\n" * 19_000 + "short\n" * 1000
    )
    with work_done(cluster_like, tmp_path) as work:
        geocode_files(
            cluster_like, f"{tmp_path}/in.csv", gazetteer, f"{tmp_path}/out", on_failure
        )
    assert 2 * 20_000 < work["shuffled"] <= 3 * 20_000


def test_members_are_shuffled_once_per_draw_and_once_for_their_order(
    cluster_like, tmp_path, gazetteer
):
    (tmp_path / "pool").write_text("heading\n1 Elm St,,Aldby,QA,01001,VLD\nshort\n")
    with work_done(cluster_like, tmp_path) as work:
        generate_geocoded_files(
            cluster_like,
            20_000,
            *[f"{tmp_path}/pool"] * 2,
            gazetteer,
            f"{tmp_path}/out",
            1,
            "dummy",
        )
    assert 20_000 < work["shuffled"] < 4.01 * 20_000


def generate_town_keys(
    streets: int, houses: int, keys_per_kind: int
) -> tuple[list[str], dict[str, list[str]]]:
    """The keys of a town's places, and keys that miss them in each of four ways."""
    chance = random.Random(streets)
    names = [
        "".join(chance.choices(string.ascii_uppercase, k=chance.randint(5, 10)))
        for _ in range(streets)
    ]
    doors = [
        (number, name)
        for name in names
        for number in chance.sample(range(1, 2 * houses), houses)
    ]

    def key(number: int, name: str, unit: str = "", code: int = 1001) -> str:
        return f"{number} {name} RD {unit}LONGTOWN QA {code:05d} VLD"

    def misspelled(name: str) -> str:
        spot = chance.randrange(len(name))
        return (
            name[:spot]
            + chance.choice(["", *string.ascii_uppercase])
            + name[spot + chance.randint(0, 1) :]
        )

    faults = {
        "wrong ZIP code": lambda number, name: key(
            number, name, code=chance.randrange(100_000)
        ),
        "added unit": lambda number, name: key(
            number, name, f"APT {chance.randint(1, 300)} "
        ),
        "typing error": lambda number, name: key(number, misspelled(name)),
        "unlisted number": lambda number, name: key(chance.randrange(4 * houses), name),
    }
    places = [key(*door) for door in doors]
    asked = {
        kind: {fault(*door) for door in chance.sample(doors, keys_per_kind)}
        for kind, fault in faults.items()
    }
    return places, {
        kind: sorted(keys.difference(places)) for kind, keys in asked.items()
    }


def create_town_dfs(spark, places: list[str], asked: dict[str, list[str]]):
    queries = create_df(spark, "text string", zip(set().union(*asked.values())))
    return queries, create_df(
        spark, "item bigint, text string", list(enumerate(places))
    )


def test_the_closest_place_is_found_for_every_kind_of_fault_in_a_dense_town(spark):
    places, asked = generate_town_keys(streets=25, houses=4000, keys_per_kind=150)
    found = {
        row.text: row.similarity
        for row in find_best_trigram_match(
            *create_town_dfs(spark, places, asked), 0.7
        ).collect()
    }

    holders = defaultdict(list)
    for item, text in enumerate(places):
        for gram in brute_force.trigrams(text):
            holders[gram].append(item)
    holders = {gram: np.array(items) for gram, items in holders.items()}
    sizes = np.bincount(np.concatenate(list(holders.values())))

    def best_of_all(key: str) -> float:
        grams = brute_force.trigrams(key)
        shared = np.bincount(
            np.concatenate([holders[gram] for gram in grams & holders.keys()]),
            minlength=len(places),
        )
        return (shared / (sizes + len(grams) - shared)).max()

    for kind, keys in asked.items():
        right = [
            found.get(key) == best for key in keys if (best := best_of_all(key)) >= 0.7
        ]
        assert len(right) > 20 and sum(right) >= 0.95 * len(right), kind


def test_keys_with_two_faults_get_the_place_that_comparing_all_pairs_gives(
    cluster_like,
):
    places, asked = generate_town_keys(streets=100, houses=100, keys_per_kind=300)
    chance = random.Random(5)
    # Made up for the test: each misspelled key gets a wrong digit in its ZIP code as well.
    keys = {
        key.replace("01001", f"0100{chance.randint(2, 9)}")
        for key in asked["typing error"]
    }
    keys.update(asked["unlisted number"][:50])
    grams = list(map(brute_force.trigrams, places))
    expected = set()
    for key in keys:
        own = brute_force.trigrams(key)
        scores = [brute_force.jaccard(own, other) for other in grams]
        if (best := max(scores)) >= 0.7:
            expected.add((key, scores.index(best), best))

    found = tuples(
        find_best_trigram_match(
            *create_town_dfs(cluster_like, places, {"all": sorted(keys)}), 0.7
        )
    )
    assert len(expected) > 150
    assert found == sorted(
        expected
    ), f"{len(expected.intersection(found))} of {len(expected)} are right"


def test_closest_places_do_not_depend_on_partitions_and_their_candidates_grow_linearly(
    cluster_like,
):
    small, large = (
        create_town_dfs(
            cluster_like, *generate_town_keys(5 * scale, 200 * scale, 50 * scale**2)
        )
        for scale in (2, 4)
    )

    def pairs(town) -> int:
        with patch.object(trigrams, "_best", wraps=trigrams._best) as scoring:
            find_best_trigram_match(*town, 0.7)
        return sum(call.args[0].distinct().count() for call in scoring.call_args_list)

    assert pairs(large) < 5 * pairs(small)
    expected = tuples(find_best_trigram_match(*small, 0.7))
    with settings(cluster_like, {"spark.sql.shuffle.partitions": 11}):
        assert (
            tuples(
                find_best_trigram_match(*(rows.repartition(3) for rows in small), 0.7)
            )
            == expected
        )


def test_the_closest_place_search_shuffles_few_rows_per_text(cluster_like, tmp_path):
    places, asked = generate_town_keys(streets=50, houses=100, keys_per_kind=250)
    with work_done(cluster_like, tmp_path) as work:
        assert (
            find_best_trigram_match(
                *create_town_dfs(cluster_like, places, asked), 0.7
            ).count()
            > 500
        )
    assert work["shuffled"] < 10 * (len(places) + sum(map(len, asked.values())))


@pytest.mark.parametrize(("threshold", "per_tile"), [(0.7, 200_000), (0.4, 150)])
def test_closest_texts_of_any_form_are_those_of_all_pairs_in_one_tile_or_many(
    cluster_like, threshold, per_tile
):
    chance = random.Random(7)
    # Made up for the test: texts of few letters, so with many ties, and with spaces anywhere or nowhere.
    texts = [
        "".join(chance.choices("AABB𝒜 ", k=chance.randint(0, 14))) for _ in range(2000)
    ]
    long = "".join(chance.choices(string.ascii_uppercase + " ", k=900))
    items = [*texts[:1000], long, long[3:]]
    queries = [*texts[1000:], long[:800]]
    grams = list(map(brute_force.trigrams, items))
    expected = set()
    for query in queries:
        if own := brute_force.trigrams(query):
            scores = [brute_force.jaccard(own, other) for other in grams]
            if (best := max(scores)) >= threshold:
                expected.add((query, scores.index(best), best))

    tables = create_town_dfs(cluster_like, items, {"all": [*queries, None]})
    with patch.multiple(trigrams, _FAMILIES_AT_ONCE=100, _HEAD_TRIGRAMS_AT_ONCE=5000):
        assert tuples(find_best_trigram_match(*tables, threshold, per_tile)) == sorted(
            expected
        )
    assert len(expected) > 100


def test_no_text_is_closest_without_queries_or_without_items(spark):
    queries, items = create_town_dfs(spark, ["1 ELM ST"], {"all": ["1 ELM ST"]})
    assert tuples(find_best_trigram_match(queries.limit(0), items, 0.7)) == []
    assert tuples(find_best_trigram_match(queries, items.limit(0), 0.7)) == []


@pytest.mark.parametrize(("own_words", "common_words"), [(1, 15), (2, 14), (4, 36)])
def test_pairs_of_long_texts_grow_linearly(spark, own_words, common_words):
    def pairs(count: int) -> int:
        words = [f"{word}-%1$d" for word in range(own_words)] + [
            f"common{word}" for word in range(common_words)
        ]
        items = spark.range(count).select(
            col("id").alias("item"), format_string(" ".join(words), "id").alias("text")
        )
        with patch.object(word_sets, "_best", wraps=word_sets._best) as scoring:
            ranked = word_sets.find_top_k_similar(items, items, Fraction(7, 10), 3)
        assert tuples(
            ranked.filter(col("text").startswith("0-77 ")), "rank", "item"
        ) == [(1, 77), (2, 0), (3, 1)]
        return sum(call.args[0].count() for call in scoring.call_args_list)

    assert pairs(2000) < 4.1 * pairs(500)
