"""Reports on address records: data profiles, geocoding match rates, and coverage gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from doorpin.functions.address import match_key
from doorpin.functions.members import deterministic_random
from doorpin.functions.text import strip_line
from doorpin.functions.times import utc_date
from doorpin.operators.joins import lookup, top_k_per_key
from doorpin.plans.geocoding import (
    build_index,
    lookup_coordinates,
    find_unmatched,
    with_match_key,
)
from doorpin.plans.tolerant import street, with_street_components
from doorpin.schemas import RECORD_FIELDS
from doorpin.sources.scratch import checkpoint

# Pre-aggregate sketches into this many groups so that no single task has to merge a sketch from every other task.
_MERGE_GROUPS = 256


def compute_match_rates(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count records, matches and distinct matched places by normalized ZIP code, by state and overall."""
    key_counts = with_match_key(records).groupBy("match_key", "state", "zip").count()
    joined = lookup(key_counts, build_index(gazetteer), "match_key")
    normalized = joined.withColumns(
        {"state": match_key("state"), "zip": match_key("zip")}
    )
    area_totals = normalized.rollup("state", "zip").agg(
        lit(["zip", "state", "all"])[grouping("state") + grouping("zip")].alias(
            "area_level"
        ),
        F.sum("count").alias("records"),
        expr("sum(IF(place_id IS NULL, 0, count)) AS matched"),
        count_distinct("place_id").alias("places"),
    )
    return area_totals.fillna("", ["state", "zip"]).selectExpr(
        "area_level",
        "state",
        "zip",
        "records",
        "matched",
        "places",
        "matched / records AS match_rate",
    )


def rank_unmatched_streets(
    records: DataFrame, gazetteer: DataFrame, per_state: int = 10
) -> DataFrame:
    """Return each state's top streets by unmatched record count, counting only records with a house number."""
    unmatched = with_street_components(find_unmatched(records, gazetteer)).filter(
        "house_number <> ''"
    )
    street_counts = unmatched.groupBy(
        match_key("state").alias("state"),
        match_key("zip").alias("zip"),
        street().alias("street"),
    ).agg(
        count("*").alias("records"),
        count_distinct("house_number").alias("house_numbers"),
    )
    ranked = top_k_per_key(
        street_counts,
        ["state"],
        [desc("records"), "zip", "street"],
        per_state,
        "street_rank",
    )
    return ranked.select(
        "state", "street_rank", "zip", "street", "records", "house_numbers"
    )


def profile_fields(
    records: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Profile each text field: null, blank, padded and distinct counts, max length and most common non-blank value."""
    value_counts = (
        records.unpivot([], list(fields), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    placeholder_rows = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(fields))), lit(None), lit(0)
    )
    values = value_counts.union(placeholder_rows).withColumn(
        "stripped", strip_line("value")
    )
    profile = values.groupBy("field_name").agg(
        expr("sum(IF(value IS NULL, count, 0)) AS null_values"),
        expr("sum(IF(value IS NOT NULL AND stripped = '', count, 0)) AS blank_values"),
        expr(
            "sum(IF(stripped <> '' AND stripped <> value, count, 0)) AS padded_values"
        ),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
        expr("min(IF(stripped <> '', struct(-count, value, count), NULL)) AS top"),
    )
    return profile.selectExpr(
        "*", "top.value AS top_value", "coalesce(top.count, 0) AS top_count"
    ).drop("top")


def sample_for_review(
    records: DataFrame, gazetteer: DataFrame, seed: int, per_stratum: int = 20
) -> DataFrame:
    """Sample records uniformly without replacement, stratified by state and match status.

    Records with the lowest deterministic random values are selected, so the sample depends on the seed but not
    on partitioning.
    """
    stratum_keys = ["state", "matched"]
    population = checkpoint(
        lookup_coordinates(records, build_index(gazetteer)).select(
            match_key("state").alias("state"),
            col("error").isNull().alias("matched"),
            "record_id",
        )
    )
    sampled = top_k_per_key(
        population,
        stratum_keys,
        [deterministic_random("record_id", "review", seed), "record_id"],
        per_stratum,
        "slot",
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "slot", "record_id", "stratum_size"
    )


def _prepare_sketch_input(records: DataFrame) -> DataFrame:
    keyed = with_match_key(records).filter("match_key <> ''")
    return keyed.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)


def estimate_distinct_locations(records: DataFrame, precision: int = 14) -> DataFrame:
    """Count records with a match key per UTC day received, and estimate daily and cumulative distinct keys.

    Only HyperLogLog sketches of 2**``precision`` registers are shuffled. The default is accurate to about 1%.
    """
    daily_sketches = (
        _prepare_sketch_input(records)
        .groupBy(utc_date("received_at").alias("received_day"), "merge_group")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("match_key", precision).alias("locations"),
        )
        .groupBy("received_day")
        .agg(
            F.sum("records").alias("records"),
            hll_union_agg("locations").alias("locations"),
        )
    )
    # An unpartitioned window is safe here: it holds one row per calendar day regardless of the record count.
    cumulative_window = Window.orderBy("received_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sketches = daily_sketches.withColumn(
        "locations_to_date", hll_union_agg("locations").over(cumulative_window)
    )
    # An unmerged sketch's estimate depends on input order. Union it with itself to make it order-independent.
    return sketches.withColumns(
        {
            name: hll_sketch_estimate(hll_union(name, name))
            for name in ("locations", "locations_to_date")
        }
    )


def estimate_frequent_locations(
    records: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Estimate counts for match keys that occur in at least ``1 / inverse_support`` of the records that have a key.

    Only frequent-item sketches are shuffled. Estimates never undercount, and overcount by less than half
    the reporting threshold, so no frequent key is missed and none under half the threshold is reported.
    """
    max_items_tracked = 10 * inverse_support
    merged = (
        _prepare_sketch_input(records)
        .groupBy("merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(match_key, {max_items_tracked}) AS sketch"),
        )
        # Without a grouping key, a task with no input would have to emit an empty sketch, which Spark does not support.
        .groupBy(lit("all"))
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    counts = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))"
    )
    return counts.filter(col("count") * inverse_support >= col("total")).selectExpr(
        "item AS match_key", "count AS records"
    )
