"""Tests that masking preserves relationships between rows and replaces their content. The pools are synthetic."""

import math
import re
from collections import Counter

from doorpin.jobs.masking import mask_tables
from doorpin.sources.tables import read_tables
from tests import brute_force
from tests.support import create_df, tuples

NAMES = ["Heading", " Zed ", "Zed", "Yan_7", ""]
ADDRESSES = [
    "heading",
    "1 Pool Rd,,Poolby,ZZ,09999,VLD,,,",
    '"2, Pool Rd",,Poolby,ZZ,09999,VLD',
]


def run_masking(spark, roster_df, records_df, output_dir, seed: int):
    pool_dfs = (
        create_df(spark, "name_pool", list(enumerate(lines)))
        for lines in (NAMES, ADDRESSES)
    )
    return mask_tables(roster_df, records_df, *pool_dfs, str(output_dir), seed)


def test_masking_preserves_relationships_and_duplicates_using_only_pool_values(
    cluster_like, awkward_dir, tmp_path
):
    source_dfs = read_tables(
        cluster_like, awkward_dir, "member_roster", "address_records"
    )
    masked_dfs = run_masking(cluster_like, *source_dfs, tmp_path, seed=1)
    source_members, source_records, masked_members, masked_records = (
        df.orderBy(df.columns[0]).collect() for df in source_dfs + masked_dfs
    )
    row_pairs = list(
        zip(
            source_members + source_records,
            masked_members + masked_records,
            strict=True,
        )
    )
    assert all(source[0] == masked[0] for source, masked in row_pairs)

    user_mappings = {
        (
            source.username or None,
            masked.username,
            masked.first_name,
            masked.last_name,
            masked.email,
        )
        for source, masked in row_pairs
    }
    assert (
        len(user_mappings)
        == len({mapping[0] for mapping in user_mappings})
        == len({mapping[1] for mapping in user_mappings})
    )
    user_mappings.remove((None,) * 5)
    for _, username, first_name, last_name, email in user_mappings:
        assert (
            re.fullmatch(rf"{first_name[:1]}{last_name}_\d+", username)
            and email == f"{username}@test.com"
        )
    name_counts = Counter(name for mapping in user_mappings for name in mapping[2:4])
    assert name_counts.keys() == {"Zed", "Yan_7", ""} and abs(
        name_counts["Zed"] - len(user_mappings)
    ) < 3 * math.sqrt(len(user_mappings))
    assert {member.password for member in masked_members} == {"placeholder"}

    address_mappings = {
        (brute_force.key_of(source), masked.address_line, masked.address1)
        for source, masked in zip(source_records, masked_records)
    }
    assert len(address_mappings) == len({key for key, *_ in address_mappings})
    assert {(bool(key), line, street) for key, line, street in address_mappings} == {
        (False, None, ""),
        (True, ADDRESSES[1], "1 Pool Rd"),
        (True, ADDRESSES[2], "2, Pool Rd"),
    }


def test_masking_depends_on_seed_but_not_partitioning(spark, awkward_dir, tmp_path):
    def collect_masked_rows(num_partitions: int, seed: int) -> list:
        source_dfs = read_tables(spark, awkward_dir, "member_roster", "address_records")
        return list(
            map(
                tuples,
                run_masking(
                    spark,
                    *(df.repartition(num_partitions) for df in source_dfs),
                    tmp_path,
                    seed,
                ),
            )
        )

    assert (
        collect_masked_rows(1, seed=1)
        == collect_masked_rows(5, seed=1)
        != collect_masked_rows(1, seed=2)
    )
