"""Tests for reading and writing files and persisted tables. All lines and addresses are synthetic."""

import csv
import gzip
import io
import itertools
import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import btrim, lit

from doorpin.plans.address_files import (
    join_quoted_lines,
    parse_multiline,
    read_address_csv,
    read_geocoded_csv,
)
from doorpin.plans.members import read_members_csv
from doorpin.queries.address_lines import parse_multiline_address_files
from doorpin.schemas import RECORD_DDL, RECORD_FIELDS
from doorpin.sources import hidden_files, keyed_table
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.scratch import materialize, get_scratch_dir
from doorpin.sources.sinks import write_geocoded_csv, write_members_csv, write_pool
from doorpin.sources.tables import read_parquet, read_table
from doorpin.sources.text_files import read_lines, read_pool
from doorpin.sources.together import run_concurrently
from tests import brute_force
from tests.support import (
    data_dir,
    create_df,
    get_physical_plan,
    settings,
    read_part_files,
    tuples,
)


def test_lines_are_numbered_across_splits_part_files_and_special_filenames(
    cluster_like, tmp_path
):
    root = tmp_path / "in box [1]"
    (root / "parts").mkdir(parents=True)
    large_file_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(600)
    ]
    (root / "a+b 100%é.csv").write_bytes(
        "".join(f"{line}\r\n" for line in large_file_lines).encode()
    )
    (root / "short.csv").write_text("  \n\nno line end")
    (root / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    for part in (100_000, 99_999, 3):
        (root / "parts" / f"part-{part:05d}").write_text(f"{part}\n")

    expected_by_file = {
        "a+b 100%é.csv": large_file_lines,
        "packed.csv.gz": ["one", "two"],
        "parts": ["3", "99999", "100000"],
        "short.csv": ["  ", "", "no line end"],
    }
    with settings(
        cluster_like,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = tuples(read_lines(cluster_like, str(root)))
    assert actual == [
        (name, line_no, line)
        for name, lines in expected_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize(("split_bytes", "chunk_bytes"), [(7, 3), (50, 1000)])
def test_hidden_files_are_read_like_regular_files(
    spark, tmp_path, split_bytes, chunk_bytes
):
    rng = random.Random(split_bytes)
    tokens = ["\n", "\r", "\r\n", '"', ",", "é", "a longer stretch"]
    texts = [
        "\ufeffa\n\ufeffb",
        "\n",
        *("".join(rng.choices(tokens, k=size)) for size in (1, 2, 3, 5, 8, 200, 201)),
    ]
    for prefix in ("", "_"):
        input_dir = tmp_path / f"in{prefix}"
        (input_dir / "parts").mkdir(parents=True)
        (input_dir / "parts" / f"{prefix}part 100%+").write_text("nested\n")
        (input_dir / f"{prefix}packed.gz").write_bytes(
            gzip.compress(texts[-1].encode())
        )
        for file_no, text in enumerate(texts):
            (input_dir / f"{prefix}{file_no}").write_bytes(text.encode())

    def collect_lines(dir_name: str, keep_line_endings: bool) -> list[tuple]:
        lines_df = read_lines(spark, str(tmp_path / dir_name), keep_line_endings)
        return tuples(lines_df.withColumn("file_id", btrim("file_id", lit("_"))))

    with patch.multiple(
        hidden_files, _SPLIT_BYTES=split_bytes, _CHUNK_BYTES=chunk_bytes
    ):
        assert collect_lines("in_", True) == collect_lines("in", True)
        assert collect_lines("in_", False) == (
            regular_lines := collect_lines("in", False)
        )
        assert tuples(read_pool(spark, f"{tmp_path}/in_/_7")) == tuples(
            read_pool(spark, f"{tmp_path}/in/7")
        )
    assert regular_lines[:2] == [("0", 1, "a"), ("0", 2, "\ufeffb")]


def test_carriage_return_ends_line_unless_quoted(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        b'u,1,"a\rb"\rv,2,5" pipe\r\rw,3,"c""\r",x\r\ny,4,"open\rz,5,e'
    )
    assert tuples(
        read_address_csv(spark, str(tmp_path)), "line_no", "username", "address2"
    ) == [
        (1, "u", "a\rb"),
        (2, "v", '5" pipe'),
        (4, "w", 'c"\r'),
        (5, "y", "open"),
        (6, "z", "e"),
    ]


def test_oversized_record_raises_with_file_and_line_number(spark):
    lines_df = create_df(
        spark,
        "address_lines",
        [(8, i, '"open' if i == 3 else "x" * 9) for i in range(50)],
    )
    assert tuples(
        join_quoted_lines(lines_df, 10, max_record_bytes=400), "line_no", "last_line_no"
    )[-1] == (3, 49)
    with pytest.raises(ValueError, match="line 3 of 8 "):
        join_quoted_lines(lines_df, 10, max_record_bytes=399)


def test_read_address_csv(spark, tmp_path):
    lines = [
        "a, 1 Elm St,,Town,Qa,01001,VLD,,,",
        "d,4 Fir,,Town,QA,01003,",
        'c,"3 Ash, Rear","x ""y""",Town,QA,01002,VLD',
        'e,5" Pipe,6" x,Town,QA,01,VLD',
        "",
        ",,,,,,",
        "   ",
        'b,2 Oak Rd,"side',
        'door",Town,QA,01001,VLD',
    ]
    path = tmp_path / "one.csv"
    path.write_text("\n".join(lines))
    records_df = read_address_csv(spark, str(path))
    assert tuples(records_df.select("file_id").distinct()) == [("one.csv",)]
    assert tuples(records_df.drop("file_id")) == [
        (1, "a", " 1 Elm St", "", "Town", "Qa", "01001", "VLD", 10, None),
        (2, "d", "4 Fir", "", "Town", "QA", "01003", "", 7, None),
        (3, "c", "3 Ash, Rear", 'x "y"', "Town", "QA", "01002", "VLD", 7, None),
        (4, "e", '5" Pipe', '6" x', "Town", "QA", "01", "VLD", 7, None),
        (6, "", "", "", "", "", "", "", 7, None),
        (7, "   ", "", "", "", "", "", "", 1, "short_record"),
        (8, "b", "2 Oak Rd", "side", "", "", "", "", 3, "short_record"),
        (9, 'door"', "Town", "QA", "01001", "VLD", "", "", 5, "short_record"),
    ]
    multiline_df = read_address_csv(spark, str(path), multiline=True)
    assert tuples(multiline_df, "first_line_no", "last_line_no", "address2", "error")[
        -1
    ] == (8, 9, "side\ndoor", None)


def parse_with_csv_reader(lines: list[tuple]) -> list[tuple]:
    records = []
    for file_id, file_lines in itertools.groupby(
        sorted(lines), key=lambda line: line[0]
    ):
        _, line_numbers, texts = zip(*file_lines)
        for first, last, fields in brute_force.parse_csv_records(list(texts)):
            records.append(
                (
                    file_id,
                    line_numbers[first],
                    line_numbers[last],
                    *(fields + [""] * 7)[:7],
                    len(fields),
                )
            )
    return records


@pytest.mark.parametrize("block_lines", [1, 7, 65_536])
def test_multiline_parsing_is_independent_of_block_size(cluster_like, block_lines):
    rng = random.Random(3)
    lines = [
        (
            file_id,
            line_no,
            "".join(rng.choices('",,aaa', k=rng.choice([0, 1, 2, 4, 25]))),
        )
        for file_id, line_count in enumerate([900, 40, 40, *[1, 2, 3, 5] * 10])
        for line_no in rng.sample(range(-line_count, line_count), line_count)
    ]
    records_df = parse_multiline(
        create_df(cluster_like, "address_lines", lines), block_lines
    )
    assert tuples(records_df.drop("error")) == parse_with_csv_reader(lines)


def test_multiline_parsing_matches_csv_reader_on_full_tables(spark, awkward_dir):
    for dataset_dir in (data_dir("sf0.01"), awkward_dir):
        lines = tuples(
            read_table(spark, dataset_dir, "address_lines").drop("received_at")
        )
        assert tuples(
            parse_multiline_address_files(spark, dataset_dir)
        ) == parse_with_csv_reader(lines)


def test_pool_round_trip_preserves_order_duplicates_and_blank_lines(
    cluster_like, tmp_path
):
    lines = ["", " Ash\t", "Ash", "de la Rue", "  ", *map(str, range(50)), ""]
    write_pool(
        create_df(
            cluster_like,
            "name_pool",
            [(idx * 3 - 5, line) for idx, line in enumerate(lines)][::-1],
        ),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert tuples(read_pool(cluster_like, str(tmp_path))) == [
        (idx, line.strip()) for idx, line in enumerate(lines)
    ]


def test_geocoded_csv_round_trip_preserves_values_and_order(cluster_like, tmp_path):
    rng = random.Random(5)
    texts = [
        " 1 Elm St ",
        "",
        None,
        "01001",
        'a,"b"',
        "two\r\nlines",
        "a\rb\nc\n\r",
        "\r",
        "\r\r\n",
        "back\\",
        "é🏠",
    ]
    rows = [
        (
            record_id,
            *rng.choices(texts, k=7),
            round(rng.uniform(1, 90), rng.randint(0, 16)),
            rng.uniform(-180, -1),
        )
        for record_id in range(400)
    ]
    geocoded_df = create_df(
        cluster_like,
        f"record_id bigint, {RECORD_DDL}, lat double, lng double",
        rows[::-1],
    )
    write_geocoded_csv(
        geocoded_df.withColumn(RECORD_FIELDS[0], lit("earlier")), str(tmp_path)
    )
    write_geocoded_csv(geocoded_df, str(tmp_path))
    expected = io.StringIO()
    csv.writer(expected).writerows(row[1:] for row in rows)
    assert read_part_files(tmp_path) == expected.getvalue()
    actual_rows = tuples(read_geocoded_csv(cluster_like, str(tmp_path)))
    assert [row[2:] for row in actual_rows] == [
        tuple("" if value is None else value for value in row[1:]) for row in rows
    ]


def test_write_members_csv(spark, tmp_path):
    # The passwords are dummy test values.
    members = [
        (2, "b,c", " B", None, "dummy", False, ""),
        (1, "aO'N", "A", "O'N", "dummy", True, "a@b"),
        (3,),
    ]
    write_members_csv(create_df(spark, "member_roster", members), str(tmp_path))
    assert (
        read_part_files(tmp_path)
        == "aO'N,A,O'N,dummy,True,a@b\r\n\"b,c\", B,,dummy,False,\r\n,,,,,\r\n"
    )


def test_members_csv_round_trip_matches_roster(cluster_like, awkward_dir, tmp_path):
    roster_df = read_table(cluster_like, awkward_dir, "member_roster")
    write_members_csv(roster_df, str(tmp_path))
    actual_df, expected_df = (
        df.orderBy("member_id").drop("member_id")
        for df in (read_members_csv(cluster_like, str(tmp_path)), roster_df)
    )
    assert actual_df.collect() == expected_df.fillna("").collect()


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_members_csv(
            create_df(spark, "member_roster", [(1,)]), str(tmp_path / target)
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


KEY_VALUE_SCHEMA = "key int, value string"


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, max_changes=2)
    assert table.version() is None and table.read().isEmpty()
    rng, expected = random.Random(1), {}
    for step in range(5):
        changes = [
            (key, f"step {step}", rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        table.upsert(
            create_df(spark, f"{KEY_VALUE_SCHEMA}, gone boolean", changes),
            removed="gone",
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert tuples(table.read()) == sorted(
            (key, value) for key, value in expected.items() if value
        )
    assert len(table.superseded()) == 3


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, max_changes=2)
    table.replace(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    for step in range(1, 7):
        changes_df = create_df(
            spark,
            f"{KEY_VALUE_SCHEMA}, gone boolean",
            [(0, f"step {step}", False), (step, None, True)],
        )
        table.upsert(changes_df, removed="gone")
    assert [path.name for path in tmp_path.glob("*-full")] == ["v000000000000-full"]
    assert (
        tuples(table.read().filter("key < 7")) == [(0, "step 6")]
        and len(table.superseded()) == 4
    )
    assert tuples(table.read(before=5).filter("key < 5")) == [(0, "step 4")]


@pytest.mark.parametrize("most_sought", [1, 100])
def test_keyed_table_reads_matching_rows(spark, tmp_path, most_sought):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, sorted_by="key")
    table.replace(
        create_df(spark, KEY_VALUE_SCHEMA, [(key, "old") for key in range(9)])
    )
    table.upsert(
        create_df(
            spark,
            f"{KEY_VALUE_SCHEMA}, gone boolean",
            [(1, "new", False), (2, None, True)],
        ),
        removed="gone",
    )
    lookup_keys_df = create_df(spark, "key int", [(1,), (1,), (2,), (3,), (99,)])
    with patch.object(keyed_table, "_MOST_VALUES_SOUGHT", most_sought):
        assert tuples(table.read_matching(lookup_keys_df)) == [(1, "new"), (3, "old")]
        assert tuples(table.read_matching(lookup_keys_df, before=1)) == [
            (1, "old"),
            (2, "old"),
            (3, "old"),
        ]
        assert table.read_matching(lookup_keys_df.limit(0)).isEmpty()


def test_keyed_table_ignores_duplicate_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]), 1)
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]), 2)
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "repeated")]), 2)
    assert (tuples(table.read()), tuples(table.read(before=2))) == (
        [(1, "new")],
        [(1, "old")],
    )


def test_keyed_table_stays_readable_after_failed_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "id AS key", "IF(id = 8, raise_error('lost'), 'half') AS value"
            )
        )
    assert tuples(table.read()) == [(1, "old")]
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    assert tuples(table.read()) == [(1, "old"), (2, "new")]


def test_materialize_writes_to_scratch_dir(spark):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    assert all(
        str(scratch_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_read_parquet_repartitions_only_tables_with_few_row_groups(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    tmp_path = tmp_path / "100% odd"
    for file_count in (1, parallelism + 1):
        spark.range(30_000, numPartitions=file_count).write.parquet(
            str(tmp_path / str(file_count))
        )
        plan = get_physical_plan(
            read_parquet(spark, str(tmp_path / str(file_count)), "id bigint")
        )
        assert ("Exchange" in plan) == (2 * file_count <= parallelism)


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
