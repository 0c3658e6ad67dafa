"""End-to-end tests of the file geocoding and generation jobs, from raw input to exact output.

All names, addresses and passwords here are synthetic.
"""

import csv
import io
import itertools
import json
from unittest.mock import patch
from urllib.parse import unquote

import pytest

from doorpin.cli import main, get_query_registry
from doorpin.jobs.address_files import GeocodedFiles, geocode_files, resume_files
from doorpin.jobs.deliveries import Deliveries, geocode_delivery
from doorpin.jobs.generation import generate_geocoded_files, generate_member_files
from doorpin.jobs.lookups import geocode_files_remotely, http_service
from doorpin.jobs.members import MemberStore
from doorpin.plans.generation import (
    generate_and_geocode,
    generate_members,
    build_pool_from_records,
)
from doorpin.plans.geocoding import geocode
from doorpin.sources.keyed_table import KeyedTable
from doorpin.sources.sinks import write_pool
from tests.support import (
    SimulatedCrash,
    data_dir,
    create_df,
    interrupted,
    get_file_mtimes,
    read_part_files,
    tuples,
)

PLACES = [
    (5, "27 Elm Street", "Aldby", "QA", "01001", "VLD", 42.1234567, -41.7654321),
    (6, "27 ELM ST.", "Aldby", "QA", "01001", "VLD", 1.0, 1.0),
    (7, "94 South Oak Road", "Bexley", "QA", "01364", "VLD", 42.587, -42.0),
    (1, "94 South Oak Road", "Bexley", "QA", "01364", "VLD", None, -42.0),
]
NEW_PLACE = (9, "1 New Way", "Aldby", "QA", "01001", "VLD", 3.5, 4.5)

ELM = "a, 27 Elm Street,,Aldby,Qa,01001,VLD,,,"
ELM_OUT = "a, 27 Elm Street,,Aldby,Qa,01001,VLD,42.1234567,-41.7654321\r\n"
OAK = '"b,c",94 SOUTH OAK RD, Bexley,, QA, 01364,VLD'
OAK_OUT = '"b,c",94 SOUTH OAK RD, Bexley,, QA, 01364,VLD,42.587,-42.0\r\n'
NEW = "n,1 New Way,,Aldby,QA,01001,VLD"
NEW_OUT = "n,1 New Way,,Aldby,QA,01001,VLD,3.5,4.5\r\n"
FILES = {
    "clean.csv": [ELM, "", OAK, ELM],
    "header.csv": ["username,address1", OAK],
    "middle.csv": [ELM, NEW, OAK, ",,,,,,", ELM],
}


@pytest.fixture
def gazetteer(spark, tmp_path):
    create_df(spark, "gazetteer", PLACES).coalesce(1).write.parquet(
        str(tmp_path / "gazetteer")
    )
    return str(tmp_path / "gazetteer")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "inbox" / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(tmp_path / "inbox")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def read_csv_outputs(output_dir, run_no: int) -> dict[str, str]:
    return {
        partition_dir.name.removeprefix("file_id="): read_part_files(partition_dir)
        for partition_dir in output_dir.glob(f"csv/run_no={run_no}/file_id=*")
    }


def test_skip_mode_writes_one_output_per_input_and_quarantines_failed_lines(
    spark, inbox, gazetteer, out
):
    result = geocode_files(spark, inbox, gazetteer, str(out))
    expected_csv = ELM_OUT + OAK_OUT + ELM_OUT
    assert read_csv_outputs(out, 1) == {
        "clean.csv": expected_csv,
        "header.csv": OAK_OUT,
        "middle.csv": expected_csv,
    }
    assert tuples(result.quarantine.read()) == [
        ("header.csv", 1, "username,address1", "short_record"),
        ("middle.csv", 2, NEW, "no_match"),
        ("middle.csv", 4, ",,,,,,", "no_match"),
    ]
    assert result.stops().isEmpty()

    mtimes_before = get_file_mtimes(out)
    for args in ([f"{inbox}/absent", gazetteer], [inbox, f"{gazetteer}-absent"]):
        with pytest.raises(FileNotFoundError):
            geocode_files(spark, *args, str(out))
    with pytest.raises(ValueError):
        geocode_files(spark, inbox, gazetteer, str(out), on_failure="ignore")
    with pytest.raises(ValueError):
        geocode_files(spark, str(out / "csv"), gazetteer, str(out))
    assert get_file_mtimes(out) == mtimes_before


def test_large_file_is_written_by_multiple_tasks_in_line_order(
    cluster_like, tmp_path, gazetteer, out
):
    (tmp_path / "large.csv").write_text(
        "".join(f"{number}{ELM}\n" for number in range(3000, 0, -1))
    )
    geocode_files(cluster_like, str(tmp_path / "large.csv"), gazetteer, str(out))
    assert len(list(out.glob("csv/*/*/part-*"))) > 1
    assert read_csv_outputs(out, 1) == {
        "large.csv": "".join(f"{number}{ELM_OUT}" for number in range(3000, 0, -1))
    }


def test_stop_resume_and_restart(spark, inbox, gazetteer, out):
    with pytest.raises(FileNotFoundError):
        resume_files(spark, inbox, gazetteer, str(out))
    result = geocode_files(spark, inbox, gazetteer, str(out), on_failure="stop")
    assert read_csv_outputs(out, 1) == {
        "clean.csv": ELM_OUT + OAK_OUT + ELM_OUT,
        "header.csv": "",
        "middle.csv": ELM_OUT,
    }
    assert tuples(result.stops()) == [
        ("header.csv", 1, "short_record"),
        ("middle.csv", 2, "no_match"),
    ]
    first_run_mtimes = get_file_mtimes(out / "csv" / "run_no=1")

    with pytest.raises(FileNotFoundError, match="header.csv"):
        resume_files(spark, f"{inbox}/middle.csv", gazetteer, str(out))
    create_df(spark, "gazetteer", [NEW_PLACE]).write.mode("append").parquet(gazetteer)
    with interrupted(
        KeyedTable, "upsert", lambda table, *_: table.path.endswith("progress")
    ), pytest.raises(SimulatedCrash):
        resume_files(spark, inbox, gazetteer, str(out))
    resume_files(spark, inbox, gazetteer, str(out))
    assert read_csv_outputs(out, 2) == {
        "header.csv": OAK_OUT,
        "middle.csv": NEW_OUT + OAK_OUT + ELM_OUT,
    }
    assert tuples(
        result.rows().filter("file_id = 'middle.csv'"), "line_no", "run_no"
    ) == [(1, 1), (2, 2), (3, 2), (5, 2)]
    assert tuples(result.quarantine.read(), "file_id", "line_no") == [
        ("header.csv", 1),
        ("middle.csv", 4),
    ]
    assert get_file_mtimes(out / "csv" / "run_no=1") == first_run_mtimes

    completed_mtimes = get_file_mtimes(out)
    resume_files(spark, inbox, gazetteer, str(out))
    assert get_file_mtimes(out) == completed_mtimes

    geocode_files(spark, f"{inbox}/header.csv", gazetteer, str(out), on_failure="stop")
    assert (read_csv_outputs(out, 1), read_csv_outputs(out, 2)) == (
        {"header.csv": ""},
        {},
    )
    assert result.rows().isEmpty() and result.quarantine.read().count() == 1


def test_multiline_option_allows_newlines_in_quoted_fields(
    spark, tmp_path, gazetteer, out
):
    multiline_record = ELM.replace(",,Aldby", ',"side\ndoor",Aldby')
    (tmp_path / "notes.csv").write_text(
        "\n".join([multiline_record, NEW, multiline_record, OAK])
    )
    args = spark, str(tmp_path / "notes.csv"), gazetteer, str(out)
    assert tuples(geocode_files(*args, on_failure="stop", multiline=True).stops()) == [
        ("notes.csv", 3, "no_match")
    ]
    resume_files(*args, multiline=True)
    assert (
        read_part_files(out / "csv")
        == ELM_OUT.replace(",,Aldby", ',"side\ndoor",Aldby') * 2 + OAK_OUT
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_empty_and_hidden_files_get_output_and_progress_row(
    spark, tmp_path, gazetteer, out, multiline
):
    input_dir = tmp_path / "_inbox"
    input_dir.mkdir()
    files = {
        "_batch.csv": f"{ELM}\nshort\n{OAK}\n",
        ".late.csv": OAK,
        "empty.csv": "",
        "_SUCCESS": "",
        ".x.crc": "?",
    }
    for name, text in files.items():
        (input_dir / name).write_text(text)
    result = geocode_files(
        spark, str(input_dir), gazetteer, str(out), "stop", multiline
    )
    assert read_csv_outputs(out, 1) == {
        "_batch.csv": ELM_OUT,
        ".late.csv": OAK_OUT,
        "empty.csv": "",
    }
    assert tuples(result.progress.read()) == [
        (".late.csv", None, None),
        ("_batch.csv", 2, "short_record"),
        ("empty.csv", None, None),
    ]
    resume_files(spark, str(input_dir), gazetteer, str(out), multiline)
    assert read_csv_outputs(out, 2) == {"_batch.csv": OAK_OUT}

    for name, expected in (("_batch.csv", ELM_OUT + OAK_OUT), ("empty.csv", "")):
        geocode_files(
            spark, str(input_dir / name), gazetteer, str(out), multiline=multiline
        )
        assert (read_csv_outputs(out, 1), tuples(result.progress.read())) == (
            {name: expected},
            [(name, None, None)],
        )


def test_delivery_overwrites_results_only_for_its_own_files(
    spark, tmp_path, gazetteer, out
):
    def run_delivery(
        folder: str, files: dict[str, str], file_name: str = ""
    ) -> list[tuple]:
        (tmp_path / folder).mkdir(exist_ok=True)
        for name, text in files.items():
            (tmp_path / folder / name).write_text(text)
        return tuples(
            geocode_delivery(
                spark, str(tmp_path / folder / file_name), gazetteer, str(out)
            )
        )

    def read_outputs() -> dict[str, str]:
        return {
            unquote(partition_dir.name.removeprefix("output_name=")): read_part_files(
                partition_dir
            )
            for partition_dir in out.glob("csv/*=*")
        }

    store = Deliveries(spark, str(out))
    first_manifest = run_delivery(
        "first",
        {
            "_a.csv": f"{ELM}\n\n{NEW}\n{OAK}\n",
            "it's [b].csv": f"x\n{ELM}\n",
            "c": OAK,
            "d": "",
        },
    )
    assert first_manifest == [
        ("_a.csv", "_a.csv.out", 2, 1),
        ("c", "c.out", 1, 0),
        ("d", "d.out", 0, 0),
        ("it's [b].csv", "it's [b].csv.out", 1, 1),
    ]
    assert (
        run_delivery("first", {}, file_name="_a.csv") == first_manifest[:1]
        and tuples(store.manifest.read()) == first_manifest
    )

    mtimes_before = get_file_mtimes(out)
    with pytest.raises(FileNotFoundError):
        run_delivery("first", {}, file_name="absent")
    assert get_file_mtimes(out) == mtimes_before
    with interrupted(Deliveries, "_count_written", lambda *_: True), pytest.raises(
        SimulatedCrash
    ):
        run_delivery("second", {"_a.csv": "", "d": ELM})
    assert tuples(store.manifest.read()) == [first_manifest[1], first_manifest[3]]

    assert run_delivery("second", {}) == [
        ("_a.csv", "_a.csv.out", 0, 0),
        ("d", "d.out", 1, 0),
    ]
    assert read_outputs() == {
        "_a.csv.out": "",
        "it's [b].csv.out": ELM_OUT,
        "c.out": OAK_OUT,
        "d.out": ELM_OUT,
    }
    assert tuples(store.quarantine.read()) == [("it's [b].csv", 1, "x", "short_record")]


def test_all_geocoding_commands_accept_prebuilt_index(
    spark, inbox, gazetteer, tmp_path, out
):
    assert main(["index", gazetteer, "--output", str(tmp_path / "stored")]) == 0
    common_args = [inbox, "--index", str(tmp_path / "stored"), "--output"]
    with patch(
        "doorpin.jobs.gazetteer.build_index",
        side_effect=AssertionError("the index was built again"),
    ):
        assert (
            main(["geocode", *common_args, str(out / "files"), "--on-failure", "stop"])
            == 1
        )
        for command, folder in (
            ("resume", "files"),
            ("watch", "watched"),
            ("deliver", "delivered"),
        ):
            assert main([command, *common_args, str(out / folder)]) == 0
    assert (
        read_part_files(out / "files" / "csv").count("\n")
        == read_part_files(out / "delivered" / "csv").count("\n")
        == 7
    )
    assert spark.read.parquet(str(out / "watched" / "geocoded")).count() == 7


def test_remote_service_is_called_once_per_key_with_rate_limiting(
    spark, tmp_path, inbox, out
):
    # Stub the service with a directory: each file is named after a location and contains its response.
    responses_dir = tmp_path / "replies"
    responses_dir.mkdir()

    def stub_response(location: str, lat: float, lng: float) -> None:
        (responses_dir / location).write_text(
            json.dumps(
                {"status": "ok", "results": [{"point": {"lat": lat, "lng": lng}}]}
            )
        )

    def run_job() -> list:
        geocode_files_remotely(
            spark,
            inbox,
            http_service(responses_dir.as_uri() + "/{location}"),
            str(out),
            callers=1,
        )
        return (
            spark.read.parquet(str(out / "requests")).orderBy("requested_at").collect()
        )

    stub_response(" 27 Elm Street, Aldby Qa 01001 VLD", 42.1234567, -41.7654321)
    (responses_dir / "94 SOUTH OAK RD,   QA  01364 VLD").write_text(
        '{"status": "not_found"}'
    )
    requests = run_job()
    assert len(requests) == 3
    assert all(
        (current.requested_at - previous.requested_at).total_seconds() >= 0.05
        for previous, current in itertools.pairwise(requests)
    )
    assert read_csv_outputs(out, 1) == {
        "clean.csv": ELM_OUT * 2,
        "header.csv": "",
        "middle.csv": ELM_OUT * 2,
    }

    stub_response("1 New Way, Aldby QA 01001 VLD", 3.5, 4.5)
    assert len(run_job()) == 4
    assert read_csv_outputs(out, 1)["middle.csv"] == ELM_OUT + NEW_OUT + ELM_OUT


@pytest.mark.parametrize(
    ("streets", "skipping", "stopping"),
    [("EME", [0, 2], [0]), ("ME", [1], []), ("EE", [0, 1], [0, 1])],
)
def test_geocodes_table_in_skip_and_stop_modes(spark, streets, skipping, stopping):
    rows = [
        (
            record_id,
            "u",
            "27 Elm St" if street == "E" else "?",
            None,
            None,
            "QA",
            "01001",
            "VLD",
        )
        for record_id, street in enumerate(streets)
    ]
    for mode, expected_ids in (("skip", skipping), ("stop", stopping)):
        geocoded, rejects = geocode(
            create_df(spark, "address_records", rows),
            create_df(spark, "gazetteer", PLACES),
            mode,
        )
        assert tuples(geocoded, "record_id", "city", "lat") == [
            (record_id, "", 42.1234567) for record_id in expected_ids
        ]
        assert tuples(rejects, "error") == [("no_match",)] * streets.count("M")


NAMES = ["Heading", " Ash ", "de la Rue", 'Cole, "Jr"', "", "Ash"]
ADDRESSES = [
    "heading",
    ELM.removeprefix("a,"),
    OAK.removeprefix('"b,c",'),
    NEW.removeprefix("n,"),
    "",
]


@pytest.fixture
def pools(tmp_path):
    for name, lines in (("names", NAMES), ("addresses", ADDRESSES)):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    return str(tmp_path / "names"), str(tmp_path / "addresses")


def read_csv_records(folder) -> list[list[str]]:
    return list(csv.reader(io.StringIO(read_part_files(folder), newline="")))


def test_generated_member_and_address_files_are_row_aligned(cluster_like, pools, out):
    members = (
        generate_member_files(
            cluster_like, 600, *pools, str(out), seed=1, password="dummy"
        )
        .orderBy("member_id")
        .collect()
    )
    assert [member.member_id for member in members] == list(range(600))
    assert {member.first_name for member in members} == {
        name.strip() for name in NAMES[1:]
    }
    assert {member.address_line for member in members} == {
        line.strip() for line in ADDRESSES[1:]
    }
    assert 190 < sum(member.last_name == "Ash" for member in members) < 290

    usernames = [member.first_name[:1] + member.last_name for member in members]
    assert read_csv_records(out / "members") == [
        [
            username,
            member.first_name,
            member.last_name,
            "dummy",
            "True",
            f"{username}@test.com",
        ]
        for username, member in zip(usernames, members)
    ]
    assert read_csv_records(out / "addresses") == [
        [username, *member.address_line.split(",")]
        for username, member in zip(usernames, members)
    ]


def test_invalid_arguments_preserve_output_and_zero_members_writes_empty_files(
    spark, tmp_path, pools, gazetteer, out
):
    generate_member_files(spark, 3, *pools, str(out), 1, "dummy")
    mtimes_before = get_file_mtimes(out)
    (tmp_path / "one_line").write_text("Aa\n")
    invalid_args = [
        (None, *pools),
        (-1, *pools),
        (3, str(tmp_path / "absent"), pools[1]),
        (3, pools[0], None),
        (3, str(tmp_path / "one_line"), pools[1]),
    ]
    for args in invalid_args:
        with pytest.raises((ValueError, FileNotFoundError)):
            generate_member_files(spark, *args, str(out), 1, "dummy")
        with pytest.raises((ValueError, FileNotFoundError)):
            generate_geocoded_files(spark, *args, gazetteer, str(out), 1, "dummy")
    assert get_file_mtimes(out) == mtimes_before
    generate_member_files(spark, 0, *pools, str(out), 1, "dummy")
    assert read_part_files(out) == ""


def test_chained_job_matches_separate_generate_and_geocode_runs(
    spark, tmp_path, pools, gazetteer, out
):
    generate_geocoded_files(spark, 200, *pools, gazetteer, str(out), 1, "dummy")
    generate_member_files(spark, 200, *pools, str(tmp_path / "first"), 1, "dummy")
    (tmp_path / "addresses.csv").write_bytes(
        read_part_files(tmp_path / "first" / "addresses").encode()
    )
    geocode_result = geocode_files(
        spark, str(tmp_path / "addresses.csv"), gazetteer, str(tmp_path / "second")
    )

    assert read_part_files(out / "members") == read_part_files(
        tmp_path / "first" / "members"
    )
    assert (
        read_part_files(out / "geocoded")
        == read_part_files(geocode_result.csv_path)
        != ""
    )
    quarantine = spark.read.parquet(str(out / "quarantine")).selectExpr(
        "member_id + 1", "error"
    )
    assert tuples(quarantine) == tuples(
        geocode_result.quarantine.read(), "line_no", "error"
    )


def test_generates_members_from_pool_tables(spark):
    names = create_df(spark, "name_pool", [(9, " Bb"), (-3, "Aa")])
    addresses = create_df(
        spark,
        "address_pool",
        [(idx * 2, line) for idx, line in enumerate(ADDRESSES + ADDRESSES[1:3] * 5)],
    )
    members, records = generate_members(spark, 60, names, addresses, 1, "dummy")
    assert tuples(members.drop("member_id").distinct()) == [
        ("BBb", "Bb", "Bb", "dummy", True, "BBb@test.com")
    ]
    assert tuples(generate_members(spark, 90, names, addresses, 1, "dummy")[1])[
        :60
    ] == tuples(records)
    assert tuples(
        generate_members(spark, 60, names, addresses, 2, "dummy")[1]
    ) != tuples(records)

    _, geocoded, rejects = generate_and_geocode(
        spark,
        60,
        names,
        addresses,
        create_df(spark, "gazetteer", PLACES),
        1,
        "dummy",
        "stop",
    )
    (first_failed_id,) = tuples(rejects, "member_id")[0]
    assert (
        tuples(geocoded.drop("lat", "lng"))
        == tuples(records.drop("error"))[:first_failed_id]
    )


def test_all_members_sampled_from_built_pool_are_geocoded(
    spark, tmp_path, awkward_dir, pools, out
):
    records, places = (
        spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        for name in ("address_records", "gazetteer")
    )
    write_pool(build_pool_from_records(records, places), str(tmp_path / "built"))
    members = generate_geocoded_files(
        spark,
        2000,
        pools[0],
        str(tmp_path / "built"),
        f"{awkward_dir}/gazetteer.parquet",
        str(out),
        1,
        "dummy",
    )
    assert members.filter("error IS NULL").count() == 2000


def test_cli_commands_end_to_end(spark, inbox, pools, gazetteer, out, capsys):
    path_args = [inbox, "--gazetteer", gazetteer, "--output", str(out / "files")]
    with pytest.raises(SystemExit, match="2"):
        main(["resume", *path_args])
    assert main(["geocode", *path_args, "--on-failure", "stop"]) == 1
    assert main(["resume", *path_args]) == 0
    assert capsys.readouterr().out.endswith(
        "7 rows geocoded, 3 quarantined, 0 files stopped\n"
    )
    assert GeocodedFiles(spark, str(out / "files")).stops().isEmpty()

    assert (
        main(
            [
                "generate",
                "-x",
                "5",
                "-n",
                pools[0],
                "-a",
                pools[1],
                "--password",
                "dummy",
                "--output",
                str(out / "made"),
            ]
        )
        == 0
    )
    assert len(read_csv_records(out / "made" / "members")) == 5
    assert (
        main(
            [
                "load-members",
                str(out / "made" / "members"),
                "--output",
                str(out / "store"),
            ]
        )
        == 0
    )
    store = MemberStore(spark, str(out / "store"))
    assert store.members.read().count() + store.refused_members.read().count() == 5

    assert (
        main(
            ["watch", inbox, "--gazetteer", gazetteer, "--output", str(out / "watched")]
        )
        == 0
    )
    assert spark.read.parquet(str(out / "watched" / "geocoded")).count() == 7

    assert (
        main(
            [
                "query",
                "profile_address_fields",
                data_dir("sf0.001"),
                "--save",
                str(out / "profile"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(out / "profile")).count() == 7
    assert all(query.__doc__ for query in get_query_registry().values())
