"""Command-line interface. See ``python -m doorpin --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorpin.jobs.address_files import GeocodedFiles, geocode_files, resume_files
from doorpin.jobs.deliveries import geocode_delivery
from doorpin.jobs.gazetteer import has_index, read_index, write_index
from doorpin.jobs.generation import generate_geocoded_files, generate_member_files
from doorpin.jobs.members import MemberStore
from doorpin.plans.members import read_members_csv
from doorpin.queries import (
    address_lines,
    gazetteer,
    geocoding,
    learning,
    lookups,
    members,
    pools,
    reports,
    tolerant,
)
from doorpin.session import build_session
from doorpin.sources.filesystem import validate_paths
from doorpin.sources.scratch import materialize
from doorpin.streaming.addresses import geocode_landing_files


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries, keyed by function name."""
    return {
        name: query_fn
        for module in (
            address_lines,
            gazetteer,
            geocoding,
            learning,
            lookups,
            members,
            pools,
            reports,
            tolerant,
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _summarize(result: GeocodedFiles) -> int:
    geocoded = result.rows().count()
    quarantined = result.quarantine.read().count()
    stopped = result.stops().count()
    print(
        f"{geocoded} rows geocoded, {quarantined} quarantined, {stopped} files stopped"
    )
    return 1 if stopped else 0


def _geocode(spark: SparkSession, options: argparse.Namespace) -> int:
    paths = options.input, options.gazetteer, options.output
    return _summarize(
        geocode_files(spark, *paths, options.on_failure, options.multiline)
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> int:
    return _summarize(
        resume_files(
            spark, options.input, options.gazetteer, options.output, options.multiline
        )
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> int:
    geocode_delivery(spark, options.input, options.gazetteer, options.output).show(
        truncate=False
    )
    return 0


def _index(spark: SparkSession, options: argparse.Namespace) -> int:
    write_index(spark, options.gazetteer, options.output)
    return 0


def _watch(spark: SparkSession, options: argparse.Namespace) -> int:
    validate_paths(spark, [options.input, options.gazetteer], options.output)
    index_df = read_index(spark, options.gazetteer)
    if not has_index(spark, options.gazetteer):
        index_df = materialize(index_df)
    geocode_landing_files(
        spark, options.input, index_df, options.output, options.interval
    ).awaitTermination()
    return 0


def _load_members(spark: SparkSession, options: argparse.Namespace) -> int:
    validate_paths(spark, [options.input], options.output)
    result_df = MemberStore(spark, options.output).load_members(
        read_members_csv(spark, options.input, options.first_id)
    )
    result_df.groupBy("status").count().show()
    return 0


def _generate(spark: SparkSession, options: argparse.Namespace) -> int:
    pool_paths = (options.names, options.addresses)
    common_args = (options.output, options.seed, options.password)
    if options.gazetteer:
        generate_geocoded_files(
            spark,
            options.count,
            *pool_paths,
            options.gazetteer,
            *common_args,
            options.on_failure,
        )
    else:
        generate_member_files(spark, options.count, *pool_paths, *common_args)
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    query_kwargs = {"output": options.output} if options.output else {}
    result_df = get_query_registry()[options.name](
        spark, options.data_dir, **query_kwargs
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doorpin",
        description="Geocode addresses and generate test members on Spark.",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    geocode = add_command(
        "geocode",
        _geocode,
        "append coordinates to address CSV files; exits with 1 if a file stopped",
    )
    resume = add_command(
        "resume", _resume, "finish the files at which an earlier run stopped"
    )
    watch = add_command(
        "watch",
        _watch,
        "geocode the address CSV files that land in a folder, each once",
    )
    watch.add_argument(
        "--interval",
        help="keep running and look for new files this often, such as '1 minute'",
    )
    deliver = add_command(
        "deliver",
        _deliver,
        "give each delivered file its own output, and list them in a manifest",
    )
    for subparser in (geocode, resume, watch, deliver):
        subparser.add_argument("input", help="where the address files are")
        subparser.add_argument(
            "--gazetteer",
            "--index",
            required=True,
            help="the known places, or their stored index",
        )
    for subparser in (geocode, resume):
        subparser.add_argument(
            "--multiline", action="store_true", help="let quoted fields span lines"
        )

    index = add_command(
        "index",
        _index,
        "store the lookup index of a gazetteer, to spare later runs building it",
    )
    index.add_argument("gazetteer", help="the Parquet table of known places")

    load = add_command(
        "load-members",
        _load_members,
        "validate a member file and store each username once",
    )
    load.add_argument("input", help="the member file")
    load.add_argument(
        "--first-id",
        type=int,
        default=0,
        help="the id of its first line; raise it for a further file",
    )

    generate = add_command(
        "generate", _generate, "write test members and their addresses"
    )
    generate.add_argument(
        "-x", "--count", type=int, required=True, help="the number of members"
    )
    generate.add_argument(
        "-n", "--names", required=True, help="a file with one name per line"
    )
    generate.add_argument(
        "-a", "--addresses", required=True, help="a file with one CSV address per line"
    )
    generate.add_argument(
        "--password", required=True, help="the dummy password that every member gets"
    )
    generate.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same members"
    )
    generate.add_argument(
        "--gazetteer", help="also geocode the addresses, with this Parquet table"
    )

    for subparser in (geocode, resume, watch, deliver, index, load, generate):
        subparser.add_argument("--output", required=True, help="the folder to write to")
    for subparser in (geocode, generate):
        subparser.add_argument(
            "--on-failure",
            choices=["skip", "stop"],
            default="skip",
            help="what a failed row does",
        )

    query = add_command(
        "query", _query, "run a ready-made query on a folder of Parquet tables"
    )
    query.add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query.add_argument("--output", help="where a query that stores something keeps it")
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.run is _query and options.output:
        if (
            "output"
            not in inspect.signature(get_query_registry()[options.name]).parameters
        ):
            parser.error(
                f"{options.name} stores nothing; use --save to keep its result"
            )
    try:
        return options.run(build_session(), options)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
