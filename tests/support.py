"""Helpers for building small tables and comparing results."""

import io
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorpin.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 5, 5, tzinfo=UTC)

# Disable broadcast joins and partition coalescing so Spark plans tiny tables like large ones.
# Use a time zone far from UTC, since results must not depend on the session time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(**offset: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples in schema order or from dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of a standard table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def read_part_files(folder: Path | str) -> str:
    """Read and concatenate all part files under a directory, in path order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).rglob("part-*"))
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    half_dlat = math.radians(b[0] - a[0]) / 2
    half_dlon = math.radians(b[1] - a[1]) / 2
    haversine = (
        math.sin(half_dlat) ** 2
        + math.cos(math.radians(a[0]))
        * math.cos(math.radians(b[0]))
        * math.sin(half_dlon) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, haversine)))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def work_done(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count records ``read`` from files and ``shuffled`` within the block, using an event log written to ``folder``."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    totals = Counter()
    log_path = folder / uuid.uuid4().hex
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_path.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, log_path.read_bytes().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            totals["read"] += task_metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the standard tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so floating-point rounding cannot reorder them."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    columns.sort(key=lambda column: pa.types.is_floating(column.type))
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [(value is None, value != value, value) for value in row]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _normalize_field(field: pa.Field) -> tuple[str, str]:
    return (
        field.name,
        str(field.type).replace("large_", "").replace("_view", "").split("[")[0],
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert list(map(_normalize_field, actual.schema)) == list(
        map(_normalize_field, expected.schema)
    ), f"{actual.schema} is not {expected.schema}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def interrupted(
    owner: object, name: str, applies: Callable[..., bool]
) -> Iterator[None]:
    """Patch a function to raise ``SimulatedCrash`` instead of running when ``applies(*args)`` is true."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if applies(*args):
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper):
        yield
