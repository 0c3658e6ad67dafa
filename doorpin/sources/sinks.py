"""Writers for the files consumed by the member loader and the address loader.

All files are UTF-8 with no header and CRLF line endings. Each output is a directory of part files
ordered by file name, so that it can be written in parallel.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, concat_ws, lit, when

from doorpin.functions.csv_text import join_fields, quote_field
from doorpin.operators.joins import get_parallelism
from doorpin.schemas import MEMBER_FIELDS, RECORD_FIELDS
from doorpin.sources import filesystem

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*|\w+=.*"
)


def geocoded_record() -> Column:
    """Format the username, six address fields, latitude and longitude as CSV, using shortest lossless coordinates."""
    return concat_ws(
        ",",
        join_fields(*RECORD_FIELDS),
        col("lat").cast("string"),
        col("lng").cast("string"),
    )


def member_record() -> Column:
    """Format the six member fields as CSV, with the flag as ``True`` or ``False``."""
    flag = when(col("flag"), "True").when(~col("flag"), "False")
    return join_fields(*(flag if field == "flag" else field for field in MEMBER_FIELDS))


def member_address_record() -> Column:
    """Format the username as one CSV field, followed by the member's unmodified address pool line."""
    return concat_ws(",", quote_field("username"), "address_line")


def make_overwrite_writer(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrameWriter:
    """Return a writer that overwrites existing output, partitioned by the ``partition_by`` columns.

    ``keep_others`` enables dynamic partition overwrite, which replaces only the partitions that receive rows.
    Raises ``FileExistsError`` if ``path`` contains anything but Spark output, to guard against a mistyped path.
    """
    unexpected_names = [
        name
        for name in filesystem.list_child_names(df.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_names[0]}"
        )
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_records(
    df: DataFrame,
    record: Column,
    path: str,
    order: str | None,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Overwrite ``path`` with one ``record`` per row, sorted by ``order``. Pass None if ``df`` is already sorted."""
    sort_keys = [*partition_by, order] if order else list(partition_by)
    records = df.select(*sort_keys, record.alias("value"))
    if partition_by:
        # Opening many small files takes longer than writing them, so distribute the work across all tasks.
        num_partitions = get_parallelism(df.sparkSession)
        records = records.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    elif order:
        records = records.orderBy(order)
    make_overwrite_writer(
        records.select(*partition_by, "value"), path, partition_by, keep_others
    ).text(path, lineSep="\r\n")


def write_empty_partitions(partitions: DataFrame, path: str) -> None:
    """Write a partition directory containing only an empty part file for each row of partition values."""
    # The CSV writer creates a part file for a row whose only value is null, but writes no line for it.
    placeholders = partitions.withColumn("value", lit(None).cast("string"))
    make_overwrite_writer(placeholders, path, partitions.columns, keep_others=True).csv(
        path
    )


def write_geocoded_csv(
    df: DataFrame, path: str, order: str | None = "record_id"
) -> None:
    """Write the nine-field CSV for the address loader."""
    write_records(df, geocoded_record(), path, order)


def write_members_csv(
    members: DataFrame, path: str, order: str | None = "member_id"
) -> None:
    """Write the six-field CSV for the member loader."""
    write_records(members, member_record(), path, order)


def write_address_csv(
    members: DataFrame, path: str, order: str | None = "member_id"
) -> None:
    """Write generated members' addresses as geocoding input, in the same row order as the member file."""
    write_records(members, member_address_record(), path, order)


def write_pool(pool: DataFrame, path: str, is_sorted: bool = False) -> None:
    """Write a pool so that ``read_pool`` reads its lines back in ``idx`` order."""
    write_records(pool, col("line"), path, None if is_sorted else "idx")
