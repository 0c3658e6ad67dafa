"""Readers for Parquet tables with explicit schemas."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from doorpin.schemas import TABLE_SCHEMAS
from doorpin.sources.filesystem import input_file_count, read_parquet_counts

_MIN_ROWS_TO_REPARTITION = 20_000


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = True
) -> DataFrame:
    """Read a Parquet table. With ``spread``, repartition it if the scan could use at most half of the cores.

    Each row group is read by a single task, and cleaning a row's text costs several times more than shuffling
    the row. Tables with many files or row groups, as large tables have, are never shuffled. Nor are tiny tables.
    """
    df = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if not spread or 2 * input_file_count(df) > cores:
        return df
    file_stats = [read_parquet_counts(spark, unquote(file)) for file in df.inputFiles()]
    if (
        2 * sum(row_groups for row_groups, _ in file_stats) > cores
        or sum(row_count for _, row_count in file_stats) < _MIN_ROWS_TO_REPARTITION
    ):
        return df
    id_columns = [name for name, dtype in df.dtypes[:2] if dtype == "bigint"]
    return df.repartition(cores, *id_columns)


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from ``<data_dir>/<name>.parquet``."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name], spread
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, spread: bool = True
) -> list[DataFrame]:
    """Read several tables defined in ``TABLE_SCHEMAS``, in the order given."""
    return [read_table(spark, data_dir, name, spread) for name in names]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )
