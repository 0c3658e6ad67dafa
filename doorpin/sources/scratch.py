"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from doorpin.sources.filesystem import create_temp_dir
from doorpin.sources.together import run_concurrently


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder, which executors on other
    machines could not see.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="doorpin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_scratch_dir(spark)}/doorpin-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for outputs with no caller-specified location."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so it can be reused without recomputation. Cheaper than ``materialize``."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    get_scratch_dir(dfs[0].sparkSession)
    return run_concurrently(dfs[0].sparkSession, *(df.checkpoint for df in dfs))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that lasts until the application ends.

    Unlike a checkpoint, this gives Spark accurate size statistics. Use it where size determines the choice between
    a broadcast and a shuffle join, and in loops, where size estimates would compound across iterations.
    """
    spark = df.sparkSession
    path = create_temp_dir(spark, _get_application_dir(spark))
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
