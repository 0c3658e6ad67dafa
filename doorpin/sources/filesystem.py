"""Path and directory utilities that use the same filesystem Spark resolves for each path."""

import re
import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).depth()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        child.rpartition("/")[2]
        for child in _extract_paths(spark, filesystem.listStatus(hadoop_path))
    )


def list_paths_recursive(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the absolute paths of all files and subdirectories in a directory."""
    all_paths = []
    pattern = escape_glob(qualify_path(spark, directory))
    while True:
        filesystem, glob_path = _resolve_path(spark, pattern := f"{pattern}/*")
        paths = _extract_paths(spark, filesystem.globStatus(glob_path))
        if not paths:
            return all_paths
        all_paths += paths


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Fetch the paths from the JVM as one string, since a Py4J call per path is slow for large directories."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def is_empty_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a zero-byte file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    return status.isFile() and status.getLen() == 0


def total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, hadoop_path = _resolve_path(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to the percent-encoded URI that Spark reports as a row's source file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return (
        _resolve_path(spark, filesystem.makeQualified(hadoop_path).toString())[1]
        .toUri()
        .toString()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def resolve_arrow_paths(paths: list[str]) -> tuple[pyarrow.fs.FileSystem, list[str]]:
    """Resolve qualified paths on a single filesystem for ``pyarrow.fs``, the only way tasks can access files."""
    scheme, authority = re.match(r"([^:/]+):(?://([^/]*))?", paths[0]).groups("")
    unqualified_paths = [re.sub(r"^[^:/]+:(?://[^/]*)?", "", path) for path in paths]
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), unqualified_paths
    arrow_fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{quote(authority, ':@')}/"
    )
    return arrow_fs, [root.rstrip("/") + path for path in unqualified_paths]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory under ``parent``. Only that directory is deleted on application exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def read_parquet_counts(spark: SparkSession, path: str) -> tuple[int, int]:
    """Read the row group count and row count from a Parquet file's footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _resolve_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return len(reader.getRowGroups()), reader.getRecordCount()
    finally:
        reader.close()


def validate_paths(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Raise if any input path is missing or overlaps the output path. Jobs call this before writing."""
    target = f"{qualify_path(spark, output)}/"
    for path in inputs:
        if not path or not exists(spark, path):
            raise FileNotFoundError(f"input does not exist: {path}")
        source = f"{qualify_path(spark, path)}/"
        if source.startswith(target) or target.startswith(source):
            raise ValueError(
                f"input {path} and output {output} must not contain one another"
            )
