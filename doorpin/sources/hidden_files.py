"""Reader for hidden text files, which Spark skips because a path component starts with an underscore or a dot.

Spark's readers cannot be configured to open them, so tasks read them in byte ranges with ``pyarrow.fs``.
"""

import codecs
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from doorpin.operators.joins import get_parallelism
from doorpin.sources.filesystem import resolve_arrow_paths

_HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*", re.DOTALL)
_VISIBLE_METADATA_DIRS = ("_metadata", "_common_metadata")

# Artifacts that Spark and Hadoop write alongside data: markers, checksums and in-progress output.
_NON_DATA_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|.*\._COPYING_",
    re.DOTALL,
)

_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")
_SPLIT_BYTES = 1 << 26
_CHUNK_BYTES = 1 << 22


def is_data_path(names: list[str]) -> bool:
    """Return whether a path is data, not a Spark artifact, given its components relative to the input directory."""
    return not any(map(_NON_DATA_PATTERN.fullmatch, names))


def is_hidden(names: list[str]) -> bool:
    """Return whether Spark skips a file as hidden, given its path components relative to the input directory."""
    dir_names = [
        name for name in names[:-1] if not name.startswith(_VISIBLE_METADATA_DIRS)
    ]
    return any(map(_HIDDEN_NAME_PATTERN.fullmatch, [*dir_names, names[-1]]))


def read_hidden_files(
    spark: SparkSession, paths: list[str], only_line_feeds: bool
) -> DataFrame:
    """Read lines from qualified paths into ``value``, ``_part`` and ``_start`` columns, skipping directories.

    As in Spark, lines are split on any line ending (only LF if ``only_line_feeds``) and the BOM is stripped.
    """
    arrow_fs, arrow_paths = resolve_arrow_paths(paths)
    splits = [
        {
            "part": quote(path, safe=":/"),
            "location": file.path,
            "start": start,
            "end": end,
        }
        for path, file in zip(paths, arrow_fs.get_file_info(arrow_paths))
        if file.type != pyarrow.fs.FileType.Directory
        for start, end in _byte_ranges(file)
    ]
    chunk_bytes = _CHUNK_BYTES

    def read_line_blocks(location: str, start: int, end: int | None) -> Iterator[bytes]:
        """Yield LF-terminated blocks of the lines that begin in ``(start, end]``, or at offset 0 in the first split."""
        with (
            arrow_fs.open_input_stream(location)
            if end is None
            else arrow_fs.open_input_file(location)
        ) as file:
            offset, buffer, skip_first_line = start and file.seek(start), b"", start > 0
            while end is None or offset <= end:
                chunk = file.read(chunk_bytes)
                if not chunk and not buffer:
                    return
                buffer += chunk or b"\n"
                final_newline = -1 if end is None else buffer.find(b"\n", end - offset)
                block_end = 1 + (
                    final_newline if final_newline >= 0 else buffer.rfind(b"\n")
                )
                if block_end:
                    lines = buffer[
                        buffer.find(b"\n") + 1 if skip_first_line else 0 : block_end
                    ]
                    yield lines if offset else lines.removeprefix(codecs.BOM_UTF8)
                    offset, buffer, skip_first_line = (
                        offset + block_end,
                        buffer[block_end:],
                        False,
                    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            for block in read_line_blocks(
                split["location"], split["start"], split["end"]
            ):
                lines = pa.array(
                    block.split(b"\n")[:-1] if only_line_feeds else block.splitlines(),
                    pa.binary(),
                )
                split_metadata = {
                    f"_{name}": pa.repeat(split[name], len(lines))
                    for name in ("part", "start")
                }
                yield pa.record_batch({"value": lines} | split_metadata)

    schema = pa.schema(
        {
            "part": pa.string(),
            "location": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
    splits_df = spark.createDataFrame(pa.Table.from_pylist(splits, schema)).repartition(
        get_parallelism(spark), "part", "start"
    )
    lines_df = splits_df.mapInArrow(
        read_splits, "value binary, _part string, _start bigint"
    )
    return lines_df.withColumn("value", lines_df["value"].cast("string"))


def _byte_ranges(file: pyarrow.fs.FileInfo) -> list[tuple[int, int | None]]:
    if file.type == pyarrow.fs.FileType.NotFound:
        raise FileNotFoundError(f"input does not exist: {file.path}")
    if file.size and file.path.endswith(_COMPRESSED_EXTENSIONS):
        return [(0, None)]
    return [
        (start, start + _SPLIT_BYTES) for start in range(0, file.size, _SPLIT_BYTES)
    ]
