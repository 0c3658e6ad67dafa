"""Read and write indexed web archives in the WARC 1.1 format.

An archive is a folder: ``records/`` has the ``.warc.gz`` files, with one gzip member per record, and
``index/`` is a Parquet table with the file, offset, length, URL and digest of every record. A reader selects rows
of the index and fetches only their bytes. Tasks open the files with ``pyarrow.fs``, so the folder must be on a
shared file system that it supports, such as a network mount, HDFS, S3 or Google Cloud Storage.
"""

import base64
import hashlib
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    when,
)

from doorpin.llm.tasks import map_rows
from doorpin.operators.joins import lookup, get_parallelism
from doorpin.sources import filesystem
from doorpin.sources.scratch import materialize

_METADATA_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string"
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset bigint, length bigint"
_RECORDS_SCHEMA = f"{_METADATA_SCHEMA}, payload_bytes bigint, payload binary"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the archive's index.

    The payload is the HTML in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id is a ``response``, and each duplicate is a ``revisit`` that ``refers_to`` it and has
    no payload. Null ids sort first, and rows that tie for the largest id are all responses. URLs in headers are
    percent-encoded as needed, with ``about:blank`` for null or empty; the index keeps the original URL.
    Other columns are ignored, and empty input gives an empty archive. Fails if the folder already has an archive.

    A file is closed once it reaches ``file_bytes``, and only then renamed using its content hash. Task retries
    therefore create no duplicate copies, and the index lists only the files of committed tasks.
    """
    spark = pages.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("payload_digest", sha1("payload"))
    originals = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1 AND original.page_id IS NOT NULL")
        .drop("copies")
    )
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    records = lookup(captures, materialize(originals), "payload_digest").withColumn(
        "original", original
    )
    map_rows(
        records, _write_files, _INDEX_SCHEMA, folder, file_bytes, date
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, which has one row per record. Filter it and pass the result to ``read_records``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 1 << 16, max_read: int = 1 << 23
) -> DataFrame:
    """Fetch and parse one record for each index row in ``index_df``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, in hex) come from the headers and describe the full payload.
    A response's ``payload`` is validated against both, and a corrupt record raises an error. A revisit's payload is
    null; see ``resolve_revisits``. Rows are range-partitioned by file and offset, and nearby records are
    fetched together as described in ``coalesce_ranges``.
    """
    spark = index_df.sparkSession
    entries = index_df.select("url", "file", "offset", "length")
    sorted_entries = entries.repartitionByRange(
        get_parallelism(spark), "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return map_rows(
        sorted_entries,
        _read_ranges,
        _RECORDS_SCHEMA,
        filesystem.qualify_path(spark, folder),
        max_gap,
        max_read,
    )


def resolve_revisits(index_df: DataFrame, folder: str) -> DataFrame:
    """Like ``read_records``, but fill in each revisit's payload from its response, fetched once per digest."""
    revisit_digests = (
        index_df.filter("record_type = 'revisit'").select("payload_digest").distinct()
    )
    responses = read_index(index_df.sparkSession, folder).filter(
        "record_type = 'response'"
    )
    originals = lookup(
        responses, revisit_digests, "payload_digest", "left_semi"
    ).dropDuplicates(["payload_digest"])
    payloads = read_records(originals, folder).select(
        "payload_digest", col("payload").alias("revisited")
    )
    records = lookup(
        read_records(index_df, folder), payloads.hint("merge"), "payload_digest"
    )
    return records.withColumn("payload", coalesce("payload", "revisited")).drop(
        "revisited"
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's sorted entries into range reads with at most ``max_gap`` bytes between consecutive records.

    A read spans at most ``max_read`` bytes, unless it consists of a single larger record.
    """
    group = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _resolve_records_path(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), f"{folder.removeprefix('file:')}/records"
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(f"{folder}/records", safe=":/@"))
    )


def _write_files(
    captures: Iterator[dict], folder: str, file_bytes: int, date: str
) -> Iterator[dict]:
    fs, path = _resolve_records_path(folder)
    for file_number, first_capture in enumerate(captures):
        fs.create_dir(path)
        temp_path, content_hash, entries, offset = (
            f"{path}/.{uuid.uuid4().hex}.open",
            hashlib.sha1(),
            [],
            0,
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for capture in itertools.chain([first_capture], captures):
                member = zlib.compress(
                    _format_record(capture, date), _COMPRESSION_LEVEL, _GZIP_WBITS
                )
                stream.write(member)
                content_hash.update(member)
                entries.append(
                    _record_metadata(capture)
                    | {"offset": offset, "length": len(member)}
                )
                offset += len(member)
                if offset >= file_bytes:
                    break
        file_name = f"part-{TaskContext.get().partitionId():05d}-{file_number:03d}-{content_hash.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{path}/{file_name}")
        yield from (entry | {"file": file_name} for entry in entries)


def _record_metadata(capture: dict) -> dict:
    original = capture["original"]
    return {
        "page_id": capture["page_id"],
        "url": capture["url"],
        "record_type": "revisit" if original else "response",
        "refers_to": original and original["page_id"],
        "payload_digest": capture["payload_digest"],
    }


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(page)} {page['page_id']} {digest}').urn}>"


def _format_record(capture: dict, date: str) -> bytes:
    payload = capture["payload"]
    digest = capture["payload_digest"]
    original = capture["original"]
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _read_ranges(
    entries: Iterator[dict], folder: str, max_gap: int, max_read: int
) -> Iterator[dict]:
    fs, path = _resolve_records_path(folder)
    for file_name, file_entries in itertools.groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_ranges(file_entries, max_gap, max_read):
                start = group[0]["offset"]
                buffer = memoryview(file.read_at(_end_offset(group[-1]) - start, start))
                for entry in group:
                    try:
                        record = _parse_record(
                            buffer[entry["offset"] - start : _end_offset(entry) - start]
                        )
                    except (zlib.error, KeyError, ValueError) as error:
                        raise ValueError(
                            f"damaged record at byte {entry['offset']} of {file_name}"
                        ) from error
                    yield record | {"url": entry["url"]}


def _parse_record(member: memoryview) -> dict:
    fields, body = _parse_headers(zlib.decompress(member, _GZIP_WBITS))
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
        raise ValueError("the payload is not the one that the header describes")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest.hex(),
        "payload_bytes": size,
        "payload": payload if is_response else None,
    }
