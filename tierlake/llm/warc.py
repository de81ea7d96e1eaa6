"""Read records from uncompressed or gzipped WARC archives (ISO 28500)."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tierlake.llm.documents import Batches
from tierlake.llm.gzip_members import MEMBER_HEADER, GzipMemberReader, find_member
from tierlake.llm.mapped import storage_of
from tierlake.llm.shipping import ship_library

_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "profile": pa.string(),
        "is_partial": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
RECORD_SCHEMA = from_arrow_schema(_RECORD_ARROW_SCHEMA)

_BATCH_BYTES = 8 * 1024 * 1024
_READ_BYTES = 1024 * 1024
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*\n?")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive files under ``path``, with the same output as :func:`parse_archives`.

    Spark distributes only the file paths and tasks stream the content, so file size is unlimited.
    If pyarrow can't open the storage, pass a ``binaryFile`` DataFrame to :func:`parse_archives`.
    """
    ship_library(spark)
    paths_df = spark.read.format("binaryFile").load(path).select("path")
    return paths_df.mapInArrow(
        lambda batches: _batch_records(_read_file_records(batches)), RECORD_SCHEMA
    )


def parse_archives(
    archives_df: DataFrame, content_column: str = "content"
) -> DataFrame:
    """Parse a binary column of whole archives into one :data:`RECORD_SCHEMA` row per record.

    If a record's block is an HTTP response, it is split into ``status``, ``headers`` (with
    lower-case names) and ``payload``; otherwise the whole block is the payload. ``is_partial``
    flags truncated, segmented or incomplete records. Missing or unparseable fields are null.

    Null and empty archives produce no rows. Corrupt data produces one row with an ``error``, and
    parsing resumes at the next record, if any. After a decompression error, it resumes at the first
    record in the following gzip members, and the last record of a corrupt member is marked partial.
    """
    ship_library(archives_df.sparkSession)
    content_df = archives_df.select(col(content_column).cast("binary").alias("content"))
    return content_df.mapInArrow(
        lambda batches: _batch_records(_read_binary_records(batches)), RECORD_SCHEMA
    )


def _read_file_records(batches: Batches) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for filesystem, path in map(storage_of, batch["path"].to_pylist()):
            with filesystem.open_input_file(path) as source:
                yield from _records(io.BufferedReader(source, _READ_BYTES))


def _read_binary_records(batches: Batches) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for archive in batch["content"].drop_null():
            yield from _records(io.BufferedReader(io.BytesIO(archive.as_py())))


def _batch_records(records: Iterable[dict[str, Any]]) -> Batches:
    rows, estimated_bytes = [], 0
    for record in records:
        rows.append(record)
        estimated_bytes += record.get("payload_bytes", 0) + 1024
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
            rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _records(archive: io.BufferedReader) -> Iterator[dict[str, Any]]:
    if archive.peek(len(MEMBER_HEADER)).startswith(MEMBER_HEADER):
        yield from _read_compressed_records(archive, is_lost=False)
        return
    has_records = False
    for row in _read_uncompressed_records(archive, is_lost=False):
        has_records |= "record_id" in row
        yield row
    if not has_records:
        # This may be a gzipped archive with corrupt magic bytes, so retry it as compressed.
        yield from _read_compressed_records(archive, is_lost=True)


def _read_uncompressed_records(
    stream: BinaryIO, is_lost: bool
) -> Iterator[dict[str, Any]]:
    """Yield records and error rows from an uncompressed stream.

    ``is_lost`` means the stream starts in a corrupt region that has already been reported.
    """
    for line in stream:
        if line.startswith(b"WARC/"):
            record = _parse_record(stream)
            is_lost = record["error"] is not None
            yield record
        elif line.strip() and not is_lost:
            is_lost = True
            yield {"error": "bytes outside a record"}


def _read_compressed_records(
    archive: BinaryIO, is_lost: bool
) -> Iterator[dict[str, Any]]:
    member_offset = find_member(archive, 0)
    while member_offset is not None:
        reader = GzipMemberReader(archive, member_offset)
        stream = io.BufferedReader(reader)
        # The checksum is at the end of a gzip member, so buffer rows from the latest record onward.
        pending_rows = []
        pending_end = 0
        member_offset = None
        try:
            for row in _read_uncompressed_records(stream, is_lost):
                if "record_id" in row:
                    yield from pending_rows
                    pending_rows, pending_end = [], stream.tell()
                pending_rows.append(row)
                is_lost = row["error"] is not None
        except (EOFError, zlib.error) as error:
            # Decompressing a truncated member may have consumed later members before failing.
            member_offset = find_member(archive, reader.member_start + 1)
            is_truncated_tail = isinstance(error, EOFError) and member_offset is None
            error_row = {"error": "damaged compression"}
            if pending_end > reader.verified and not is_truncated_tail:
                pending_rows = [pending_rows[0] | error_row | {"is_partial": True}]
            elif not is_lost:
                pending_rows.append(error_row)
            is_lost = True
        yield from pending_rows


def _parse_record(stream: BinaryIO) -> dict[str, Any]:
    headers = dict(_parse_headers(stream, "utf-8"))
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type", "").lower() or None,
        "target_uri": headers.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": _parse_timestamp(headers.get("warc-date", "")),
        "profile": headers.get("warc-profile", "").strip("<>") or None,
    }
    content_length = headers.get("content-length", "")
    if not (content_length.isdecimal() and len(content_length) < 10):
        return record | {"is_partial": True, "error": "no usable length"}
    block = stream.read(int(content_length))
    is_truncated = len(block) < int(content_length)
    if status_line := _STATUS_LINE.match(block):
        response = io.BytesIO(block)
        response.seek(status_line.end())
        record |= {
            "status": int(status_line[1]),
            "headers": _parse_headers(response, "latin-1"),
        }
        block = response.read()
    return record | {
        "is_partial": is_truncated
        or "warc-truncated" in headers
        or "warc-segment-number" in headers,
        "payload_bytes": len(block),
        "payload_sha256": hashlib.sha256(block).hexdigest(),
        "payload": block,
        "error": "block cut short" if is_truncated else None,
    }


def _parse_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Parse headers up to the first empty line, unfolding indented continuation lines."""
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(encoding, "replace"):
        name, colon, value = line.partition(":")
        if line[0] in " \t" and headers:
            name, previous_value = headers.pop()
            headers.append((name, f"{previous_value} {line.strip()}"))
        elif colon:
            headers.append((name.strip().lower(), value.strip()))
    return headers


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
    except (ValueError, OverflowError):
        return None
