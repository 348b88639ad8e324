"""WARC (ISO 28500) reader, plus format helpers shared with the writer."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.arrays import BatchIterator
from clickloom.llm.storage import open_file

_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")

_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Other blocks get empty headers."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    header_end = separator.end() if separator else len(block)
    return block[:header_end], block[header_end:]


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing whole-file or per-record gzip if needed."""
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> BatchIterator:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row.values() if isinstance(value, bytes | str)
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def scan_files(
    files: DataFrame, scan_fn: Callable[[str], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream rows from each distinct non-null ``path`` with ``scan_fn``, one task per file."""

    def scan_partition(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _to_record_batches(scan_fn(path), schema)

    paths = files.select("path").dropna().distinct()
    repartitioned = paths.repartition(max(1, paths.count()))
    return repartitioned.mapInArrow(scan_partition, from_arrow_schema(schema))


def _scan_warc(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for version in filter(bytes.strip, stream):
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {version[:40]!r} where a record should begin."
                )
            headers = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                headers[name.lower()] = value.strip()
            block = stream.read(size := int(headers["content-length"]))
            checksum = headers.get("warc-block-digest", "")
            if (
                len(block) < size
                or checksum.startswith("sha1:")
                and checksum[5:] != digest(block)
            ):
                raise ValueError(
                    f"Record {headers.get('warc-record-id')} of {path} is damaged."
                )
            is_http = headers.get("content-type", "").startswith("application/http")
            http_headers, payload = split_http(block) if is_http else (b"", block)
            yield {
                "path": path,
                "headers": headers,
                "http_headers": http_headers.decode("latin-1"),
                "payload": payload,
                "payload_digest": digest(payload),
            }


def read_warc(files: DataFrame) -> DataFrame:
    """Read the WARC files listed in ``path``, one row per record. Corrupt records raise an error.

    ``headers`` is keyed by lowercase header name. ``payload_digest`` is computed from the stored
    ``payload``, which revisit records omit.
    """
    return scan_files(files, _scan_warc, _RECORDS)
