"""Convert legacy ARC archives (version 1 or 2) to deduplicated WARC files.

Tasks split each archive into records by their declared lengths and compute digests. Spark parses
the header lines, finds duplicate payloads across all archives and builds the WARC headers. The
headers are then grouped by archive, and each archive is copied record by record. Payloads are never
shuffled.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.storage import published_file
from clickloom.llm.warc import digest, open_archive, scan_files, split_http
from clickloom.operators.joins import salted_join
from clickloom.sources.files import require_unused_path
from clickloom.workspace import materialize_with_metrics, scratch_scope

# Header field patterns by ARC version. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS = {
    "url": r"\S.*?",
    "ip": r"\S+",
    "date": r"\d{8,17}",
    "content_type": ".+?",
}
_V2_FIELDS = {
    "status": r"\d+|-",
    "checksum": r"\S+",
    "location": r"\S+",
    "offset": r"\d+|-",
}
HEADER_FIELDS = {
    1: {**_COMMON_FIELDS, "length": r"\d{1,12}"},
    2: {**_COMMON_FIELDS, **_V2_FIELDS, "filename": r"\S+", "length": r"\d{1,12}"},
}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_GENERIC_HEADER_PATTERN = re.compile(rb"\S.* \d{8,17} .* (\d{1,12})\s*")
_READ_BYTES = 1 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "number": pa.int64(),
        "version": pa.int32(),
        "line": pa.string(),
        "complete": pa.bool_(),
        "http_headers": pa.string(),
        "head_digest": pa.string(),
        "block_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload_crc": pa.int64(),
    }
)


def _split_records(stream: BinaryIO) -> Iterator[tuple[str | None, bytes, bool]]:
    """Yield each record's header line, its block, and whether the block has its declared length.

    Bytes outside any record are yielded as a block with a header line of ``None``.
    """
    header_line, block = None, bytearray()
    try:
        while raw_line := stream.readline(_READ_BYTES):
            match = _GENERIC_HEADER_PATTERN.fullmatch(raw_line)
            if block and (match or len(block) >= _READ_BYTES):
                yield None, bytes(block), True
                block.clear()
            if match:
                header_line, length = raw_line.strip().decode(errors="replace"), int(
                    match[1]
                )
                while chunk := stream.read1(min(length - len(block), _READ_BYTES)):
                    block += chunk
                yield header_line, bytes(block), len(block) == length
                header_line, block = None, bytearray()
            elif block or raw_line.strip():
                block += raw_line
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield header_line, bytes(block), False


def _scan_arc(path: str) -> Iterator[dict]:
    version = 1
    with open_archive(path) as stream:
        for record_idx, (header_line, block, is_complete) in enumerate(
            _split_records(stream)
        ):
            if header_line and header_line.startswith("filedesc:"):
                version = 2 if block.startswith(b"2 ") else 1
            http_headers, payload = split_http(block)
            yield {
                "path": path,
                "number": record_idx,
                "version": version,
                "line": header_line,
                "complete": is_complete,
                "http_headers": http_headers.decode("latin-1"),
                "head_digest": digest(http_headers),
                "block_digest": digest(block),
                "payload_bytes": len(payload),
                "payload_digest": digest(payload),
                "payload_crc": zlib.crc32(payload),
            }


def _header_field(name: str) -> Column:
    """Extract a header field using the ARC version's layout, or null if the line doesn't match."""

    def extract_field(fields: dict[str, str]) -> Column:
        pattern = " ".join(f"({part})" for part in fields.values())
        return F.regexp_extract(
            "line", f"(?s)^{pattern}$", list(fields).index(name) + 1
        )

    version_cases = (
        F.when(F.col("version") == version, extract_field(fields))
        for version, fields in HEADER_FIELDS.items()
        if name in fields
    )
    return F.nullif(F.coalesce(*version_cases), F.lit(""))


def _record_id() -> Column:
    """Build a deterministic record id: the version 5 UUID of ``<archive>#<number>``."""
    name = F.encode(F.concat_ws("#", "path", "number"), "UTF-8")
    sha1_hex = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name))
    variant = F.translate(sha1_hex.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        sha1_hex.substr(*span) for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
    )


def read_arc_metadata(archives_df: DataFrame) -> DataFrame:
    """Read the archives in the ``path`` column into one row of ARC and WARC fields per record."""
    fields = {
        name: _header_field(name)
        for name in ("url", "ip", "date", "content_type", "status")
    }
    iso_timestamp = F.regexp_replace(
        F.rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    is_valid_date = iso_timestamp.try_cast("timestamp_ntz").isNotNull()
    url = F.col("url")
    record_type = (
        F.when(url.isNull(), "metadata")
        .when(url.startswith("filedesc:"), "warcinfo")
        .when((F.col("http_headers") != "") | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    warc_fields = {
        "url": F.replace(
            F.replace(url, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
        ),
        "date": F.when(is_valid_date, F.concat(iso_timestamp, F.lit("Z"))).otherwise(
            UNKNOWN_DATE
        ),
        "record_id": _record_id(),
        "record_type": record_type,
    }
    return (
        scan_files(archives_df, _scan_arc, _RECORD_SCHEMA)
        .withColumns(fields)
        .withColumns(warc_fields)
    )


def _with_revisits(
    records_df: DataFrame, precedence: Column, min_bytes: int
) -> DataFrame:
    """Mark HTTP responses with duplicate payloads as revisits of the ``original`` record."""
    # SHA-1 collisions exist on the web, so the key also includes the length and CRC.
    dedup_keys = ["payload_digest", "payload_bytes", "payload_crc"]
    is_eligible = (
        (F.col("record_type") == "response")
        & (F.col("http_headers") != "")
        & F.col("complete")
        & (F.col("payload_bytes") >= min_bytes)
    )
    rank = F.struct(precedence.isNull(), precedence, "path", "number").alias("rank")
    first = F.min(F.struct(rank, "record_id", "url", "date")).dropFields("rank")
    originals_df = (
        records_df.filter(is_eligible).groupBy(*dedup_keys).agg(first.alias("original"))
    )
    is_duplicate = is_eligible & (F.col("original.record_id") != F.col("record_id"))
    return salted_join(records_df, originals_df, dedup_keys, "left").withColumns(
        {
            "record_type": F.when(is_duplicate, "revisit").otherwise(
                F.col("record_type")
            ),
            "original": F.when(is_duplicate, F.col("original")),
        }
    )


def _warc_header() -> Column:
    record_type = F.col("record_type")
    is_revisit = record_type == "revisit"
    is_capture = record_type.isin("response", "resource", "revisit")
    is_http = is_capture & (F.col("http_headers") != "")
    has_ip = is_capture & F.col("ip").rlike("[.:]") & (F.col("ip") != "0.0.0.0")
    block_digest = F.when(is_revisit, F.col("head_digest")).otherwise(
        F.col("block_digest")
    )
    stored_payload_bytes = F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(is_capture, F.col("url")),
        "WARC-IP-Address": F.when(has_ip, F.col("ip")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.when(is_revisit, "length").when(
            ~F.col("complete"), "unspecified"
        ),
        "WARC-Payload-Digest": F.when(
            is_capture, F.concat(F.lit("sha1:"), "payload_digest")
        ),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), block_digest),
        "ARC-Header-Line": F.col("line"),
        "Content-Type": F.when(is_http, "application/http; msgtype=response").otherwise(
            F.coalesce("content_type", F.lit("application/octet-stream"))
        ),
        "Content-Length": (F.length("http_headers") + stored_payload_bytes).cast(
            "string"
        ),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), F.replace(value, F.lit("\r"), F.lit(" ")))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _write_warc(output_dir: str, compression_level: int, records: pa.Table) -> pa.Table:
    """Write one archive as WARC, with one gzip member per record, and return its record index."""
    records = records.sort_by("number")
    path = records["path"][0].as_py()
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", path.rsplit("/", 1)[-1])
    warc_path = (
        f"{output_dir}/{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    )
    metadata = zip(records["header"].to_pylist(), records["record_type"].to_pylist())
    offsets, bytes_written = [], 0
    with open_archive(path) as source, published_file(warc_path) as sink:
        for (header, record_type), (_, block, _) in zip(
            metadata, _split_records(source), strict=True
        ):
            output_block = split_http(block)[0] if record_type == "revisit" else block
            offsets.append(bytes_written)
            record = b"".join([header.encode(), output_block, b"\r\n\r\n"])
            bytes_written += sink.write(
                gzip.compress(record, compression_level, mtime=0)
            )
    index = records.append_column("warc_path", pa.repeat(warc_path, len(offsets)))
    return index.append_column("warc_offset", [offsets]).drop_columns("header")


def convert_arc(
    archives_df: DataFrame,
    destination: str,
    *,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 6,
) -> DataFrame:
    """Convert each ARC archive in the ``path`` column to WARC and return an index of all records.

    ``destination`` must not exist yet. The version block becomes a ``warcinfo`` record, an HTTP or
    DNS capture a ``response``, and any other capture a ``resource``. HTTP responses with identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the first keeps its payload and the
    rest become ``revisit`` records that refer to it. Records are ordered by ascending
    ``precedence``, an expression over the columns of ``read_arc_metadata`` that defaults to the
    date. Nulls sort last, and ties are broken by archive path and record position.

    * Bytes without a valid header line for the archive's version are kept as ``metadata``.
      Incomplete records are kept, marked as truncated and never deduplicated. If the compressed
      stream is corrupt, the archive ends at that point with a truncated record.
    * Invalid dates become 1970-01-01. The original header line is kept in ``ARC-Header-Line``.
    * Empty payloads get no special handling. Large payloads are copied in full, one at a time.
    * Null paths are skipped and duplicate paths are converted once. Empty input produces no WARC
      files.
    """
    spark = archives_df.sparkSession
    output_dir = require_unused_path(spark, destination)
    with scratch_scope():
        records_df, metrics = materialize_with_metrics(
            read_arc_metadata(archives_df), files=F.count_if(F.col("number") == 0)
        )
        sort_key = F.col("date") if precedence is None else precedence
        headers_df = _with_revisits(records_df, sort_key, min_revisit_bytes).select(
            *(
                "path",
                "number",
                "record_id",
                "record_type",
                "url",
                "date",
                "payload_digest",
            ),
            "complete",
            F.col("original.record_id").alias("refers_to"),
            _warc_header().alias("header"),
        )
        columns_ddl = ", ".join(map(" ".join, headers_df.drop("header").dtypes))
        schema = f"{columns_ddl}, warc_path string, warc_offset long"
        index_df = (
            headers_df.repartition(2 * max(1, metrics["files"]), "path")
            .groupBy("path")
            .applyInArrow(
                lambda table: _write_warc(output_dir, compression_level, table), schema
            )
        )
        index_df.write.parquet(f"{output_dir}/index")
    return spark.read.schema(schema).parquet(f"{output_dir}/index")
