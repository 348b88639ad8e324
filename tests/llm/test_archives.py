"""Tests for ARC-to-WARC conversion. Archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from clickloom import cli
from clickloom.llm.__main__ import JOBS
from clickloom.llm.arc import REVISIT_PROFILE, UNKNOWN_DATE, convert_arc
from clickloom.llm.warc import read_warc
from tests.support import make_df

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"


def record(version, url, block, date="19990102030405", kind="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def opening(version):
    return record(
        version, "filedesc://old.arc", b"%d 0 test\nURL\n" % version, kind="text/plain"
    )


def make_paths_df(spark, *files):
    return make_df(
        spark,
        "path string, url string",
        [(file and str(file), "own") for file in files],
    )


def convert_and_read_back(spark, work_dir, archives, **options):
    """Convert the archives and return the index rows and parsed WARC records in matching order."""
    for name, content in archives.items():
        (work_dir / name).write_bytes(content)
    files = [work_dir / name for name in archives]
    index_df = convert_arc(
        make_paths_df(spark, *files, *files, None), f"{work_dir}/warc", **options
    )
    records = read_warc(index_df.selectExpr("warc_path AS path")).collect()
    records_by_id = {rec.headers["warc-record-id"]: rec for rec in records}
    index_rows = index_df.orderBy("path", "number").collect()
    assert len(index_rows) == len(records)
    return index_rows, [records_by_id[row.record_id] for row in index_rows]


def test_converts_arc_v1_and_v2_with_types_dates_digests_and_revisits(spark, tmp_path):
    edge_case_payload = (
        b"\r\n\r\n"
        + record(1, "http://example.com/inner", b"\0\xff")
        + b"x" * 3_000_000
    )
    v1_records = [
        record(
            1,
            "http://example.com/a b",
            HTTP_HEADER + edge_case_payload,
            kind="text/html; charset=x",
        ),
        record(
            1,
            "dns:example.com",
            b"example.com. IN A 192.0.2.7",
            "199901020304",
            "text/dns",
        ),
        record(1, "ftp://example.com/file", edge_case_payload, "19990230000000"),
        record(1, "http://example.com/empty", HTTP_HEADER),
    ]
    v2_records = [
        record(
            2,
            "http://example.org/earlier",
            HTTP_HEADER + edge_case_payload,
            "19980101000000",
        ),
        record(2, "http://example.org/empty", HTTP_HEADER),
    ]
    archives = {
        "1.arc": b"".join([opening(1), *v1_records]),
        "2.arc.gz": b"".join(map(gzip.compress, [opening(2), *v2_records])),
    }
    index_rows, records = convert_and_read_back(spark, tmp_path, archives)

    headers = [rec.headers for rec in records]
    assert [(header["warc-type"], header["warc-date"][:16]) for header in headers] == [
        ("warcinfo", "1999-01-02T03:04"),
        ("revisit", "1999-01-02T03:04"),
        ("response", "1999-01-02T03:04"),
        ("resource", UNKNOWN_DATE[:16]),
        ("response", "1999-01-02T03:04"),
        ("warcinfo", "1999-01-02T03:04"),
        ("response", "1998-01-01T00:00"),
        ("revisit", "1999-01-02T03:04"),
    ]
    revisit, original = headers[1], headers[6]
    expected_digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(edge_case_payload).digest()).decode()
    )
    assert (
        revisit["warc-payload-digest"]
        == original["warc-payload-digest"]
        == expected_digest
    )
    assert revisit["warc-refers-to"] == original["warc-record-id"]
    assert revisit["warc-profile"] == REVISIT_PROFILE
    assert revisit["warc-target-uri"] == "http://example.com/a%20b"
    assert [records[i].payload for i in (1, 3, 6)] == [
        b"",
        edge_case_payload,
        edge_case_payload,
    ]
    assert records[1].http_headers.encode("latin-1") == HTTP_HEADER
    for row in index_rows:
        name = f"{row.path}#{row.number}"
        assert row.record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
        content = Path(row.warc_path.removeprefix("file:")).read_bytes()[
            row.warc_offset :
        ]
        assert row.record_id.encode() in zlib.decompressobj(31).decompress(content, 200)


def test_recovers_all_readable_data_from_corrupt_archives(spark, tmp_path):
    page = record(1, "http://example.com/", HTTP_HEADER + b"page")
    long_page = record(1, "http://example.com/", HTTP_HEADER + b"page and more")
    archives = {
        "1.arc": opening(1)
        + b"stray\nbytes\n"
        + page
        + page
        + long_page[: -len(" and more\n")],
        "2.arc.gz": gzip.compress(opening(1)) + gzip.compress(long_page, 0)[:-14],
        "3.arc": b"",
    }
    _, records = convert_and_read_back(spark, tmp_path, archives, min_revisit_bytes=5)
    assert [
        (rec.headers["warc-type"], rec.headers.get("warc-truncated"), rec.payload)
        for rec in records
        if rec.headers["warc-type"] != "warcinfo"
    ] == [
        ("metadata", None, b"stray\nbytes\n"),
        ("response", None, b"page"),
        ("response", None, b"page"),
        ("response", "unspecified", b"page"),
        ("response", "unspecified", b"page and"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert convert_and_read_back(spark, tmp_path, {}) == ([], [])


def test_read_warc_raises_on_block_digest_mismatch(spark, tmp_path):
    warc_path = tmp_path / "changed.warc"
    header = b"WARC/1.1\r\nWARC-Block-Digest: sha1:AAAA\r\nContent-Length: 1\r\n\r\n"
    warc_path.write_bytes(header + b"x\r\n\r\n")
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(make_paths_df(spark, warc_path)).collect()


def test_cli_converts_archives_in_directory(spark, tmp_path):
    crawl_dir = tmp_path / "crawl 1999"
    crawl_dir.mkdir()
    (crawl_dir / "a.arc").write_bytes(
        opening(1) + record(1, "http://example.com/", HTTP_HEADER)
    )
    (crawl_dir / "notes.txt").write_text("not an archive")
    parser = cli.build_parser({job.__name__: job for job in JOBS})
    args = [
        "archive_conversion",
        "--source",
        str(tmp_path),
        "--output",
        f"{tmp_path}/index",
    ]
    cli.run(spark, parser.parse_args(args))
    record_types = [
        row.record_type for row in spark.read.parquet(f"{tmp_path}/index").collect()
    ]
    assert record_types == ["warcinfo", "response"]
