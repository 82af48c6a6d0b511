"""Tests for web archive I/O. Pages and archives are synthetic; some are intentionally corrupt."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest

from galewatch.llm import queries, web_archives, zip_directory
from galewatch.llm.warc_records import parse_records
from galewatch.statements import statement
from tests.comparison import assert_same_rows, connect
from tests.llm.corpus import generate_text, with_clashing_columns

NOON = datetime(2024, 7, 1, 12)
MEMBERS = {"a.txt": b"stored", "é/b.txt": b"deflated " * 50, "empty": b""}


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(df)


def build_zip(members, deflated=(), comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, content in members.items():
            zip_file.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def record(record_type, block, content_type="application/http"):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Type: {content_type}\r\n"
    header += "WARC-Date: a\r\n b\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def read_zip_members(zip_bytes):
    reader = pa.BufferReader(zip_bytes)
    return {
        m.name: zip_directory.read_member(reader, m)
        for m in zip_directory.list_members(reader)
    }


@pytest.mark.parametrize("zip64_from", [3, 100, 2**31])
def test_reads_members_with_and_without_zip64(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    zip_bytes = build_zip(
        MEMBERS, ["é/b.txt"], comment=b"PK\5\6 is also in this long comment"
    )
    assert (b"PK\6\6" in zip_bytes) == (zip64_from < 2**31)
    assert read_zip_members(zip_bytes) == MEMBERS


def test_corrupt_files_raise_value_error():
    zip_bytes = build_zip(MEMBERS)
    for corrupt_bytes in (
        b"",
        zip_bytes[:-3],
        zip_bytes[9:],
        zip_bytes.replace(b"stored", b"stoned"),
    ):
        with pytest.raises(ValueError):
            read_zip_members(corrupt_bytes)
    for corrupt_bytes in (b"HTTP/1.1", record("resource", b"0123456789")[:-9]):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_bytes)))


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, no_broadcasts
):
    threshold_html = "é" * 500
    small_html = "s" * 999
    large_html = generate_text(0, 200_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    rows = [
        (page_id, f"http://example.org/{page_id}", threshold_html)
        for page_id in range(100, 140)
    ]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "http://é.org/a b\r\nX: {y", warc_like_html),
        (4, "u", large_html),
    ]
    rows += [
        (5, "u", small_html),
        (6, "u", small_html),
        (None, "u", threshold_html),
        rows[0],
        rows[39],
    ]
    output_dir = str(tmp_path / "new archives")
    written_packages = web_archives.write_packages(
        pages(spark, rows), output_dir, NOON
    ).collect()
    assert sum(package.records for package in written_packages) == len(rows)

    records_df = web_archives.resolve_revisits(
        web_archives.read_packages(spark, output_dir, 2000)
    )
    actual = records_df.select(
        "page_id", "payload", "record_type", "refers_to"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            (page_id, (html or "").encode(), "revisit", 139)
            if page_id in range(100, 139)
            else (page_id, (html or "").encode(), "response", None)
        )
        for page_id, _, html in rows
    )
    index_entry_df = web_archives.read_index(spark, output_dir).where(
        "url = 'http://example.org/101'"
    )
    assert [
        (r.page_id, r.payload)
        for r in web_archives.read_ranges(index_entry_df).collect()
    ] == [(101, b"")]
    for path in (tmp_path / "new archives").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                content = package.read(resource["path"])
                assert (
                    resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
                )
    with pytest.raises(FileExistsError):
        web_archives.write_packages(pages(spark, rows), output_dir, NOON)


def test_reads_third_party_packages_including_unindexed_records(spark, tmp_path):
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked += b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    warcinfo = gzip.compress(record("warcinfo", b"i", "text"))
    response = gzip.compress(record("response", chunked))
    index_entry = {
        "filename": "a.warc.gz",
        "offset": str(len(warcinfo)),
        "length": str(len(response)),
    }
    members = {
        "archive/a.warc.gz": warcinfo + response,
        "archive/b.warc": record("request", b"GET /\r\n\r\nq"),
        "indexes/index.cdx.gz": gzip.compress(
            f"!meta 0 {{}}\nk 1 {json.dumps(index_entry)}\n".encode()
        ),
    }
    (tmp_path / "good.wacz").write_bytes(build_zip(members))
    records = web_archives.read_packages(
        spark, str(tmp_path / "good.wacz"), 10
    ).collect()
    payloads = {row.record_type: row.payload for row in records}
    assert payloads == {"warcinfo": b"i", "response": b"abc", "request": b"q"}
    assert [r.date for r in records] == ["a b"] * 3

    (tmp_path / "bad.wacz").write_bytes(build_zip(members, deflated=["archive/b.warc"]))
    with pytest.raises(Exception, match="(?s)compressed by ZIP.*bad.wacz"):
        web_archives.read_packages(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_sample_pages_with_duplicates_match_reference_sql(spark, sample_dir, tmp_path):
    sample_df = queries.read_table(spark, sample_dir, "pages")
    duplicates_df = sample_df.where("page_id % 3 = 0").selectExpr(
        "-page_id - 1", "url", "html"
    )
    sample_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.archive_round_trip(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        actual, connect(str(tmp_path)).sql(statement("archive_round_trip"))
    )
