"""Tests for WARC parsing. The records are synthetic, and most are intentionally malformed."""

import io

import pytest

from galewatch.llm.warc_records import parse_records


def round_trip_payloads(*bodies):
    http_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    warc_header = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    )
    records = (
        warc_header % len(http_header + body) + http_header + body + b"\r\n\r\n"
        for body in bodies
    )
    return [
        record["payload"] for record in parse_records(io.BytesIO(b"".join(records)))
    ]


@pytest.mark.parametrize("end", [b"0\r\n\r\n", b"0\r\nExpires: never\r\n\r\n", b""])
def test_decodes_body_with_complete_chunks(end):
    assert round_trip_payloads(b"2;note\r\nab\r\nA\r\n0123456789\r\n" + end) == [
        b"ab0123456789"
    ]


@pytest.mark.parametrize(
    "body",
    [
        b"<html>joined</html>",
        b"\r\n<html>",
        b"face\nvalue",
        b"-1\r\nab",
        b"2\r\nabc\r\n",
        b"",
    ],
)
def test_preserves_body_with_invalid_chunked_encoding(body):
    assert round_trip_payloads(body, b"4\r\nnext\r\n0\r\n\r\n") == [body, b"next"]
