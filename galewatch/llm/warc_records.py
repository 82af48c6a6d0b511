"""Serialisation and parsing of individual WARC records (ISO 28500)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;.*)?\r?\n?")

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in the Base32 format used by WARC headers and indexes."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_capture_record(headers: dict[str, object], payload: bytes) -> bytes:
    """Build a gzipped response, or a revisit with no payload if `headers` sets WARC-Refers-To."""
    is_revisit = headers.get("WARC-Refers-To") is not None
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_headers}Content-Length: {len(payload)}\r\n\r\n".encode() + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        **headers,
        "WARC-Profile": IDENTICAL_PAYLOAD if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{warc_headers}\r\n".encode() + block + b"\r\n\r\n"
    return zlib.compress(record, level=1, wbits=16 + zlib.MAX_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse an uncompressed stream into `RECORD_SCHEMA` rows; raise ValueError if malformed.

    HTTP messages are split into headers and payload, and chunked transfer encoding is decoded. A
    payload that is wrongly declared as chunked, or is truncated mid-chunk, is returned unchanged.
    For non-HTTP records, the entire content block is the payload.
    """
    for line in iter(stream.readline, b""):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields = _read_fields(stream)
        length = int(fields.get("content-length", ""))
        payload, http_headers = stream.read(length), None
        if len(payload) != length:
            raise ValueError("A WARC record is cut short")
        if fields.get("content-type", "").startswith("application/http"):
            raw_headers, _, payload = payload.partition(b"\r\n\r\n")
            http_headers = raw_headers.decode("latin-1")
            if "\ntransfer-encoding:chunked" in http_headers.lower().replace(" ", ""):
                payload = _decode_chunked_payload(payload)
        page_id = fields.get("galewatch-page-id")
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "page_id": int(page_id) if page_id else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to_record": fields.get("warc-refers-to"),
            "http_headers": http_headers,
            "payload": payload,
        }


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _decode_chunked_payload(payload: bytes) -> bytes:
    body, chunks = io.BytesIO(payload), []
    for line in iter(body.readline, b""):
        header = _CHUNK_HEADER.fullmatch(line)
        if not header or (size := int(header[1], 16)) > len(payload) - body.tell():
            return payload
        if not size:
            break
        chunks.append(body.read(size))
        if body.readline().strip():
            return payload
    return b"".join(chunks)
