"""Locating the members of a ZIP or ZIP64 file by reading only its central directory."""

import zlib
from collections.abc import Iterator
from struct import calcsize, unpack, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Struct formats for the fixed-size parts of ZIP records. Unused fields are skipped as padding.
_EOCD_RECORD = "<4sHH2xHLLH"
_ZIP64_LOCATOR = "<4s4xQ4x"
_ZIP64_EOCD_RECORD = "<4s12xLL8xQQQ"
_CENTRAL_HEADER = "<4s4xHH4xLLLHHH8xL"
_LOCAL_HEADER = "<4s22xHH"
_EXTRA_HEADER = "<HH"

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_MAX_COMMENT_LENGTH = 0xFFFF


class ZipMember(NamedTuple):
    """An entry in a ZIP archive. `size` is its stored (compressed) size in bytes."""

    name: str
    method: int
    crc32: int
    size: int
    header_offset: int


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield central directory entries; raise ValueError if corrupt, multi-volume or encrypted."""
    count, size, offset = _find_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(count):
        name_offset = pos + calcsize(_CENTRAL_HEADER)
        fields = _unpack(_CENTRAL_HEADER, b"PK\1\2", directory[pos:name_offset])
        (
            flags,
            method,
            crc32,
            stored_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = fields
        if flags & _ENCRYPTED_FLAG:
            raise ValueError("The ZIP file is encrypted")
        extra_offset = name_offset + lengths[0]
        pos = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, stored_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, stored_size, header_offset], extra
        )
        yield ZipMember(name, method, crc32, stored_size, header_offset)


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. The local header must be read to determine its length."""
    header = file.read_at(calcsize(_LOCAL_HEADER), member.header_offset)
    return (
        member.header_offset
        + len(header)
        + sum(_unpack(_LOCAL_HEADER, b"PK\3\4", header))
    )


def read_member(file: pa.NativeFile, member: ZipMember) -> bytes:
    """Read the full content of a stored or deflated member and verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    data = file.read_at(member.size, read_data_offset(file, member))
    content = (
        zlib.decompress(data, -zlib.MAX_WBITS) if member.method == DEFLATED else data
    )
    if zlib.crc32(content) != member.crc32:
        raise ValueError(f"{member.name} does not match its checksum")
    return content


def _find_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file.size(),
        calcsize(_ZIP64_LOCATOR) + calcsize(_EOCD_RECORD) + _MAX_COMMENT_LENGTH,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_offset = _find_eocd_offset(tail)
    *fields, _ = unpack_from(_EOCD_RECORD, tail, eocd_offset)[1:]
    locator = tail[max(eocd_offset - calcsize(_ZIP64_LOCATOR), 0) : eocd_offset]
    if locator.startswith(b"PK\6\7"):
        [offset] = _unpack(_ZIP64_LOCATOR, b"PK\6\7", locator)
        fields = _unpack(
            _ZIP64_EOCD_RECORD,
            b"PK\6\6",
            file.read_at(calcsize(_ZIP64_EOCD_RECORD), offset),
        )
    disk_number, directory_disk, *directory_info = fields
    if disk_number or directory_disk:
        raise ValueError("The ZIP file is split over several volumes")
    return directory_info


def _find_eocd_offset(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record in `tail`.

    The signature may also occur in the archive comment, so a match is only accepted if its comment
    ends exactly at the end of the file.
    """
    pos = len(tail)
    while (pos := tail.rfind(b"PK\5\6", 0, pos)) >= 0:
        comment_size = len(tail) - pos - calcsize(_EOCD_RECORD)
        if (
            comment_size >= 0
            and unpack_from(_EOCD_RECORD, tail, pos)[-1] == comment_size
        ):
            return pos
    raise ValueError("Not a ZIP file, or one that was cut short")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels in `values` with the values from the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count and len(extra) >= calcsize(_EXTRA_HEADER):
        tag, size = unpack_from(_EXTRA_HEADER, extra)
        remaining = extra[calcsize(_EXTRA_HEADER) :]
        data, extra = remaining[:size], remaining[size:]
        if tag == _ZIP64_EXTRA_ID and len(data) >= 8 * overflow_count:
            zip64_values = iter(unpack_from(f"<{overflow_count}Q", data))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
    if overflow_count:
        raise ValueError("A ZIP entry lacks its ZIP64 field")
    return values


def _unpack(struct_format: str, signature: bytes, data: bytes) -> tuple:
    if len(data) != calcsize(struct_format) or not data.startswith(signature):
        raise ValueError(
            f"The ZIP file is damaged: no record {signature!r} where one should be"
        )
    return unpack(struct_format, data)[1:]
