"""Locate the members of a ZIP file with a few range reads, without extracting them."""

import struct
import zlib
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# The signature and struct format of each ZIP record. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<H4xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<12xI12xQQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800

_RecordLayout = tuple[bytes, str]


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its directories or headers."""


class Member(NamedTuple):
    name: str
    method: int
    crc32: int
    stored_bytes: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members in the central directory, resolving ZIP64 sizes and offsets."""
    count, size, offset = _directory_extent(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(count):
        fields, pos = _unpack(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            crc32,
            stored_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        pos += name_size
        _, stored_size, header_offset = _apply_zip64_extra(
            (file_size, stored_size, header_offset), directory[pos : pos + extra_size]
        )
        members.append(Member(name, method, crc32, stored_size, header_offset))
        pos += extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in size."""
    header = read_range(file, member.header_offset, _size(_LOCAL_HEADER))
    (name_size, extra_size), fixed_size = _unpack(_LOCAL_HEADER, header, 0)
    return member.header_offset + fixed_size + name_size + extra_size


def read_member(file: pa.NativeFile, member: Member) -> bytes:
    """Read a small member, such as an index, into memory and verify its CRC."""
    content = read_range(file, data_offset(file, member), member.stored_bytes)
    if member.method == DEFLATED:
        content = zlib.decompress(content, -zlib.MAX_WBITS)
    if zlib.crc32(content) != member.crc32:
        raise CorruptArchiveError(
            f"{member.name} fails its checksum or is neither stored nor deflated"
        )
    return content


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly ``size`` bytes starting at ``offset``."""
    content = file.read_at(size, offset)
    if len(content) < size:
        raise CorruptArchiveError(f"the file ends before byte {offset + size}")
    return content


def _directory_extent(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _size(_ZIP64_LOCATOR) + _size(_EOCD) + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    eocd_pos = _find_eocd(tail)
    (disk, count, size, offset, _), _ = _unpack(_EOCD, tail, eocd_pos)
    locator_pos = eocd_pos - _size(_ZIP64_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (zip64_eocd_offset,), _ = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
        record = read_range(file, zip64_eocd_offset, _size(_ZIP64_EOCD))
        (disk, count, size, offset), _ = _unpack(_ZIP64_EOCD, record, 0)
    if disk:
        raise CorruptArchiveError("the archive spans several files")
    return count, size, offset


def _find_eocd(tail: bytes) -> int:
    """Find the EOCD record whose comment ends at EOF, since a comment may contain the signature."""
    signature = _EOCD[0]
    limit = max(0, len(tail) - _size(_EOCD) + len(signature))
    while (pos := tail.rfind(signature, 0, limit)) >= 0:
        (*_, comment_size), comment_pos = _unpack(_EOCD, tail, pos)
        if comment_pos + comment_size == len(tail):
            return pos
        limit = pos
    raise CorruptArchiveError("there is no end of a central directory")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace overflowed 32-bit values with those from the entry's ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            )
        pos += 4 + size
    return values


def _size(layout: _RecordLayout) -> int:
    return len(layout[0]) + struct.calcsize(layout[1])


def _unpack(
    layout: _RecordLayout, data: bytes, pos: int
) -> tuple[tuple[int, ...], int]:
    """Unpack the record at ``pos``, returning its fields and end offset."""
    signature, fmt = layout
    if not data.startswith(signature, pos) or pos + _size(layout) > len(data):
        raise CorruptArchiveError(
            f"a record with the signature {signature!r} is missing"
        )
    return struct.unpack_from(fmt, data, pos + len(signature)), pos + _size(layout)
