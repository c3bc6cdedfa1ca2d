"""Locate the members of a ZIP or ZIP64 file using range reads, without extracting them."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"the ZIP structure {self.signature!r} is not where it should be"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record layouts. Unused fields are skipped as pad bytes.
_EOCD = _ZipStruct(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _ZipStruct(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipStruct(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _ZipStruct(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<26xHH")


class ZipMember(NamedTuple):
    """A central directory entry. ``stored_bytes`` is the member's compressed size."""

    name: str
    method: int
    header_offset: int
    stored_bytes: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP file. Raises ``ValueError`` if it is corrupt, truncated or encrypted."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        flags, method, compressed_size, file_size, *lengths, offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_start = pos + _DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _zip64_values(directory[extra_start : extra_start + lengths[1]])
        _, compressed_size, offset = (
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (file_size, compressed_size, offset)
        )
        yield ZipMember(name, method, offset, compressed_size)


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Reads the local header, as it may differ from the directory entry."""
    name_length, extra_length = _LOCAL_HEADER.unpack(
        file.read_at(_LOCAL_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_HEADER.size + name_length + extra_length


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's size and offset, using the EOCD record whose comment ends exactly at EOF."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_length = _EOCD.unpack(tail, pos)
        if pos + _EOCD.size + comment_length != len(tail):
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
            return _ZIP64_EOCD.unpack(
                file.read_at(
                    _ZIP64_EOCD.size, *_ZIP64_LOCATOR.unpack(tail, locator_pos)
                )
            )
        return size, offset
    raise ValueError("there is no ZIP end record")


def _zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values in an entry's ZIP64 extra field, one for each 32-bit field that overflowed."""
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, pos + 4)
        pos += 4 + size
