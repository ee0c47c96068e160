"""Locate and read the members of a ZIP or ZIP64 file with a few range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"damaged ZIP file: a record {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures and struct layouts. Unused fields are skipped as pad bytes.
_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11

_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    crc32: int
    size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members in the central directory. Raise ``ValueError`` if the file is corrupt or encrypted."""
    size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    while pos < size:
        fields = _CENTRAL_HEADER.fields(directory, pos)
        (
            flags,
            method,
            crc32,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        extra = directory[pos + name_size : pos + name_size + extra_size]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members.append(Member(name, method, crc32, compressed_size, header_offset))
        pos += name_size + extra_size + comment_size
    return members


def get_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    fixed_size = _LOCAL_HEADER.size
    return (
        member.header_offset
        + fixed_size
        + sum(_LOCAL_HEADER.fields(file.read_at(fixed_size, member.header_offset)))
    )


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in blocks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    start = get_data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for bytes_read in range(0, member.size, _READ_BYTES):
        block = file.read_at(
            min(_READ_BYTES, member.size - bytes_read), start + bytes_read
        )
        block = decompressor.decompress(block) if member.method == DEFLATED else block
        crc32 = zlib.crc32(block, crc32)
        yield block
    if crc32 != member.crc32:
        raise ValueError(f"{member.name} does not match its checksum")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory, using the ZIP64 end record if present."""
    signature = _END_OF_CENTRAL_DIR.signature
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(
        file.size(), locator_size + _END_OF_CENTRAL_DIR.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear inside the archive comment. The real record's comment ends at EOF.
    pos = tail.rfind(
        signature, 0, max(len(tail) - _END_OF_CENTRAL_DIR.size + len(signature), 0)
    )
    while pos >= 0 and pos + _END_OF_CENTRAL_DIR.size + _END_OF_CENTRAL_DIR.fields(
        tail, pos
    )[-1] != len(tail):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ValueError("not a ZIP file: it has no end record")
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        [end_offset] = _ZIP64_LOCATOR.fields(tail, pos - locator_size)
        return _ZIP64_END_OF_CENTRAL_DIR.fields(
            file.read_at(_ZIP64_END_OF_CENTRAL_DIR.size, end_offset)
        )
    return _END_OF_CENTRAL_DIR.fields(tail, pos)[:2]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    while _ZIP64_SENTINEL in values and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values
