"""List and read ZIP archive members using range reads, following the PKWARE APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_LONGEST_COMMENT = 0xFFFF
_SEE_ZIP64 = 0xFFFFFFFF
_ZIP64_TAG = 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_BLOCK_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when an archive, index or record does not conform to its format."""


class ZipMember(NamedTuple):
    """An archive member: ``size`` bytes starting at ``offset``, compressed with ``method``."""

    name: str
    method: int
    offset: int
    size: int


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise CorruptArchiveError(f"expected the ZIP structure {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, archive: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(archive.read_at(self.size, min(offset, archive.size())), 0)


# Each ZIP structure's signature, with a struct format that unpacks only the fields we need.
_EOCD_RECORD = _ZipStruct(b"PK\x05\x06", "<12xIIH")
_ZIP64_EOCD_LOCATOR = _ZipStruct(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD_RECORD = _ZipStruct(b"PK\x06\x06", "<40xQQ")
_CENTRAL_DIRECTORY_HEADER = _ZipStruct(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_FILE_HEADER = _ZipStruct(b"PK\x03\x04", "<26xHH")


def list_members(archive: pa.NativeFile) -> list[ZipMember]:
    """List members by reading the central directory and the fixed-size part of each local header."""
    directory = archive.read_at(*_locate_central_directory(archive))
    members = []
    pos = 0
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        )
        pos += _CENTRAL_DIRECTORY_HEADER.size
        name = directory[pos : pos + lengths[0]].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[pos + lengths[0] : pos + lengths[0] + lengths[1]]
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], extra
        )
        header_size = _LOCAL_FILE_HEADER.size + sum(
            _LOCAL_FILE_HEADER.read(archive, header_offset)
        )
        members.append(ZipMember(name, method, header_offset + header_size, size))
        pos += sum(lengths)
    return members


def read_blocks(archive: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's decompressed content in blocks."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses the unknown compression {member.method}"
        )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    end = member.offset + member.size
    for start in range(member.offset, end, _BLOCK_BYTES):
        block = archive.read_at(min(_BLOCK_BYTES, end - start), start)
        yield block if member.method == STORED else decompressor.decompress(block)


def _locate_central_directory(archive: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(
        archive.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD_RECORD.size + _LONGEST_COMMENT
    )
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    pos = len(tail) - _EOCD_RECORD.size + 1
    # The archive comment can also contain the signature. The real EOCD record's comment ends at EOF.
    while (
        pos > 0
        and (
            pos := tail.rfind(
                _EOCD_RECORD.signature, 0, pos + len(_EOCD_RECORD.signature) - 1
            )
        )
        >= 0
    ):
        size, offset, comment_length = _EOCD_RECORD.unpack(tail, pos)
        if pos + _EOCD_RECORD.size + comment_length == len(tail):
            locator_pos = pos - _ZIP64_EOCD_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(
                _ZIP64_EOCD_LOCATOR[0], locator_pos
            ):
                return _ZIP64_EOCD_RECORD.read(
                    archive, *_ZIP64_EOCD_LOCATOR.unpack(tail, locator_pos)
                )
            return size, offset
    raise CorruptArchiveError("no end of central directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    if _SEE_ZIP64 not in values:
        return values
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_TAG and min(size, len(extra) - 4) >= 8 * values.count(
            _SEE_ZIP64
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    raise CorruptArchiveError("a ZIP64 field is missing")
