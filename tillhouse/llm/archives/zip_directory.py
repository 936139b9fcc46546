"""Locate ZIP members through the central directory and read byte ranges from them.

Record layouts follow the ZIP file format specification (APPNOTE 6.3), sections 4.3 and 4.5.3.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

STORED, DEFLATED = 0, 8

# Signature and struct layout of each record type. Unused fields are skipped.
_EOCD = b"PK\5\6", struct.Struct("<12xIIH")
_ZIP64_LOCATOR = b"PK\6\7", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\6\6", struct.Struct("<40xQQ")
_DIRECTORY_ENTRY = b"PK\1\2", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\3\4", struct.Struct("<26xHH")

_IN_ZIP64_FIELD = 0xFFFFFFFF
_ZIP64_FIELD = 1
_ENCRYPTED = 1
_LONGEST_COMMENT = 0xFFFF
_READ_BUFFER_BYTES = 1 << 16


class ArchiveError(ValueError):
    """Raised when a package or record is corrupt, or uses a feature that prevents direct reads."""


@dataclass(frozen=True)
class Member:
    """A ZIP member whose raw (possibly compressed) data spans ``size`` bytes from ``start``."""

    name: str
    method: int
    start: int
    size: int


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path."""
    if location.startswith(("/", "file:")):
        return LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def members(package: pa.NativeFile) -> list[Member]:
    """List all members, reading only the central directory and the local headers."""
    size, offset = _locate_central_directory(package)
    directory = package.read_at(size, offset)
    pos = 0
    result = []
    while pos < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack_record(_DIRECTORY_ENTRY, directory, pos)
        )
        name_offset = pos + _DIRECTORY_ENTRY[1].size
        name = directory[name_offset : name_offset + lengths[0]].decode(
            errors="replace"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        zip64_values = _iter_zip64_values(
            directory[name_offset + lengths[0] : name_offset + lengths[0] + lengths[1]]
        )
        uncompressed_size, compressed_size, header_offset = (
            next(zip64_values, value) if value == _IN_ZIP64_FIELD else value
            for value in (uncompressed_size, compressed_size, header_offset)
        )
        local_lengths = _read_record(_LOCAL_HEADER, package, header_offset)
        result.append(
            Member(
                name,
                method,
                header_offset + _LOCAL_HEADER[1].size + sum(local_lengths),
                compressed_size,
            )
        )
        pos = name_offset + sum(lengths)
    return result


def _locate_central_directory(package: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 EOCD record if present."""
    tail_offset = max(
        0, package.size() - _ZIP64_LOCATOR[1].size - _EOCD[1].size - _LONGEST_COMMENT
    )
    tail = package.read_at(package.size() - tail_offset, tail_offset)
    pos = max(0, len(tail) - _EOCD[1].size + len(_EOCD[0]))
    # The signature may also occur in the comment, but only the real record's comment ends at EOF.
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        size, offset, comment_length = _unpack_record(_EOCD, tail, pos)
        if pos + _EOCD[1].size + comment_length == len(tail):
            locator_pos = pos - _ZIP64_LOCATOR[1].size
            if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
                return _read_record(
                    _ZIP64_EOCD,
                    package,
                    *_unpack_record(_ZIP64_LOCATOR, tail, locator_pos),
                )
            return size, offset
    raise ArchiveError("It has no central directory, so it is cut short or no ZIP file")


def _iter_zip64_values(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


def _read_record(
    record_type: tuple[bytes, struct.Struct], package: pa.NativeFile, offset: int
) -> tuple:
    return _unpack_record(record_type, package.read_at(record_type[1].size, offset), 0)


def _unpack_record(
    record_type: tuple[bytes, struct.Struct], data: bytes, offset: int
) -> tuple:
    signature, layout = record_type
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise ArchiveError(
            f"A {signature!r} record is missing where the directory points"
        )
    return layout.unpack_from(data, offset)


def open_range(
    package: pa.NativeFile, start: int, size: int, method: int
) -> io.BufferedReader:
    """Open a stream over a byte range. For a deflated member, it must span the whole member."""
    if method not in (STORED, DEFLATED):
        raise ArchiveError(f"Compression method {method} isn't supported")
    stream = _RangeReader(package, start, start + size)
    return io.BufferedReader(
        _InflateReader(stream) if method == DEFLATED else stream, _READ_BUFFER_BYTES
    )


class _RangeReader(io.RawIOBase):
    def __init__(self, package: pa.NativeFile, start: int, end: int):
        self._package = package
        self._at = start
        self._end = end

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        read_size = min(len(buffer), self._end - self._at)
        data = self._package.read_at(read_size, self._at) if read_size > 0 else b""
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)


class _InflateReader(io.RawIOBase):
    def __init__(self, deflated: io.RawIOBase):
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._deflated.read(
                _READ_BUFFER_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise ArchiveError("A deflated member is cut short")
        buffer[: len(data)] = data
        return len(data)
