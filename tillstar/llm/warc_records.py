"""Encode and parse individual WARC 1.1 records, reading content blocks lazily.

A compressed archive has one gzip member per record. As the standard suggests, we store the length
in the member's ``sl`` extra field, so a reader can seek past records it does not need. Without
that field, skipped content is decompressed and discarded without being retained or parsed.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

_VERSION = b"WARC/1.1\r\n"
_END_OF_RECORD = b"\r\n\r\n"
# A gzip header with one extra field, "sl": the member's compressed and uncompressed lengths.
_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_LENGTHS_STRUCT = struct.Struct("<II")
_HEADER_BYTES, _READ_BYTES = 1 << 10, 1 << 14
_TRUNCATED_MESSAGE = "The archive ends inside a record"

# A record's headers, keyed by lowercase name, and a function that reads its content block.
Record = tuple[dict[str, str], Callable[[], bytes]]


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode ``headers`` and ``block`` as a WARC record, adding the Content-Length header."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("A WARC header cannot hold a line break")
    header_text = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join((_VERSION, header_text.encode(), block, _END_OF_RECORD))


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a standalone gzip member."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    length = len(_GZIP_HEADER) + len(body) + 2 * _LENGTHS_STRUCT.size
    trailer = _LENGTHS_STRUCT.pack(zlib.crc32(record), len(record))
    return b"".join(
        (_GZIP_HEADER, _LENGTHS_STRUCT.pack(length, len(record)), body, trailer)
    )


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive.

    A content block can only be read until the iterator advances. A truncated record raises an
    error even if it is skipped. The values of repeated headers are joined with commas.
    """
    if file.peek(2)[:2] != _GZIP_HEADER[:2]:
        yield from _parse_records(
            file, lambda count: _checked_seek(file, file.tell() + count)
        )
        return
    while prefix := file.read(len(_GZIP_HEADER) + _LENGTHS_STRUCT.size):
        start = file.seek(-len(prefix), io.SEEK_CUR)
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_BYTES)
        records = _parse_records(member, partial(_discard_bytes, member))
        if (
            prefix[3:4] == _GZIP_HEADER[3:4]
            and prefix[10 : -_LENGTHS_STRUCT.size] == _GZIP_HEADER[10:]
        ):
            headers, read_block = next(records)
            yield headers, partial(_read_verified_block, read_block, member)
            _checked_seek(
                file, start + _LENGTHS_STRUCT.unpack(prefix[-_LENGTHS_STRUCT.size :])[0]
            )
        else:
            yield from records


def _checked_seek(file: BinaryIO, position: int) -> None:
    """Seek to ``position`` and raise if it is past EOF, which a plain seek would not detect."""
    file.seek(position - 1)
    if not file.read(1):
        raise ValueError(_TRUNCATED_MESSAGE)


def _read_verified_block(read_block: Callable[[], bytes], member: BinaryIO) -> bytes:
    """Read a content block, then read to the end of its gzip member to verify the checksum."""
    block = read_block()
    member.read()
    return block


def _parse_records(stream: BinaryIO, skip: Callable[[int], object]) -> Iterator[Record]:
    remaining_bytes = 0

    def read_block() -> bytes:
        nonlocal remaining_bytes
        block = stream.read(remaining_bytes)
        if len(block) < remaining_bytes:
            raise ValueError(_TRUNCATED_MESSAGE)
        remaining_bytes = 0
        return block

    while line := stream.readline(_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        headers = _parse_headers(stream)
        remaining_bytes = int(headers["content-length"])
        yield headers, read_block
        skip(remaining_bytes)


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdigit():
        raise ValueError("A WARC record has no Content-Length")
    return headers


def _discard_bytes(stream: BinaryIO, count: int) -> None:
    while count and (chunk := stream.read(min(count, _READ_BYTES))):
        count -= len(chunk)
    if count:
        raise ValueError(_TRUNCATED_MESSAGE)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once fully read, leaves the file at the next member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"The archive is corrupt: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (compressed or data):
                raise ValueError(_TRUNCATED_MESSAGE)
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0
