"""Encode and decode WARC records (ISO 28500), uncompressed or with one gzip member per record.

The reader yields a record's headers before reading its block, so callers can skip the block.
Uncompressed blocks are skipped by seeking, as are gzip members that store their length in the
``sl`` extra field, like those written here. Other members are decompressed in chunks and discarded.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from io import SEEK_CUR, BufferedReader
from typing import NamedTuple

VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with an "sl" extra field, up to the member's compressed and uncompressed lengths.
_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_TWO_NUMBERS, _TWO_NUMBERS_BYTES = "<II", 8
_HEADER_STEP, _BLOCK_STEP = 512, 16 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024


class MalformedArchive(ValueError):
    """Raised when a file is not a WARC archive, or is truncated or corrupt."""


class Record(NamedTuple):
    """A record's headers, keyed by lowercase name, and a callable that reads its block lazily."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, percent-encoding line breaks that would end a header."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"{k}: {v}".replace("\r", "%0D").replace("\n", "%0A") for k, v in fields.items()
    )
    return b"".join(
        ["\r\n".join([VERSION, *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_size = len(_GZIP_HEADER) + 2 * _TWO_NUMBERS_BYTES + len(compressed)
    lengths = struct.pack(_TWO_NUMBERS, member_size, len(record))
    trailer = struct.pack(_TWO_NUMBERS, zlib.crc32(record), len(record))
    return b"".join([_GZIP_HEADER, lengths, compressed, trailer])


def read_records(file: BufferedReader) -> Iterator[Record]:
    """Yield the records of a seekable file in order."""
    while first_byte := file.peek(1)[:1]:
        reader = (
            _GzipMember(file) if first_byte == _GZIP_MAGIC[:1] else _PlainRecord(file)
        )
        headers = _parse_headers(reader.read_head())
        length = headers.get("content-length", "")
        if not length.isdecimal():
            raise MalformedArchive("A record has no Content-Length")
        reader.length = int(length)
        yield Record(headers, reader.read_block)
        reader.finish()


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the block, stripping the HTTP headers if it is an HTTP message."""
    is_http = headers.get("content-type", "").startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    if not raw_headers.startswith(b"WARC/"):
        raise MalformedArchive("A record does not begin with a WARC version")
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


class _PlainRecord:
    def __init__(self, file: BufferedReader):
        self.file = file
        self.length = 0
        self.is_read = False

    def read_head(self) -> bytes:
        raw_headers = bytearray()
        while not raw_headers.endswith(_BLANK_LINE):
            if not (line := self.file.readline(_MAX_HEADER_BYTES - len(raw_headers))):
                raise MalformedArchive("A record's headers do not end")
            raw_headers += line
        return bytes(raw_headers)

    def read_block(self) -> bytes:
        block, self.is_read = self.file.read(self.length), True
        if len(block) < self.length:
            raise MalformedArchive("A record is cut off")
        return block

    def finish(self) -> None:
        if not self.is_read:
            self.file.seek(self.length, SEEK_CUR)
        if self.file.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise MalformedArchive("A record does not end where its length says")


class _GzipMember:
    def __init__(self, file: BufferedReader):
        self.file = file
        self.length = 0
        self.is_read = False
        self.inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        start, self.block = file.tell(), bytearray()
        self.packed = header = file.read(len(_GZIP_HEADER) + _TWO_NUMBERS_BYTES)
        has_length = (
            len(header) == 24 and header[3] & 4 and header[12:16] == _GZIP_HEADER[12:]
        )
        self.end = (
            start + struct.unpack(_TWO_NUMBERS, header[16:])[0] if has_length else None
        )

    def read_head(self) -> bytes:
        data, scanned_bytes = bytearray(), 0
        while (
            end := data.find(_BLANK_LINE, max(scanned_bytes - len(_BLANK_LINE), 0))
        ) < 0:
            if (scanned_bytes := len(data)) > _MAX_HEADER_BYTES:
                raise MalformedArchive("A record's headers do not end")
            data += self._inflate(_HEADER_STEP)
        self.block = data[end + len(_BLANK_LINE) :]
        return bytes(data[:end])

    def read_block(self) -> bytes:
        # Reading to the end of the member also verifies its checksum.
        while not self.inflater.eof or len(self.block) < self.length:
            self.block += self._inflate(_BLOCK_STEP)
        self.is_read = True
        self._expect_one_record(len(self.block))
        return bytes(self.block[: self.length])

    def finish(self) -> None:
        if self.end and not self.is_read:
            self.file.seek(self.end - 1)
            if not self.file.read(1):
                raise MalformedArchive("A record is cut off")
            return
        size = len(self.block)
        while not self.inflater.eof:
            size += len(self._inflate(_BLOCK_STEP))
        self._expect_one_record(size)
        self.file.seek(-len(self.inflater.unused_data), SEEK_CUR)

    def _expect_one_record(self, size: int) -> None:
        if size > self.length + len(_BLANK_LINE):
            raise MalformedArchive("A gzip member holds more than one record")

    def _inflate(self, limit: int) -> bytes:
        compressed = self.packed or self.file.read(limit)
        if self.inflater.eof or not compressed:
            raise MalformedArchive("A record is cut off")
        try:
            data = self.inflater.decompress(compressed, limit)
        except zlib.error as error:
            raise MalformedArchive(f"A gzip member is damaged: {error}") from error
        self.packed = self.inflater.unconsumed_tail
        return data
