"""Split source files losslessly into records or chunks without loading whole files into memory."""

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from chartlake.sources import filesystem

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
GZIP_MAGIC = b"\x1f\x8b"
# Line datasets are split into lines or records; document datasets have one record per file. All
# other files are stored as byte chunks.
LINE_DATASETS = ("csv", "json")
DOCUMENT_DATASETS = ("api", "category")
CHUNK_BYTES = 1024 * 1024

_UNCLOSED_QUOTED_FIELD = rb'"(?:[^"]++|"")*+'
_FIELD = rb'(?:%b"|[^",\r\n]*+)' % _UNCLOSED_QUOTED_FIELD
_COMPLETE_RECORD = re.compile(rb"(?:%b,)*+%b(?:\r?\n)?" % (_FIELD, _FIELD))
_INCOMPLETE_RECORD = re.compile(rb"(?:%b,)*+%b" % (_FIELD, _UNCLOSED_QUOTED_FIELD))


@contextmanager
def open_file(root: str, file_path: str, unpack: bool = False) -> Iterator[BinaryIO]:
    """Open a file under ``root`` for reading in a task, decompressing gzip if ``unpack`` is set."""
    arrow_fs, root_path = filesystem.get_arrow_filesystem(root)
    with io.BufferedReader(
        arrow_fs.open_input_file(f"{root_path}/{file_path}"), CHUNK_BYTES
    ) as file:
        yield gzip.GzipFile(fileobj=file, mode="rb") if unpack else file


def read_lines(file: BinaryIO, end_offset: float) -> Iterator[bytes]:
    """Yield the lines that start before byte ``end_offset``, including their line endings."""
    position = file.tell()
    while position < end_offset and (line := file.readline()):
        position += len(line)
        yield line


def read_records(
    file: BinaryIO, lookahead_file: BinaryIO, end_offset: float
) -> Iterator[bytes]:
    """Yield CSV records like ``read_lines``, keeping valid multiline RFC 4180 records intact.

    ``lookahead_file`` is a second handle to the same file. It scans ahead without retaining data,
    so an unclosed quote uses no extra memory and invalidates only its own line. Neither handle
    seeks backwards: a line that opens a multiline record would also terminate any preceding one.
    """
    position = file.tell()
    while position < end_offset and (record := file.readline()):
        if record.count(b'"') % 2 and _INCOMPLETE_RECORD.fullmatch(record):
            lookahead_file.seek(position + len(record))
            record += file.read(_count_remaining_record_bytes(lookahead_file))
        position += len(record)
        yield record


def read_chunks(file: BinaryIO, end_offset: float) -> Iterator[bytes]:
    """Yield the bytes before ``end_offset`` in chunks of at most ``CHUNK_BYTES``."""
    while chunk := file.read(max(min(CHUNK_BYTES, end_offset - file.tell()), 0)):
        yield chunk


def split_line_end(line: bytes) -> tuple[bytes, str]:
    """Split a line into its content and line ending (LF, CRLF or empty)."""
    ending = "\r\n" if line.endswith(b"\r\n") else "\n" if line.endswith(b"\n") else ""
    return line[: len(line) - len(ending)], ending


def _count_remaining_record_bytes(lookahead_file: BinaryIO) -> int:
    """Return the bytes remaining in a record with an open quote, or 0 if it is malformed."""
    size = 0
    while line := lookahead_file.readline():
        size += len(line)
        if not _INCOMPLETE_RECORD.fullmatch(b'"' + line):
            return size if _COMPLETE_RECORD.fullmatch(b'"' + line) else 0
    return 0
