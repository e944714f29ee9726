"""The ``warc`` data source, for ``spark.read.format`` and ``DataFrame.write.format``.

Predicates on header columns are pushed down to the reader, which parses a record's headers first
and decodes its payload only if they match. No payloads are decoded if the schema omits ``payload``.
Files are opened through Arrow filesystems, so a path may be local or on HDFS, S3 or GCS.
Spark retains pushed predicates per ``load``, so reload for each query or use ``read_warc``.

Read options: ``partitionBytes``, the target size for packing small files into one partition.
Write options: ``compression`` (``gzip`` or ``none``), ``compressionLevel`` and ``maxFileBytes``.
"""

import io
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.llm import warc_records
from chartlake.sources.filesystem import get_arrow_filesystem

# Headers that have a dedicated column. All other headers go in the ``headers`` map.
HEADER_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = (
    "".join(f"{column} string, " for column in HEADER_BY_COLUMN)
    + "content_length long, headers map<string, string>, file string"
)
SCHEMA = f"{HEADER_SCHEMA}, payload binary"

PARTITION_BYTES = 128 * 1024 * 1024
MAX_FILE_BYTES = 256 * 1024 * 1024
_BATCH_BYTES, _BATCH_ROWS = 4 * 1024 * 1024, 4096
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_PUSHABLE_FILTERS = (*_COMPARISONS, api.In, api.IsNull, api.IsNotNull)


class WarcDataSource(api.DataSource):
    """Reads and writes directories of ``.warc`` and ``.warc.gz`` files, one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten; use the mode 'append'")
        return WarcWriter(self.options)


@dataclass
class TaskFiles(api.InputPartition, api.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Plans partitions of whole files and reads the records that match the pushed predicates."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.path, self.schema = options["path"], schema
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.predicates = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.predicates = [
            predicate for predicate in filters if _is_pushable(predicate)
        ]
        return [predicate for predicate in filters if not _is_pushable(predicate)]

    def partitions(self) -> list[TaskFiles]:
        partitions, remaining_bytes = [], -1
        for file in _list_archives(self.path):
            if file.size > remaining_bytes:
                partitions.append(TaskFiles([]))
                remaining_bytes = self.partition_bytes
            partitions[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return partitions or [TaskFiles([])]

    def read(self, partition: TaskFiles) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = get_arrow_filesystem(self.path)
        include_payload = "payload" in self.schema.names
        with io.BufferedReader(filesystem.open_input_file(path), 256 * 1024) as file:
            try:
                for headers, read_block in warc_records.read_records(file):
                    unmapped = dict(headers)
                    row = {
                        c: unmapped.pop(h.lower(), None)
                        for c, h in HEADER_BY_COLUMN.items()
                    }
                    row["content_length"] = int(unmapped.pop("content-length"))
                    row.update(headers=list(unmapped.items()), file=path)
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self.predicates
                    ):
                        if include_payload:
                            row["payload"] = warc_records.extract_payload(
                                headers, read_block()
                            )
                        yield row
            except warc_records.MalformedArchive as error:
                raise warc_records.MalformedArchive(f"{path}: {error}") from error


class WarcWriter(api.DataSourceArrowWriter):
    """Writes records from rows containing header columns, ``headers`` and the full ``block``.

    Tasks write uniquely named hidden staging files, and the job commit renames those from
    successful attempts. A retried or lost task therefore never produces duplicate records.
    """

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.compression = options.get("compression", "gzip")
        if self.compression not in _SUFFIXES:
            raise ValueError(f"The compression must be one of {sorted(_SUFFIXES)}")
        self.level = int(options.get("compressionLevel", 3))
        self.max_file_bytes = int(options.get("maxFileBytes", MAX_FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFiles:
        filesystem, output_dir = get_arrow_filesystem(self.path)
        records = (self._encode(row) for row in _iter_rows(iterator))
        file_names = []
        for first_record in records:
            filesystem.create_dir(output_dir)
            file_names.append(f"part-{uuid.uuid4().hex}{_SUFFIXES[self.compression]}")
            staging_path = f"{output_dir}/.{file_names[-1]}"
            with filesystem.open_output_stream(
                staging_path, None, buffer_size=1024 * 1024
            ) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    if (
                        bytes_written := bytes_written + file.write(record)
                    ) >= self.max_file_bytes:
                        break
        return TaskFiles(file_names)

    def commit(self, messages: list[TaskFiles]) -> None:
        filesystem, output_dir = get_arrow_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def _encode(self, row: dict) -> bytes:
        mapped = (
            (header, row.get(column)) for column, header in HEADER_BY_COLUMN.items()
        )
        headers = {
            k: v for k, v in chain(mapped, row.get("headers") or []) if v is not None
        }
        record = warc_records.encode_record(headers, row["block"] or b"")
        use_gzip = self.compression == "gzip"
        return (
            warc_records.encode_gzip_member(record, self.level) if use_gzip else record
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _list_archives(path: str) -> list[fs.FileInfo]:
    """List the file at ``path``, or all non-hidden archives under it, largest first."""
    filesystem, root = get_arrow_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    archives = [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.base_name.endswith(tuple(_SUFFIXES.values()))
        and not file.base_name.startswith(".")
    ]
    return sorted(archives, key=lambda file: (-file.size, file.path))


def _is_pushable(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_pushable(predicate.child)
    columns = [(name,) for name in (*HEADER_BY_COLUMN, "content_length")]
    return isinstance(predicate, _PUSHABLE_FILTERS) and predicate.attribute in columns


def _evaluate_predicate(predicate: api.Filter, row: Mapping) -> bool | None:
    """Evaluate the predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        return (
            None
            if (inner := _evaluate_predicate(predicate.child, row)) is None
            else not inner
        )
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
