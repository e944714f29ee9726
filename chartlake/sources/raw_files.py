"""Read a directory of delivered files into raw Bronze records, preserving every byte.

Spark's built-in readers skip file names starting with ``_`` and strip byte-order marks, so tasks
open the files directly. Large files are split into blocks, and each task reads the records that
start in its block. Only block metadata is shuffled.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil, inf

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from chartlake import schemas
from chartlake.functions.text import region_folder
from chartlake.operators.bronze import RAW_RECORD_SCHEMA
from chartlake.sources import file_pieces, filesystem
from chartlake.sources.file_pieces import (
    BYTE_ORDER_MARK,
    DOCUMENT_DATASETS,
    LINE_DATASETS,
)
from chartlake.sources.scratch import as_table

# The subdirectories of the delivery root in which each dataset's files arrive.
DELIVERY_FOLDERS = {
    "csv": ("raw_statistics", "trending_csv"),
    "json": ("trending_json",),
    "api": ("video_api",),
    "category": ("raw_statistics_reference_data", "reference_data"),
}
# Dataset names for files outside those directories and for the original bytes of gzipped files.
UNKNOWN, PACKED = "unknown", "packed"
BLOCK_BYTES = 64 * 1024 * 1024

Folders = Mapping[str, Sequence[str]]

_LISTED_FILE_SCHEMA = schemas.drop_fields(
    schemas.DELIVERED_FILE, "region", "sha256", "pieces", "has_bom"
)
_INSPECTED_FILE_SCHEMA = schemas.add_fields(
    _LISTED_FILE_SCHEMA,
    sha256=StringType(),
    has_bom=BooleanType(),
    is_packed=BooleanType(),
)
_BATCH_BYTES = 8 * 1024 * 1024
_BYTES_PER_ROW = 500


@dataclass(frozen=True)
class DeliveryArea:
    """The ``root`` directory where files are delivered, and each dataset's subdirectories.

    ``file_path`` is relative to the root, and ``landed_at`` is the file's modification time.
    """

    spark: SparkSession
    root: str
    folders: Folders
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, folders: Folders = DELIVERY_FOLDERS
    ) -> "DeliveryArea":
        """Return the delivery area at ``root``, which must exist."""
        if unknown_datasets := folders.keys() - DELIVERY_FOLDERS.keys():
            raise ValueError(f"There are no datasets named {sorted(unknown_datasets)}")
        filesystem.require_exists(spark, root)
        return cls(spark, filesystem.qualify_path(spark, root), folders)

    def files(self) -> DataFrame:
        """List each file's path, dataset, size and landing time without opening it."""
        arrow_fs, root = filesystem.get_arrow_filesystem(self.root)
        dataset_by_folder = {
            name: dataset for dataset, names in self.folders.items() for name in names
        }
        rows = []
        for file in arrow_fs.get_file_info(fs.FileSelector(root, recursive=True)):
            if file.is_file:
                path = file.path[len(root) + 1 :]
                folder, _, name = path.partition("/")
                dataset = dataset_by_folder.get(folder, UNKNOWN) if name else UNKNOWN
                rows.append((path, dataset, file.size, file.mtime_ns // 1000))
        listing = pa.array(rows, pa.struct(to_arrow_schema(_LISTED_FILE_SCHEMA)))
        return self.spark.createDataFrame(
            pa.Table.from_struct_array(listing), _LISTED_FILE_SCHEMA
        )

    def inspect(self, files_df: DataFrame) -> DataFrame:
        """Add ``sha256``, ``has_bom`` and ``is_packed`` to a file listing and materialize it.

        A checksum must be computed sequentially, so each file is streamed by a single task.
        """
        repartitioned_df = self._shared_out(files_df, "size_bytes")
        return as_table(
            _map_rows(
                repartitioned_df,
                partial(_inspect_file, self.root),
                _INSPECTED_FILE_SCHEMA,
            )
        )

    def pieces(self, inspected_df: DataFrame) -> DataFrame:
        """Read the inspected files into ``RAW_RECORD_SCHEMA`` rows.

        API responses use the file's landing time as ``fetched_at``.
        """
        blocks_df = self._shared_out(self._blocks(inspected_df), "length")
        schema = schemas.drop_fields(RAW_RECORD_SCHEMA, "fetched_at", "region")
        fetched_at = F.when(F.col("dataset") == "api", F.col("landed_at"))
        return _map_rows(
            blocks_df, partial(_read_block_rows, self.root), schema
        ).withColumns({"fetched_at": fetched_at, "region": region_folder("file_path")})

    def _blocks(self, inspected_df: DataFrame) -> DataFrame:
        """Split files into blocks with a ``start`` offset and prior record count (``before``)."""
        gzip_overrides = {
            "dataset": F.lit(PACKED),
            "is_packed": F.lit(False),
            "has_bom": F.lit(False),
        }
        files_df = inspected_df.unionByName(
            inspected_df.where("is_packed").withColumns(gzip_overrides)
        )
        size = F.col("size_bytes")
        offset = F.col("offset")
        is_unsplittable = F.col("is_packed") | F.col("dataset").isin(*DOCUMENT_DATASETS)
        is_split = ~is_unsplittable & (size > self.block_bytes)
        last_offset = F.when(is_split, size - 1).otherwise(0)
        offsets = F.sequence(F.lit(0), last_offset, F.lit(self.block_bytes))
        blocks_df = files_df.withColumn("offset", F.explode(offsets)).withColumns(
            {
                "start": F.greatest(
                    offset, F.col("has_bom").cast("int") * len(BYTE_ORDER_MARK)
                ),
                "end": F.when(is_split, offset + self.block_bytes),
                "length": F.when(is_split, self.block_bytes).otherwise(size),
            }
        )
        unsplit_df = blocks_df.where(~is_split).withColumn("before", F.lit(0))
        split_df = blocks_df.where(is_split)
        return (
            unsplit_df
            if split_df.isEmpty()
            else unsplit_df.unionByName(self._aligned(split_df))
        )

    def _aligned(self, blocks_df: DataFrame) -> DataFrame:
        """Align each block to start where the previous block's last record ends.

        Blocks are first scanned from an estimated offset. The reader resynchronizes within a record
        or two, so the stop offsets are nearly always correct and a second pass only confirms them.
        """
        file_window = Window.partitionBy("dataset", "file_path").orderBy("offset")
        schema = schemas.add_fields(
            blocks_df.schema, stop=LongType(), pieces=LongType()
        )

        def measure_blocks(pending_df: DataFrame) -> DataFrame:
            repartitioned_df = self._shared_out(pending_df, "length")
            return _map_rows(
                repartitioned_df, partial(_measure_block, self.root), schema
            )

        measured_df = as_table(measure_blocks(blocks_df))
        true_start = F.col("true_start")
        while True:
            checked_df = measured_df.withColumn(
                "true_start", F.lag("stop").over(file_window)
            )
            is_misaligned = F.coalesce(true_start != F.col("start"), F.lit(False))
            misaligned_df = checked_df.where(is_misaligned).withColumn(
                "start", true_start
            )
            if misaligned_df.isEmpty():
                prior_record_count = F.sum("pieces").over(file_window) - F.col("pieces")
                return measured_df.select(
                    *blocks_df.columns, prior_record_count.alias("before")
                )
            measured_df = as_table(
                checked_df.where(~is_misaligned)
                .drop(true_start)
                .union(measure_blocks(misaligned_df))
            )

    def _shared_out(self, df: DataFrame, size_column: str) -> DataFrame:
        """Repartition to use all cores and limit each task to roughly ``BLOCK_BYTES`` of input."""
        row_count, total_bytes = df.agg(
            F.count("*"), F.coalesce(F.sum(size_column), F.lit(0))
        ).first()
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, ceil(total_bytes / BLOCK_BYTES)
        )
        return df.repartition(max(min(num_partitions, row_count), 1))


def _inspect_file(root: str, file: dict) -> Iterator[dict]:
    is_text = file["dataset"] != UNKNOWN
    with file_pieces.open_file(root, file["file_path"]) as stream:
        is_gzip = stream.peek().startswith(file_pieces.GZIP_MAGIC)
        sha256 = hashlib.file_digest(stream, "sha256").hexdigest()
    is_compressed = is_text and is_gzip and file["file_path"].endswith(".gz")
    with file_pieces.open_file(root, file["file_path"], is_compressed) as stream:
        has_bom = is_text and stream.read(len(BYTE_ORDER_MARK)) == BYTE_ORDER_MARK
    yield file | {"sha256": sha256, "has_bom": has_bom, "is_packed": is_compressed}


def _read_block(root: str, block: dict) -> Iterator[bytes]:
    open_stream = partial(
        file_pieces.open_file, root, block["file_path"], block["is_packed"]
    )
    dataset = block["dataset"]
    end = block["end"] or inf
    with open_stream() as stream:
        stream.seek(block["start"])
        if dataset == "csv":
            with open_stream() as lookahead_stream:
                yield from file_pieces.read_records(stream, lookahead_stream, end)
        elif dataset == "json":
            yield from file_pieces.read_lines(stream, end)
        elif dataset in DOCUMENT_DATASETS:
            yield stream.read()
        else:
            yield from file_pieces.read_chunks(stream, end)


def _measure_block(root: str, block: dict) -> Iterator[dict]:
    record_sizes = [len(record) for record in _read_block(root, block)]
    yield block | {
        "stop": block["start"] + sum(record_sizes),
        "pieces": len(record_sizes),
    }


def _read_block_rows(root: str, block: dict) -> Iterator[dict]:
    file_metadata = {
        name: block[name] for name in ("file_path", "landed_at", "dataset")
    }
    is_line_delimited = block["dataset"] in LINE_DATASETS
    for record_no, record in enumerate(
        _read_block(root, block), start=block["before"] + 1
    ):
        raw_bytes, line_end = (
            file_pieces.split_line_end(record) if is_line_delimited else (record, "")
        )
        yield file_metadata | {
            "piece_no": record_no,
            "raw_bytes": raw_bytes,
            "line_end": line_end,
        }


def _map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Flat-map ``func`` over each file or block row, emitting size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (item for batch in batches for item in batch.to_pylist())
        buffer = []
        size = 0
        for row in chain.from_iterable(map(func, input_rows)):
            buffer.append(row)
            if (
                size := size + len(row.get("raw_bytes", b"")) + _BYTES_PER_ROW
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
