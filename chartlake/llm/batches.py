"""Helpers for running vectorized text functions on size-limited chunks in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chartlake.llm.arrays import lengths_to_offsets

# Intermediate arrays are tens of times the chunk size and are fastest when they fit in CPU cache.
CHUNK_BYTES = 256 * 1024
CHUNK_TEXTS = 2048
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024

TextFunction = Callable[[list[bytes]], Mapping[str, Any]]


def iter_chunks(
    texts: Iterable[bytes], max_bytes: int = CHUNK_BYTES, max_texts: int = CHUNK_TEXTS
) -> Iterator[list[bytes]]:
    """Yield texts in order, in chunks within both limits. An oversized text gets its own chunk."""
    chunk, size = [], 0
    for text in texts:
        if chunk and (size + len(text) > max_bytes or len(chunk) == max_texts):
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session sets it explicitly.

    Spark's default batch is much larger than a chunk and is buffered in both the JVM and Python.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))


def map_texts(
    text: Column | str,
    function: TextFunction,
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF, returning a struct matching ``schema_ddl`` per text.

    ``function`` receives whole texts as UTF-8 (null as empty) and returns values by field name.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = (value.as_py() for batch in batches for value in batch)
        for chunk in iter_chunks(texts, chunk_bytes):
            values = function(chunk)
            columns = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(encode_utf8(text))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
