"""Helpers for building small input tables. All videos, channels and files are synthetic."""

import json
import os
import re
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake import schemas

CHART_DAY = date(2024, 3, 1)
LANDED_AT = datetime(2024, 3, 2, 6)
CSV_HEADER = (
    "video_id,trending_date,title,channel_title,category_id,publish_time,tags,views,likes,"
    "comment_count,description"
)


def make_observation(**overrides: object) -> dict:
    """Build a valid row compatible with every Silver table, then apply the overrides."""
    return {
        "video_id": "aaaaaaaaaaa",
        "title": "A title",
        "channel_title": "A channel",
        "category_id": 10,
        "view_count": 100,
        "like_count": 10,
        "comment_count": 1,
        "published_at": datetime(2024, 2, 28, 12),
        "duration": "PT4M13S",
        "region": "US",
        "source_format": "csv",
        "trending_date": CHART_DAY,
        "loaded_at": LANDED_AT,
    } | overrides


def make_valid_observations(count: int) -> list[dict]:
    """Build rows with distinct video IDs, assigned round-robin to the three sources."""
    return [
        make_observation(video_id=f"video{n:06d}", source_format=schemas.SOURCES[n % 3])
        for n in range(count)
    ]


def group_by_source(rows: Iterable[dict]) -> dict[str, list[dict]]:
    """Group observations by their source's Silver table name."""
    tables = {name: [] for name in schemas.SILVER_TABLES.values()}
    for row in rows:
        tables[schemas.SILVER_TABLES[row["source_format"]]].append(row)
    return tables


def make_csv_record(**fields: object) -> str:
    """Build a CSV record from valid defaults, inserting `fields` without quoting or escaping."""
    defaults = "aaaaaaaaaaa,24.01.03,A title,A channel,10,2024-02-28T12:00:00Z,a|b,100,10,1,Words"
    values = dict(zip(CSV_HEADER.split(","), defaults.split(","), strict=True)) | fields
    return ",".join(map(str, values.values()))


def make_bronze_csv_rows(
    path: str, *records: str, landed_at: datetime = LANDED_AT
) -> list[dict]:
    """Build the Bronze rows for a CSV file with a header followed by the given records."""
    return [
        {
            "file_path": path,
            "record_no": record_no,
            "record_text": text,
            "landed_at": landed_at,
        }
        for record_no, text in enumerate((CSV_HEADER, *records), start=1)
    ]


def make_bronze_json_rows(
    path: str, *lines: str, landed_at: datetime = LANDED_AT
) -> list[dict]:
    """Build the Bronze rows for a JSON Lines file."""
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
            "landed_at": landed_at,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def make_bronze_document(
    path: str,
    body: str | dict,
    landed_at: datetime = LANDED_AT,
    fetched_at: datetime = LANDED_AT,
) -> dict:
    """Build the Bronze row for an API response or a category list."""
    text = body if isinstance(body, str) else json.dumps(body, indent=1)
    return {
        "file_path": path,
        "body": text,
        "landed_at": landed_at,
        "fetched_at": fetched_at,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.UNIFIED
) -> DataFrame:
    """Create a DataFrame from the rows, keeping only the columns in the schema."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(
    path: Path, table: str, rows: Iterable[dict], **parquet_options: object
) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, schemas.INPUT_TABLES[table]), path, **parquet_options
    )


def write_tables(directory: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    for name, rows in (dict.fromkeys(schemas.INPUT_TABLES, ()) | dict(tables)).items():
        write_table(directory / f"{name}.parquet", name, rows)
    return str(directory)


def write_raw_file(
    root: Path, path: str, text: str | bytes, landed_at: datetime = LANDED_AT
) -> None:
    """Write a raw file under `root`, setting its modification time to simulate `landed_at`."""
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text if isinstance(text, bytes) else text.encode())
    os.utime(file, (0, landed_at.replace(tzinfo=UTC).timestamp()))


def split_csv_records(content: bytes) -> list[bytes]:
    """Split CSV by brute force: each record is the shortest valid run of lines, else one line."""
    field_pattern = rb'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
    record_pattern = re.compile(rb"%b(?:,%b)*+" % (field_pattern, field_pattern))
    records = []
    lines = re.findall(rb".*\n|.+", content)
    while lines:
        prefixes = (b"".join(lines[:count]) for count in range(1, len(lines) + 1))
        valid_records = (
            prefix
            for prefix in map(_strip_line_end, prefixes)
            if record_pattern.fullmatch(prefix)
        )
        records.append(next(valid_records, _strip_line_end(lines[0])))
        del lines[: records[-1].count(b"\n") + 1]
    return records


def _strip_line_end(text: bytes) -> bytes:
    return text[:-2] if text.endswith(b"\r\n") else text.removesuffix(b"\n")


def list_data_files(directory: str) -> dict[str, int]:
    """Return modification times of Parquet files under a local directory, by relative path."""
    root = Path(directory.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
