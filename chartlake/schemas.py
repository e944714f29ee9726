"""Explicit table schemas and shared constants for the lake. Schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Silver source formats, regions with a trending chart, and the upper bound for valid view counts.
SOURCES = ("csv", "json", "api")
REGIONS = ("CA", "DE", "FR", "GB", "IN", "JP", "KR", "MX", "RU", "US")
MAX_PLAUSIBLE_VIEWS = 50_000_000_000


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def add_fields(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType(schema.fields + struct(**columns).fields)


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of the schema without the named columns."""
    return StructType([field for field in schema if field.name not in names])


UNIFIED = struct(
    video_id=StringType(),
    title=StringType(),
    channel_title=StringType(),
    category_id=IntegerType(),
    view_count=LongType(),
    like_count=LongType(),
    comment_count=LongType(),
    published_at=TimestampNTZType(),
    duration=StringType(),
    region=StringType(),
    source_format=StringType(),
)

# Legacy view schema from before likes, comments, publish time and duration were collected.
NARROW = drop_fields(UNIFIED, "like_count", "comment_count", "published_at", "duration")

# Bronze conversion output. Unlike the stored source tables, it includes the trending date.
CONVERTED = add_fields(UNIFIED, trending_date=DateType())

DATED = add_fields(
    drop_fields(
        UNIFIED, "comment_count", "published_at", "duration", "region", "source_format"
    ),
    trending_date=DateType(),
    source_format=StringType(),
    region=StringType(),
    loaded_at=TimestampNTZType(),
)

CATEGORY_LOOKUP = struct(
    category_id=IntegerType(),
    region=StringType(),
    category_name=StringType(),
    assignable=BooleanType(),
)

QUARANTINE = struct(
    file_path=StringType(),
    piece_no=LongType(),
    landed_at=TimestampNTZType(),
    raw_text=StringType(),
    reason=StringType(),
)

# Bronze metadata for a source file. A leading byte-order mark is excluded from its records.
DELIVERED_FILE = struct(
    file_path=StringType(),
    dataset=StringType(),
    region=StringType(),
    size_bytes=LongType(),
    sha256=StringType(),
    pieces=LongType(),
    has_bom=BooleanType(),
    landed_at=TimestampNTZType(),
)

# Combined schema for accepted and rejected records. Only rejected records have a reason.
CONVERSION = StructType(CONVERTED.fields + QUARANTINE.fields)

UNIFIED_VIEW = "trending_silver_unified"
DATED_TABLE = "trending_silver_dated"
LOOKUP_TABLE = "category_reference"
SILVER_TABLES = {
    "csv": "trending_silver_csv",
    "json": "trending_silver_json",
    "api": "trending_silver_api",
}
BRONZE_TABLES = {
    "csv": "bronze_csv_records",
    "json": "bronze_json_lines",
    "api": "bronze_api_pages",
    "category": "bronze_category_files",
}

INPUT_TABLES = {
    SILVER_TABLES["csv"]: drop_fields(UNIFIED, "duration", "source_format"),
    SILVER_TABLES["json"]: drop_fields(UNIFIED, "source_format"),
    SILVER_TABLES["api"]: drop_fields(UNIFIED, "source_format"),
    DATED_TABLE: DATED,
    LOOKUP_TABLE: CATEGORY_LOOKUP,
    BRONZE_TABLES["csv"]: struct(
        file_path=StringType(),
        record_no=LongType(),
        record_text=StringType(),
        landed_at=TimestampNTZType(),
    ),
    BRONZE_TABLES["json"]: struct(
        file_path=StringType(),
        line_no=LongType(),
        line_text=StringType(),
        landed_at=TimestampNTZType(),
    ),
    BRONZE_TABLES["api"]: struct(
        file_path=StringType(),
        fetched_at=TimestampNTZType(),
        landed_at=TimestampNTZType(),
        body=StringType(),
    ),
    BRONZE_TABLES["category"]: struct(
        file_path=StringType(),
        landed_at=TimestampNTZType(),
        body=StringType(),
    ),
}
