"""Convert raw Bronze records into typed Silver rows.

A raw record is one CSV record, JSON line or API response. Each converter makes a single pass and
returns accepted and rejected records together, in the ``schemas.CONVERSION`` schema.
Only structurally malformed records are rejected; an unparseable field value becomes null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import csv_records, parsing
from chartlake.functions.json_values import json_text, with_parsed_json
from chartlake.functions.text import extract_region_from_path, strip_to_null

# Maps the regional CSV fields, in file order, to Silver columns. Fields mapped to None are dropped.
CSV_COLUMN_MAPPING = {
    "video_id": "video_id",
    "trending_date": "trending_date",
    "title": "title",
    "channel_title": "channel_title",
    "category_id": "category_id",
    "publish_time": "published_at",
    "tags": None,
    "views": "view_count",
    "likes": "like_count",
    "comment_count": "comment_count",
    "description": None,
}

# The keys of a JSON export line, which match the Silver column names.
JSON_KEYS = tuple(name for name in schemas.CONVERTED.names if name != "source_format")
JSON_SCHEMA = f"struct<{', '.join(f'{key}: variant' for key in JSON_KEYS)}>"

# The subset of an API response that is parsed, and the path to each Silver column within an item.
API_SCHEMA = """struct<items: array<struct<
    id: variant,
    snippet: struct<
        title: variant, channelTitle: variant, categoryId: variant, publishedAt: variant>,
    statistics: struct<viewCount: variant, likeCount: variant, commentCount: variant>,
    contentDetails: struct<duration: variant>
>>>"""
API_PATHS = {
    "video_id": "id",
    "title": "snippet.title",
    "channel_title": "snippet.channelTitle",
    "category_id": "snippet.categoryId",
    "published_at": "snippet.publishedAt",
    "view_count": "statistics.viewCount",
    "like_count": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
    "duration": "contentDetails.duration",
}

REJECT_REASONS = {
    "csv": f"not {len(CSV_COLUMN_MAPPING)} well-formed CSV fields",
    "json": "not exactly one JSON object",
    "api": "not a JSON object with an items array",
}
NOT_UTF8 = "not valid UTF-8"
LINEAGE_COLUMNS = ("file_path", "piece_no", "landed_at")


def is_csv_header() -> Column:
    """Return a predicate that matches the first record of each CSV file."""
    return F.col("record_no") == 1


def with_api_items(pages: DataFrame) -> DataFrame:
    """Add ``items``: the videos in each API response, or null if the response is malformed."""
    responses = with_parsed_json(pages, "reply", F.col("body"), API_SCHEMA)
    return responses.withColumn("items", F.array_compact("reply.items")).drop("reply")


def convert_csv(records: DataFrame) -> DataFrame:
    """Convert each non-header CSV record to a row, taking the region from the file path."""
    fields = csv_records.split_record(F.col("record_text"), len(CSV_COLUMN_MAPPING))
    parsed = records.filter(~is_csv_header()).withColumns(
        {"fields": fields, "piece_no": F.col("record_no")}
    )
    field_exprs = {
        column: csv_records.unquote(F.col("fields")[position])
        for position, column in enumerate(CSV_COLUMN_MAPPING.values())
        if column
    }
    return _cast_fields(
        _select_trimmed_fields(parsed, field_exprs, "record_text", F.isnull("fields")),
        "csv",
        duration=F.lit(None).cast("string"),
        region=extract_region_from_path("file_path"),
        trending_date=parsing.to_chart_date(F.col("trending_date")),
    )


def convert_json(lines: DataFrame) -> DataFrame:
    """Convert each JSON line to a row. Keys other than ``JSON_KEYS`` are ignored."""
    parsed = with_parsed_json(lines, "line", F.col("line_text"), JSON_SCHEMA)
    field_exprs = {key: json_text(F.col("line")[key]) for key in JSON_KEYS}
    numbered = parsed.withColumn("piece_no", F.col("line_no"))
    return _cast_fields(
        _select_trimmed_fields(numbered, field_exprs, "line_text", F.isnull("line")),
        "json",
        region=F.upper("region"),
        trending_date=parsing.to_iso_date(F.col("trending_date")),
    )


def convert_api(pages: DataFrame) -> DataFrame:
    """Return one row per video, dated by ``fetched_at``, plus one row per malformed response."""
    items = (
        with_api_items(pages)
        .select(
            "file_path",
            F.lit(1).cast("long").alias("piece_no"),
            "landed_at",
            "fetched_at",
            F.when(F.col("items").isNull(), F.col("body")).alias("failed_body"),
            F.explode_outer("items").alias("item"),
        )
        .filter(F.col("item").isNotNull() | F.col("failed_body").isNotNull())
    )
    field_exprs = {
        column: json_text(F.col(f"item.{path}")) for column, path in API_PATHS.items()
    }
    return _cast_fields(
        _select_trimmed_fields(
            items, field_exprs, "failed_body", F.isnull("item"), "fetched_at"
        ),
        "api",
        region=extract_region_from_path("file_path"),
        trending_date=F.when(~F.col("is_malformed"), F.to_date("fetched_at")),
    )


CONVERTERS = {"csv": convert_csv, "json": convert_json, "api": convert_api}


def _select_trimmed_fields(
    df: DataFrame,
    field_exprs: Mapping[str, Column],
    raw_text_col: str,
    is_malformed: Column,
    *extra_cols: str,
) -> DataFrame:
    return df.select(
        *(strip_to_null(expr).alias(column) for column, expr in field_exprs.items()),
        F.col(raw_text_col).alias("raw_text"),
        is_malformed.alias("is_malformed"),
        *LINEAGE_COLUMNS,
        *extra_cols,
    )


def _cast_fields(df: DataFrame, source: str, **source_exprs: Column) -> DataFrame:
    reason = F.when(~F.is_valid_utf8("raw_text"), NOT_UTF8).otherwise(
        REJECT_REASONS[source]
    )
    common_exprs = {
        "category_id": parsing.to_integer(F.col("category_id"), "int"),
        "view_count": parsing.to_integer(F.col("view_count"), "long"),
        "like_count": parsing.to_integer(F.col("like_count"), "long"),
        "comment_count": parsing.to_integer(F.col("comment_count"), "long"),
        "published_at": parsing.to_utc_time(F.col("published_at")),
        "source_format": F.lit(source),
        "reason": F.when(F.col("is_malformed"), reason),
    }
    return df.withColumns(common_exprs | source_exprs).select(*schemas.CONVERSION.names)
