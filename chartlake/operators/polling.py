"""API polling metrics per region and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from chartlake import schemas
from chartlake.functions.dates import truncate_to_hour
from chartlake.functions.json_values import json_text, with_parsed_json
from chartlake.functions.text import extract_region_from_path, strip_to_null

_REGION_HOUR_KEY = ("region", "hour_start")
_COUNT_COLUMNS = ("pages", "failed_pages", "observations")
_ITEM_ID_SCHEMA = "struct<items: array<struct<id: variant>>>"

PAGE_VIDEO_SCHEMA = schemas.struct(
    region=StringType(),
    hour_start=TimestampNTZType(),
    video_id=StringType(),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
)


def explode_page_videos(pages: DataFrame) -> DataFrame:
    """Explode each API response into one row per video, or one null-video row if it has none.

    The counts are additive because each page is counted only on its first row.
    """
    responses = with_parsed_json(pages, "reply", F.col("body"), _ITEM_ID_SCHEMA)
    items = responses.select(
        extract_region_from_path("file_path").alias("region"),
        truncate_to_hour("fetched_at").alias("hour_start"),
        F.isnull("reply.items").cast("long").alias("failed_pages"),
        F.array_compact("reply.items").alias("items"),
    ).select(
        *_REGION_HOUR_KEY,
        "failed_pages",
        F.posexplode_outer("items").alias("position", "item"),
    )
    return items.select(
        *_REGION_HOUR_KEY,
        strip_to_null(json_text(F.col("item.id"))).alias("video_id"),
        (F.coalesce("position", F.lit(0)) == 0).cast("long").alias("pages"),
        "failed_pages",
        F.isnotnull("position").cast("long").alias("observations"),
    )


def aggregate_by_video(page_videos: DataFrame) -> DataFrame:
    """Pre-aggregate page videos by region, hour and video, as input to ``aggregate_by_hour``."""
    return page_videos.groupBy(*_REGION_HOUR_KEY, "video_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def aggregate_by_hour(page_videos: DataFrame) -> DataFrame:
    """Count pages, failed pages, observations and distinct videos per region and hour."""
    return page_videos.groupBy(*_REGION_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.count_distinct("video_id").alias("unique_videos"),
    )
