"""Analysis of duplicate videos in Silver: their causes and their effect on totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.text import get_matching_labels
from chartlake.operators.inspection import SOURCE_AND_REGION, coverage
from chartlake.operators.silver import (
    has_plausible_views,
    observation_count,
    with_null_for_empty_region,
)

_OBSERVED_VALUES = ("title", "channel_title", "category_id", "view_count", "like_count")

# Attributes that should be constant for a video, mapped to their distinct count column names.
_ATTRIBUTES = {
    "title": "titles",
    "channel_title": "channels",
    "category_id": "categories",
    "published_at": "publish_times",
}


def repeated_rows(silver: DataFrame) -> DataFrame:
    """Count the observations in excess of one per video, by source and region.

    Rows with a null video id are excluded from the distinct count, so they count as repeated.
    """
    return coverage(silver, *SOURCE_AND_REGION).select(
        *SOURCE_AND_REGION,
        F.col("row_count").alias("total_rows"),
        "unique_videos",
        (F.col("row_count") - F.col("unique_videos")).alias("repeated_rows"),
    )


def repeated_ids(silver: DataFrame) -> DataFrame:
    """Return the video ids duplicated within a source and region, most frequent first.

    Ties are broken by key to avoid skew: otherwise one task would sort all ids that occur twice.
    """
    key_cols = ("video_id", "region", "source_format")
    return (
        silver.groupBy(*key_cols)
        .agg(observation_count(silver).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .orderBy(F.desc("occurrences"), *map(F.asc_nulls_last, key_cols))
    )


def classify_duplicates(dated_silver: DataFrame) -> DataFrame:
    """Count the rows in each of five classes, by source and region.

    A row is a video's first observation, an observation on a later day, a same-day revision or a
    duplicate. Rows with a null video id or chart day are unclassified.
    """
    is_classifiable = F.isnotnull("video_id") & F.isnotnull("trending_date")
    versions = dated_silver.groupBy(
        *SOURCE_AND_REGION, "video_id", "trending_date", *_OBSERVED_VALUES
    )
    video_stats = (
        versions.count()
        .groupBy(
            *SOURCE_AND_REGION,
            F.when(is_classifiable, F.col("video_id")).alias("video_id"),
        )
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("versions"),
            F.count_distinct("trending_date").alias("days"),
        )
    )
    is_unclassified = F.isnull("video_id")
    class_counts = {
        "first_sightings": F.lit(1),
        "later_sightings": F.col("days") - 1,
        "revised_rows": F.col("versions") - F.col("days"),
        "duplicate_rows": F.col("rows") - F.col("versions"),
    }
    return video_stats.groupBy(*SOURCE_AND_REGION).agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(is_unclassified, F.col("rows")).otherwise(0)).alias(
            "unclassified_rows"
        ),
        *(
            F.sum(F.when(is_unclassified, 0).otherwise(count)).alias(name)
            for name, count in class_counts.items()
        ),
    )


def _source_presence_flags() -> list[Column]:
    source = F.col("source_format")
    return [F.bool_or(source == name).alias(name) for name in schemas.SOURCES]


def attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Return the videos with conflicting titles, channels, categories or publication times.

    Attribute combinations are deduplicated first, so the four distinct counts process few rows
    per video.
    """
    attribute_versions = (
        silver.filter(F.isnotnull("video_id"))
        .groupBy("video_id", *_ATTRIBUTES)
        .agg(F.count("*").alias("rows"), *_source_presence_flags())
    )
    return (
        attribute_versions.groupBy("video_id")
        .agg(
            *(
                F.count_distinct(column).alias(name)
                for column, name in _ATTRIBUTES.items()
            ),
            F.sum("rows").alias("observations"),
            sum(F.bool_or(name).cast("long") for name in schemas.SOURCES).alias(
                "sources"
            ),
        )
        .filter(F.greatest(*_ATTRIBUTES.values()) > 1)
    )


def source_overlap(silver: DataFrame) -> DataFrame:
    """Count videos per region by the combination of sources they appear in."""
    sources = get_matching_labels(
        {name: F.col(name) for name in sorted(schemas.SOURCES)}
    )
    return (
        with_null_for_empty_region(silver)
        .filter(F.isnotnull("video_id"))
        .groupBy("region", "video_id")
        .agg(F.count("*").alias("rows"), *_source_presence_flags())
        .groupBy("region", *schemas.SOURCES)
        .agg(F.count("*").alias("videos"), F.sum("rows").alias("observations"))
        .select(
            "region",
            F.array_join(sources, ",").alias("sources"),
            "videos",
            "observations",
        )
    )


def region_overlap(silver: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of regions that share a video.

    To avoid a self-join, videos are counted by the deduplicated set of regions they appear in,
    and only the distinct sets are exploded into region pairs.
    """
    region_sets = (
        silver.filter(F.isnotnull("video_id") & (F.col("region") != ""))
        .select("video_id", "region")
        .distinct()
        .groupBy("video_id")
        .agg(F.sort_array(F.collect_list("region")).alias("regions"))
        .groupBy("regions")
        .count()
    )
    region_pairs = (
        region_sets.select("*", F.explode("regions").alias("region_a"))
        .select("region_a", F.explode("regions").alias("region_b"), "count")
        .groupBy("region_a", "region_b")
        .agg(F.sum("count").alias("shared_videos"))
    )
    shared_count = F.col("shared_videos")
    region_video_count = F.max(
        F.when(F.col("region_a") == F.col("region_b"), shared_count)
    )
    return (
        region_pairs.select(
            "region_a",
            "region_b",
            region_video_count.over(Window.partitionBy("region_a")).alias("videos_a"),
            region_video_count.over(Window.partitionBy("region_b")).alias("videos_b"),
            shared_count,
        )
        .filter(F.col("region_a") < F.col("region_b"))
        .withColumn(
            "jaccard",
            shared_count / (F.col("videos_a") + F.col("videos_b") - shared_count),
        )
    )


def deduplicated_view_totals(silver: DataFrame) -> DataFrame:
    """Compare each region's views, deduplicated by video, with the sum over its observations.

    View counts are cumulative, so each video contributes its maximum plausible count.
    """
    return (
        with_null_for_empty_region(silver)
        .filter(F.isnotnull("video_id") & has_plausible_views())
        .groupBy("region", "video_id")
        .agg(F.max("view_count").alias("peak"), F.sum("view_count").alias("observed"))
        .groupBy("region")
        .agg(
            F.count("*").alias("videos"),
            F.sum("peak").alias("video_views"),
            F.sum("observed").alias("observed_views"),
        )
        .withColumn("overcount", F.try_divide("observed_views", "video_views"))
    )
