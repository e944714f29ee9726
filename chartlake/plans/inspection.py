"""Read-only reports for profiling and troubleshooting Silver."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import inspection, repeats
from chartlake.operators.inspection import SOURCE_AND_REGION
from chartlake.operators.silver import suspect_rules
from chartlake.sources.inputs import read_dated, read_silver


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver's rows and its distinct videos, regions and sources."""
    return inspection.overview(read_silver(spark, data_dir))


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver's observations, which only requires reading the file footers."""
    return overview(spark, data_dir).select("total_rows")


def unique_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver's distinct videos."""
    return overview(spark, data_dir).select("unique_videos")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per source, ordered by count descending."""
    return inspection.rows_per_source(read_silver(spark, data_dir))


def source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per source, ordered by source name."""
    return inspection.coverage(read_silver(spark, data_dir), "source_format").drop(
        "unique_videos"
    )


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per region value, including non-standard spellings and null."""
    return inspection.rows_per_region(read_silver(spark, data_dir))


def source_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and distinct videos per source and region."""
    return inspection.coverage(read_silver(spark, data_dir), *SOURCE_AND_REGION)


def source_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per source and region without scanning the video id column."""
    return source_region_coverage(spark, data_dir).drop("unique_videos")


def source_region_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct videos per source and region."""
    return source_region_coverage(spark, data_dir).drop("row_count")


def null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null video ids, titles and regions in one pass."""
    return inspection.null_summary(read_silver(spark, data_dir))


def null_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations with a null video id."""
    return _count_violations(spark, data_dir, "null_video_id", "null_video_ids")


def null_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations with a null title."""
    return _count_violations(spark, data_dir, "null_title", "null_titles")


def null_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations with a null region."""
    return _count_violations(spark, data_dir, "null_region", "null_regions")


def negative_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations with a negative view count."""
    return _count_violations(
        spark, data_dir, "negative_views", "negative_view_count_rows"
    )


def extreme_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations with an implausibly high view count."""
    return _count_violations(
        spark, data_dir, "extreme_views", "extreme_view_count_rows"
    )


def _count_violations(
    spark: SparkSession, data_dir: str, rule: str, name: str
) -> DataFrame:
    return inspection.count_where(
        read_silver(spark, data_dir), suspect_rules()[rule], name
    )


def view_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations with negative view counts and those with implausibly high ones."""
    return inspection.view_count_range(read_silver(spark, data_dir))


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observation counts with distinct video counts per source and region."""
    return repeats.repeated_rows(read_silver(spark, data_dir))


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every video id that occurs more than once within a region and source."""
    return repeats.repeated_ids(read_silver(spark, data_dir))


def classified_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use trending dates to classify repeats as later observations, revisions or duplicates."""
    return repeats.classify_duplicates(read_dated(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with conflicting titles, channels, categories or publish times."""
    return repeats.attribute_conflicts(read_silver(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos per region by the combination of sources they appear in."""
    return repeats.source_overlap(read_silver(spark, data_dir))


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many videos each pair of regions has in common."""
    return repeats.region_overlap(read_silver(spark, data_dir))


def views_once_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overcounting per region by comparing raw view totals with those deduplicated by video."""
    return repeats.deduplicated_view_totals(read_silver(spark, data_dir))
