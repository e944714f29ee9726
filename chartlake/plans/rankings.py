"""Ranking queries for analysts.

Gold rankings read the stored table when a ``lake`` is provided. Otherwise they aggregate from
Silver, computing only the columns that the ranking returns.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import leaderboards
from chartlake.operators.gold import CATEGORY, CHANNEL, TRENDING, GoldTable
from chartlake.plans.gold import read_current_table
from chartlake.sources.inputs import read_silver
from chartlake.sources.lake import Lake

SHORT_LIST_LIMIT = 20
LONG_LIST_LIMIT = 100


def _read_or_build_gold(
    table: GoldTable, spark: SparkSession, data_dir: str, lake: Lake | None
) -> DataFrame:
    return (
        read_current_table(lake, table)
        if lake
        else table.build(read_silver(spark, data_dir))
    )


def regions_by_views(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank all regions by total views, with their video, channel and category counts."""
    return leaderboards.by_views(
        TRENDING, _read_or_build_gold(TRENDING, spark, data_dir, lake)
    )


def channel_rows_by_views(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    limit: int = SHORT_LIST_LIMIT,
) -> DataFrame:
    """Return the top (channel, region) rows by total views."""
    return leaderboards.by_views(
        CHANNEL, _read_or_build_gold(CHANNEL, spark, data_dir, lake), limit
    )


def category_rows_by_views(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank all (category, region) rows by total views."""
    return leaderboards.by_views(
        CATEGORY, _read_or_build_gold(CATEGORY, spark, data_dir, lake)
    )


def channels_by_region(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    limit: int = LONG_LIST_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` channel rows, ordered by region and then views descending."""
    channels_df = _read_or_build_gold(CHANNEL, spark, data_dir, lake)
    return leaderboards.by_region_then_views(CHANNEL, channels_df, limit)


def categories_by_region(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    limit: int = LONG_LIST_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` category rows, ordered by region and then views descending."""
    categories_df = _read_or_build_gold(CATEGORY, spark, data_dir, lake)
    return leaderboards.by_region_then_views(CATEGORY, categories_df, limit)


def best_channels_per_region(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, limit: int = 10
) -> DataFrame:
    """Return the most viewed channels per region."""
    return leaderboards.top_n_per_region(
        CHANNEL, _read_or_build_gold(CHANNEL, spark, data_dir, lake), limit
    )


def best_categories_per_region(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, limit: int = 5
) -> DataFrame:
    """Return the most viewed categories per region."""
    return leaderboards.top_n_per_region(
        CATEGORY, _read_or_build_gold(CATEGORY, spark, data_dir, lake), limit
    )


def region_leaders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the top region for each of total views, average views, videos and channels."""
    return leaderboards.region_leaders(
        _read_or_build_gold(TRENDING, spark, data_dir, lake)
    )


def channels_by_views(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    limit: int = LONG_LIST_LIMIT,
) -> DataFrame:
    """Rank the channels with the most views across all regions."""
    return leaderboards.channels_by_views(
        _read_or_build_gold(CHANNEL, spark, data_dir, lake), limit
    )


def best_videos_per_region(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most viewed distinct videos per region."""
    return leaderboards.videos_by_peak(read_silver(spark, data_dir), limit)


def channels_by_peak(
    spark: SparkSession, data_dir: str, limit: int = LONG_LIST_LIMIT
) -> DataFrame:
    """Rank channels by the peak views of their top video, and include that video."""
    return leaderboards.channels_by_peak(read_silver(spark, data_dir), limit)


def channel_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's videos, deduplicated across regions."""
    return leaderboards.channel_video_counts(read_silver(spark, data_dir))


def category_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories across all regions by total views, by video count and by average views."""
    return leaderboards.rank_categories(read_silver(spark, data_dir))
