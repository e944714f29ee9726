"""Video trend reports and dashboard aggregates."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import aliases, history, rollups
from chartlake.sources.inputs import read_dated, read_silver


def daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view growth between trending dates and flag decreases."""
    return history.daily_growth(read_dated(spark, data_dir))


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive trending days for each video and region."""
    return history.streaks(read_dated(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from publication to first trending date, aggregated by region."""
    return history.time_to_trend(
        read_silver(spark, data_dir), read_dated(spark, data_dir)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over month, region and category, with exact distinct counts."""
    return rollups.dashboard_cube(read_dated(spark, data_dir))


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes per view, comments per view and median video duration by category."""
    return rollups.category_engagement(read_silver(spark, data_dir))


def channel_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the titles of renamed or misspelled channels so their totals can be combined."""
    return aliases.build_alias_groups(read_silver(spark, data_dir))
