"""Approximate aggregations for Silver data too large to count exactly, and ML prediction jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.models import title_categories, view_anomalies, view_forecast
from chartlake.operators import sketches
from chartlake.sources.inputs import read_dated, read_silver
from chartlake.sources.lake import Lake

# Models are trained on chart dates before this cutoff and applied to the remaining data.
TRAINING_CUTOFF = date(2024, 2, 15)
SKETCHES_FOLDER = "gold/daily_video_sketches"


def regional_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of videos, channels and categories per region."""
    return sketches.regional_estimates(read_silver(spark, data_dir))


def video_estimates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store daily video sketches per region and merge them to estimate monthly distinct counts."""
    daily_df = sketches.daily_video_sketches(read_dated(spark, data_dir))
    stored_df = (lake or Lake.open(spark)).store(SKETCHES_FOLDER, daily_df)
    return sketches.roll_up_video_sketches(stored_df)


def estimate_videos_between(
    lake: Lake, first_day: date, last_day: date, regions: Sequence[str] | None = None
) -> DataFrame:
    """Estimate distinct videos from stored sketches for a date range and optional region filter."""
    daily_df = lake.spark.read.parquet(lake.path(SKETCHES_FOLDER))
    filtered_df = daily_df.filter(F.col("trending_date").between(first_day, last_day))
    if regions:
        filtered_df = filtered_df.filter(F.col("region").isin(*regions))
    return filtered_df.agg(*sketches.merge_daily_sketches())


def view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate view count quantiles per region and category."""
    return sketches.view_quantiles(read_silver(spark, data_dir))


def suggested_categories(
    spark: SparkSession, data_dir: str, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a classifier on titles and predict a category for each new or uncategorised video."""
    return title_categories.suggest_categories(
        read_dated(spark, data_dir), learn_before
    )


def views_forecast(
    spark: SparkSession, data_dir: str, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each trending video's view count for the next day from its chart history."""
    return view_forecast.forecast_views(read_dated(spark, data_dir), learn_before)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score observations whose views or likes are in range but anomalous given their history."""
    return view_anomalies.compute_anomaly_scores(read_dated(spark, data_dir))
