"""Chart history metrics: daily views, growth, streaks and time to trend.

Rows are aggregated to one per video, region and day before any window function is applied. Each
window partition therefore has at most one row per day, however often a video was observed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.medians import summarise_with_median
from chartlake.operators.silver import has_plausible_views, with_null_for_empty_region

VIDEO_REGION_KEY = ("video_id", "region")


def filter_chart_observations(dated_silver: DataFrame) -> DataFrame:
    """Keep observations with a non-null ``video_id`` and ``trending_date``."""
    has_video_and_date = F.isnotnull("video_id") & F.isnotnull("trending_date")
    return with_null_for_empty_region(dated_silver).filter(has_video_and_date)


def daily_views(dated_silver: DataFrame) -> DataFrame:
    """Return the maximum view count per video, region and trending date as ``views``."""
    grouped = filter_chart_observations(dated_silver).groupBy(
        *VIDEO_REGION_KEY, "trending_date"
    )
    return grouped.agg(F.max("view_count").alias("views"))


def daily_growth(dated_silver: DataFrame) -> DataFrame:
    """Compute the change in plausible views since a video's previous trending date in a region."""
    window = Window.partitionBy(*VIDEO_REGION_KEY).orderBy("trending_date")
    views_gained = F.col("views_gained")
    return (
        daily_views(dated_silver.filter(has_plausible_views()))
        .select(
            "*",
            F.lag("trending_date").over(window).alias("previous_date"),
            (F.col("views") - F.lag("views").over(window)).alias("views_gained"),
        )
        .select(
            "*",
            (views_gained / F.datediff("trending_date", "previous_date")).alias(
                "gain_per_day"
            ),
            F.coalesce(views_gained < 0, F.lit(False)).alias("went_down"),
        )
    )


def streaks(dated_silver: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive days that a video spent on a region's chart.

    Uses the gaps-and-islands technique: the date minus the row number is constant within a streak.
    """
    window = Window.partitionBy(*VIDEO_REGION_KEY)
    streak_id = F.unix_date("trending_date") - F.row_number().over(
        window.orderBy("trending_date")
    )
    return (
        daily_views(dated_silver)
        .withColumn("run", streak_id)
        .groupBy(*VIDEO_REGION_KEY, "run")
        .agg(
            F.min("trending_date").alias("first_date"),
            F.max("trending_date").alias("last_date"),
            F.count("*").alias("streak_days"),
            F.max("views").alias("peak_views"),
        )
        .select(
            *VIDEO_REGION_KEY,
            "first_date",
            "last_date",
            "streak_days",
            F.row_number()
            .over(window.orderBy("first_date"))
            .cast("long")
            .alias("streak_no"),
            "peak_views",
        )
    )


def publication_dates(silver: DataFrame) -> DataFrame:
    """Derive ``published_on`` from each video's most frequent publish time (latest on ties)."""
    most_common_time = F.max(F.struct("count", "published_at"))["published_at"]
    return (
        silver.filter(F.isnotnull("video_id") & F.isnotnull("published_at"))
        .groupBy("video_id", "published_at")
        .count()
        .groupBy("video_id")
        .agg(F.to_date(most_common_time).alias("published_on"))
    )


def time_to_trend(silver: DataFrame, dated_silver: DataFrame) -> DataFrame:
    """Summarize the days from publication to first trending date for each region.

    A video with no publication date, or one after it first trended, counts only toward ``videos``.
    """
    first_dates = (
        filter_chart_observations(dated_silver)
        .groupBy(*VIDEO_REGION_KEY)
        .agg(F.min("trending_date").alias("debut"))
    )
    days_to_trend = F.datediff("debut", "published_on").cast("long")
    histogram = (
        first_dates.join(publication_dates(silver), "video_id", "left")
        .groupBy("region", F.when(days_to_trend >= 0, days_to_trend).alias("wait"))
        .count()
    )
    wait_days = F.col("wait")
    video_count = F.col("count")
    matched_count = F.sum(F.when(wait_days.isNotNull(), video_count).otherwise(0))
    aggregates = [
        F.sum(video_count).alias("videos"),
        matched_count.alias("matched_videos"),
        F.sum(F.when(wait_days <= 1, video_count).otherwise(0)).alias(
            "next_day_videos"
        ),
        F.try_divide(F.sum(wait_days * video_count), matched_count).alias(
            "avg_wait_days"
        ),
    ]
    return summarise_with_median(
        histogram, ["region"], "wait", "count", "median_wait_days", aggregates
    )
