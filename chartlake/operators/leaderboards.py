"""Rankings of regions, channels, categories and videos.

The row's key is the final tiebreaker, so ranks are deterministic. Nulls always sort last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.aggregates import nulls_last_sort_key
from chartlake.operators.gold import GoldTable
from chartlake.operators.joins import materialize_lookup, join_on
from chartlake.operators.ranking import first_rows, top_n_per_group, with_row_number
from chartlake.operators.silver import with_null_for_empty_region
from chartlake.sources.scratch import materialise

# Maps each region leader metric to its column in the regional Gold table.
_REGION_LEADER_METRICS = {
    "most_views": "total_views",
    "highest_average": "avg_views_per_row",
    "most_videos": "unique_videos",
    "most_channels": "unique_channels",
}
_CATEGORY_RANK_METRICS = {
    "views_place": "total_views",
    "videos_place": "unique_videos",
    "average_place": "avg_views_per_row",
}


def by_views(table: GoldTable, rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank a Gold table's rows by total views as ``place``, keeping the top ``limit`` if given."""
    order = [F.desc_nulls_last("total_views"), *map(F.asc_nulls_last, table.keys)]
    return (
        with_row_number(rows, order)
        if limit is None
        else first_rows(rows, order, limit)
    )


def by_region_then_views(table: GoldTable, rows: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by region, then views. Later regions may be cut off."""
    dimension_order, region_order = map(F.asc_nulls_last, table.keys)
    order = [region_order, F.desc_nulls_last("total_views"), dimension_order]
    return first_rows(_select_summary_columns(table, rows), order, limit)


def top_n_per_region(table: GoldTable, rows: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` non-null channels or categories by views in each region."""
    dimension_col = table.keys[0]
    non_null_rows = _select_summary_columns(table, rows).filter(
        F.isnotnull(dimension_col)
    )
    order = [F.desc_nulls_last("total_views"), F.asc(dimension_col)]
    return top_n_per_group(non_null_rows, "region", order, limit)


def _select_summary_columns(table: GoldTable, rows: DataFrame) -> DataFrame:
    return rows.select(
        "region", table.keys[0], "total_views", table.column_of("videos")
    )


def region_leaders(regions: DataFrame) -> DataFrame:
    """Return the top region and its ``measure`` for each metric, from the regional Gold table."""
    leader_exprs = []
    for metric, column in _REGION_LEADER_METRICS.items():
        measure = F.col(column)
        candidate = F.struct(
            F.lit(metric).alias("question"),
            "region",
            measure.cast("double").alias("measure"),
        )
        leader_exprs.append(
            F.min_by(
                candidate, F.when(measure.isNotNull(), F.struct(-measure, "region"))
            )
        )
    leaders = regions.filter(F.isnotnull("region")).agg(
        F.array(*leader_exprs).alias("answers")
    )
    return leaders.select(F.inline(F.array_compact("answers")))


def channels_by_views(channels: DataFrame, limit: int) -> DataFrame:
    """Return the top channels by total views across all regions, from the Gold channel table."""
    totals = (
        channels.filter(F.isnotnull("channel_title"))
        .groupBy("channel_title")
        .agg(
            F.sum("total_views").alias("total_views"),
            F.sum("total_rows").alias("total_rows"),
            F.count("region").alias("regions"),
        )
        .filter(F.isnotnull("total_views"))
    )
    return first_rows(totals, [F.desc("total_views"), F.asc("channel_title")], limit)


def channels_by_peak(silver: DataFrame, limit: int) -> DataFrame:
    """Return the top channels by peak view count, with details from the peak observation."""
    valid_rows = silver.filter(F.isnotnull("channel_title") & F.isnotnull("view_count"))
    peaks = valid_rows.groupBy("channel_title").agg(
        F.max("view_count").alias("peak_views")
    )
    top_channels = first_rows(
        peaks, [F.desc("peak_views"), F.asc("channel_title")], limit
    )
    return _with_peak_row(
        top_channels, valid_rows, ["channel_title"], ["video_id", "title", "region"]
    )


def videos_by_peak(silver: DataFrame, limit: int) -> DataFrame:
    """Return each region's top distinct videos by peak views, with title and channel at peak."""
    keys = ["region", "video_id"]
    detail_cols = ["title", "channel_title"]
    valid_rows = with_null_for_empty_region(silver).filter(
        F.isnotnull("video_id") & F.isnotnull("view_count")
    )
    peaks = valid_rows.groupBy(*keys).agg(
        F.max("view_count").alias("peak_views"), F.count("*").alias("observations")
    )
    order = [F.desc("peak_views"), F.asc("video_id")]
    top_videos = top_n_per_group(peaks, "region", order, limit)
    return _with_peak_row(top_videos, valid_rows, keys, detail_cols).select(
        "region", "place", "video_id", *detail_cols, "peak_views", "observations"
    )


def _with_peak_row(
    top_rows: DataFrame, silver: DataFrame, keys: list[str], detail_cols: list[str]
) -> DataFrame:
    """Add ``detail_cols`` from each row's peak observation. Ties take the smallest, nulls last.

    Joining the details after ranking keeps long titles out of the ranking's shuffle.
    """
    candidates = silver.select(
        *keys, F.col("view_count").alias("peak_views"), *detail_cols
    )
    return (
        join_on(
            candidates, materialize_lookup(top_rows), [*keys, "peak_views"], "inner"
        )
        .groupBy(*top_rows.columns)
        .agg(F.min(nulls_last_sort_key(*detail_cols)).alias("peak_row"))
        .select(*top_rows.columns, *(f"peak_row.{name}" for name in detail_cols))
    )


def channel_video_counts(silver: DataFrame) -> DataFrame:
    """Count each channel's distinct videos, distinct video-region pairs and total rows.

    This reads Silver because Gold's per-region distinct counts are not additive.
    """
    return (
        with_null_for_empty_region(silver)
        .groupBy("channel_title", "video_id", "region")
        .count()
        .groupBy("channel_title")
        .agg(
            F.count_distinct("video_id").alias("unique_videos"),
            F.count("video_id").alias("regional_videos"),
            F.sum("count").alias("total_rows"),
        )
    )


def rank_categories(silver: DataFrame) -> DataFrame:
    """Rank categories across all regions by total views, distinct videos and average views.

    This reads Silver because Gold's per-region distinct counts and averages cannot be rolled up.
    """
    totals = materialise(
        silver.filter(F.isnotnull("category_id"))
        .groupBy("category_id")
        .agg(
            F.sum("view_count").alias("total_views"),
            F.count_distinct("video_id").alias("unique_videos"),
            F.try_divide(F.sum("view_count"), F.count("view_count")).alias(
                "avg_views_per_row"
            ),
        )
    )
    # Explode to one row per category and metric, so a single sort yields all three rankings.
    ranking = F.col("ranking")
    exploded = totals.withColumn(
        "ranking", F.explode(F.lit(list(_CATEGORY_RANK_METRICS)))
    )
    measures = [
        F.when(ranking == name, F.col(column))
        for name, column in _CATEGORY_RANK_METRICS.items()
    ]
    numbered = with_row_number(
        exploded, [ranking, *map(F.desc_nulls_last, measures), "category_id"]
    )
    rank = (F.col("place") - 1) % max(totals.count(), 1) + 1
    rank_exprs = (
        F.max(F.when(ranking == name, rank)).alias(name)
        for name in _CATEGORY_RANK_METRICS
    )
    return numbered.groupBy(*totals.columns).agg(*rank_exprs)
