"""Dashboard aggregates: a cube over month, region and category, and engagement by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.parsing import duration_seconds
from chartlake.operators.joins import union_all
from chartlake.operators.medians import summarise_with_median
from chartlake.operators.silver import with_null_for_empty_region

DIMENSIONS = ("chart_month", "region", "category_id")
_RATES = {"like_rate": "like_count", "comment_rate": "comment_count"}


def with_chart_month(df: DataFrame) -> DataFrame:
    """Add ``chart_month``, the chart day truncated to the first of the month."""
    return df.withColumn("chart_month", F.trunc("trending_date", "month"))


def dashboard_cube(dated_silver: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts for every grouping set of ``DIMENSIONS``.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with month as the most significant bit.
    It distinguishes subtotal nulls from nulls in the data. A plain ``cube`` with two distinct
    counts would shuffle every row 24 times; here rows are expanded only after the shuffles.
    """
    df = with_chart_month(with_null_for_empty_region(dated_silver))
    base_totals = df.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("rows"),
        F.count("view_count").alias("rows_with_views"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
    )
    distinct_value_dfs = [
        _distinct_values_per_cell(df, column)
        for column in ("video_id", "channel_title")
    ]
    return (
        union_all([_expand_grouping_sets(base_totals), *distinct_value_dfs])
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(
            F.sum("rows").alias("total_rows"),
            F.count("video_id").alias("unique_videos"),
            F.count("channel_title").alias("unique_channels"),
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.try_divide(F.sum("views"), F.sum("rows_with_views")).alias(
                "avg_views_per_row"
            ),
        )
    )


def _distinct_values_per_cell(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` in each cube cell.

    Deduplicating first limits skew: even a hot key sends its task at most one row per
    finest-grain cell.
    """
    base_values = df.select(*DIMENSIONS, column).distinct().repartition(column)
    return _expand_grouping_sets(base_values).distinct()


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    grouping_ids = F.lit(list(range(2 ** len(DIMENSIONS))))
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(DIMENSIONS))
    }
    return df.withColumn("rolled_up", F.explode(grouping_ids)).withColumns(
        masked_dimensions
    )


def category_engagement(silver: DataFrame) -> DataFrame:
    """Compute likes per view, comments per view and the exact median duration for each category.

    Each rate excludes the views of rows whose like or comment count is hidden. Rows are
    pre-aggregated by duration string, so each string is parsed once per category.
    """
    sum_inputs = {"observations": F.lit(1)}
    for column in _RATES.values():
        is_visible = F.col(column) >= 0
        sum_inputs[column] = F.when(is_visible, F.col(column))
        sum_inputs[f"views_with_{column}"] = F.when(is_visible, F.col("view_count"))
    totals_by_duration = (
        silver.filter(F.col("view_count").between(1, schemas.MAX_PLAUSIBLE_VIEWS))
        .groupBy("category_id", "duration")
        .agg(*(F.sum(value).alias(name) for name, value in sum_inputs.items()))
        .groupBy("category_id", duration_seconds(F.col("duration")).alias("seconds"))
        .agg(*(F.sum(name).alias(name) for name in sum_inputs))
    )
    rows_with_duration = F.when(
        F.isnotnull("seconds"), F.col("observations")
    ).otherwise(0)
    aggregates = [
        F.sum("observations").alias("observations"),
        *(
            F.try_divide(F.sum(column), F.sum(f"views_with_{column}")).alias(rate)
            for rate, column in _RATES.items()
        ),
        F.sum(rows_with_duration).alias("timed_rows"),
    ]
    return summarise_with_median(
        totals_by_duration,
        ["category_id"],
        "seconds",
        "observations",
        "median_seconds",
        aggregates,
    )
