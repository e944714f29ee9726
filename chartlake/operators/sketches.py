"""Approximate aggregates from fixed-size sketches. Shuffle size scales with groups, not rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.gold import DISTINCT_MEASURES
from chartlake.operators.history import filter_chart_observations
from chartlake.operators.rollups import with_chart_month
from chartlake.operators.silver import with_null_for_empty_region

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50_views": 0.5, "p90_views": 0.9, "p99_views": 0.99}
# Labels for the grouping sets of a region and month cube, indexed by grouping id.
_SCOPES = ["region_month", "region", "month", "overall"]


def _hll_sketch(column: str) -> Column:
    # Hash values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), REGISTER_BITS
    )


def regional_estimates(silver: DataFrame) -> DataFrame:
    """Estimate distinct videos, channels and categories per region, with exact rows and views."""
    estimates = [
        F.hll_sketch_estimate(_hll_sketch(column)).alias(f"approx_{name}")
        for name, column in DISTINCT_MEASURES.items()
    ]
    return (
        with_null_for_empty_region(silver)
        .groupBy("region")
        .agg(
            F.count("*").alias("total_rows"),
            F.sum("view_count").alias("total_views"),
            *estimates,
        )
    )


def daily_video_sketches(dated_silver: DataFrame) -> DataFrame:
    """Compute the observation count and an HLL sketch of video ids per region and chart day."""
    return (
        filter_chart_observations(dated_silver)
        .groupBy("region", "trending_date")
        .agg(
            F.count("*").alias("observations"), _hll_sketch("video_id").alias("videos")
        )
    )


def merge_daily_sketches() -> list[Column]:
    """Return aggregates for total observations and approximate distinct videos.

    Applies to any set of ``daily_video_sketches`` rows.
    """
    return [
        F.coalesce(F.sum("observations"), F.lit(0)).alias("observations"),
        F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("approx_videos"),
    ]


def roll_up_video_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos per region and month, per region, per month and overall."""
    return (
        with_chart_month(daily_sketches)
        .cube("region", "chart_month")
        .agg(F.lit(_SCOPES)[F.grouping_id()].alias("scope"), *merge_daily_sketches())
        .select("scope", "region", "chart_month", "observations", "approx_videos")
    )


def view_quantiles(silver: DataFrame) -> DataFrame:
    """Compute approximate view count ``QUANTILES`` per region and category, not interpolated."""
    quantiles = F.percentile_approx(
        "view_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_null_for_empty_region(silver)
        .filter(F.isnotnull("view_count"))
        .groupBy("region", "category_id")
        .agg(
            F.count("*").alias("observations"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
