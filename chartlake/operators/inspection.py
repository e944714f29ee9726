"""Data profiling metrics for Silver. These are for reporting only and enforce no rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.quality import NULL_MEASURES
from chartlake.operators.silver import (
    deduplicate_with_counts,
    has_plausible_views,
    observation_count,
    suspect_rules,
)

SOURCE_AND_REGION = ("source_format", "region")


def overview(silver: DataFrame) -> DataFrame:
    """Return one row with the observation count and distinct video, region and source counts."""
    return silver.agg(
        observation_count(silver).alias("total_rows"),
        F.count_distinct("video_id").alias("unique_videos"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("source_format").alias("source_types"),
    )


def coverage(silver: DataFrame, *keys: str) -> DataFrame:
    """Return ``row_count`` and ``unique_videos`` per group, sorted by ``keys`` with nulls last.

    Dropping ``unique_videos`` avoids its cost, because Spark prunes unused aggregates.
    """
    return (
        silver.groupBy(*keys)
        .agg(
            observation_count(silver).alias("row_count"),
            F.count_distinct("video_id").alias("unique_videos"),
        )
        .orderBy(*map(F.asc_nulls_last, keys))
    )


def rows_per_source(silver: DataFrame) -> DataFrame:
    """Count observations per source, in descending order of count."""
    counts = coverage(silver, "source_format").drop("unique_videos")
    return counts.orderBy(F.desc("row_count"), "source_format")


def rows_per_region(silver: DataFrame) -> DataFrame:
    """Count observations per region, including null and nonstandard values."""
    return coverage(silver, "region").drop("unique_videos")


def null_summary(silver: DataFrame) -> DataFrame:
    """Return one row with the total count and nulls per critical column (null for empty input)."""
    null_counts = [
        _count_rows_where(silver, F.isnull(name)).alias(alias)
        for name, alias in NULL_MEASURES.items()
    ]
    return silver.agg(observation_count(silver).alias("total_rows"), *null_counts)


def count_where(silver: DataFrame, condition: Column, output_col: str) -> DataFrame:
    """Return a one-row count of matching rows, filtering first to allow predicate pushdown."""
    return silver.filter(condition).agg(F.count("*").alias(output_col))


def view_count_range(silver: DataFrame) -> DataFrame:
    """Return one row with the number of negative and of implausibly large view counts."""
    rules = suspect_rules()
    is_negative = rules["negative_views"]
    is_extreme = rules["extreme_views"]
    return silver.filter(is_negative | is_extreme).agg(
        F.zeroifnull(_count_rows_where(silver, is_negative)).alias(
            "negative_view_count_rows"
        ),
        F.zeroifnull(_count_rows_where(silver, is_extreme)).alias(
            "extreme_view_count_rows"
        ),
    )


def _count_rows_where(silver: DataFrame, condition: Column) -> Column:
    row_weight = F.col("copies") if "copies" in silver.columns else F.lit(1)
    return F.sum(F.when(condition, row_weight).otherwise(0))


def pre_aggregate(silver: DataFrame) -> DataFrame:
    """Pre-aggregate Silver to the columns needed for the metrics above and for duplicate counts.

    Non-null titles become empty strings, and view counts are kept only if they are implausible.
    """
    title_marker = F.when(F.isnotnull("title"), "").alias("title")
    implausible_views = F.when(~has_plausible_views(), F.col("view_count")).alias(
        "view_count"
    )
    return deduplicate_with_counts(
        silver.select(*SOURCE_AND_REGION, "video_id", title_marker, implausible_views)
    )


def count_row_differences(
    actual: DataFrame, expected: DataFrame, *keys: str
) -> DataFrame:
    """Count the expected, missing and surplus rows per group, including duplicates.

    Rows are compared on all columns of ``actual`` using null-safe equality.
    """
    columns = actual.columns
    expected_count = F.col("wanted")
    actual_count = F.col("held")
    combined = expected.select(*columns, F.lit(True).alias("is_expected")).union(
        actual.select(*columns, F.lit(False))
    )
    row_counts = combined.groupBy(*columns).agg(
        F.count_if("is_expected").alias("wanted"),
        F.count_if(~F.col("is_expected")).alias("held"),
    )
    return row_counts.groupBy(*keys).agg(
        F.sum(expected_count).alias("expected_rows"),
        F.sum(F.greatest(expected_count - actual_count, F.lit(0))).alias(
            "missing_rows"
        ),
        F.sum(F.greatest(actual_count - expected_count, F.lit(0))).alias(
            "surplus_rows"
        ),
    )


def control_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Return row, distinct video and view totals per group, to verify that a load is complete."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("video_id").alias("unique_videos"),
        F.sum("view_count").alias("total_views"),
    )
