"""Run the standard Silver and Gold validation queries as one job and save results for review."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import inspection, leaderboards, repeats
from chartlake.operators.gold import CATEGORY, CHANNEL, TRENDING
from chartlake.operators.joins import union_all
from chartlake.plans import gold
from chartlake.plans.rankings import LONG_LIST_LIMIT, SHORT_LIST_LIMIT
from chartlake.plans.silver import unified_view
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialise

RESULTS_FOLDER = "review/validation"
# These queries share one pre-aggregation, so Silver is scanned once for them and once for Gold.
SILVER_QUERIES = {
    "silver_verify_overall": inspection.overview,
    "repeated_rows_by_source_region": repeats.repeated_rows,
    "repeated_video_ids": repeats.repeated_ids,
    "source_coverage": inspection.rows_per_source,
    "region_coverage": inspection.rows_per_region,
    "null_summary": inspection.null_summary,
    "view_count_range_check": inspection.view_count_range,
}
# Query name -> (source table, ranking function, row limit).
GOLD_QUERIES = {
    "gold_regions_by_views": (TRENDING, leaderboards.by_views, None),
    "gold_channel_top20": (CHANNEL, leaderboards.by_views, SHORT_LIST_LIMIT),
    "gold_categories_by_views": (CATEGORY, leaderboards.by_views, None),
    "top_channels_by_region": (
        CHANNEL,
        leaderboards.by_region_then_views,
        LONG_LIST_LIMIT,
    ),
    "top_categories_by_region": (
        CATEGORY,
        leaderboards.by_region_then_views,
        LONG_LIST_LIMIT,
    ),
}


def validation_suite(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild Gold, run all Silver and Gold queries, and return each saved result's row count.

    Findings are informational and never fail the run; enforcement is left to the quality gate.
    """
    lake = lake or Lake.open(spark)
    silver_df = unified_view(spark, data_dir, lake)
    gold.publish(lake, silver_df)
    pre_aggregated_df = materialise(inspection.pre_aggregate(silver_df))
    queries = {
        name: partial(query, pre_aggregated_df)
        for name, query in SILVER_QUERIES.items()
    }
    queries |= {
        name: partial(rank_fn, table, lake.table(table.name), limit)
        for name, (table, rank_fn, limit) in GOLD_QUERIES.items()
    }
    actions = [
        partial(_store_result, lake, name, query) for name, query in queries.items()
    ]
    return union_all(run_concurrently(spark, actions))


def _store_result(lake: Lake, name: str, query: Callable[[], DataFrame]) -> DataFrame:
    return lake.store(f"{RESULTS_FOLDER}/{name}", query()).agg(
        F.lit(name).alias("query_name"),
        F.lit("gold" if name in GOLD_QUERIES else "silver").alias("layer"),
        F.count("*").alias("result_rows"),
    )
