"""Tests that every job with an exact expected result matches its DuckDB reference query."""

import pytest

from chartlake.plans import (
    bronze,
    bronze_sql,
    catalog,
    catalog_sql,
    categories,
    categories_sql,
    dated,
    dated_sql,
    gate,
    gate_sql,
    gold,
    gold_sql,
    incremental,
    incremental_sql,
    inspection,
    inspection_sql,
    medallion,
    medallion_sql,
    rankings,
    rankings_sql,
    silver,
    silver_sql,
    trends,
    trends_sql,
    validation,
    validation_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_JOB = {
    bronze.land_tables: bronze_sql.INVENTORY,
    bronze.csv_to_silver: bronze_sql.CSV_ROWS,
    bronze.json_to_silver: bronze_sql.JSON_ROWS,
    bronze.api_to_silver: bronze_sql.API_ROWS,
    bronze.reject_audit: bronze_sql.REJECT_AUDIT,
    bronze.schema_drift: bronze_sql.SCHEMA_DRIFT,
    catalog.build_and_confirm: catalog_sql.AVAILABILITY_BY_STAGE,
    catalog.describe: catalog_sql.DESCRIPTION,
    categories.load_lists: categories_sql.INCOMING_LOOKUP,
    categories.merge_lists: categories_sql.MERGED_LOOKUP,
    categories.named_observations: categories_sql.OBSERVATIONS_WITH_CATEGORY_NAME,
    categories.unlisted_categories: categories_sql.UNMATCHED_CATEGORIES,
    dated.store_by_day: dated_sql.PARTITION_TOTALS,
    dated.upsert_csv: dated_sql.UPSERTED_ROWS,
    gate.gate_verdict: gate_sql.VERDICT,
    gate.gate_checks: gate_sql.CHECKS,
    gate.gate_by_day: gate_sql.VERDICTS_BY_DAY,
    gate.strict_gate: gate_sql.STRICT_VERDICT,
    gate.null_percentages: gate_sql.NULL_PERCENTAGES,
    gate.schema_check: gate_sql.SCHEMA_GAPS,
    gate.missing_deliveries: gate_sql.MISSING_DELIVERIES,
    gold.build_regions: gold_sql.REGIONS,
    gold.build_channels: gold_sql.CHANNELS,
    gold.build_categories: gold_sql.CATEGORIES,
    gold.full_refresh: gold_sql.TABLE_TOTALS,
    incremental.load_new_files: incremental_sql.LOADED_SUMMARY,
    inspection.overview: inspection_sql.OVERVIEW,
    inspection.total_rows: inspection_sql.TOTAL_ROWS,
    inspection.unique_videos: inspection_sql.UNIQUE_VIDEOS,
    inspection.source_coverage: inspection_sql.SOURCE_COVERAGE,
    inspection.source_rows: inspection_sql.SOURCE_COVERAGE,
    inspection.region_coverage: inspection_sql.REGION_COVERAGE,
    inspection.source_region_coverage: inspection_sql.SOURCE_REGION_COVERAGE,
    inspection.source_region_rows: inspection_sql.SOURCE_REGION_ROWS,
    inspection.source_region_videos: inspection_sql.SOURCE_REGION_VIDEOS,
    inspection.null_summary: inspection_sql.NULL_SUMMARY,
    inspection.null_video_ids: inspection_sql.NULL_VIDEO_IDS,
    inspection.null_titles: inspection_sql.NULL_TITLES,
    inspection.null_regions: inspection_sql.NULL_REGIONS,
    inspection.negative_views: inspection_sql.NEGATIVE_VIEWS,
    inspection.extreme_views: inspection_sql.EXTREME_VIEWS,
    inspection.view_count_range: inspection_sql.VIEW_COUNT_RANGE,
    inspection.repeated_rows: inspection_sql.DUPLICATE_ROWS,
    inspection.repeated_ids: inspection_sql.DUPLICATE_IDS,
    inspection.classified_repeats: inspection_sql.CLASSIFIED_DUPLICATES,
    inspection.attribute_conflicts: inspection_sql.ATTRIBUTE_CONFLICTS,
    inspection.source_overlap: inspection_sql.SOURCE_OVERLAP,
    inspection.region_overlap: inspection_sql.REGION_OVERLAP,
    inspection.views_once_per_video: inspection_sql.DEDUPLICATED_VIEW_TOTALS,
    medallion.bronze_to_gold: medallion_sql.PUBLISHED_REGION_TOTALS,
    rankings.regions_by_views: rankings_sql.REGIONS_BY_VIEWS,
    rankings.channel_rows_by_views: rankings_sql.CHANNEL_ROWS_BY_VIEWS,
    rankings.category_rows_by_views: rankings_sql.CATEGORY_ROWS_BY_VIEWS,
    rankings.channels_by_region: rankings_sql.CHANNELS_BY_REGION,
    rankings.categories_by_region: rankings_sql.CATEGORIES_BY_REGION,
    rankings.best_channels_per_region: rankings_sql.TOP_CHANNELS_PER_REGION,
    rankings.best_categories_per_region: rankings_sql.TOP_CATEGORIES_PER_REGION,
    rankings.best_videos_per_region: rankings_sql.TOP_VIDEOS_PER_REGION,
    rankings.region_leaders: rankings_sql.REGION_LEADERS,
    rankings.channels_by_views: rankings_sql.CHANNELS_BY_VIEWS,
    rankings.channels_by_peak: rankings_sql.CHANNELS_BY_PEAK,
    rankings.channel_video_counts: rankings_sql.CHANNEL_VIDEO_COUNTS,
    rankings.category_places: rankings_sql.CATEGORY_RANKS,
    silver.unified_view: silver_sql.UNIFIED,
    silver.clean: silver_sql.CLEAN,
    silver.without_copies: silver_sql.DEDUPLICATED_ROWS,
    silver.latest_observations: silver_sql.LATEST_OBSERVATIONS,
    silver.suspect_rows: silver_sql.SUSPECT_ROWS,
    trends.daily_growth: trends_sql.DAILY_GROWTH,
    trends.streaks: trends_sql.STREAKS,
    trends.time_to_trend: trends_sql.TIME_TO_TREND,
    trends.dashboard_cube: trends_sql.DASHBOARD_CUBE,
    trends.category_engagement: trends_sql.CATEGORY_ENGAGEMENT,
    trends.channel_alias_groups: trends_sql.CHANNEL_ALIAS_GROUPS,
    validation.validation_suite: validation_sql.RESULT_ROW_COUNTS,
}


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_result_matches_sql(spark, request, job, inputs):
    data_dir = request.getfixturevalue(inputs)
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
