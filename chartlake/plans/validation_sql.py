"""DuckDB SQL equivalents of the ``validation`` queries."""

from chartlake.plans import inspection_sql, rankings_sql

STORED_RESULTS = {
    "silver_verify_overall": ("silver", inspection_sql.OVERVIEW),
    "repeated_rows_by_source_region": ("silver", inspection_sql.DUPLICATE_ROWS),
    "repeated_video_ids": ("silver", inspection_sql.DUPLICATE_IDS),
    "null_summary": ("silver", inspection_sql.NULL_SUMMARY),
    "view_count_range_check": ("silver", inspection_sql.VIEW_COUNT_RANGE),
    "source_coverage": ("silver", inspection_sql.SOURCE_COVERAGE),
    "region_coverage": ("silver", inspection_sql.REGION_COVERAGE),
    "gold_regions_by_views": ("gold", rankings_sql.REGIONS_BY_VIEWS),
    "gold_channel_top20": ("gold", rankings_sql.CHANNEL_ROWS_BY_VIEWS),
    "gold_categories_by_views": ("gold", rankings_sql.CATEGORY_ROWS_BY_VIEWS),
    "top_channels_by_region": ("gold", rankings_sql.CHANNELS_BY_REGION),
    "top_categories_by_region": ("gold", rankings_sql.CATEGORIES_BY_REGION),
}

RESULT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS query_name, '{layer}' AS layer, count(*) AS result_rows FROM ({sql})"
    for name, (layer, sql) in STORED_RESULTS.items()
)
