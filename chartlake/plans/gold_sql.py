"""DuckDB SQL equivalents of the ``gold`` plans."""

from chartlake.plans.silver_sql import REGIONAL

_SUMS = """sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
    sum(comment_count)::BIGINT AS total_comments, avg(view_count) AS avg_views_per_row"""


def build_regions_sql(source_sql: str) -> str:
    """Return SQL that aggregates the source observations into the Gold region table."""
    return f"""
    SELECT count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos, {_SUMS},
           max(view_count) AS max_views, count(DISTINCT channel_title) AS unique_channels,
           count(DISTINCT category_id) AS unique_categories, region
    FROM ({source_sql}) GROUP BY ALL
    """


def build_channels_sql(source_sql: str) -> str:
    """Return SQL that aggregates the source observations into the Gold channel table."""
    return f"""
    SELECT channel_title, count(DISTINCT video_id) AS total_videos, count(*) AS total_rows, {_SUMS},
           max(view_count) AS peak_views, count(DISTINCT category_id) AS categories, region
    FROM ({source_sql}) GROUP BY ALL
    """


def build_categories_sql(source_sql: str) -> str:
    """Return SQL that aggregates the source observations into the Gold category table."""
    return f"""
    SELECT category_id, count(*) AS video_count, count(DISTINCT video_id) AS unique_videos, {_SUMS},
           count(DISTINCT channel_title) AS unique_channels, region
    FROM ({source_sql}) GROUP BY ALL
    """


def build_all_tables_sql(source_sql: str) -> str:
    """Return SQL that unions all three Gold tables, using common names for shared measures."""
    shared_columns = "region, total_views, total_likes, total_comments"
    return f"""
    WITH silver AS ({source_sql})
    SELECT 'trending_analytics' AS table_name, total_rows AS observations, unique_videos AS videos,
           {shared_columns}
    FROM ({build_regions_sql("FROM silver")})
    UNION ALL
    SELECT 'channel_analytics', total_rows, total_videos, {shared_columns}
    FROM ({build_channels_sql("FROM silver")})
    UNION ALL
    SELECT 'category_analytics', video_count, unique_videos, {shared_columns}
    FROM ({build_categories_sql("FROM silver")})
    """


def build_table_totals_sql(source_sql: str) -> str:
    """Return SQL for the control totals of each Gold table built from the source observations."""
    return f"""
    SELECT table_name, count(observations) AS row_count, count(DISTINCT region) AS regions,
           coalesce(sum(observations), 0)::BIGINT AS observations,
           sum(total_views)::BIGINT AS total_views
    FROM unnest(['trending_analytics', 'channel_analytics', 'category_analytics']) t(table_name)
    LEFT JOIN ({build_all_tables_sql(source_sql)}) USING (table_name) GROUP BY table_name
    """


REGIONS = build_regions_sql(REGIONAL)
CHANNELS = build_channels_sql(REGIONAL)
CATEGORIES = build_categories_sql(REGIONAL)
TABLE_TOTALS = build_table_totals_sql(REGIONAL)
