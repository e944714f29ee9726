"""DuckDB SQL equivalent of the ``incremental`` plan."""

from chartlake.plans.bronze_sql import CONVERTED_ROWS

LOADED_SUMMARY = f"""
SELECT source_format, region, trending_date, count(*) AS row_count,
       count(DISTINCT video_id) AS unique_videos, sum(view_count)::BIGINT AS total_views
FROM ({CONVERTED_ROWS}) GROUP BY ALL
"""
