"""DuckDB SQL equivalents of the ``rankings`` plans. DuckDB sorts nulls last in both directions."""

from chartlake.plans.gold_sql import CATEGORIES, CHANNELS, REGIONS
from chartlake.plans.silver_sql import REGIONAL, UNIFIED

REGIONS_BY_VIEWS = f"""
SELECT row_number() OVER (ORDER BY total_views DESC, region) AS place, * FROM ({REGIONS})
"""

CHANNEL_ROWS_BY_VIEWS = f"""
SELECT row_number() OVER (ORDER BY total_views DESC, channel_title, region) AS place, *
FROM ({CHANNELS}) QUALIFY place <= 20
"""

CATEGORY_ROWS_BY_VIEWS = f"""
SELECT row_number() OVER (ORDER BY total_views DESC, category_id, region) AS place, *
FROM ({CATEGORIES})
"""

CHANNELS_BY_REGION = f"""
SELECT row_number() OVER (ORDER BY region, total_views DESC, channel_title) AS place,
       region, channel_title, total_views, total_videos
FROM ({CHANNELS}) QUALIFY place <= 100
"""

CATEGORIES_BY_REGION = f"""
SELECT row_number() OVER (ORDER BY region, total_views DESC, category_id) AS place,
       region, category_id, total_views, unique_videos
FROM ({CATEGORIES}) QUALIFY place <= 100
"""

TOP_CHANNELS_PER_REGION = f"""
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY total_views DESC, channel_title) AS place,
       channel_title, total_views, total_videos
FROM ({CHANNELS}) WHERE channel_title IS NOT NULL QUALIFY place <= 10
"""

TOP_CATEGORIES_PER_REGION = f"""
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY total_views DESC, category_id) AS place,
       category_id, total_views, unique_videos
FROM ({CATEGORIES}) WHERE category_id IS NOT NULL QUALIFY place <= 5
"""

TOP_VIDEOS_PER_REGION = f"""
WITH peaks AS (
    SELECT *, count(*) OVER (PARTITION BY region, video_id) AS observations
    FROM ({REGIONAL}) WHERE video_id IS NOT NULL AND view_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region, video_id ORDER BY view_count DESC, title, channel_title) = 1
)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY view_count DESC, video_id) AS place,
       video_id, title, channel_title, view_count AS peak_views, observations
FROM peaks QUALIFY place <= 10
"""

REGION_LEADERS = f"""
WITH answers AS (
    SELECT unnest(['most_views', 'highest_average', 'most_videos', 'most_channels']) AS question,
           region,
           unnest([total_views, avg_views_per_row, unique_videos, unique_channels]) AS measure
    FROM ({REGIONS}) WHERE region IS NOT NULL
)
SELECT * FROM answers WHERE measure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY question ORDER BY measure DESC, region) = 1
"""

CHANNELS_BY_VIEWS = f"""
SELECT row_number() OVER (ORDER BY sum(view_count) DESC, channel_title) AS place, channel_title,
       sum(view_count)::BIGINT AS total_views, count(*) AS total_rows,
       count(DISTINCT region) AS regions
FROM ({REGIONAL}) WHERE channel_title IS NOT NULL
GROUP BY channel_title HAVING count(view_count) > 0 QUALIFY place <= 100
"""

CHANNELS_BY_PEAK = f"""
WITH peaks AS (
    SELECT * FROM ({UNIFIED}) WHERE channel_title IS NOT NULL AND view_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_title ORDER BY view_count DESC, video_id, title, region) = 1
)
SELECT row_number() OVER (ORDER BY view_count DESC, channel_title) AS place,
       channel_title, view_count AS peak_views, video_id, title, region
FROM peaks QUALIFY place <= 100
"""

CHANNEL_VIDEO_COUNTS = f"""
SELECT channel_title, count(DISTINCT video_id) AS unique_videos,
       count(DISTINCT (video_id, region)) FILTER (video_id IS NOT NULL) AS regional_videos,
       count(*) AS total_rows
FROM ({REGIONAL}) GROUP BY channel_title
"""

CATEGORY_RANKS = f"""
SELECT *, row_number() OVER (ORDER BY total_views DESC, category_id) AS views_place,
       row_number() OVER (ORDER BY unique_videos DESC, category_id) AS videos_place,
       row_number() OVER (ORDER BY avg_views_per_row DESC, category_id) AS average_place
FROM (SELECT category_id, sum(view_count)::BIGINT AS total_views,
             count(DISTINCT video_id) AS unique_videos, avg(view_count) AS avg_views_per_row
      FROM ({UNIFIED}) WHERE category_id IS NOT NULL GROUP BY category_id)
"""
