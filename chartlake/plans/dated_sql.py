"""DuckDB SQL equivalents of the ``dated`` jobs."""

from chartlake.plans.bronze_sql import CSV_ROWS_WITH_LINEAGE

PARTITION_TOTALS = """
SELECT strftime(trending_date, '%Y') AS year, strftime(trending_date, '%m') AS month,
       strftime(trending_date, '%d') AS day, count(*) AS row_count,
       count(DISTINCT video_id) AS unique_videos, sum(view_count)::BIGINT AS total_views
FROM trending_silver_dated GROUP BY ALL
"""

_SAME_KEY = """t.video_id = c.video_id AND t.region = c.region
    AND t.trending_date = c.trending_date AND t.source_format = c.source_format"""

UPSERTED_ROWS = f"""
WITH changes AS (
    SELECT video_id, title, channel_title, category_id, view_count, like_count, trending_date,
           source_format, region, landed_at AS loaded_at
    FROM ({CSV_ROWS_WITH_LINEAGE})
    WHERE video_id IS NOT NULL AND region IS NOT NULL AND trending_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, region, trending_date
                               ORDER BY landed_at DESC, file_path DESC, record_no DESC) = 1
), applied AS (
    SELECT * FROM changes c WHERE NOT EXISTS (
        SELECT 1 FROM trending_silver_dated t WHERE {_SAME_KEY} AND t.loaded_at > c.loaded_at)
)
SELECT *, if(EXISTS (SELECT 1 FROM trending_silver_dated t WHERE {_SAME_KEY}),
             'updated', 'inserted') AS outcome
FROM applied c
UNION ALL
SELECT *, 'kept' FROM trending_silver_dated t
WHERE NOT EXISTS (SELECT 1 FROM applied c WHERE {_SAME_KEY})
"""
