"""DuckDB SQL equivalents of the ``silver`` jobs."""

UNIFIED = """
SELECT video_id, title, channel_title, category_id, view_count, like_count, comment_count,
       published_at, duration, region, source_format
FROM (SELECT *, 'csv' AS source_format FROM trending_silver_csv
      UNION ALL BY NAME SELECT *, 'json' AS source_format FROM trending_silver_json
      UNION ALL BY NAME SELECT *, 'api' AS source_format FROM trending_silver_api)
"""

# Silver input for regional reports, with empty regions normalised to null.
REGIONAL = f"SELECT * REPLACE (nullif(region, '') AS region) FROM ({UNIFIED})"
REGIONAL_DATED = (
    "SELECT * REPLACE (nullif(region, '') AS region) FROM trending_silver_dated"
)

CLEAN = f"""
SELECT * REPLACE (nullif(trim(video_id, ' '), '') AS video_id,
                  nullif(trim(title, ' '), '') AS title,
                  nullif(trim(channel_title, ' '), '') AS channel_title,
                  nullif(trim(duration, ' '), '') AS duration,
                  upper(nullif(trim(region, ' '), '')) AS region)
FROM ({UNIFIED})
"""

DEDUPLICATED_ROWS = f"SELECT *, count(*) AS copies FROM ({UNIFIED}) GROUP BY ALL"

LATEST_OBSERVATIONS = """
SELECT *, count(*) OVER (PARTITION BY video_id, region) AS observations
FROM trending_silver_dated
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id, region
    ORDER BY trending_date DESC, loaded_at DESC, view_count DESC, like_count DESC,
             category_id DESC, title DESC, channel_title DESC, source_format DESC) = 1
"""

SUSPECT_ROWS = f"""
SELECT *, concat_ws(',', if(video_id IS NULL, 'null_video_id', NULL),
                         if(title IS NULL, 'null_title', NULL),
                         if(region IS NULL, 'null_region', NULL),
                         if(view_count < 0, 'negative_views', NULL),
                         if(view_count > 50000000000, 'extreme_views', NULL)) AS reasons
FROM ({UNIFIED})
WHERE reasons <> ''
"""
