"""DuckDB SQL equivalents of the ``inspection`` plans."""

from chartlake.plans.silver_sql import REGIONAL, UNIFIED

OVERVIEW = f"""
SELECT count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos,
       count(DISTINCT region) AS regions, count(DISTINCT source_format) AS source_types
FROM ({UNIFIED})
"""
TOTAL_ROWS = f"SELECT total_rows FROM ({OVERVIEW})"
UNIQUE_VIDEOS = f"SELECT unique_videos FROM ({OVERVIEW})"

SOURCE_COVERAGE = (
    f"SELECT source_format, count(*) AS row_count FROM ({UNIFIED}) GROUP BY ALL"
)
REGION_COVERAGE = f"SELECT region, count(*) AS row_count FROM ({UNIFIED}) GROUP BY ALL"

SOURCE_REGION_COVERAGE = f"""
SELECT source_format, region, count(*) AS row_count, count(DISTINCT video_id) AS unique_videos
FROM ({UNIFIED}) GROUP BY ALL
"""
SOURCE_REGION_ROWS = f"SELECT * EXCLUDE (unique_videos) FROM ({SOURCE_REGION_COVERAGE})"
SOURCE_REGION_VIDEOS = f"SELECT * EXCLUDE (row_count) FROM ({SOURCE_REGION_COVERAGE})"

NULL_SUMMARY = f"""
SELECT count(*) AS total_rows, sum(video_id IS NULL)::BIGINT AS null_video_ids,
       sum(title IS NULL)::BIGINT AS null_titles, sum(region IS NULL)::BIGINT AS null_regions
FROM ({UNIFIED})
"""
NULL_VIDEO_IDS = f"SELECT count(*) - count(video_id) AS null_video_ids FROM ({UNIFIED})"
NULL_TITLES = f"SELECT count(*) - count(title) AS null_titles FROM ({UNIFIED})"
NULL_REGIONS = f"SELECT count(*) - count(region) AS null_regions FROM ({UNIFIED})"

VIEW_COUNT_RANGE = f"""
SELECT count(*) FILTER (view_count < 0) AS negative_view_count_rows,
       count(*) FILTER (view_count > 50000000000) AS extreme_view_count_rows
FROM ({UNIFIED})
"""
NEGATIVE_VIEWS = f"SELECT negative_view_count_rows FROM ({VIEW_COUNT_RANGE})"
EXTREME_VIEWS = f"SELECT extreme_view_count_rows FROM ({VIEW_COUNT_RANGE})"

DUPLICATE_ROWS = f"""
SELECT * RENAME (row_count AS total_rows), row_count - unique_videos AS repeated_rows
FROM ({SOURCE_REGION_COVERAGE})
"""

DUPLICATE_IDS = f"""
SELECT video_id, region, source_format, count(*) AS occurrences
FROM ({UNIFIED}) GROUP BY ALL HAVING occurrences > 1
"""

CLASSIFIED_DUPLICATES = """
WITH counted AS (
    SELECT source_format, region, count(*) AS total_rows, count(*) FILTER (known) AS known_rows,
           count(DISTINCT video_id) FILTER (known) AS videos,
           count(DISTINCT (video_id, trending_date)) FILTER (known) AS days,
           count(DISTINCT (video_id, trending_date, title, channel_title, category_id, view_count,
                           like_count)) FILTER (known) AS versions
    FROM (SELECT *, video_id IS NOT NULL AND trending_date IS NOT NULL AS known
          FROM trending_silver_dated)
    GROUP BY source_format, region
)
SELECT source_format, region, total_rows, total_rows - known_rows AS unclassified_rows,
       videos AS first_sightings, days - videos AS later_sightings,
       versions - days AS revised_rows, known_rows - versions AS duplicate_rows
FROM counted
"""

ATTRIBUTE_CONFLICTS = f"""
SELECT video_id, count(DISTINCT title) AS titles, count(DISTINCT channel_title) AS channels,
       count(DISTINCT category_id) AS categories, count(DISTINCT published_at) AS publish_times,
       count(*) AS observations, count(DISTINCT source_format) AS sources
FROM ({UNIFIED}) WHERE video_id IS NOT NULL
GROUP BY video_id HAVING greatest(titles, channels, categories, publish_times) > 1
"""

SOURCE_OVERLAP = f"""
SELECT region, sources, count(*) AS videos, sum(sightings)::BIGINT AS observations
FROM (SELECT region, string_agg(DISTINCT source_format, ',' ORDER BY source_format) AS sources,
             count(*) AS sightings
      FROM ({REGIONAL}) WHERE video_id IS NOT NULL GROUP BY region, video_id)
GROUP BY region, sources
"""

REGION_OVERLAP = f"""
WITH shown AS (
    SELECT video_id, region, count(*) OVER (PARTITION BY region) AS videos
    FROM ({REGIONAL}) WHERE video_id IS NOT NULL AND region IS NOT NULL GROUP BY video_id, region
)
SELECT a.region AS region_a, b.region AS region_b, a.videos AS videos_a, b.videos AS videos_b,
       count(*) AS shared_videos, count(*) / (a.videos + b.videos - count(*)) AS jaccard
FROM shown a JOIN shown b ON a.video_id = b.video_id AND a.region < b.region
GROUP BY a.region, b.region, a.videos, b.videos
"""

DEDUPLICATED_VIEW_TOTALS = f"""
SELECT region, count(*) AS videos, sum(peak)::BIGINT AS video_views,
       sum(observed)::BIGINT AS observed_views, sum(observed) / nullif(sum(peak), 0) AS overcount
FROM (SELECT region, max(view_count) AS peak, sum(view_count) AS observed FROM ({REGIONAL})
      WHERE video_id IS NOT NULL AND view_count BETWEEN 0 AND 50000000000 GROUP BY region, video_id)
GROUP BY region
"""
