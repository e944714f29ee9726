"""DuckDB SQL for the rows that the ``estimates`` models score, excluding prediction columns."""

from chartlake.plans.estimates import TRAINING_CUTOFF
from chartlake.plans.trends_sql import DAILY_GROWTH, CHART_OBSERVATIONS

VIDEOS_TO_CLASSIFY = f"""
WITH usual AS (
    SELECT video_id, category_id FROM trending_silver_dated
    WHERE category_id IS NOT NULL GROUP BY video_id, category_id
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT video_id, min(title) FILTER (trim(title, ' ') <> '') AS title,
       usual.category_id AS known_category_id
FROM trending_silver_dated LEFT JOIN usual USING (video_id)
WHERE video_id IS NOT NULL GROUP BY video_id, usual.category_id
HAVING bool_or(trim(title, ' ') <> '')
   AND (known_category_id IS NULL OR count(*) FILTER (trending_date < '{TRAINING_CUTOFF}') = 0)
"""

DAYS_TO_FORECAST = f"""
WITH days AS (SELECT video_id, region, trending_date, views FROM ({DAILY_GROWTH}))
SELECT today.*, tomorrow.views AS next_views
FROM days today LEFT JOIN days tomorrow
  ON today.video_id = tomorrow.video_id AND today.region IS NOT DISTINCT FROM tomorrow.region
 AND today.trending_date + 1 = tomorrow.trending_date
WHERE today.trending_date >= '{TRAINING_CUTOFF}'
"""

OBSERVATIONS_TO_SCORE = f"""
SELECT video_id, region, trending_date, view_count, like_count, count(*) AS copies
FROM ({CHART_OBSERVATIONS}) WHERE view_count BETWEEN 0 AND 50000000000 GROUP BY ALL
"""
