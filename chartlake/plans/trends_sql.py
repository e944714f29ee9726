"""DuckDB SQL equivalents of the ``trends`` jobs."""

from chartlake.plans.silver_sql import REGIONAL_DATED, UNIFIED

CHART_OBSERVATIONS = f"""
SELECT * FROM ({REGIONAL_DATED}) WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
"""

DAILY_GROWTH = f"""
WITH days AS (
    SELECT video_id, region, trending_date, max(view_count) AS views
    FROM ({CHART_OBSERVATIONS}) WHERE view_count BETWEEN 0 AND 50000000000 GROUP BY ALL
), steps AS (
    SELECT *, lag(trending_date) OVER entry AS previous_date,
           views - lag(views) OVER entry AS views_gained
    FROM days WINDOW entry AS (PARTITION BY video_id, region ORDER BY trending_date)
)
SELECT *, views_gained / (trending_date - previous_date) AS gain_per_day,
       coalesce(views_gained < 0, false) AS went_down
FROM steps
"""

STREAKS = f"""
WITH days AS (
    SELECT video_id, region, trending_date, max(view_count) AS views,
           lag(trending_date) OVER (PARTITION BY video_id, region ORDER BY trending_date)
               IS DISTINCT FROM trending_date - 1 AS starts_run
    FROM ({CHART_OBSERVATIONS}) GROUP BY video_id, region, trending_date
), numbered AS (
    SELECT *, sum(starts_run) OVER (PARTITION BY video_id, region ORDER BY trending_date) AS run
    FROM days
)
SELECT video_id, region, min(trending_date) AS first_date, max(trending_date) AS last_date,
       count(*) AS streak_days, run::BIGINT AS streak_no, max(views) AS peak_views
FROM numbered GROUP BY video_id, region, run
"""

TIME_TO_TREND = f"""
WITH published AS (
    SELECT video_id, published_at::DATE AS published_on FROM ({UNIFIED})
    WHERE published_at IS NOT NULL GROUP BY video_id, published_at
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, published_at DESC) = 1
), waits AS (
    SELECT region, if(debut >= published_on, debut - published_on, NULL) AS days
    FROM (SELECT video_id, region, min(trending_date) AS debut FROM ({CHART_OBSERVATIONS}) GROUP BY ALL)
    LEFT JOIN published USING (video_id)
)
SELECT region, count(*) AS videos, count(days) AS matched_videos,
       count(*) FILTER (days <= 1) AS next_day_videos,
       avg(days) AS avg_wait_days, median(days) AS median_wait_days
FROM waits GROUP BY region
"""

DASHBOARD_CUBE = f"""
SELECT grouping(chart_month, region, category_id)::INT AS rolled_up, chart_month, region,
       category_id, count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos,
       count(DISTINCT channel_title) AS unique_channels, sum(view_count)::BIGINT AS total_views,
       sum(like_count)::BIGINT AS total_likes, avg(view_count) AS avg_views_per_row
FROM (SELECT *, date_trunc('month', trending_date)::DATE AS chart_month FROM ({REGIONAL_DATED}))
GROUP BY CUBE (chart_month, region, category_id) HAVING count(*) > 0
"""

_DURATION_PATTERN = (
    r"^P(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?$"
)

CATEGORY_ENGAGEMENT = f"""
WITH timed AS (
    SELECT *, nullif(('0' || p.d)::BIGINT * 86400 + ('0' || p.h)::BIGINT * 3600
                     + ('0' || p.m)::BIGINT * 60 + ('0' || p.s)::BIGINT, 0) AS seconds
    FROM (SELECT *, regexp_extract(duration, '{_DURATION_PATTERN}', ['d', 'h', 'm', 's']) AS p
          FROM ({UNIFIED}) WHERE view_count BETWEEN 1 AND 50000000000)
)
SELECT category_id, count(*) AS observations,
       sum(like_count) FILTER (like_count >= 0)
           / sum(view_count) FILTER (like_count >= 0) AS like_rate,
       sum(comment_count) FILTER (comment_count >= 0)
           / sum(view_count) FILTER (comment_count >= 0) AS comment_rate,
       count(seconds) AS timed_rows, median(seconds) AS median_seconds
FROM timed GROUP BY category_id
"""

CHANNEL_ALIAS_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT channel_title, video_id, sum(view_count) AS views
    FROM ({UNIFIED}) WHERE channel_title <> '' GROUP BY channel_title, video_id
), links AS (
    SELECT DISTINCT a.channel_title AS origin, b.channel_title AS destination
    FROM named a JOIN named b USING (video_id)
    WHERE regexp_full_match(video_id, '[A-Za-z0-9_-]{{11}}')
), reached(channel_title, other) AS (
    SELECT channel_title, channel_title FROM named
    UNION
    SELECT channel_title, destination FROM reached JOIN links ON other = origin
), titles AS (
    SELECT * FROM (SELECT channel_title, min(other) AS group_title FROM reached GROUP BY ALL)
    JOIN (SELECT channel_title, sum(views) AS views FROM named GROUP BY ALL) USING (channel_title)
)
SELECT channel_title, group_title, count(*) OVER whole AS group_size,
       (sum(views) OVER whole)::BIGINT AS group_views
FROM titles WINDOW whole AS (PARTITION BY group_title)
"""
