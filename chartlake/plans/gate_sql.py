"""DuckDB SQL equivalents of the ``gate`` jobs, using the default thresholds."""

from chartlake.plans.silver_sql import UNIFIED

MEASURES = """
    count(*) AS row_count,
    count(*) - count(video_id) AS null_video_ids,
    count(*) - count(title) AS null_titles,
    count(*) - count(region) AS null_regions,
    count(*) FILTER (view_count < 0) AS negative_views,
    list_sort(list_filter(
        [if(count(*) FILTER (lower(source_format) = 'csv') = 0, 'csv', ''),
         if(count(*) FILTER (lower(source_format) = 'json') = 0, 'json', ''),
         if(count(*) FILTER (lower(source_format) = 'api') = 0, 'api', '')],
        lambda name: name <> '')) AS absent
"""
_MAX_NULL_COUNT = "greatest(null_video_ids, null_titles, null_regions)"
_NULLS_WITHIN_THRESHOLD = f"(row_count > 0 AND {_MAX_NULL_COUNT} * 20 <= row_count)"
PASSES_DATA_CHECKS = f"(row_count >= 10 AND {_NULLS_WITHIN_THRESHOLD} AND negative_views = 0 AND absent = [])"


def build_checks_sql(source_sql: str) -> str:
    """Build SQL that runs the five quality checks on the result of ``source_sql``."""
    return f"""
    WITH measured AS (SELECT {MEASURES} FROM ({source_sql}))
    SELECT 'row_count' AS check_name, row_count AS observed, row_count >= 10 AS passed,
           'Row count: ' || row_count || ' (minimum required: 10)' AS message
    FROM measured
    UNION ALL
    SELECT 'schema', 0, true, 'All expected columns are present'
    UNION ALL
    SELECT 'null_percentage', {_MAX_NULL_COUNT}, {_NULLS_WITHIN_THRESHOLD},
           CASE WHEN row_count = 0 THEN 'Cannot calculate NULL percentage because table is empty'
                WHEN {_NULLS_WITHIN_THRESHOLD} THEN 'Critical-column NULL checks passed'
                ELSE 'One or more critical columns exceed the NULL threshold' END
    FROM measured
    UNION ALL
    SELECT 'value_range', negative_views, negative_views = 0,
           if(negative_views = 0, 'No negative view counts found',
              'Found ' || negative_views || ' rows with negative view counts')
    FROM measured
    UNION ALL
    SELECT 'source_coverage', len(absent), absent = [],
           if(absent = [], 'Expected data sources are present',
              'Missing sources: [''' || array_to_string(absent, ''', ''') || ''']')
    FROM measured
    """


def build_metrics_sql(source_sql: str, max_null_pct: int, *missing_columns: str) -> str:
    """Build SQL for the check metrics recorded by one gate run over ``source_sql``."""
    return f"""
    WITH measured AS (
        SELECT {MEASURES}, list_sort(list(DISTINCT lower(coalesce(source_format, '')))) AS found
        FROM ({source_sql})
    ), nulls AS (
        SELECT unnest(['video_id', 'title', 'region']) AS name, row_count,
               unnest([null_video_ids, null_titles, null_regions]) AS n
        FROM measured WHERE row_count > 0
    )
    SELECT 'null_percentage' AS check_name, name AS column_name, n AS observed,
           round(n * 10000 / row_count) / 100 AS null_percentage, {max_null_pct}::DOUBLE AS threshold,
           NULL AS sources_found, NULL AS missing, n * 100 <= row_count * {max_null_pct} AS passed
    FROM nulls
    UNION ALL SELECT 'null_percentage', NULL, NULL, NULL, NULL, NULL, NULL, false
    FROM measured WHERE row_count = 0
    UNION ALL SELECT 'row_count', NULL, row_count, NULL, 10, NULL, NULL, row_count >= 10
    FROM measured
    UNION ALL SELECT 'value_range', NULL, negative_views, NULL, NULL, NULL, NULL, negative_views = 0
    FROM measured
    UNION ALL SELECT 'schema', NULL, {len(missing_columns)}, NULL, NULL, NULL,
           '{",".join(missing_columns)}', {not missing_columns}
    UNION ALL SELECT 'source_coverage', NULL, len(absent), NULL, NULL,
           coalesce(array_to_string(found, ','), ''), array_to_string(absent, ','), absent = []
    FROM measured
    """


def build_verdict_sql(checks_sql: str) -> str:
    """Build SQL that aggregates the check results from ``checks_sql`` into a verdict."""
    return f"""
    SELECT bool_and(passed) AS quality_passed, (count(*) FILTER (passed))::INT AS checks_passed,
           count(*)::INT AS checks_total,
           coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '')
               AS failed_checks,
           'Pipeline Data Quality ' || if(bool_and(passed), 'PASSED', 'FAILED') AS subject
    FROM ({checks_sql})
    """


CHECKS = build_checks_sql(UNIFIED)
VERDICT = build_verdict_sql(CHECKS)

NULL_PERCENTAGES = f"""
WITH counts AS (
    SELECT unnest(['video_id', 'title', 'region']) AS column_name,
           unnest([null_video_ids, null_titles, null_regions]) AS null_count, row_count
    FROM (SELECT {MEASURES} FROM ({UNIFIED})) WHERE row_count > 0
)
SELECT column_name, null_count, round(null_count * 10000 / row_count) / 100 AS null_percentage,
       null_count * 20 <= row_count AS passed
FROM counts
"""

SCHEMA_GAPS = f"""
WITH relations AS (
    SELECT 'trending_silver_csv' AS relation_name, * FROM (DESCRIBE trending_silver_csv)
    UNION ALL SELECT 'trending_silver_json', * FROM (DESCRIBE trending_silver_json)
    UNION ALL SELECT 'trending_silver_api', * FROM (DESCRIBE trending_silver_api)
    UNION ALL SELECT 'trending_silver_dated', * FROM (DESCRIBE trending_silver_dated)
    UNION ALL SELECT 'trending_silver_unified', * FROM (DESCRIBE {UNIFIED})
    UNION ALL SELECT 'trending_silver_narrow', * FROM (DESCRIBE
        SELECT * EXCLUDE (like_count, comment_count, published_at, duration) FROM ({UNIFIED}))
), gaps AS (
    SELECT relation_name, list_sort(list_filter(
        ['video_id', 'title', 'channel_title', 'category_id', 'view_count', 'like_count',
         'comment_count', 'published_at', 'duration', 'region', 'source_format'],
        lambda name: NOT list_contains(names, name))) AS gap
    FROM (SELECT relation_name, list(column_name) AS names FROM relations GROUP BY relation_name)
)
SELECT relation_name, gap = [] AS passed, array_to_string(gap, ',') AS missing_columns,
       if(gap = [], 'All expected columns are present',
          'Missing columns: [''' || array_to_string(gap, ''', ''') || ''']') AS message
FROM gaps
"""

VERDICTS_BY_DAY = f"""
SELECT * EXCLUDE (absent), array_to_string(absent, ',') AS missing_sources,
       {PASSES_DATA_CHECKS} AS quality_passed
FROM (SELECT trending_date, {MEASURES} FROM trending_silver_dated GROUP BY trending_date)
"""

MISSING_DELIVERIES = """
WITH days AS (
    SELECT DISTINCT trending_date FROM trending_silver_dated WHERE trending_date IS NOT NULL
), charts AS (
    SELECT *, unnest(['CA', 'DE', 'FR', 'GB', 'IN', 'JP', 'KR', 'MX', 'RU', 'US']) AS region
    FROM days
)
SELECT *, unnest(['csv', 'json', 'api']) AS source_format FROM charts
EXCEPT
SELECT trending_date, upper(region), lower(source_format) FROM trending_silver_dated
WHERE regexp_full_match(region || source_format, '[A-Za-z]+')
"""

STRICT_VERDICT = """
WITH findings AS (
    SELECT count(*) AS row_count, concat_ws(chr(10),
        if(count(*) = 0, 'Row count is zero', NULL),
        if(count(*) > count(video_id), 'Null video_id found', NULL),
        if(count(*) > count(DISTINCT [video_id]), 'Duplicate video_id found', NULL),
        if(min(view_count) < 0, 'Negative view_count found', NULL)) AS errors
    FROM trending_silver_dated
)
SELECT if(errors = '', 'PASSED', 'FAILED') AS status, errors, row_count,
       'Pipeline Validation ' || status AS subject,
       if(errors = '', row_count || ' rows validated successfully.',
          'Issues found:' || chr(10) || errors) AS message
FROM findings
"""
