"""DuckDB SQL for the expected output of the ``totals`` streams once all input is processed."""

from chartlake.plans.bronze_sql import (
    API_RESPONSES,
    REGION_FROM_PATH,
    extract_json_text,
)
from chartlake.plans.gate_sql import MEASURES, PASSES_DATA_CHECKS
from chartlake.plans.running_sql import RUNNING_CHANNELS

GOLD_CHANNELS = RUNNING_CHANNELS

LOAD_DAY_VERDICTS = f"""
SELECT * EXCLUDE (absent, late_rows), (3 - len(absent))::INT AS sources_found, late_rows,
       {PASSES_DATA_CHECKS} AS quality_passed
FROM (SELECT loaded_at::DATE AS load_date, {MEASURES},
             count(*) FILTER (loaded_at::DATE - trending_date > 1) AS late_rows
      FROM trending_silver_dated GROUP BY load_date)
"""

POLLING_HOURS = f"""
SELECT upper({REGION_FROM_PATH}) AS region, date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS pages, count(*) - count(items) AS failed_pages,
       coalesce(sum(len(items)), 0)::BIGINT AS observations,
       list_unique(flatten(list(list_transform(items, lambda item: {extract_json_text("item", "id")}))))
           ::BIGINT AS unique_videos
FROM ({API_RESPONSES}) GROUP BY ALL
"""
