"""DuckDB SQL equivalent of the ``medallion`` plan."""

from chartlake.plans.bronze_sql import CONVERTED_ROWS
from chartlake.plans.gate_sql import MEASURES, PASSES_DATA_CHECKS
from chartlake.plans.gold_sql import build_all_tables_sql

PUBLISHED_REGION_TOTALS = f"""
WITH converted AS ({CONVERTED_ROWS})
SELECT table_name, region, count(*) AS gold_rows, sum(observations)::BIGINT AS observations,
       sum(videos)::BIGINT AS videos, sum(total_views)::BIGINT AS total_views,
       sum(total_likes)::BIGINT AS total_likes, sum(total_comments)::BIGINT AS total_comments
FROM ({build_all_tables_sql("FROM converted")})
WHERE (SELECT {PASSES_DATA_CHECKS} FROM (SELECT {MEASURES} FROM converted))
GROUP BY table_name, region
"""
