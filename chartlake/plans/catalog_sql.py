"""DuckDB SQL equivalents of the ``catalog`` jobs."""

from chartlake.plans.gold_sql import TABLE_TOTALS
from chartlake.plans.silver_sql import UNIFIED

DESCRIPTION = f"""
WITH described AS (
    SELECT 'trending_silver_csv' AS relation_name, *, row_number() OVER () AS position
    FROM (DESCRIBE trending_silver_csv)
    UNION ALL
    SELECT 'trending_silver_json', *, row_number() OVER () FROM (DESCRIBE trending_silver_json)
    UNION ALL
    SELECT 'trending_silver_api', *, row_number() OVER () FROM (DESCRIBE trending_silver_api)
    UNION ALL
    SELECT 'trending_silver_unified', *, row_number() OVER () FROM (DESCRIBE {UNIFIED})
)
SELECT relation_name, column_name, position::INT AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type
FROM described
"""

AVAILABILITY_BY_STAGE = f"""
WITH sizes AS (
    SELECT table_name AS relation_name, 'gold' AS layer, row_count AS size FROM ({TABLE_TOTALS})
    UNION ALL SELECT 'trending_silver_csv', 'silver', count(*) FROM trending_silver_csv
    UNION ALL SELECT 'trending_silver_json', 'silver', count(*) FROM trending_silver_json
    UNION ALL SELECT 'trending_silver_api', 'silver', count(*) FROM trending_silver_api
    UNION ALL SELECT 'trending_silver_unified', 'silver', count(*) FROM ({UNIFIED})
)
SELECT stage, relation_name, layer, stage = 'after' OR layer = 'silver' AS available,
       if(available, size, NULL) AS row_count
FROM (SELECT unnest(['before', 'after']) AS stage, * FROM sizes)
"""
