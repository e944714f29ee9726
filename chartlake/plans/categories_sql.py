"""DuckDB SQL equivalents of the ``categories`` jobs."""

from chartlake.plans.bronze_sql import (
    HAS_ITEMS,
    REGION_FROM_PATH,
    parse_integer,
    extract_json_text,
)
from chartlake.plans.silver_sql import UNIFIED

INCOMING_LOOKUP = f"""
WITH lists AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.items[*]') AS items
    FROM bronze_category_files WHERE {HAS_ITEMS}
), items AS (
    SELECT file_path, landed_at, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM lists
)
SELECT upper({REGION_FROM_PATH}) AS region,
       {parse_integer(extract_json_text("item", "id"), "INT")} AS category_id,
       {extract_json_text("item", "snippet.title")} AS category_name,
       CASE json_extract(item, '$.snippet.assignable')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS assignable,
       file_path
FROM items
WHERE category_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region, category_id ORDER BY landed_at DESC, file_path DESC, position DESC) = 1
"""

MERGED_LOOKUP = f"""
WITH delivered AS ({INCOMING_LOOKUP}), in_use AS (
    SELECT * FROM category_reference
    QUALIFY row_number() OVER (
        PARTITION BY region, category_id ORDER BY category_name, assignable) = 1
)
SELECT d.region, d.category_id, d.category_name, d.assignable,
       CASE WHEN u.category_id IS NULL THEN 'inserted'
            WHEN u.category_name IS NOT DISTINCT FROM d.category_name
             AND u.assignable IS NOT DISTINCT FROM d.assignable THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM delivered d
LEFT JOIN in_use u ON u.category_id = d.category_id AND u.region IS NOT DISTINCT FROM d.region
UNION ALL
SELECT region, category_id, category_name, assignable, 'kept'
FROM in_use u
ANTI JOIN delivered d ON u.category_id = d.category_id AND u.region IS NOT DISTINCT FROM d.region
"""

OBSERVATIONS_WITH_CATEGORY_NAME = f"""
WITH names AS (
    SELECT category_id, category_name FROM category_reference
    WHERE category_name IS NOT NULL GROUP BY category_id, category_name
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_name) = 1
)
SELECT silver.*, category_name FROM ({UNIFIED}) silver LEFT JOIN names USING (category_id)
"""

UNMATCHED_CATEGORIES = f"""
SELECT region, category_id, count(*) AS observations, count(DISTINCT video_id) AS unique_videos,
       category_id IN (SELECT category_id FROM category_reference) AS listed_elsewhere
FROM ({UNIFIED}) silver ANTI JOIN category_reference USING (region, category_id)
WHERE category_id IS NOT NULL AND region <> ''
GROUP BY region, category_id
"""
