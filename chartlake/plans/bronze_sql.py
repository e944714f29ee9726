"""DuckDB SQL equivalents of the ``bronze`` jobs.

DuckDB's JSON parser accepts ``NaN`` and trailing commas, and keeps the first value of a duplicate
key. The tests cover those cases against Python's parser instead.
"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_RECORD_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 11)
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)"
)
_JSON_NUMERIC_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"

REGION_FROM_PATH = "nullif(regexp_extract(file_path, '(?:^|/)region=([^/]*)/', 1), '')"
HAS_ITEMS = "coalesce(json_type(try_cast(body AS JSON), '$.items') = 'ARRAY', false)"
IS_OBJECT = "coalesce(json_type(try_cast(line_text AS JSON)) = 'OBJECT', false)"
IS_RECORD = f"regexp_full_match(record_text, '{_CSV_RECORD_PATTERN}')"


def extract_json_text(json_expr: str, path: str) -> str:
    """Build SQL that extracts the JSON string or number at ``path`` as trimmed text."""
    return f"""CASE WHEN json_type({json_expr}, '$.{path}') IN ('VARCHAR', {_JSON_NUMERIC_TYPES})
        THEN nullif(trim(json_extract_string({json_expr}, '$.{path}'), ' '), '') END"""


def parse_integer(expr: str, data_type: str) -> str:
    """Build SQL that casts an optionally signed integer string, returning NULL if invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {data_type}), NULL)"


def _unquote_csv_field(name: str) -> str:
    unquoted = (
        f"""if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name})"""
    )
    return f"nullif(trim({unquoted}, ' '), '')"


_TYPED_COLUMNS = f"""
    video_id, title, channel_title,
    {parse_integer("category_id", "INT")} AS category_id,
    {parse_integer("view_count", "BIGINT")} AS view_count,
    {parse_integer("like_count", "BIGINT")} AS like_count,
    {parse_integer("comment_count", "BIGINT")} AS comment_count,
    if(regexp_full_match(published_at, '{_TIMESTAMP_PATTERN}'),
       try_cast(upper(published_at) AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL) AS published_at,
    duration, upper(region) AS region, source_format
"""

CSV_ROWS_WITH_LINEAGE = rf"""
WITH split AS (
    SELECT *, regexp_extract(record_text, '^{_CSV_RECORD_PATTERN}$', ['id', 'day', 'title', 'channel',
        'category', 'published', 'tags', 'views', 'likes', 'comments', 'description']) AS f
    FROM bronze_csv_records WHERE record_no <> 1 AND {IS_RECORD}
), texts AS (
    SELECT {_unquote_csv_field("id")} AS video_id, {_unquote_csv_field("title")} AS title,
           {_unquote_csv_field("channel")} AS channel_title, {_unquote_csv_field("category")} AS category_id,
           {_unquote_csv_field("views")} AS view_count, {_unquote_csv_field("likes")} AS like_count,
           {_unquote_csv_field("comments")} AS comment_count, {_unquote_csv_field("published")} AS published_at,
           NULL::VARCHAR AS duration, {REGION_FROM_PATH} AS region, 'csv' AS source_format,
           {_unquote_csv_field("day")} AS day, file_path, record_no, landed_at
    FROM split
)
SELECT {_TYPED_COLUMNS},
       if(regexp_full_match(day, '\d\d\.\d\d\.\d\d'),
          try_strptime('20' || day, '%Y.%d.%m')::DATE, NULL) AS trending_date,
       file_path, record_no, landed_at
FROM texts
"""

CSV_ROWS = (
    f"SELECT * EXCLUDE (file_path, record_no, landed_at) FROM ({CSV_ROWS_WITH_LINEAGE})"
)

JSON_ROWS = rf"""
WITH texts AS (
    SELECT {extract_json_text("line", "video_id")} AS video_id,
           {extract_json_text("line", "title")} AS title,
           {extract_json_text("line", "channel_title")} AS channel_title,
           {extract_json_text("line", "category_id")} AS category_id,
           {extract_json_text("line", "view_count")} AS view_count,
           {extract_json_text("line", "like_count")} AS like_count,
           {extract_json_text("line", "comment_count")} AS comment_count,
           {extract_json_text("line", "published_at")} AS published_at,
           {extract_json_text("line", "duration")} AS duration,
           {extract_json_text("line", "region")} AS region,
           {extract_json_text("line", "trending_date")} AS day, 'json' AS source_format
    FROM (SELECT try_cast(line_text AS JSON) AS line FROM bronze_json_lines WHERE {IS_OBJECT})
)
SELECT {_TYPED_COLUMNS},
       if(regexp_full_match(day, '\d{{4}}-\d\d-\d\d'), try_cast(day AS DATE), NULL) AS trending_date
FROM texts
"""

API_RESPONSES = f"""
SELECT *, CASE WHEN {HAS_ITEMS} THEN list_filter(
    json_extract(try_cast(body AS JSON), '$.items[*]'), lambda item: json_type(item) = 'OBJECT'
) END AS items
FROM bronze_api_pages
"""

API_ROWS = f"""
WITH texts AS (
    SELECT {extract_json_text("item", "id")} AS video_id,
           {extract_json_text("item", "snippet.title")} AS title,
           {extract_json_text("item", "snippet.channelTitle")} AS channel_title,
           {extract_json_text("item", "snippet.categoryId")} AS category_id,
           {extract_json_text("item", "statistics.viewCount")} AS view_count,
           {extract_json_text("item", "statistics.likeCount")} AS like_count,
           {extract_json_text("item", "statistics.commentCount")} AS comment_count,
           {extract_json_text("item", "snippet.publishedAt")} AS published_at,
           {extract_json_text("item", "contentDetails.duration")} AS duration,
           {REGION_FROM_PATH} AS region, 'api' AS source_format, fetched_at
    FROM (SELECT file_path, fetched_at, unnest(items) AS item FROM ({API_RESPONSES}))
)
SELECT {_TYPED_COLUMNS}, fetched_at::DATE AS trending_date FROM texts
"""

CONVERTED_ROWS = f"({CSV_ROWS}) UNION ALL ({JSON_ROWS}) UNION ALL ({API_ROWS})"

INVENTORY = f"""
SELECT dataset, {REGION_FROM_PATH} AS region, count(DISTINCT file_path) AS files, count(*) AS pieces,
       sum(strlen(text))::BIGINT AS text_bytes, max(landed_at) AS last_landed_at
FROM (SELECT 'csv' AS dataset, file_path, record_text AS text, landed_at FROM bronze_csv_records
      UNION ALL SELECT 'json', file_path, line_text, landed_at FROM bronze_json_lines
      UNION ALL SELECT 'api', file_path, body, landed_at FROM bronze_api_pages
      UNION ALL SELECT 'category', file_path, body, landed_at FROM bronze_category_files)
GROUP BY ALL
"""

REJECT_AUDIT = f"""
SELECT 'csv' AS dataset, file_path, count(*) FILTER (record_no <> 1) AS pieces,
       count(*) FILTER (record_no <> 1 AND NOT {IS_RECORD}) AS rejected,
       count(*) FILTER (record_no <> 1 AND {IS_RECORD}) AS silver_rows
FROM bronze_csv_records GROUP BY file_path
UNION ALL
SELECT 'json', file_path, count(*), count(*) FILTER (NOT {IS_OBJECT}), count(*) FILTER ({IS_OBJECT})
FROM bronze_json_lines GROUP BY file_path
UNION ALL
SELECT 'api', file_path, count(*), count(*) - count(items), coalesce(sum(len(items)), 0)::BIGINT
FROM ({API_RESPONSES}) GROUP BY file_path
"""

SCHEMA_DRIFT = f"""
WITH entries AS (
    SELECT file_path, landed_at, entry.key AS key_name, entry.type AS kind
    FROM bronze_json_lines, json_each(if({IS_OBJECT}, line_text, '{{}}')) AS entry
    QUALIFY row_number() OVER (
        PARTITION BY file_path, line_no, entry.key ORDER BY entry.id DESC) = 1
)
SELECT key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ({_JSON_NUMERIC_TYPES}) THEN 'number'
            ELSE lower(kind) END AS value_kind,
       count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       key_name IN ('video_id', 'title', 'channel_title', 'category_id', 'view_count', 'like_count',
                    'comment_count', 'published_at', 'duration', 'region', 'trending_date')
           AS expected
FROM entries GROUP BY key_name, value_kind
"""
