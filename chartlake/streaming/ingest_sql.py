"""DuckDB SQL for the expected output of the ``ingest`` streams once all input is processed."""

from chartlake.plans.bronze_sql import CSV_ROWS

INGESTED_ROWS = CSV_ROWS
DISTINCT_OBSERVATIONS = (
    "SELECT DISTINCT * EXCLUDE (loaded_at) FROM trending_silver_dated"
)
