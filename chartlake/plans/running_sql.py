"""DuckDB SQL equivalents of the ``running`` tables after all dated Silver data is processed."""

from chartlake.plans.gold_sql import build_categories_sql, build_channels_sql
from chartlake.plans.silver_sql import REGIONAL_DATED

_DATED_WITH_NULL_COMMENTS = (
    f"SELECT *, NULL::BIGINT AS comment_count FROM ({REGIONAL_DATED})"
)

RUNNING_CHANNELS = f"SELECT * EXCLUDE (total_comments) FROM ({build_channels_sql(_DATED_WITH_NULL_COMMENTS)})"
RUNNING_CATEGORIES = f"SELECT * EXCLUDE (total_comments) FROM ({build_categories_sql(_DATED_WITH_NULL_COMMENTS)})"
