"""Schema unification, cleaning and deduplication for Silver.

A Silver row is one observation: one video reported by one source on one region's chart. A repeated
video is usually a later observation, so rows are removed only when explicitly requested.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.quoting import quote_text
from chartlake.functions.text import empty_to_null, get_matching_labels, strip_to_null
from chartlake.operators.joins import union_all

_TEXT_COLUMNS = ("video_id", "title", "channel_title", "duration", "region")

# Sort order for selecting the latest observation; each column breaks ties in the preceding ones.
_RECENCY_ORDER = (
    "trending_date",
    "loaded_at",
    "view_count",
    "like_count",
    "category_id",
    "title",
    "channel_title",
    "source_format",
)


def unify(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources under the unified schema, tagging each row with its ``source_format``."""
    return union_all(
        df.selectExpr(*unified_columns(source, df.columns))
        for source, df in sources.items()
    )


def unified_columns(source: str, source_cols: Iterable[str]) -> list[str]:
    """Return the SQL expressions that conform a source's columns to the unified schema.

    Missing columns and values that cannot be cast to the unified type become null.
    """
    column_exprs = {name: name for name in source_cols} | {
        "source_format": quote_text(source)
    }
    return [
        f"TRY_CAST({column_exprs.get(name, 'NULL')} AS {field.dataType.simpleString()}) AS {name}"
        for name, field in zip(schemas.UNIFIED.names, schemas.UNIFIED, strict=True)
    ]


def with_null_for_empty_region(df: DataFrame) -> DataFrame:
    """Replace empty regions with null, the convention in all regional reports."""
    return df.withColumn("region", empty_to_null("region"))


def has_plausible_views() -> Column:
    """Return a predicate matching non-null view counts within the plausible range."""
    return F.col("view_count").between(0, schemas.MAX_PLAUSIBLE_VIEWS)


def clean(silver: DataFrame) -> DataFrame:
    """Trim text columns, convert blanks to null and uppercase the region.

    Numeric columns are left unchanged; the quality gate validates them.
    """
    trimmed_df = silver.withColumns(
        {name: strip_to_null(name) for name in _TEXT_COLUMNS}
    )
    return trimmed_df.withColumn("region", F.upper("region"))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def observation_count(df: DataFrame) -> Column:
    """Return an aggregate that counts observations, summing ``copies`` for deduplicated input."""
    return (
        F.coalesce(F.sum("copies"), F.lit(0))
        if "copies" in df.columns
        else F.count("*")
    )


def get_latest_observations(dated_silver: DataFrame) -> DataFrame:
    """Return the latest row per video and region, with the group's row count in ``observations``.

    Taking the max of a struct instead of ranking in a window allows partial aggregation: each
    task reduces a hot key to one row before the shuffle.
    """
    latest_df = (
        dated_silver.filter(F.col("video_id").isNotNull())
        .groupBy("video_id", "region")
        .agg(
            F.max(F.struct(*_RECENCY_ORDER)).alias("latest"),
            F.count("*").alias("observations"),
        )
    )
    return latest_df.select("*", "latest.*").select(
        *schemas.DATED.names, "observations"
    )


def suspect_rules() -> dict[str, Column]:
    """Return the predicates that flag suspect observations, keyed by name in reporting order."""
    return {
        "null_video_id": F.isnull("video_id"),
        "null_title": F.isnull("title"),
        "null_region": F.isnull("region"),
        "negative_views": F.col("view_count") < 0,
        "extreme_views": F.col("view_count") > schemas.MAX_PLAUSIBLE_VIEWS,
    }


def suspect_rows(silver: DataFrame) -> DataFrame:
    """Return rows with a null critical column or out-of-range view count, adding ``reasons``."""
    rules = suspect_rules()
    is_suspect = reduce(or_, rules.values())
    return silver.filter(is_suspect).withColumn(
        "reasons", F.array_join(get_matching_labels(rules), ",")
    )
