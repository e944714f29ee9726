"""Upserts of newly converted observations into dated Silver."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.joins import materialize_lookup

MERGE_KEY = ["video_id", "region", "trending_date", "source_format"]
INCOMPLETE_KEY = "incomplete merge key"
_VALUE_COLUMNS = [
    name for name in schemas.DATED.names if name not in (*MERGE_KEY, "loaded_at")
]


def reject_incomplete_keys(converted_df: DataFrame) -> DataFrame:
    """Mark rows with a null merge key column as rejected, preserving any existing ``reason``."""
    has_null_key = reduce(or_, map(F.isnull, MERGE_KEY))
    return converted_df.withColumn(
        "reason", F.coalesce("reason", F.when(has_null_key, INCOMPLETE_KEY))
    )


def get_latest_changes(valid_df: DataFrame) -> DataFrame:
    """Return the most recently landed row for each merge key, in the dated Silver schema."""
    version = F.struct(
        F.col("landed_at").alias("loaded_at"), "file_path", "piece_no", *_VALUE_COLUMNS
    )
    return (
        valid_df.groupBy(*MERGE_KEY)
        .agg(F.max(version).alias("latest"))
        .select(*MERGE_KEY, "latest.*")
        .select(*schemas.DATED.names)
    )


def get_effective_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop changes older than a matching target row; label the rest ``inserted`` or ``updated``."""
    target_loaded_at = F.col("stored_at")
    latest_load_times = target.groupBy(*MERGE_KEY).agg(
        F.max("loaded_at").alias("stored_at")
    )
    outcome = F.when(target_loaded_at.isNull(), "inserted").otherwise("updated")
    return (
        changes.join(latest_load_times, MERGE_KEY, "left")
        .filter(target_loaded_at.isNull() | (target_loaded_at <= F.col("loaded_at")))
        .select(*schemas.DATED.names, outcome.alias("outcome"))
    )


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the effective changes, replacing all target rows with a matching merge key.

    Unmatched target rows are retained, including duplicates, with ``outcome`` set to ``kept``.
    """
    unchanged_df = target.join(
        materialize_lookup(changes.select(*MERGE_KEY)), MERGE_KEY, "left_anti"
    )
    return mark_unchanged(unchanged_df).select(*changes.columns).unionByName(changes)


def mark_unchanged(df: DataFrame) -> DataFrame:
    """Mark target rows as unchanged by the merge."""
    return df.withColumn("outcome", F.lit("kept"))
