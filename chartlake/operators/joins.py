"""Join and union helpers that handle null keys and data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chartlake.sources.scratch import materialise

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 50_000
_BYTES_PER_FIELD = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left or full join, returning each join key column once."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join distinct rows to ``groups``, whose ``count_col`` holds the row count for each key.

    Groups larger than ``rows_per_task`` are salted into buckets of about that size, and the
    group's row is replicated for each bucket. Other groups are not replicated.
    """
    num_buckets = F.ceil(F.col(count_col) / rows_per_task)
    skewed_keys = materialize_lookup(
        groups.filter(num_buckets > 1).select(*keys, num_buckets.alias("_parts"))
    )
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("_parts", F.lit(1)))
    salted = join_on(df, skewed_keys, keys, "left").select(
        *df.columns, salt.alias("_part")
    )
    replicated = groups.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_on(salted, replicated, [*keys, "_part"], "inner").drop("_part")


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``, using null-safe equality.

    A single aggregation replaces the anti join and extra shuffle that ``subtract`` needs, and
    combines heavily duplicated rows map-side, before the shuffle.
    """
    flagged = incoming.select("*", F.lit(False).alias("_seen")).union(
        existing.select(*incoming.columns, F.lit(True))
    )
    deduplicated = flagged.groupBy(*incoming.columns).agg(
        F.bool_or("_seen").alias("_seen")
    )
    return deduplicated.filter(~F.col("_seen")).drop("_seen")


def prefilter_by_hash(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep ``existing`` rows whose hash matches an ``incoming`` row, including rare collisions.

    If the hashes are small enough to broadcast, non-matching rows are never shuffled.
    """
    row_hash = F.xxhash64(*incoming.columns)
    hashes = materialize_lookup(incoming.select(row_hash.alias("_hash")).distinct())
    return existing.join(hashes, row_hash == F.col("_hash"), "left_semi")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if it is within the size limit.

    Broadcasting avoids shuffling the large side. A larger lookup falls back to a shuffle join,
    where materializing gives it its own exchange. Adaptive query execution needs that exchange to
    split a skewed key across tasks.
    """
    return broadcast_if_small(materialise(df))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits within ``max_bytes``."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast limit."""
    non_numeric_cols = [
        f.name for f in df.schema if not isinstance(f.dataType, NumericType)
    ]
    row_bytes = sum(
        (
            F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
            for name in non_numeric_cols
        ),
        F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long"),
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return estimated_bytes <= max_bytes
