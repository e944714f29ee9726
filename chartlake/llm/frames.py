"""DataFrame helpers shared by several operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import broadcast_if_small, fits_broadcast, join_on
from chartlake.sources.scratch import as_table

# A key is hot above PART_ROWS rows. The threshold is raised as needed to stay under MAX_HOT_KEYS.
PART_ROWS, MAX_HOT_KEYS = 10_000, 100_000

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name not already in ``rows``, compared case-insensitively."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join with no hot keys, and broadcast it if it is small enough."""
    return broadcast_if_small(as_table(rows))


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_by: Column | str,
    size: str | None = None,
    how: str = "inner",
    join: Join = DataFrame.join,
) -> DataFrame:
    """Join skewed rows to a materialized lookup table: broadcast if it fits, otherwise salt.

    ``size`` names the lookup column holding the row count per key. Without it, salting needs an
    extra pass over ``rows`` to compute the counts.
    """
    if fits_broadcast(lookup_df):
        return join(rows, F.broadcast(lookup_df), keys, how)
    counts = (
        lookup_df.select(*keys, size) if size else as_table(rows.groupBy(*keys).count())
    )
    return join_salted(rows, lookup_df, counts, salt_by, how, join)


def join_salted(
    rows: DataFrame,
    right_df: DataFrame,
    counts: DataFrame,
    salt_by: Column | str,
    how: str = "inner",
    join: Join = DataFrame.join,
) -> DataFrame:
    """Run a salted inner or left join that spreads each hot key across multiple tasks.

    ``counts`` holds the key columns followed by each key's row count in ``rows``. The salt is a
    hash of ``salt_by``, so it is deterministic across task retries. Matching rows of ``right_df``
    are replicated once per salt value. Pass ``join_on`` as ``join`` for a null-safe join.
    """
    *keys, size = counts.columns
    rows_per_salt = max(
        (counts.agg(F.sum(size)).first()[0] or 0) / MAX_HOT_KEYS, PART_ROWS
    )
    key_hash = F.xxhash64(*keys)
    salt_count = F.ceil(F.max(size) / rows_per_salt).alias("_parts")
    hot_keys = (
        counts.filter(F.col(size) > rows_per_salt)
        .groupBy(key_hash.alias("_hot"))
        .agg(salt_count)
    )
    # Safe to broadcast: two numeric columns and fewer than ``MAX_HOT_KEYS`` rows.
    hot_keys = F.broadcast(hot_keys)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys, key_hash == F.col("_hot"), "left")
        return joined_df.withColumn("_part", salt).drop("_hot", "_parts")

    n_salts = F.coalesce("_parts", F.lit(1))
    salted_df = with_salt(rows, F.pmod(F.xxhash64(salt_by), n_salts))
    replicated_df = with_salt(right_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join(salted_df, replicated_df, [*keys, "_part"], how).drop("_part")


def with_offsets(
    materialized_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    size: str,
    n_rows: int,
) -> DataFrame:
    """Add ``offset``, each group's exclusive running sum of ``size`` in ``order_cols`` hash order.

    The sum is computed within hash buckets and then over the bucket totals, so no window partition
    holds much more than the square root of ``n_rows``, even if all rows are in one group.
    """
    order_hash = F.xxhash64(*order_cols)
    bucketed_df = materialized_df.withColumn(
        "_bucket", F.pmod(order_hash, _n_buckets(n_rows))
    )

    def exclusive_cumsum(column: str, window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(running_window) - F.col(column)

    totals_df = bucketed_df.groupBy(*group_cols, "_bucket").agg(
        F.sum(size).alias("_total")
    )
    bucket_start = exclusive_cumsum(
        "_total", Window.partitionBy(*group_cols).orderBy("_bucket")
    )
    starts_df = materialize_lookup(
        totals_df.select(*group_cols, "_bucket", bucket_start.alias("_start"))
    )
    local_offset = exclusive_cumsum(
        size,
        Window.partitionBy(*group_cols, "_bucket").orderBy(order_hash, *order_cols),
    )
    joined_df = join_on(bucketed_df, starts_df, [*group_cols, "_bucket"], "inner")
    return joined_df.select(
        *materialized_df.columns, (F.col("_start") + local_offset).alias("offset")
    )


def estimate_relative_offset(order_cols: Sequence[str], n_rows: int) -> Column:
    """Estimate a row's ``with_offsets`` position within its group, as a fraction from 0 to 1.

    The estimate needs no other rows and is non-decreasing in the actual offset.
    """
    return F.pmod(F.xxhash64(*order_cols), _n_buckets(n_rows)) / _n_buckets(n_rows)


def _n_buckets(n_rows: int) -> Column:
    return F.lit(int(n_rows**0.5) + 1)
