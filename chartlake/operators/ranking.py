"""Row ranking that avoids shuffling an unbounded dataset into a single partition.

Every function expects a sort order without ties, so that ranks are deterministic.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.sources.scratch import materialise

# monotonically_increasing_id holds the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def first_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked in ``place``. Each task emits only its local top N."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), *df.columns)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their rank within the group in ``place``.

    Spark also applies the limit before the shuffle, which reduces the impact of skewed groups.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [name for name in df.columns if name != group_col]
    return (
        df.withColumn("place", rank)
        .filter(F.col("place") <= limit)
        .select(group_col, F.col("place").cast("long"), *other_cols)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "place"
) -> DataFrame:
    """Sort the rows and add a global 1-based row number as the first column.

    Rows are sorted in parallel and materialized. Each row number is the row's position in its
    partition plus the sizes of all preceding partitions. Only the partition sizes are collected.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.array(*(F.lit(value).cast("long") for value in offsets))[partition_id]
    row_index = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select((offset + row_index).alias(output_col), *df.columns)
