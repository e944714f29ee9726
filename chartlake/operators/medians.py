"""Exact medians of integer values, computed from a histogram rather than individual rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarise_with_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the median of ``value_col`` per group as ``output_col``, along with ``extra_aggs``.

    ``weight_col`` holds the frequency of each value, so a group's size depends on its number of
    distinct values rather than its original row count. Null values are excluded from the median.
    For an even count, the median is the mean of the two middle values.
    """
    frequency = F.when(F.col(value_col).isNotNull(), F.col(weight_col))
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_twice_so_far": F.sum(frequency).over(cumulative_window) * 2,
            "_total": F.sum(frequency).over(full_window),
        }
    )
    lower = F.min(F.when(F.col("_twice_so_far") >= F.col("_total"), F.col(value_col)))
    upper = F.min(F.when(F.col("_twice_so_far") > F.col("_total"), F.col(value_col)))
    return cumulative.groupBy(*keys).agg(
        *extra_aggs, ((lower + upper) / 2).alias(output_col)
    )
