"""Expressions that select one value per group and allow partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest weight, breaking ties by smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(weight_col), value_col))
    )[value_col]


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct sort key that orders by the given columns, with nulls last."""
    return F.struct(
        *(
            field
            for name in columns
            for field in (F.isnull(name).alias(f"no_{name}"), name)
        )
    )
