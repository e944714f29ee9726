"""Incremental aggregation of Gold tables without rereading earlier loads.

Each load appends one partial aggregate per affected group, and the table is the merge of those
partials. Sums and maxima merge directly. For distinct counts, the values already counted in each
group are kept as state, and a partial aggregate counts only new values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from chartlake import schemas
from chartlake.operators.gold import MEAN_MEASURE, MEASURE_AGGREGATES, GoldTable
from chartlake.operators.joins import union_all

DISTINCT_VALUE_COLUMNS = ("measure", "value")


def state_schema(table: GoldTable) -> StructType:
    """Return the schema shared by partial aggregates and the values tracked for distinct counts."""
    key_types = {name: schemas.UNIFIED[name].dataType for name in table.keys}
    measure_types = dict.fromkeys([*table.totals, *table.distinct], LongType())
    return schemas.struct(
        **key_types,
        **dict.fromkeys(DISTINCT_VALUE_COLUMNS, StringType()),
        **measure_types,
    )


def extract_values_to_count(table: GoldTable, load_aggregates: DataFrame) -> DataFrame:
    """Unpivot the non-null inputs to each group's distinct counts, without deduplicating."""
    value_cols = [
        F.col(column).cast("string").alias(name)
        for name, column in table.distinct.items()
    ]
    return load_aggregates.unpivot(
        list(table.keys), value_cols, *DISTINCT_VALUE_COLUMNS
    ).filter(F.isnotnull("value"))


def build_partial_aggregates(
    table: GoldTable, load_aggregates: DataFrame, new_values: DataFrame
) -> DataFrame:
    """Build one partial aggregate per group from a load's totals and its new distinct values."""
    increments = [
        (F.col("measure") == name).cast("long").alias(name) for name in table.distinct
    ]
    partial_dfs = [
        load_aggregates.select(*table.keys, *table.totals),
        new_values.select(*table.keys, *increments),
    ]
    return union_all(partial_dfs).groupBy(*table.keys).agg(*merged_measures(table))


def merged_measures(table: GoldTable) -> list[Column]:
    """Return the expressions that merge several partial aggregates into one."""
    return [
        F.expr(_merge_measure_sql(name)).alias(name)
        for name in (*table.totals, *table.distinct)
    ]


def gold_column_expressions(table: GoldTable) -> dict[str, str]:
    """Map each table column to its SQL expression over partial aggregates grouped by key."""
    measure_exprs = {
        column: _merge_measure_sql(measure)
        for column, measure in table.measures.items()
    }
    return {name: measure_exprs.get(name, name) for name in table.schema.names}


def _merge_measure_sql(measure: str) -> str:
    if measure == MEAN_MEASURE:
        return f"try_divide({_merge_measure_sql('views')}, {_merge_measure_sql('rows_with_views')})"
    if measure in MEASURE_AGGREGATES:
        return f"{MEASURE_AGGREGATES[measure].__name__}({measure})"
    return f"coalesce(sum({measure}), 0)"
