"""Build small DataFrames from driver-side data, such as a check result or a catalog listing."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from one plan literal; ``createDataFrame`` would start Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    literal = F.from_json(
        F.lit(json.dumps(records)), ArrayType(schema), {"mode": "FAILFAST"}
    )
    df = spark.range(1, numPartitions=1).select(F.inline(literal))
    # limit(0) lets the optimizer prune joins and unions involving the empty DataFrame.
    return df if records else df.limit(0)
