"""Jobs that inspect a lake's catalog and run SQL against its registered tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from chartlake import schemas
from chartlake.functions.quoting import quote_name
from chartlake.operators.gold import TABLES
from chartlake.operators.joins import union_all
from chartlake.plans.gold import publish, register_current_tables
from chartlake.plans.silver import unified_view
from chartlake.sources.lake import Lake
from chartlake.sources.rows import create_literal_df
from chartlake.sources.scratch import materialise

SILVER_RELATIONS = (*schemas.SILVER_TABLES.values(), schemas.UNIFIED_VIEW)
_LAYERS = dict.fromkeys(SILVER_RELATIONS, "silver") | {
    table.name: "gold" for table in TABLES
}
_DESCRIPTION_SCHEMA = schemas.struct(
    relation_name=StringType(),
    column_name=StringType(),
    column_no=IntegerType(),
    data_type=StringType(),
)
_AVAILABILITY_SCHEMA = schemas.struct(
    relation_name=StringType(),
    layer=StringType(),
    available=BooleanType(),
    row_count=LongType(),
)


def describe(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Register the Silver tables and unified view, and list their columns from the catalog."""
    lake = lake or Lake.open(spark)
    unified_view(spark, data_dir, lake)
    columns = [
        (relation, name, position, data_type)
        for relation in SILVER_RELATIONS
        for position, (name, data_type) in enumerate(lake.columns(relation), start=1)
    ]
    return create_literal_df(spark, columns, _DESCRIPTION_SCHEMA)


def availability(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Report which expected Silver and Gold relations exist in the catalog, with row counts."""
    _register_stored_tables(lake, data_dir)
    if lake.database.lower() not in lake.databases():
        raise LookupError(f"The catalog does not list the database {lake.database}")
    registered = lake.relations()
    missing_rows = [
        (name, layer, False, None)
        for name, layer in _LAYERS.items()
        if name not in registered
    ]
    count_dfs = [
        lake.table(name)
        .agg(F.lit(name), F.lit(layer), F.lit(True), F.count("*"))
        .toDF(*_AVAILABILITY_SCHEMA.names)
        for name, layer in _LAYERS.items()
        if name in registered
    ]
    return union_all(
        [*count_dfs, create_literal_df(spark, missing_rows, _AVAILABILITY_SCHEMA)]
    )


def build_and_confirm(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build Gold and report the expected relations' availability before and after the build."""
    lake = lake or Lake.open(spark)
    before_df = materialise(availability(spark, data_dir, lake))
    publish(lake, lake.table(schemas.UNIFIED_VIEW))
    stages = {"before": before_df, "after": availability(spark, data_dir, lake)}
    return union_all(
        df.select(F.lit(name).alias("stage"), "*") for name, df in stages.items()
    )


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, lake: Lake | None = None
) -> DataFrame:
    """Run a SQL statement against the Silver tables, the unified view or stored Gold tables."""
    lake = lake or Lake.open(spark)
    _register_stored_tables(lake, data_dir)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote_name(lake.database))
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _register_stored_tables(lake: Lake, data_dir: str) -> None:
    """Register Silver and any stored Gold tables.

    Without a metastore, catalog entries do not persist across sessions.
    """
    unified_view(lake.spark, data_dir, lake)
    register_current_tables(lake)
