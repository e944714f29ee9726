"""Write, discover, append to and upsert into dated Silver's ``year=/month=/day=`` partitions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.dates import DATE_PARTITION_COLUMNS
from chartlake.operators import conversion, inspection, upsert
from chartlake.sources import stores
from chartlake.sources.conversions import ConversionStore
from chartlake.sources.dataset import BASE_LOAD_ID, LOAD_COLUMN, NULL_PARTITION
from chartlake.sources.inputs import read_dated, read_for_parsing
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import as_table

EXTERNAL_TABLE = "trending_silver"
UPSERT_LOAD = "upsert"


def store_by_day(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite dated Silver with the input table and return control totals per partition."""
    lake = lake or Lake.open(spark)
    input_df = read_dated(spark, data_dir)
    dataset = stores.dated_silver(lake).target
    if dataset.has_files() and Lake.at(spark, data_dir).root == lake.root:
        raise ValueError("The lake's dated Silver cannot be replaced by itself")
    dataset.replace(input_df.withColumn(LOAD_COLUMN, F.lit(BASE_LOAD_ID)))
    return inspection.control_totals(dataset.read(), *DATE_PARTITION_COLUMNS)


def discover_partitions(
    lake: Lake, table: str = EXTERNAL_TABLE, days_dir: str | None = None
) -> DataFrame:
    """Register and return an external table's date partitions that are not yet in the catalog.

    If the table does not exist, it is created over ``days_dir``, which defaults to the lake's
    dated Silver. No data files are modified.
    """
    if table not in lake.relations():
        dataset = stores.dated_silver(lake).target
        lake.declare_table(table, replace(dataset, path=days_dir or dataset.path))
    registered_df = lake.partitions(table)
    lake.discover_partitions(table)
    discovered_df = lake.partitions(table).join(registered_df, "partition", "left_anti")
    partition_spec = F.str_to_map("partition", F.lit("/"), F.lit("="))
    dataset = discovered_df.select(
        *(partition_spec[name].alias(name) for name in DATE_PARTITION_COLUMNS)
    )
    return dataset.replace(NULL_PARTITION, None)


def append_batch(lake: Lake, rows: DataFrame, load_id: str) -> DataFrame:
    """Append observations to dated Silver and return daily row counts before and after the load.

    Existing files are not rewritten, and retries with the same ``load_id`` are idempotent.
    """
    journal = stores.dated_silver(lake)
    journal.add_load(rows, load_id)
    before = F.count_if(~F.col(LOAD_COLUMN).eqNullSafe(load_id))
    after = F.count("*")
    outcome = (
        F.when(before == 0, "new")
        .when(before == after, "untouched")
        .otherwise("backfilled")
    )
    return (
        journal.read()
        .groupBy("trending_date")
        .agg(
            before.alias("rows_before"),
            after.alias("rows_after"),
            F.sum("view_count").alias("total_views"),
            outcome.alias("outcome"),
        )
    )


def backfill(spark: SparkSession, data_dir: str, lake: Lake, load_id: str) -> DataFrame:
    """Append new and late-arriving observations, writing only to the affected partitions."""
    return append_batch(lake, read_dated(spark, data_dir), load_id)


def get_upsert_staging_store(lake: Lake) -> ConversionStore:
    """Return the staging store holding the latest upsert's valid and rejected records."""
    return ConversionStore(lake.dataset("converted/upsert", schemas.CONVERSION))


def upsert_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert landed CSV observations into dated Silver.

    The merge reads and rewrites only the affected date partitions. Malformed records and rows
    with an incomplete key are quarantined. If the lake has no dated Silver yet, it is initialised
    from the input table. Returns every stored row with its ``outcome``.
    """
    lake = lake or Lake.open(spark)
    journal = stores.dated_silver(lake)
    staging_store = get_upsert_staging_store(lake)
    journal.recover()
    if not (dataset := journal.target).has_files():
        dataset.replace(
            read_dated(spark, data_dir).withColumn(LOAD_COLUMN, F.lit(BASE_LOAD_ID))
        )
    converted_df = conversion.convert_csv(read_for_parsing(spark, data_dir, "csv"))
    staging_store.replace(upsert.reject_incomplete_keys(converted_df))

    changes_df = staging_store.silver.read()
    partition_filter = dataset.in_partitions_of(changes_df)
    target_df = dataset.read().filter(partition_filter)
    effective_df = as_table(
        upsert.get_effective_changes(target_df, upsert.get_latest_changes(changes_df))
    )
    merged_df = upsert.apply_changes(
        target_df, effective_df.withColumn(LOAD_COLUMN, F.lit(UPSERT_LOAD))
    )
    outcomes_df = journal.apply(merged_df)
    unchanged_df = upsert.mark_unchanged(dataset.read().filter(~partition_filter))
    return (
        unchanged_df.select(*outcomes_df.columns)
        .unionByName(outcomes_df)
        .drop(LOAD_COLUMN)
    )
