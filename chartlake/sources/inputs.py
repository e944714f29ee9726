"""Readers for the input tables.

``data_dir`` is either a directory containing each table as ``NAME.parquet``, or a lake root, in
which case the tables are read from the lake.
"""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.silver import unify
from chartlake.sources import filesystem, stores
from chartlake.sources.dataset import Dataset
from chartlake.sources.lake import Lake

# Minimum compressed input size that justifies the overhead of a task.
_MIN_TASK_BYTES = 128 * 1024
# Spark does not automatically split files smaller than this across tasks.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return filesystem.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if lake := _find_lake(spark, data_dir):
        return stores.read_as_input_table(lake, table_name)
    return spark.read.schema(schemas.INPUT_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def get_stored_columns(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[str]:
    """Return the columns in a table's files. The declared schema would mask missing columns."""
    if lake := _find_lake(spark, data_dir):
        return stores.read_as_input_table(lake, table_name).columns
    return spark.read.parquet(table_path(data_dir, table_name)).columns


def find_missing_silver_columns(spark: SparkSession, data_dir: str) -> set[str]:
    """Return the declared columns missing from the files of any source's Silver table."""
    missing_per_table = (
        set(schemas.INPUT_TABLES[name].names).difference(
            get_stored_columns(spark, data_dir, name)
        )
        for name in schemas.SILVER_TABLES.values()
    )
    return set().union(*missing_per_table)


def get_silver_files(
    spark: SparkSession, data_dir: str, source: str
) -> tuple[Dataset, str]:
    """Return a source's Silver dataset and a SQL predicate for committed rows, for the catalog."""
    if lake := _find_lake(spark, data_dir):
        store = stores.source_silver(lake, source)
        pending_load_ids = store.journal.unfinished_loads()
        return store.silver, stores.loading_ledger(lake).finished_condition(
            *pending_load_ids
        )
    table_name = schemas.SILVER_TABLES[source]
    # The catalog would treat a missing location as an empty table.
    filesystem.require_exists(spark, table_path(data_dir, table_name))
    return (
        Dataset(
            spark, table_path(data_dir, table_name), schemas.INPUT_TABLES[table_name]
        ),
        "true",
    )


def read_silver(
    spark: SparkSession, data_dir: str, sources: Iterable[str] = schemas.SOURCES
) -> DataFrame:
    """Union the Silver tables of the given sources, tagging each row with its source."""
    tables = schemas.SILVER_TABLES
    return unify(
        {source: read_table(spark, data_dir, tables[source]) for source in sources}
    )


def read_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver table that includes chart dates and load timestamps."""
    return read_table(spark, data_dir, schemas.DATED_TABLE)


def read_bronze(
    spark: SparkSession, data_dir: str, datasets: Iterable[str] = schemas.SOURCES
) -> dict[str, DataFrame]:
    """Read the Bronze tables of the given datasets, keyed by dataset name."""
    return {
        name: read_table(spark, data_dir, schemas.BRONZE_TABLES[name])
        for name in datasets
    }


def read_for_parsing(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a Bronze table, repartitioning if needed to parallelize parsing across all cores."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, schemas.BRONZE_TABLES[dataset])
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its file scan would leave at least half of the cores idle.

    A Parquet row group is read by a single task, which is a bottleneck for expensive work such as
    parsing. Input that already saturates the cluster is never shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    scan_tasks = len(files)
    if scan_tasks >= num_cores:
        return df
    total_bytes = sum(filesystem.size(spark, unquote(file)) for file in files)
    if total_bytes > _MIN_SPLIT_BYTES:
        scan_tasks = df.select(F.spark_partition_id()).distinct().count()
    num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions) if 0 < 2 * scan_tasks <= num_partitions else df
    )


def _find_lake(spark: SparkSession, data_dir: str) -> Lake | None:
    return lake if (lake := Lake.at(spark, data_dir)).exists() else None
