"""Silver jobs: the unified view, cleaning, deduplication and data quality review."""

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.operators import silver
from chartlake.sources.inputs import read_dated, read_silver, get_silver_files
from chartlake.sources.lake import Lake


def unified_view(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Register a catalog view that unions the three Silver tables and tags each row's source.

    When backed by the lake's own Silver tables, the view excludes uncommitted loads.
    """
    lake, selects = lake or Lake.open(spark), []
    for source, table in schemas.SILVER_TABLES.items():
        dataset, condition = get_silver_files(spark, data_dir, source)
        lake.register_table(table, dataset)
        columns = ", ".join(silver.unified_columns(source, dataset.schema.names))
        selects.append(
            f"SELECT {columns} FROM {lake.qualified(table)} WHERE {condition}"
        )
    lake.replace_view(schemas.UNIFIED_VIEW, selects)
    return lake.table(schemas.UNIFIED_VIEW)


def clean(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write a copy of Silver with normalised text and blanks as nulls, keeping every row."""
    lake = lake or Lake.open(spark)
    return lake.store("silver/clean", silver.clean(read_silver(spark, data_dir)))


def without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Silver observations and count the occurrences of each."""
    return silver.deduplicate_with_counts(read_silver(spark, data_dir))


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each video and region."""
    return silver.get_latest_observations(read_dated(spark, data_dir))


def suspect_rows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Copy rows with null required fields or out-of-range view counts to a review table."""
    lake = lake or Lake.open(spark)
    return lake.store(
        "review/suspect_rows", silver.suspect_rows(read_silver(spark, data_dir))
    )
