"""Jobs that maintain the category lookup and apply it to Silver."""

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.operators import categories
from chartlake.sources.inputs import read_for_parsing, read_silver, read_table
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialise
from chartlake.sources.stores import category_lookup


def load_lists(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load incoming category lists into a lookup with the latest entry per region and category."""
    lake = lake or Lake.open(spark)
    parsed_df = materialise(
        categories.parse_category_lists(read_for_parsing(spark, data_dir, "category"))
    )
    lake.store("categories/quarantine", categories.get_rejected_records(parsed_df))
    return lake.store("categories/delivered", categories.get_latest_entries(parsed_df))


def merge_lists(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the incoming category lists into the lookup and return each entry's outcome.

    If the lake has no lookup yet, it is initialised from the input lookup table.
    """
    lake = lake or Lake.open(spark)
    lookup = category_lookup(lake)
    lookup.recover()
    existing_df = (
        lookup.read()
        if lookup.target.has_files()
        else _read_input_lookup(spark, data_dir)
    )
    return lookup.apply(
        categories.upsert_entries(existing_df, load_lists(spark, data_dir, lake))
    )


def named_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the category name to each observation, keeping rows with no match in the lookup."""
    lookup_df = _read_input_lookup(spark, data_dir)
    return categories.with_category_name(read_silver(spark, data_dir), lookup_df)


def unlisted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the region and category id pairs in Silver that have no match in the lookup."""
    lookup_df = _read_input_lookup(spark, data_dir)
    return categories.find_unmatched_categories(read_silver(spark, data_dir), lookup_df)


def _read_input_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.LOOKUP_TABLE)
