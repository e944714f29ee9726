"""Storage locations of a lake's Bronze and Silver tables, shared by all readers and writers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from chartlake import schemas
from chartlake.operators.bronze import RAW_RECORD_SCHEMA, to_dataset_schema
from chartlake.operators.joins import union_all
from chartlake.operators.polling import PAGE_VIDEO_SCHEMA
from chartlake.sources.conversions import ConversionStore
from chartlake.sources.dataset import LOAD_COLUMN, Dataset
from chartlake.sources.journal import Journal
from chartlake.sources.lake import Lake
from chartlake.sources.ledger import LoadLedger

OBSERVATION_SCHEMA = schemas.drop_fields(schemas.DATED, "loaded_at")

_DATASET_BY_TABLE = {name: dataset for dataset, name in schemas.BRONZE_TABLES.items()}
_SOURCES_BY_TABLE = {
    name: (source,) for source, name in schemas.SILVER_TABLES.items()
} | {schemas.DATED_TABLE: schemas.SOURCES}


def landing_area(lake: Lake) -> Dataset:
    """Return the append-only Bronze landing area, partitioned by dataset and region.

    With so few partitions, each task writes its own files, which avoids shuffling raw text.
    """
    path = lake.path("bronze/pieces")
    return Dataset(
        lake.spark, path, RAW_RECORD_SCHEMA, outer=("dataset", "region")
    ).by_load()


def landing_manifest(lake: Lake) -> Dataset:
    """Return the Bronze manifest, which has one row per ingested file."""
    return lake.dataset("bronze/manifest", schemas.DELIVERED_FILE).by_load()


def landing_ledger(lake: Lake) -> LoadLedger:
    """Return the ledger of files ingested into Bronze."""
    return LoadLedger(lake.spark, lake.path("progress/landing"))


def read_committed_bronze(lake: Lake) -> DataFrame:
    """Read the raw Bronze records, excluding uncommitted loads."""
    return (
        landing_ledger(lake).only_finished(landing_area(lake).read()).drop(LOAD_COLUMN)
    )


def source_silver(lake: Lake, source: str) -> ConversionStore:
    """Return the store for a source's Silver and quarantined rows, partitioned by chart date.

    It is shared by rebuilds, incremental loads, streams and repairs.
    """
    return ConversionStore(
        lake.dataset(f"converted/{source}", schemas.CONVERSION).by_day()
    )


def loading_ledger(lake: Lake) -> LoadLedger:
    """Return the ledger of files converted by incremental loads. Each load spans all sources."""
    return LoadLedger(lake.spark, lake.path("progress/incremental"))


def read_committed_silver(lake: Lake, source: str) -> DataFrame:
    """Read a source's accepted Silver rows, excluding uncommitted loads."""
    return loading_ledger(lake).only_finished(source_silver(lake, source).accepted())


def dated_silver(lake: Lake) -> Journal:
    """Return the journal for dated Silver, partitioned by chart date and with a ``load`` column.

    Rows with a null date share one partition.
    """
    schema = schemas.add_fields(schemas.DATED, **{LOAD_COLUMN: StringType()})
    return Journal.inside(lake.dataset("silver/dated", schema).by_day())


def distinct_observations(lake: Lake) -> Journal:
    """Return the journal for the deduplication stream's output, partitioned by chart date."""
    return Journal.inside(
        lake.dataset("silver/distinct_observations", OBSERVATION_SCHEMA).by_day()
    )


def polled_videos(lake: Lake) -> Journal:
    """Return the journal for videos seen each hour by the polling stream, partitioned by day."""
    dataset = lake.dataset("monitoring/polled_videos", PAGE_VIDEO_SCHEMA)
    return Journal.inside(dataset.by_day("hour_start"))


def category_lookup(lake: Lake) -> Journal:
    """Return the journal for the lookup table that delivered category lists are merged into."""
    lookup = lake.dataset("categories/lookup", schemas.CATEGORY_LOOKUP)
    return Journal(lookup, lake.path("categories/journal"))


def read_as_input_table(lake: Lake, table_name: str) -> DataFrame:
    """Read lake data with the schema of the given input table.

    Until dated Silver has been written, it falls back to the union of the sources' Silver rows,
    using ``landed_at`` as ``loaded_at``.
    """
    if table_name == schemas.LOOKUP_TABLE:
        return category_lookup(lake).read()
    if table_name in _DATASET_BY_TABLE:
        return to_dataset_schema(
            read_committed_bronze(lake), _DATASET_BY_TABLE[table_name]
        )
    if table_name == schemas.DATED_TABLE and dated_silver(lake).target.has_files():
        return dated_silver(lake).read().select(*schemas.DATED.names)
    source_dfs = (
        read_committed_silver(lake, source) for source in _SOURCES_BY_TABLE[table_name]
    )
    observations_df = union_all(source_dfs).withColumnRenamed("landed_at", "loaded_at")
    return observations_df.select(*schemas.INPUT_TABLES[table_name].names)
