"""Streaming jobs with exactly-once appends: CSV ingestion and observation deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators import conversion, quality
from chartlake.operators.joins import prefilter_by_hash, find_new_rows
from chartlake.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from chartlake.sources import stores
from chartlake.sources.dataset import Dataset
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialise
from chartlake.streaming.feed import Feed, await_termination

CSV_JOB = "csv_stream"


def batch_checks(lake: Lake) -> Dataset:
    """Return the dataset holding the five quality gate check results for each CSV micro-batch."""
    return lake.dataset(f"quality/{CSV_JOB}", quality.CHECK_RESULT_SCHEMA).by_load()


def ingest_csv(
    lake: Lake, feed: Feed, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Append incoming CSV records to Silver and return all committed rows for the CSV source.

    Malformed records are quarantined. Quality checks run on each micro-batch and their results are
    persisted, but a failed check does not block any rows.
    """
    silver_store = stores.source_silver(lake, "csv")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_df = materialise(batch_df)
        silver_store.add_load(batch_df, load_id)
        checks_df = quality.check_results(
            batch_df.filter(F.isnull("reason")), thresholds
        )
        batch_checks(lake).add_load(checks_df, load_id)

    records_df = feed.read(lake.spark, schemas.BRONZE_TABLES["csv"])
    await_termination(
        feed.start(lake, CSV_JOB, conversion.convert_csv(records_df), write_batch)
    )
    return stores.read_committed_silver(lake, "csv").select(*schemas.CONVERTED.names)


def deduplicate_observations(lake: Lake, feed: Feed) -> DataFrame:
    """Deduplicate incoming observations across batches and return the full deduplicated table.

    Duplicates may arrive weeks apart, so no watermark could bound a state store. Instead, each
    micro-batch is deduplicated against the target table, reading only the partitions for its chart
    dates and shuffling only the existing rows that are potential duplicates.
    """
    journal = stores.distinct_observations(lake)
    columns = stores.OBSERVATION_SCHEMA.names

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        journal.recover()
        existing_df = journal.target.read_partitions_of(batch_df)
        journal.add_load(
            find_new_rows(batch_df, prefilter_by_hash(existing_df, batch_df)), load_id
        )

    observations_df = feed.read(lake.spark, schemas.DATED_TABLE).select(*columns)
    await_termination(
        feed.start(lake, "distinct_observations", observations_df, write_batch)
    )
    return journal.read().select(*columns)
