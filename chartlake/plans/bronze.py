"""Bronze jobs: raw file ingestion, conversion to Silver and auditing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.dates import timestamp_ntz_literal
from chartlake.functions.text import region_folder
from chartlake.operators import bronze, conversion
from chartlake.operators.joins import broadcast_if_small
from chartlake.sources import stores
from chartlake.sources.conversions import ConversionStore
from chartlake.sources.dataset import LOAD_COLUMN
from chartlake.sources.inputs import read_bronze, read_for_parsing
from chartlake.sources.lake import Lake
from chartlake.sources.raw_files import DELIVERY_FOLDERS, UNKNOWN, DeliveryArea, Folders
from chartlake.sources.scratch import materialise

_FILE_KEY = ["dataset", "file_path"]


def land_tables(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest new files from the raw tables into append-only Bronze and return its inventory."""
    lake = lake or Lake.open(spark)
    raw_records = bronze.to_raw_records(
        read_bronze(spark, data_dir, schemas.BRONZE_TABLES)
    )

    def write_load(new_files: DataFrame, load_id: str) -> None:
        # A literal timestamp enables predicate pushdown, so the scan can skip older row groups.
        min_landed_at = timestamp_ntz_literal(
            new_files.agg(F.min("landed_at")).first()[0]
        )
        recent_records = raw_records.filter(F.col("landed_at") >= min_landed_at)
        new_records = recent_records.join(
            broadcast_if_small(new_files), _FILE_KEY, "left_semi"
        )
        stores.landing_area(lake).add_load(new_records, load_id)

    _ingest_new_files(
        lake,
        raw_records.groupBy(*_FILE_KEY).agg(F.min("landed_at").alias("landed_at")),
        write_load,
    )
    return inventory(lake)


def ingest_files(
    lake: Lake, raw_dir: str, folders: Folders = DELIVERY_FOLDERS
) -> DataFrame:
    """Ingest new files into Bronze, byte for byte, and return the full manifest.

    ``folders`` maps each dataset to its folders. Files outside them are ingested as ``unknown``.
    """
    delivery_area = DeliveryArea.at(lake.spark, raw_dir, folders)
    bronze_area = stores.landing_area(lake)

    def write_load(new_files: DataFrame, load_id: str) -> None:
        file_metadata = delivery_area.inspect(new_files)
        bronze_area.add_load(delivery_area.pieces(file_metadata), load_id)
        record_counts = bronze_area.read_load(load_id).groupBy(*_FILE_KEY).count()
        record_count_col = F.when(
            F.col("dataset") != UNKNOWN, F.coalesce("count", F.lit(0))
        )
        manifest_cols = {
            "region": region_folder("file_path"),
            "pieces": record_count_col,
        }
        entries = file_metadata.join(record_counts, _FILE_KEY, "left").withColumns(
            manifest_cols
        )
        stores.landing_manifest(lake).add_load(entries, load_id)

    _ingest_new_files(lake, delivery_area.files(), write_load)
    return manifest(lake)


def manifest(lake: Lake) -> DataFrame:
    """List each file ingested into Bronze with its dataset, size, checksum and record count."""
    entries = stores.landing_ledger(lake).only_finished(
        stores.landing_manifest(lake).read()
    )
    # A file is re-ingested if its folder is reassigned to another dataset.
    latest_entry = F.max_by(
        F.struct("dataset", "region", "size_bytes", "sha256", "pieces"), LOAD_COLUMN
    )
    return (
        entries.groupBy("file_path")
        .agg(latest_entry.alias("entry"))
        .select("file_path", "entry.*")
    )


def inventory(lake: Lake) -> DataFrame:
    """Count the files, raw records and bytes in Bronze for each dataset and region."""
    return bronze.inventory(stores.read_committed_bronze(lake))


def _ingest_new_files(
    lake: Lake, files: DataFrame, write_load: Callable[[DataFrame, str], None]
) -> None:
    """Write the files not yet in Bronze as a new load, using ``write_load``.

    Files count as ingested only once their load commits. Partial output from an interrupted load
    is never read, so its files are re-ingested in full when they are redelivered.
    """
    ledger = stores.landing_ledger(lake)
    new_files = materialise(files.join(ledger.finished_files(), _FILE_KEY, "left_anti"))
    if not new_files.isEmpty():
        load_id = ledger.begin(new_files)
        write_load(new_files, load_id)
        ledger.finish(load_id)


def convert_source(lake: Lake, data_dir: str, source: str) -> ConversionStore:
    """Convert a source's raw table, overwriting its Silver rows and quarantined records."""
    store = stores.source_silver(lake, source)
    store.replace(
        conversion.CONVERTERS[source](read_for_parsing(lake.spark, data_dir, source))
    )
    return store


def csv_to_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Convert the regional CSV files to typed Silver Parquet, quarantining malformed records."""
    return convert_source(lake or Lake.open(spark), data_dir, "csv").observations()


def json_to_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Convert the JSON-lines exports to typed Silver Parquet, quarantining malformed lines."""
    return convert_source(lake or Lake.open(spark), data_dir, "json").observations()


def api_to_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten stored API responses to one Silver row per video, quarantining failed responses."""
    return convert_source(lake or Lake.open(spark), data_dir, "api").observations()


def reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw record, rejected record and Silver row counts of each ingested file."""
    return bronze.reject_audit(
        *(read_for_parsing(spark, data_dir, source) for source in schemas.SOURCES)
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types observed in the JSON exports, and when each first appeared."""
    return bronze.schema_drift(read_for_parsing(spark, data_dir, "json"))
