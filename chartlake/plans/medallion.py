"""The end-to-end pipeline in one job: Bronze to Silver, quality gate and alerting, then Gold.

If the quality gate fails, Gold is left unchanged and no rows are returned. A failed step is
logged as an ERROR alert before the exception is re-raised.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.operators.gold import TABLES, region_totals
from chartlake.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from chartlake.plans import bronze, gold, silver
from chartlake.plans.gate import GateLog
from chartlake.plans.incremental import IncrementalLoader
from chartlake.session import run_concurrently
from chartlake.sources.inputs import read_bronze
from chartlake.sources.lake import Lake
from chartlake.sources.raw_files import DELIVERY_FOLDERS, Folders
from chartlake.sources.rows import create_literal_df


def bronze_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rebuild Silver and its view from the Bronze tables, validate it and publish Gold."""
    lake = lake or Lake.open(spark)

    def rebuild_silver() -> None:
        jobs = [
            partial(bronze.convert_source, lake, data_dir, source)
            for source in schemas.SOURCES
        ]
        run_concurrently(spark, jobs)

    return _run_pipeline(lake, "bronze_to_gold", rebuild_silver, thresholds)


def files_to_gold(
    lake: Lake,
    raw_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    folders: Folders = DELIVERY_FOLDERS,
) -> DataFrame:
    """Ingest new files, load them incrementally into Silver, validate it and publish Gold."""

    def append_to_silver() -> None:
        bronze.ingest_files(lake, raw_dir, folders)
        IncrementalLoader.open(lake).run(read_bronze(lake.spark, lake.root))

    return _run_pipeline(lake, "files_to_gold", append_to_silver, thresholds)


def _run_pipeline(
    lake: Lake,
    run_name: str,
    prepare_silver: Callable[[], None],
    thresholds: Thresholds,
) -> DataFrame:
    """Run the pipeline and return per-region totals for each published Gold table."""
    with GateLog(lake).errors_of(run_name):
        prepare_silver()
        silver_df = silver.unified_view(lake.spark, lake.root, lake)
    verdict = gold.publish_if_valid(lake, silver_df, run_name, thresholds)
    if verdict.passed:
        return region_totals(gold.read_stored_tables(lake))
    return region_totals(
        {t.name: create_literal_df(lake.spark, [], t.schema) for t in TABLES}
    )
