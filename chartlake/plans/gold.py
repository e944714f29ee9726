"""Build, publish and maintain the Gold tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from chartlake import schemas
from chartlake.operators import gold
from chartlake.operators.gold import GoldTable
from chartlake.operators.joins import union_all
from chartlake.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from chartlake.plans.gate import GateLog, Verdict, run_gate
from chartlake.plans.running import RunningGold
from chartlake.sources import filesystem
from chartlake.sources.gold_store import (
    get_last_build_time,
    replace_tables,
    finalize_commit,
    get_current_dataset,
)
from chartlake.sources.inputs import find_missing_silver_columns, read_silver
from chartlake.sources.lake import Lake
from chartlake.sources.rows import create_literal_df
from chartlake.sources.scratch import materialise

_TABLE_TOTALS_SCHEMA = schemas.struct(
    table_name=StringType(),
    row_count=LongType(),
    regions=LongType(),
    observations=LongType(),
    total_views=LongType(),
)


def read_current_table(lake: Lake, table: GoldTable) -> DataFrame:
    """Read the latest version of a Gold table, from either a full build or an incremental load."""
    if running_table := _running_if_newer(lake, table):
        return running_table.as_gold()
    filesystem.require_exists(lake.spark, get_current_dataset(lake, table).path)
    return get_current_dataset(lake, table).read()


def register_current_tables(lake: Lake) -> None:
    """Register the latest version of each stored Gold table in the catalog."""
    for table in gold.TABLES:
        if running_table := _running_if_newer(lake, table):
            running_table.register()
        elif filesystem.exists(lake.spark, get_current_dataset(lake, table).path):
            lake.register_table(table.name, get_current_dataset(lake, table))


def _running_if_newer(lake: Lake, table: GoldTable) -> RunningGold | None:
    running_table = RunningGold(lake, table)
    return (
        running_table
        if running_table.journal.changed_at() > get_last_build_time(lake, table)
        else None
    )


def read_stored_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return the three registered Gold tables, keyed by name."""
    return {table.name: lake.table(table.name) for table in gold.TABLES}


def replace_table(lake: Lake, table: GoldTable, rows: DataFrame) -> DataFrame:
    """Replace one Gold table, register it and read it back."""
    replace_tables(lake, [(table, rows)])
    return lake.table(table.name)


def publish(lake: Lake, silver: DataFrame) -> None:
    """Atomically replace all three Gold tables, built from one shared pre-aggregate of Silver."""
    pre_aggregated_df = materialise(gold.pre_aggregate(gold.tally(silver)))
    replace_tables(
        lake, [(table, table.roll_up(pre_aggregated_df)) for table in gold.TABLES]
    )


def publish_if_valid(
    lake: Lake,
    silver: DataFrame,
    run_name: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    missing_columns: Collection[str] = (),
) -> Verdict:
    """Run and log the quality gate; publish Gold if it passes, else keep the last good version.

    A failed build is logged as an ERROR alert before the exception is re-raised.
    """
    verdict = run_gate(
        lambda: silver, run_name, thresholds, GateLog(lake), missing_columns
    )
    if verdict.passed:
        with GateLog(lake).errors_of(run_name):
            publish(lake, silver)
    return verdict


def build_regions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild ``trending_analytics``, the Gold table of totals per region."""
    return _build_table(lake or Lake.open(spark), data_dir, gold.TRENDING)


def build_channels(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild ``channel_analytics``, the Gold table of each channel's performance per region."""
    return _build_table(lake or Lake.open(spark), data_dir, gold.CHANNEL)


def build_categories(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild ``category_analytics``, the Gold table of each category's performance per region."""
    return _build_table(lake or Lake.open(spark), data_dir, gold.CATEGORY)


def _build_table(lake: Lake, data_dir: str, table: GoldTable) -> DataFrame:
    return replace_table(lake, table, table.build(read_silver(lake.spark, data_dir)))


def full_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild all three Gold tables and return their stored row counts and totals."""
    lake = lake or Lake.open(spark)
    publish(lake, read_silver(spark, data_dir))
    return stored_totals(lake)


def stored_totals(lake: Lake) -> DataFrame:
    """Return each stored Gold table's row count and totals, or nulls if it was never built."""
    totals = []
    for table in gold.TABLES:
        dataset = get_current_dataset(lake, table)
        if filesystem.exists(lake.spark, dataset.path):
            totals.append(gold.table_totals(table, dataset.read()))
        else:
            totals.append(
                create_literal_df(
                    lake.spark, [(table.name, *[None] * 4)], _TABLE_TOTALS_SCHEMA
                )
            )
    return union_all(totals)


def gated_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rebuild all three Gold tables only if Silver passes the quality gate; return the verdict.

    The schema check fails if a column declared by a source is missing from its files.
    """
    with GateLog(lake).errors_of("gated_refresh"):
        silver = read_silver(spark, data_dir)
        missing_columns = find_missing_silver_columns(spark, data_dir)
    return publish_if_valid(
        lake, silver, "gated_refresh", thresholds, missing_columns
    ).as_row(spark)


def refresh_regions(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    regions: Sequence[str],
    gold_table: GoldTable = gold.CHANNEL,
) -> DataFrame:
    """Rebuild the given region partitions of a stored Gold table and return the full table.

    Other partitions are left untouched. A partition is emptied if its region is no longer in Silver.
    """
    if not all(regions):
        raise ValueError("Rows without a region can only be rebuilt by a full refresh")
    finalize_commit(lake)
    lake.register_table(gold_table.name, get_current_dataset(lake, gold_table))
    silver = read_silver(spark, data_dir).filter(F.col("region").isin(*regions))
    rebuilt_df = materialise(gold_table.build(silver))
    for region in regions:
        lake.overwrite_partition(gold_table.name, "region", region, rebuilt_df)
    return lake.table(gold_table.name)


def reconcile(
    spark: SparkSession, data_dir: str, lake: Lake, gold_table: GoldTable = gold.CHANNEL
) -> DataFrame:
    """List the groups of a stored Gold table that are missing, stale or orphaned."""
    stored_df = read_current_table(lake, gold_table)
    return gold.find_mismatched_groups(
        gold_table, stored_df, read_silver(spark, data_dir)
    )
