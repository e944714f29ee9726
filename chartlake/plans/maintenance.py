"""Silver maintenance: compact small files and repair date partitions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.dates import DATE_PARTITION_COLUMNS
from chartlake.operators import conversion, inspection
from chartlake.operators.joins import broadcast_if_small, join_on, union_all
from chartlake.session import run_concurrently
from chartlake.sources import stores
from chartlake.sources.conversions import ConversionStore
from chartlake.sources.dataset import FILE_NUMBER_COLUMN, Dataset
from chartlake.sources.inputs import read_for_parsing
from chartlake.sources.journal import Journal
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import as_table, materialise

TARGET_FILE_BYTES = 128 * 1024 * 1024
REPAIR_LOAD = "repair"
_SOURCE_DAY_KEY = ("source_format", "trending_date")


def compact_partitions(
    lake: Lake, first_open_day: date, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each closed Silver date partition that multiple loads have written to.

    Partitions before ``first_open_day`` are closed; the null-date partition never is. Rows are
    unchanged, other partitions keep their files, and a compacted partition is skipped until it
    receives late-arriving data. Readers and retried loads are unaffected even if the job is
    interrupted. Returns the resulting file statistics per partition.

    Streaming state tables are compacted too, so run this between streaming runs.
    """
    journals = {
        schemas.DATED_TABLE: stores.dated_silver(lake),
        "distinct_observations": stores.distinct_observations(lake),
        "polled_videos": stores.polled_videos(lake),
    }
    for source, name in schemas.SILVER_TABLES.items():
        journals[name] = stores.source_silver(lake, source).journal
    reports = []
    for name, journal in journals.items():
        journal.recover()
        if journal.target.has_files():
            _compact(journal, first_open_day, target_file_bytes)
        stats_df = get_partition_file_stats(journal.target).drop("writes")
        reports.append(stats_df.select(F.lit(name).alias("table_name"), "*"))
    return union_all(reports)


def get_partition_file_stats(days: Dataset) -> DataFrame:
    """Return the number of ``files``, ``bytes`` and distinct ``writes`` per date partition."""
    # File names are prefixed with their load id; compacted files have no prefix.
    load_prefix = F.regexp_extract("name", "(.*)part-", 1)
    return (
        days.files()
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.count_distinct(load_prefix).alias("writes"),
        )
    )


def repair_from_bronze(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Reconcile stored Silver with a fresh conversion of Bronze and rebuild mismatched partitions.

    Returns ``missing_rows``, ``surplus_rows`` and ``outcome`` per source and trending date, with
    the post-repair row count and total views. Bronze and intact partitions are left untouched.
    """
    if unfinished_loads := stores.loading_ledger(lake).unfinished():
        raise RuntimeError(
            f"Finish the stopped loads {unfinished_loads} before a repair"
        )
    silver_stores = {
        source: stores.source_silver(lake, source) for source in schemas.SOURCES
    }

    def convert_source(source: str) -> DataFrame:
        silver_stores[source].journal.recover()
        converted_df = conversion.CONVERTERS[source](
            read_for_parsing(spark, data_dir, source)
        )
        # Materialise before filtering so Spark does not re-parse every record for the filter.
        materialised_df = as_table(
            converted_df.withColumn("raw_text", F.lit(None).cast("string"))
        )
        return materialised_df.filter(F.isnull("reason"))

    def read_observations() -> DataFrame:
        return union_all(store.observations() for store in silver_stores.values())

    expected_dfs = run_concurrently(
        spark, [partial(convert_source, source) for source in silver_stores]
    )
    comparison_df = inspection.count_row_differences(
        read_observations(), union_all(expected_dfs), *_SOURCE_DAY_KEY
    )
    diff_df = materialise(comparison_df)
    is_mismatched = F.col("missing_rows") + F.col("surplus_rows") > 0
    mismatches = diff_df.filter(is_mismatched).collect()
    repair_jobs = [
        partial(
            _rebuild_partitions,
            store,
            df,
            [row for row in mismatches if row.source_format == source],
        )
        for (source, store), df in zip(silver_stores.items(), expected_dfs, strict=True)
    ]
    run_concurrently(spark, repair_jobs)

    totals_df = inspection.control_totals(read_observations(), *_SOURCE_DAY_KEY)
    return join_on(diff_df, totals_df, _SOURCE_DAY_KEY, "left").select(
        *_SOURCE_DAY_KEY,
        "missing_rows",
        "surplus_rows",
        F.when(is_mismatched, "rebuilt").otherwise("intact").alias("outcome"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "total_views",
    )


def _compact(journal: Journal, first_open_day: date, target_file_bytes: int) -> None:
    needs_compaction = (F.make_date(*DATE_PARTITION_COLUMNS) < first_open_day) & (
        F.col("writes") > 1
    )
    target_file_count = F.ceil(F.col("bytes") / target_file_bytes).alias("wanted_files")
    partitions_df = materialise(
        get_partition_file_stats(journal.target)
        .filter(needs_compaction)
        .select(*DATE_PARTITION_COLUMNS, target_file_count)
    )
    outer_glob = "*/" * len(journal.target.outer)
    partition_paths = [
        outer_glob + Dataset.folder_of(row)
        for row in partitions_df.select(*DATE_PARTITION_COLUMNS).collect()
    ]
    if partition_paths:
        df = journal.target.read_folders(partition_paths)
        file_number = F.pmod(F.xxhash64(*df.columns), "wanted_files")
        joined_df = df.join(
            broadcast_if_small(partitions_df), list(DATE_PARTITION_COLUMNS)
        )
        journal.rewrite(joined_df.withColumn(FILE_NUMBER_COLUMN, file_number))


def _rebuild_partitions(
    store: ConversionStore, expected: DataFrame, damaged: Sequence[Row]
) -> None:
    date_col = F.col("trending_date")
    if non_empty_dates := [
        partition.trending_date for partition in damaged if partition.expected_rows
    ]:
        needs_rebuild = date_col.isin(non_empty_dates) | (
            date_col.isNull() & F.lit(None in non_empty_dates)
        )
        store.replace_days(expected.filter(needs_rebuild), REPAIR_LOAD)
    for partition in damaged:
        if not partition.expected_rows:
            store.silver.store_empty_day(partition.trending_date)
