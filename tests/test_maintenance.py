"""Tests that compaction and repair rewrite only the affected partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.conversion import convert_csv
from chartlake.plans import maintenance
from chartlake.sources import stores
from chartlake.sources.dataset import Dataset
from chartlake.sources.inputs import read_bronze, read_dated
from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.tables import (
    make_bronze_csv_rows,
    make_csv_record,
    list_data_files,
    make_df,
    make_observation,
)

BUSY = date(2024, 1, 1)
QUIET = date(2024, 1, 2)
OPEN = date(2024, 1, 3)


def add(lake, load_id, *days):
    rows = [make_observation(video_id=load_id, trending_date=day) for day in days]
    stores.dated_silver(lake).add_load(
        make_df(lake.spark, rows, schemas.DATED), load_id
    )


def compact(lake):
    return dict(
        maintenance.compact_partitions(lake, OPEN).select("day", "files").collect()
    )


@pytest.fixture
def loaded(lake):
    """Append three loads that all write to the BUSY partition and return the stored rows."""
    add(lake, "a", BUSY, BUSY, QUIET, OPEN, None)
    add(lake, "b", BUSY, OPEN, None)
    add(lake, "c", BUSY)
    return read_dated(lake.spark, lake.root).collect()


def test_compaction_is_idempotent_and_merges_only_closed_multi_load_partitions(
    spark, lake, loaded
):
    other_files = {
        path: mtime
        for path, mtime in list_data_files(lake.root).items()
        if "day=01" not in path
    }
    assert compact(lake) == {"01": 1, "02": 1, "03": 2, None: 2}
    compacted_files = list_data_files(lake.root)
    assert (
        other_files.items() < compacted_files.items()
        and len(compacted_files) == len(other_files) + 1
    )
    add(lake, "c", BUSY)
    compact(lake)
    assert list_data_files(lake.root) == compacted_files
    assert_same_rows(read_dated(spark, lake.root), loaded)
    add(lake, "late", BUSY)
    assert compact(lake)["01"] == 1
    assert read_dated(spark, lake.root).count() == len(loaded) + 1


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, lake, loaded):
    with stopped_at(Dataset, "replace_partitions"):
        compact(lake)
    # Worst case: the partition's old files are deleted but the compacted file is not yet in place.
    stores.dated_silver(lake).target.store_empty_day(BUSY)
    assert_same_rows(read_dated(spark, lake.root), loaded)
    assert compact(lake)["01"] == 1
    assert_same_rows(
        stores.dated_silver(lake).target.read().select(*schemas.DATED.names), loaded
    )


def test_compaction_splits_partition_larger_than_target_file_size(spark, lake):
    single_row_df = make_df(
        spark, [make_observation(trending_date=BUSY)], schemas.DATED
    )
    df = single_row_df.withColumn(
        "view_count", F.explode(F.sequence(F.lit(1), F.lit(5000)))
    )
    for load_id in "ab":
        stores.dated_silver(lake).add_load(df, load_id)
    partition_bytes = (
        maintenance.get_partition_file_stats(stores.dated_silver(lake).target)
        .first()
        .bytes
    )
    assert (
        maintenance.compact_partitions(lake, OPEN, partition_bytes // 3 + 1)
        .first()
        .files
        == 3
    )


def test_repair_rebuilds_only_partitions_that_differ_from_bronze(spark, lake, tables):
    def write_bronze(*days_and_views):
        records = [
            make_csv_record(trending_date=day, views=views)
            for day, views in days_and_views
        ]
        return tables(
            bronze_csv_records=make_bronze_csv_rows("a.csv", *records, "broken")
        )

    intact = "24.01.01"
    duplicated = "24.02.01"
    missing = "24.03.01"
    extra = "24.04.01"
    undated = ""
    corrupt_dir = write_bronze(
        (intact, 1), (duplicated, 2), (duplicated, 2), (extra, 4), (undated, 0)
    )
    store = stores.source_silver(lake, "csv")
    store.replace(convert_csv(read_bronze(spark, corrupt_dir)["csv"]))
    intact_files = {
        path: mtime
        for path, mtime in list_data_files(lake.root).items()
        if "day=01" in path
    }

    correct_dir = write_bronze((intact, 1), (duplicated, 2), (missing, 3), (undated, 5))
    assert_same_rows(
        maintenance.repair_from_bronze(spark, correct_dir, lake).drop("source_format"),
        [
            (date(2024, 1, 1), 0, 0, "intact", 1, 1),
            (date(2024, 1, 2), 0, 1, "rebuilt", 1, 2),
            (date(2024, 1, 3), 1, 0, "rebuilt", 1, 3),
            (date(2024, 1, 4), 0, 1, "rebuilt", 0, None),
            (None, 1, 1, "rebuilt", 1, 5),
        ],
    )
    repaired_files = list_data_files(lake.root)
    assert intact_files and intact_files.items() < repaired_files.items()
    rerun_df = maintenance.repair_from_bronze(spark, correct_dir, lake)
    assert {row.outcome for row in rerun_df.collect()} == {"intact"}
    assert (
        list_data_files(lake.root) == repaired_files
        and store.quarantine.read().count() == 1
    )
