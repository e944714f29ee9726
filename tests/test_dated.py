"""Tests for date-partitioned Silver: partition discovery, backfills and upserts."""

from datetime import date, datetime

import pytest

from chartlake import schemas
from chartlake.plans import dated
from chartlake.sources.dataset import Dataset
from chartlake.sources.stores import dated_silver
from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.tables import (
    make_bronze_csv_rows,
    make_csv_record,
    list_data_files,
    make_df,
    make_observation,
    write_table,
)

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 6)


def make_observations_for_days(*days):
    return [make_observation(trending_date=day) for day in days]


def list_january_files(dataset):
    files = {
        path: mtime
        for path, mtime in list_data_files(dataset.path).items()
        if "month=01" in path
    }
    assert files
    return files


def test_store_by_day_overwrites_all_partitions(spark, lake, tables):
    dated.store_by_day(
        spark,
        tables(trending_silver_dated=make_observations_for_days(JANUARY, FEBRUARY)),
        lake,
    )
    report_df = dated.store_by_day(
        spark,
        tables(trending_silver_dated=make_observations_for_days(FEBRUARY, None)),
        lake,
    )
    assert_same_rows(
        report_df, [("2024", "02", "06", 1, 1, 100), (None, None, None, 1, 1, 100)]
    )


def test_partition_is_queryable_only_after_discovery(spark, lake):
    dataset = dated_silver(lake).target
    dated.append_batch(
        lake,
        make_df(spark, make_observations_for_days(JANUARY), schemas.DATED),
        "first",
    )
    assert_same_rows(dated.discover_partitions(lake), [("2024", "01", "05")])
    dated.append_batch(
        lake,
        make_df(
            spark, make_observations_for_days(FEBRUARY, FEBRUARY, None), schemas.DATED
        ),
        "second",
    )
    assert lake.table(dated.EXTERNAL_TABLE).count() == 1
    files_before = list_data_files(dataset.path)
    assert_same_rows(
        dated.discover_partitions(lake), [("2024", "02", "06"), (None, None, None)]
    )
    assert_same_rows(dated.discover_partitions(lake), [])
    assert lake.table(dated.EXTERNAL_TABLE).count() == 4
    assert list_data_files(dataset.path) == files_before


def test_discovers_externally_written_partitions(lake, tmp_path):
    file_path = tmp_path / "elsewhere/year=2024/month=01/day=05/rows.parquet"
    write_table(
        file_path, schemas.DATED_TABLE, make_observations_for_days(JANUARY, JANUARY)
    )
    partitions_df = dated.discover_partitions(
        lake, "elsewhere", str(tmp_path / "elsewhere")
    )
    assert_same_rows(partitions_df, [("2024", "01", "05")])
    assert lake.table("elsewhere").filter("month = '01'").count() == 2


def test_backfill_is_idempotent_and_preserves_other_partitions(spark, lake, tables):
    dated.backfill(
        spark,
        tables(trending_silver_dated=make_observations_for_days(JANUARY, None)),
        lake,
        "first",
    )
    files_before = list_january_files(dated_silver(lake).target)
    late_data_dir = tables(
        trending_silver_dated=make_observations_for_days(None, FEBRUARY, FEBRUARY)
    )
    for _ in range(2):
        assert_same_rows(
            dated.backfill(spark, late_data_dir, lake, "late").drop("total_views"),
            [
                (JANUARY, 1, 1, "untouched"),
                (None, 1, 2, "backfilled"),
                (FEBRUARY, 0, 2, "new"),
            ],
        )
    assert list_january_files(dated_silver(lake).target) == files_before


@pytest.fixture(scope="module")
def revisions(tables):
    existing_rows = [
        *2 * [make_observation(video_id="revised")],
        make_observation(video_id="newer", loaded_at=datetime(2025, 1, 1)),
        *2 * [make_observation(video_id="elsewhen", trending_date=JANUARY)],
    ]
    records = [
        make_csv_record(video_id="revised", views=1),
        make_csv_record(video_id="revised", views=""),
        make_csv_record(video_id="newer", views=2),
        make_csv_record(video_id="added", views=3),
        make_csv_record(video_id=""),
        "broken",
    ]
    bronze_rows = make_bronze_csv_rows("region=us/a.csv", *records)
    return tables(trending_silver_dated=existing_rows, bronze_csv_records=bronze_rows)


EXPECTED_MERGED_ROWS = [
    ("revised", None),
    ("newer", 100),
    ("added", 3),
    *2 * [("elsewhen", 100)],
]


def read_view_counts(lake):
    return dated_silver(lake).target.read().select("video_id", "view_count")


def test_upsert_rewrites_only_affected_partitions(spark, lake, revisions):
    dated.store_by_day(spark, revisions, lake)
    files_before = list_january_files(dated_silver(lake).target)
    merged_df = dated.upsert_csv(spark, revisions, lake).select("video_id", "outcome")
    expected_outcomes = {
        "revised": "updated",
        "newer": "kept",
        "added": "inserted",
        "elsewhen": "kept",
    }
    assert dict(merged_df.collect()) == expected_outcomes
    assert_same_rows(read_view_counts(lake), EXPECTED_MERGED_ROWS)
    dated.upsert_csv(spark, revisions, lake)
    assert_same_rows(read_view_counts(lake), EXPECTED_MERGED_ROWS)
    assert list_january_files(dated_silver(lake).target) == files_before
    quarantined_df = (
        dated.get_upsert_staging_store(lake).quarantine.read().select("raw_text")
    )
    assert_same_rows(quarantined_df, [(make_csv_record(video_id=""),), ("broken",)])


def test_interrupted_upsert_is_recovered_on_next_run(spark, lake, revisions, empty_dir):
    with stopped_at(Dataset, "replace_partitions"):
        dated.upsert_csv(spark, revisions, lake)
    dated.upsert_csv(spark, empty_dir, lake)
    assert_same_rows(read_view_counts(lake), EXPECTED_MERGED_ROWS)


def test_write_backfill_upsert_and_discovery_share_one_table(
    spark, lake, tables, revisions
):
    dated.store_by_day(spark, revisions, lake)
    late_data_dir = tables(
        trending_silver_dated=[
            make_observation(video_id=video_id) for video_id in ("late", "added")
        ]
    )
    report_df = dated.backfill(spark, late_data_dir, lake, "late").select(
        "rows_before", "outcome"
    )
    assert_same_rows(report_df, [(3, "backfilled"), (2, "untouched")])
    dated.upsert_csv(spark, revisions, lake)
    dated.backfill(spark, late_data_dir, lake, "late")
    dated.discover_partitions(lake)
    stored_df = lake.table(dated.EXTERNAL_TABLE).select("video_id", "view_count")
    assert_same_rows(stored_df, [*EXPECTED_MERGED_ROWS, ("late", 100)])
