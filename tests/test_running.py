"""Tests that incrementally aggregated Gold tables match a full rebuild."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.gold import CATEGORY, CHANNEL, TRENDING, tally
from chartlake.operators.running import extract_values_to_count
from chartlake.plans import catalog, gold, rankings, running, running_sql
from chartlake.plans.running import RunningGold
from chartlake.sources import filesystem
from chartlake.sources.dataset import Dataset
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stopped_at
from tests.odd_tables import generate_edge_case_tables
from tests.tables import list_data_files, make_df, make_observation


@pytest.mark.parametrize(
    ("table", "sql"),
    [
        (CATEGORY, running_sql.RUNNING_CATEGORIES),
        (CHANNEL, running_sql.RUNNING_CHANNELS),
    ],
    ids=["categories", "channels"],
)
def test_merge_load_accumulates_totals_and_is_idempotent(
    spark, lake, tables, odd_dir, table, sql
):
    rows = generate_edge_case_tables()[schemas.DATED_TABLE]
    for load_id, load_rows in [
        ("a", rows[:7]),
        ("b", []),
        ("c", rows[7:]),
        ("a", rows[:7]),
    ]:
        result_df = running.merge_load(
            spark, tables(trending_silver_dated=load_rows), lake, load_id, table
        )
    assert_matches_sql(result_df, sql, odd_dir)


def fold(lake, load_id, *video_ids, region="US"):
    rows = [
        make_observation(video_id=video_id, region=region) for video_id in video_ids
    ]
    return RunningGold(lake, TRENDING).fold_in(
        make_df(lake.spark, rows, schemas.DATED), load_id
    )


@pytest.mark.parametrize(
    ("owner", "method", "call", "after"),
    [
        (Dataset, "replace", 1, True),
        (filesystem, "move", 1, False),
        (filesystem, "move", 1, True),
    ],
    ids=["rows staged", "load committed", "files moved"],
)
def test_interrupted_load_counts_once_when_retried_after_later_load(
    lake, owner, method, call, after
):
    with stopped_at(owner, method, call, after):
        fold(lake, "stopped", "a", "b")
    fold(lake, "next", "b", "c")
    fold(lake, "stopped", "a", "b")
    totals_df = RunningGold(lake, TRENDING).read()
    assert_same_rows(
        totals_df.select("total_rows", "unique_videos", "unique_channels"), [(4, 3, 1)]
    )


def test_state_filtering_preserves_distinct_counts_with_null_and_empty_values(lake):
    fold(lake, "first", "a", "", None, region=None)
    fold(lake, "second", "", "b", None, region=None)
    totals_df = RunningGold(lake, TRENDING).read()
    assert_same_rows(
        totals_df.select("total_rows", "unique_videos", "unique_channels"), [(6, 3, 1)]
    )


def make_channel_observations(spark, first_id, last_id):
    """Return one observation per video ID in the inclusive range, using ID // 2 as the channel."""
    template_df = make_df(spark, [make_observation()], schemas.DATED)
    numbered_df = template_df.withColumn(
        "n", F.explode(F.sequence(F.lit(first_id), F.lit(last_id)))
    )
    key_columns = {
        "video_id": F.expr("string(n)"),
        "channel_title": F.expr("string(n div 2)"),
    }
    return numbered_df.withColumns(key_columns)


def test_small_load_reads_and_writes_only_a_fraction_of_state(spark, lake):
    table = RunningGold(lake, CHANNEL, bucket_bytes=2_000)
    table.fold_in(make_channel_observations(spark, 0, 4_999), "history")
    files_before = list_data_files(table.state.path)
    small_load_df = make_channel_observations(spark, 4_995, 5_004)
    scanned_df = table.remembered_near(
        extract_values_to_count(CHANNEL, tally(small_load_df))
    )
    assert 0 < scanned_df.count() < 7_500 / 5
    table.fold_in(small_load_df, "small")
    files_after = list_data_files(table.state.path)
    assert files_before.items() < files_after.items()
    new_totals_files = [
        path
        for path in files_after.keys() - files_before.keys()
        if "part=totals" in path
    ]
    state_dir = table.state.path.removeprefix("file:")
    assert (
        sum(
            pq.read_metadata(f"{state_dir}/{path}").num_rows
            for path in new_totals_files
        )
        == 6
    )
    totals_df = table.read().groupBy().sum("total_rows", "total_videos", "categories")
    assert_same_rows(totals_df, [(5_010, 5_005, 2_503)])


def test_bucket_compaction_across_generations_preserves_totals(spark, lake):
    table = RunningGold(lake, CHANNEL, bucket_bytes=25_000, max_bucket_files=1)
    loads = [
        make_channel_observations(spark, 0, last_id) for last_id in (9, 19, 999, 1_009)
    ]
    for index, load_df in enumerate(loads):
        table.fold_in(load_df, str(index))
    bucket_dirs = [
        path.rpartition("/")[0] for path in list_data_files(table.state.path)
    ]
    assert len(bucket_dirs) == len(set(bucket_dirs)) > 2
    rebuilt_df = CHANNEL.build(loads[0].union(loads[1]).union(loads[2]).union(loads[3]))
    assert_same_rows(table.read(), rebuilt_df.drop("total_comments"))


def test_rankings_and_sql_read_most_recently_written_gold_table(spark, lake, empty_dir):
    def get_total_rows():
        ranked_rows = (
            rankings.regions_by_views(spark, empty_dir, lake)
            .select("total_rows")
            .collect()
        )
        query = f"SELECT total_rows FROM {TRENDING.name}"
        assert catalog.run_sql(spark, empty_dir, query, lake).collect() == ranked_rows
        return ranked_rows

    fold(lake, "first", "a", "b")
    assert get_total_rows() == [(2,)]
    gold.build_regions(spark, empty_dir, lake)
    assert get_total_rows() == []
