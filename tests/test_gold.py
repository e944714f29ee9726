"""Tests for Gold storage, publishing, refresh, reconciliation and catalog access."""

import pyarrow.parquet as pq
import pytest

from chartlake.operators.gold import CHANNEL, TABLES, TRENDING
from chartlake.plans import (
    catalog,
    gate,
    gold,
    gold_sql,
    rankings,
    rankings_sql,
    validation,
)
from chartlake.plans.validation_sql import STORED_RESULTS
from chartlake.sources.dataset import Dataset
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stopped_at
from tests.tables import (
    group_by_source,
    list_data_files,
    make_df,
    make_observation,
    make_valid_observations,
)


@pytest.fixture
def views_by_region(tables):
    """Return a helper that writes one Silver observation per ``region=view_count`` argument."""

    def write_silver(**view_counts):
        rows = [
            make_observation(region=region, view_count=count)
            for region, count in view_counts.items()
        ]
        return tables(**group_by_source(rows))

    return write_silver


def test_aggregates_ignore_nulls_and_treat_empty_region_as_null(spark):
    rows = [
        make_observation(region="", view_count=10, like_count=None),
        make_observation(region=None, view_count=-4, like_count=None, channel_title=""),
        make_observation(
            region=None,
            view_count=None,
            like_count=None,
            video_id=None,
            category_id=None,
        ),
    ]
    assert_same_rows(
        TRENDING.build(make_df(spark, rows)), [(3, 1, 6, None, 3, 3.0, 10, 2, 1, None)]
    )


def test_full_refresh_matches_per_table_reference_sql(spark, lake, odd_dir):
    gold.full_refresh(spark, odd_dir, lake)
    statements = (gold_sql.REGIONS, gold_sql.CHANNELS, gold_sql.CATEGORIES)
    for table, sql in zip(TABLES, statements, strict=True):
        assert_matches_sql(lake.table(table.name), sql, odd_dir)


def test_full_refresh_overwrites_with_region_partitioned_snappy_files(
    spark, lake, views_by_region
):
    gold.full_refresh(spark, views_by_region(US=1, DE=2), lake)
    totals_df = gold.full_refresh(spark, views_by_region(US=5), lake)
    assert_same_rows(totals_df, [(table.name, 1, 1, 1, 5) for table in TABLES])
    for table in TABLES:
        (file_path,) = list_data_files(gold.get_current_dataset(lake, table).path)
        assert file_path.startswith("region=US/") and file_path.endswith(
            ".snappy.parquet"
        )
        assert lake.table(table.name).count() == 1


def test_failed_quality_gate_preserves_published_gold(spark, lake, tables):
    valid_rows = make_valid_observations(10)
    invalid_data_dir = tables(
        **group_by_source([*valid_rows, make_observation(view_count=-1)])
    )
    assert not gold.gated_refresh(spark, invalid_data_dir, lake).first().quality_passed
    assert_same_rows(
        gold.stored_totals(lake), [(table.name, *[None] * 4) for table in TABLES]
    )
    assert (
        gold.gated_refresh(spark, tables(**group_by_source(valid_rows)), lake)
        .first()
        .quality_passed
    )
    published_files = list_data_files(lake.path("gold"))
    assert not gold.gated_refresh(spark, invalid_data_dir, lake).first().quality_passed
    assert (
        len(published_files) == 3
        and list_data_files(lake.path("gold")) == published_files
    )
    alerts = gate.alert_history(lake).collect()
    assert [alert.quality_passed for alert in alerts] == [False, True, False]


def test_silver_read_failure_preserves_stored_tables(spark, lake, views_by_region):
    gold.full_refresh(spark, views_by_region(US=1), lake)
    invalid_cast_df = make_df(spark, [make_observation()]).selectExpr(
        "* EXCEPT (view_count)", "CAST(title AS BIGINT) AS view_count"
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        gold.publish(lake, invalid_cast_df)
    assert [df.count() for df in gold.read_stored_tables(lake).values()] == [1, 1, 1]


def count_gold_observations(lake):
    """Return the set of observation totals across Gold tables, read from files and the catalog."""
    file_totals = {row.observations for row in gold.stored_totals(lake).collect()}
    catalog_total_dfs = (
        lake.table(t.name).groupBy().sum(t.column_of("observations")) for t in TABLES
    )
    return file_totals | {df.first()[0] for df in catalog_total_dfs}


def test_refresh_is_atomic_when_one_table_fails(spark, lake, tables):
    valid_rows = make_valid_observations(12)
    gold.gated_refresh(spark, tables(**group_by_source(valid_rows)), lake)
    # These rows pass the quality gate and fit the channel table, but overflow the other tables' sums.
    overflow_rows = [
        make_observation(channel_title=name, view_count=9 * 10**18) for name in "ab"
    ]
    with pytest.raises(Exception, match="OVERFLOW"):
        gold.gated_refresh(
            spark, tables(**group_by_source(valid_rows + overflow_rows)), lake
        )
    assert gate.alert_history(lake).first().subject.endswith("ERROR")
    assert count_gold_observations(lake) == {12}
    gold.full_refresh(spark, tables(**group_by_source(valid_rows[:10])), lake)
    assert count_gold_observations(lake) == {10}
    assert sum(path.startswith("gold") for path in list_data_files(lake.root)) == len(
        TABLES
    )


def test_refresh_interrupted_after_commit_is_fully_visible(
    spark, lake, views_by_region
):
    gold.full_refresh(spark, views_by_region(US=1), lake)
    with stopped_at(Dataset, "replace", call=len(TABLES) + 1):
        gold.full_refresh(spark, views_by_region(US=1, DE=2), lake)
    assert count_gold_observations(lake) == {2}
    gold.refresh_regions(spark, views_by_region(US=7), lake, ["US"])
    assert count_gold_observations(lake) == {2}


def test_missing_source_column_blocks_publishing(spark, lake, tables):
    data_dir = tables(**group_by_source(make_valid_observations(10)))
    file_path = f"{data_dir}/trending_silver_api.parquet"
    pq.write_table(pq.read_table(file_path).drop_columns("view_count"), file_path)
    assert gold.gated_refresh(spark, data_dir, lake).first().failed_checks == "schema"
    assert "view_count" in gate.alert_history(lake).first().message
    assert list_data_files(lake.path("gold")) == {}


def test_refresh_regions_overwrites_only_requested_partitions(
    spark, lake, views_by_region
):
    gold.build_channels(spark, views_by_region(US=1, DE=1, IN=1), lake)
    table_path = gold.get_current_dataset(lake, CHANNEL).path
    other_region_files = list_data_files(f"{table_path}/region=DE")
    updated_data_dir = views_by_region(US=2, DE=2, JP=2, FR=2)
    for _ in range(2):
        refreshed_df = gold.refresh_regions(
            spark, updated_data_dir, lake, ["US", "IN", "JP"]
        )
        views_df = refreshed_df.select("region", "total_views")
        assert_same_rows(views_df, [("US", 2), ("DE", 1), ("JP", 2)])
    assert (
        other_region_files
        and list_data_files(f"{table_path}/region=DE") == other_region_files
    )
    with pytest.raises(ValueError, match="full refresh"):
        gold.refresh_regions(spark, updated_data_dir, lake, [""])


def test_reconciliation_reports_stale_orphaned_and_missing_rows(
    spark, lake, views_by_region
):
    gold.build_channels(spark, views_by_region(US=None, DE=None, IN=1), lake)
    files_before = list_data_files(lake.root)
    findings_df = gold.reconcile(spark, views_by_region(US=None, DE=0, JP=1), lake)
    assert_same_rows(
        findings_df.select("region", "finding", "gold_views", "silver_views"),
        [
            ("DE", "stale", None, 0),
            ("IN", "orphaned", 1, None),
            ("JP", "missing", None, 1),
        ],
    )
    assert list_data_files(lake.root) == files_before


def test_rankings_read_stored_gold_when_lake_is_provided(
    spark, lake, odd_dir, empty_dir
):
    with pytest.raises(FileNotFoundError):
        rankings.channels_by_views(spark, odd_dir, lake)
    gold.build_channels(spark, odd_dir, lake)
    ranking_df = rankings.channels_by_views(spark, empty_dir, lake)
    assert_matches_sql(ranking_df, rankings_sql.CHANNELS_BY_VIEWS, odd_dir)


def test_availability_distinguishes_empty_from_missing_tables(spark, lake, empty_dir):
    gold.build_regions(spark, empty_dir, lake)
    availability_df = catalog.availability(spark, empty_dir, lake)
    assert_same_rows(
        availability_df,
        [
            *((name, "silver", True, 0) for name in catalog.SILVER_RELATIONS),
            ("trending_analytics", "gold", True, 0),
            ("channel_analytics", "gold", False, None),
            ("category_analytics", "gold", False, None),
        ],
    )


def test_build_and_confirm_captures_row_counts_before_and_after(
    spark, lake, views_by_region
):
    gold.build_regions(spark, views_by_region(US=1), lake)
    report_df = catalog.build_and_confirm(spark, views_by_region(DE=1, JP=1), lake)
    row_counts_df = report_df.filter(f"relation_name = '{TRENDING.name}'").select(
        "stage", "row_count"
    )
    assert_same_rows(row_counts_df, [("before", 1), ("after", 2)])


def test_run_sql_resolves_tables_from_previous_session(spark, lake, views_by_region):
    data_dir = views_by_region(US=1, DE=2)
    gold.build_regions(spark, data_dir, lake)
    lake.drop_table(TRENDING.name)
    statement = """SELECT region, max_views, source_format
                   FROM trending_analytics JOIN trending_silver_unified USING (region)"""
    result_df = catalog.run_sql(spark, data_dir, statement, lake)
    assert_same_rows(result_df, [("US", 1, "csv"), ("DE", 2, "csv")])
    assert spark.catalog.currentDatabase() == "default"


def test_validation_suite_scans_silver_twice(spark, lake, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_df(spark, make_valid_observations(10))
    silver_df = df.mapInArrow(track_rows_read, df.schema)
    monkeypatch.setattr(validation, "unified_view", lambda *_: silver_df)
    validation.validation_suite(spark, "unused", lake).collect()
    assert rows_read.value == 2 * 10


def test_validation_suite_writes_complete_results(
    spark, lake, views_by_region, odd_dir
):
    validation.validation_suite(spark, views_by_region(FR=1), lake)
    validation.validation_suite(spark, odd_dir, lake)
    for name, (_, sql) in STORED_RESULTS.items():
        stored_df = spark.read.parquet(lake.path(validation.RESULTS_FOLDER, name))
        assert_matches_sql(stored_df, sql, odd_dir)
