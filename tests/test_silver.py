"""Tests for the Silver unified view, cleaning, review table and inspection reports."""

from pathlib import Path

import pytest

from chartlake import schemas
from chartlake.operators.silver import clean, unify
from chartlake.plans import inspection, silver
from chartlake.sources.inputs import read_silver
from tests.comparison import assert_same_rows
from tests.tables import (
    group_by_source,
    list_data_files,
    make_observation,
    make_valid_observations,
    write_table,
)


def test_unify_matches_columns_by_name_and_casts_to_unified_schema(spark):
    columns = ["view_count", "like_count", "video_id", "tags"]
    source_df = spark.createDataFrame([("12", "many", "v", "x")], columns)
    unified_df = unify({"json": source_df})
    assert unified_df.schema.toNullable() == schemas.UNIFIED
    assert_same_rows(unified_df, [("v", None, None, None, 12, *[None] * 5, "json")])


def test_unified_view_is_not_materialised_and_reflects_source_changes(
    spark, lake, tables
):
    data_dir = tables(**group_by_source(make_valid_observations(3)))
    assert silver.unified_view(spark, data_dir, lake).count() == 3
    table = schemas.SILVER_TABLES["api"]
    write_table(Path(data_dir, f"{table}.parquet"), table, make_valid_observations(5))
    spark.catalog.refreshTable(lake.qualified(table))
    assert lake.table(schemas.UNIFIED_VIEW).count() == 7
    assert list_data_files(lake.root) == {}


def test_clean_is_idempotent(spark, odd_dir):
    cleaned_df = clean(read_silver(spark, odd_dir))
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_review_table_is_overwritten_on_each_run(spark, lake, tables, odd_dir):
    silver.suspect_rows(spark, odd_dir, lake)
    rows = [
        make_observation(video_id=None, region=None, view_count=-1),
        make_observation(title="", view_count=None),
        make_observation(view_count=schemas.MAX_PLAUSIBLE_VIEWS),
    ]
    suspect_df = silver.suspect_rows(spark, tables(**group_by_source(rows)), lake)
    assert_same_rows(
        suspect_df.select("reasons"), [("null_video_id,null_region,negative_views",)]
    )


def test_rows_with_null_video_id_count_as_duplicates(spark, tables):
    rows = [
        make_observation(),
        make_observation(),
        make_observation(video_id=None),
        make_observation(video_id=""),
    ]
    report_df = inspection.repeated_rows(spark, tables(**group_by_source(rows)))
    assert_same_rows(report_df, [("csv", "US", 4, 2, 2)])


def region_with_null_last(row):
    return row.region is None, row.region


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (inspection.region_coverage, region_with_null_last),
        (
            inspection.repeated_rows,
            lambda row: (row.source_format, region_with_null_last(row)),
        ),
        (inspection.repeated_ids, lambda row: -row.occurrences),
        (inspection.source_coverage, lambda row: -row.row_count),
        (inspection.source_rows, lambda row: row.source_format),
    ],
)
def test_reports_are_sorted(spark, sample_dir, report, order):
    rows = report(spark, sample_dir).collect()
    assert rows == sorted(rows, key=order)
