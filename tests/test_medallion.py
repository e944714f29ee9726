"""End-to-end tests from raw input to Gold. All input files are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from chartlake import schemas
from chartlake.operators.gold import TABLES
from chartlake.operators.quality import Thresholds
from chartlake.plans import (
    bronze,
    bronze_sql,
    categories,
    gate,
    incremental,
    medallion,
    medallion_sql,
)
from chartlake.sources.inputs import read_silver, read_table
from tests.comparison import assert_matches_sql
from tests.tables import CSV_HEADER, make_csv_record, list_data_files, write_raw_file


def get_alert_outcomes(lake):
    return [
        alert.subject.split()[-1]
        for alert in reversed(gate.alert_history(lake).collect())
    ]


def test_bronze_to_gold_is_idempotent(spark, lake, sample_dir):
    medallion.bronze_to_gold(spark, sample_dir, lake)
    totals_df = medallion.bronze_to_gold(spark, sample_dir, lake)
    assert_matches_sql(totals_df, medallion_sql.PUBLISHED_REGION_TOTALS, sample_dir)
    assert lake.relations() >= {schemas.UNIFIED_VIEW, *(table.name for table in TABLES)}
    assert get_alert_outcomes(lake) == ["PASSED", "PASSED"]
    assert (
        read_silver(spark, lake.root).count()
        == lake.table(schemas.UNIFIED_VIEW).count()
        > 0
    )


def test_step_failure_records_error_alert(spark, lake, tmp_path):
    with pytest.raises(AnalysisException):
        medallion.bronze_to_gold(spark, str(tmp_path / "missing"), lake)
    assert get_alert_outcomes(lake) == ["ERROR"]


def test_raw_files_are_published_to_gold_only_after_quality_gate_passes(lake, tmp_path):
    raw_dir = tmp_path / "raw"

    def publish_view_totals():
        totals_df = medallion.files_to_gold(lake, str(raw_dir), Thresholds(min_rows=3))
        return {(row.region, row.total_views) for row in totals_df.collect()}

    record = make_csv_record(views=1, description='"two\nlines"')
    write_raw_file(
        raw_dir, "raw_statistics/region=us/a.csv", f"{CSV_HEADER}\n{record}\n"
    )
    assert publish_view_totals() == set()
    assert list_data_files(lake.path("gold")) == {}

    json_record = {"video_id": "b", "title": "B", "region": "de", "view_count": 20}
    api_item = {
        "id": "c",
        "snippet": {"title": "C"},
        "statistics": {"viewCount": "300"},
    }
    write_raw_file(raw_dir, "trending_json/a.jsonl", json.dumps(json_record))
    write_raw_file(
        raw_dir,
        "video_api/region=us/a.json",
        json.dumps({"items": [api_item]}, indent=2),
    )
    assert publish_view_totals() == {("US", 301), ("DE", 20)}
    assert get_alert_outcomes(lake) == ["FAILED", "PASSED"]
    assert lake.table(schemas.UNIFIED_VIEW).count() == 3


def test_populated_lake_can_be_used_as_input_directory(spark, lake, odd_dir):
    bronze.land_tables(spark, odd_dir, lake)
    incremental.load_new_files(spark, lake.root, lake)
    categories.merge_lists(spark, lake.root, lake)
    for name, schema in schemas.INPUT_TABLES.items():
        df = read_table(spark, lake.root, name)
        assert df.schema.toNullable() == schema and not df.isEmpty()
    expected_sql = (
        f"SELECT * EXCLUDE (trending_date) FROM ({bronze_sql.CONVERTED_ROWS})"
    )
    assert_matches_sql(read_silver(spark, lake.root), expected_sql, odd_dir)
    assert_matches_sql(
        bronze.reject_audit(spark, lake.root), bronze_sql.REJECT_AUDIT, odd_dir
    )
    assert gate.schema_check(spark, lake.root).count() == 6
