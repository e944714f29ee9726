"""Tests for data quality gate thresholds, messages, results and alerts."""

import pytest

from chartlake import schemas
from chartlake.operators import quality
from chartlake.operators.quality import Thresholds
from chartlake.plans import gate, silver
from chartlake.sources.alerts import alert_table
from chartlake.sources.dataset import Dataset
from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.tables import (
    group_by_source,
    list_data_files,
    make_df,
    make_observation,
    make_valid_observations,
)


@pytest.fixture
def failures(spark):
    """Return a helper that runs the quality checks and maps each failed check to its message."""

    def get_failures(rows, schema=schemas.UNIFIED, **thresholds):
        results_df = quality.check_results(
            make_df(spark, rows, schema), Thresholds(**thresholds)
        )
        checks = results_df.collect()
        assert len(checks) == 5
        return {check.check_name: check.message for check in checks if not check.passed}

    return get_failures


def test_row_count_check_enforces_minimum(failures):
    assert failures(make_valid_observations(10)) == {}
    assert failures(make_valid_observations(9)) == {
        "row_count": "Row count: 9 (minimum required: 10)"
    }
    assert failures(make_valid_observations(3), min_rows=3) == {}


@pytest.mark.parametrize("column", ["video_id", "title", "region"])
def test_null_check_passes_at_exactly_five_percent(failures, column):
    null_row = make_observation(**{column: None})
    assert failures([null_row, *make_valid_observations(19)]) == {}
    assert failures([null_row, *make_valid_observations(18)]).keys() == {
        "null_percentage"
    }


def test_null_threshold_is_unaffected_by_floating_point_error(failures):
    rows = 7 * [make_observation(title=None)] + make_valid_observations(93)
    assert failures(rows, max_null_percent=7.0) == {}


def test_blanks_duplicates_and_null_or_large_counts_pass(failures):
    edge_case_rows = [
        make_observation(video_id="", title=" ", view_count=None),
        make_observation(view_count=10**15),
    ]
    assert failures(5 * edge_case_rows + make_valid_observations(3)) == {}


def test_range_check_counts_rows_with_negative_views(failures):
    rows = 2 * [make_observation(view_count=-1)] + [
        make_observation(view_count=0),
        *make_valid_observations(9),
    ]
    assert failures(rows) == {"value_range": "Found 2 rows with negative view counts"}


def test_source_coverage_is_case_insensitive_but_does_not_trim(failures):
    rows = [
        make_observation(source_format=name)
        for name in ("JSON", " csv", "manual", None)
    ]
    assert failures(3 * rows) == {"source_coverage": "Missing sources: ['api', 'csv']"}


def test_narrow_view_fails_only_schema_check(failures):
    assert failures(make_valid_observations(10), schemas.NARROW) == {
        "schema": "Missing columns: ['comment_count', 'duration', 'like_count', 'published_at']"
    }


def test_empty_input_passes_only_schema_and_range_checks(failures):
    assert failures([]).keys() == {"row_count", "null_percentage", "source_coverage"}
    assert "empty" in failures([], min_rows=0)["null_percentage"]


def test_null_percentage_is_compared_to_threshold_before_rounding(spark):
    df = spark.range(100_000).selectExpr(
        "IF(id < 5001, NULL, 'v') AS video_id",
        "IF(id < 2675, NULL, 't') AS title",
        "IF(id < 5000, NULL, 'r') AS region",
        "id AS view_count",
        "'csv' AS source_format",
    )
    assert_same_rows(
        quality.null_percentages(df),
        [
            ("video_id", 5001, 5.0, False),
            ("title", 2675, 2.68, True),
            ("region", 5000, 5.0, True),
        ],
    )


def test_each_run_appends_one_alert_and_preserves_earlier_alerts(
    spark, lake, tables, tmp_path
):
    data_dir = tables(**group_by_source(make_valid_observations(10)))
    result_dfs = [gate.gate_verdict(spark, data_dir, lake)]
    first_alert_files = list_data_files(alert_table(lake).path)
    result_dfs += [
        gate.gate_verdict(spark, data_dir, lake, thresholds=Thresholds(min_rows=11)),
        gate.gate_verdict(spark, data_dir, lake, table="no_such_table"),
        gate.gate_verdict(spark, str(tmp_path / "no_such_folder"), lake),
    ]
    assert [tuple(df.first()) for df in result_dfs] == [
        (True, 5, 5, "", "Pipeline Data Quality PASSED"),
        (False, 4, 5, "row_count", "Pipeline Data Quality FAILED"),
        *2 * [(False, None, None, None, "Pipeline Data Quality ERROR")],
    ]
    messages = [alert.message for alert in gate.alert_history(lake).collect()]
    expected_substrings = [
        "no_such_folder",
        "no_such_table",
        "minimum required: 11",
        "passed all 5",
    ]
    assert all(
        substring in message
        for substring, message in zip(expected_substrings, messages, strict=True)
    )
    assert first_alert_files.items() <= list_data_files(alert_table(lake).path).items()


def test_alerts_and_history_report_failed_column_and_metrics(spark, lake, tables):
    data_dir = tables(
        **group_by_source([make_observation(title=None), *make_valid_observations(14)])
    )
    gate.gate_verdict(spark, data_dir, lake)
    gate.gate_verdict(spark, data_dir, lake, thresholds=Thresholds(max_null_percent=7))
    success_message, failure_message = (
        alert.message for alert in gate.alert_history(lake).collect()
    )
    assert "title: 1 nulls, 6.67% (above the limit of 5%)" in failure_message
    assert f"{lake.database}.{schemas.UNIFIED_VIEW}" in success_message
    history_df = gate.check_history(lake)
    title_checks_df = history_df.filter("column_name = 'title'")
    assert_same_rows(
        title_checks_df.select(
            "run_no", "observed", "null_percentage", "threshold", "passed"
        ),
        [(1, 1, 6.67, 5.0, False), (2, 1, 6.67, 7.0, True)],
    )
    assert_same_rows(
        history_df.select("sources_found").dropna(), 2 * [("api,csv,json",)]
    )


def test_check_table_accepts_any_catalog_table(spark, lake, tables):
    silver.unified_view(
        spark, tables(**group_by_source(make_valid_observations(10))), lake
    )
    unified_view_name = lake.qualified(schemas.UNIFIED_VIEW)
    lake.replace_view(
        "untimed", [f"SELECT * EXCEPT (duration) FROM {unified_view_name}"]
    )
    assert gate.check_table(lake).first().failed_checks == ""
    assert gate.check_table(lake, "untimed").first().failed_checks == "schema"


def test_gates_write_nothing_without_alerts_folder(spark, lake, sample_dir):
    gate.gate_verdict(spark, sample_dir, lake, alerts_folder=None)
    gate.strict_gate(spark, sample_dir, lake, alerts_folder=None)
    assert list_data_files(lake.root) == {}


def test_alert_write_error_is_raised_not_reported_as_quality_failure(
    spark, lake, sample_dir
):
    with stopped_at(Dataset, "add_load"):
        gate.gate_verdict(spark, sample_dir, lake)


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        (
            [make_observation(), make_observation(video_id="", view_count=None)],
            "2 rows validated successfully.",
        ),
        ([], "Issues found:\nRow count is zero"),
        ([make_observation(video_id=None)], "Issues found:\nNull video_id found"),
        (
            2 * [make_observation(video_id=None, view_count=-1)],
            "Issues found:\nNull video_id found\nDuplicate video_id found\n"
            "Negative view_count found",
        ),
    ],
)
def test_strict_gate_lists_errors_in_order(spark, lake, tables, rows, message):
    result = gate.strict_gate(spark, tables(trending_silver_dated=rows), lake).first()
    assert result.message == message
    alerts_df = gate.alert_history(lake).select("subject", "message")
    assert_same_rows(alerts_df, [(f"Pipeline Validation {result.status}", message)])
